"""LLM-generated recommendations for margin alerts, with the template message as a fallback.

No model is bundled. A *writer* is any callable that takes a prompt and returns text. Pass one
directly, or set `spark.tillhouse.recommendationWriter` to `package.module:function`. The timeout
defaults to 20 seconds per alert and can be set with `spark.tillhouse.recommendationSeconds`.
"""

from __future__ import annotations

import logging
import pkgutil
from collections.abc import Callable
from concurrent.futures import Future
from threading import Thread

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    pandas_udf,
    when,
)

from tillhouse.functions.messages import format_decimal
from tillhouse.plans.alerts.margins import find_margin_alerts
from tillhouse.sources.warehouse import Warehouse

RecommendationWriter = Callable[[str], str]

WRITER_CONF_KEY = "spark.tillhouse.recommendationWriter"
TIMEOUT_CONF_KEY = "spark.tillhouse.recommendationSeconds"
WRITER_TIMEOUT_SECONDS = 20

PROMPT = (
    "You advise the manager of a shop. Item %s, '%s', earned a margin of %s%% on sales of £%s "
    "in one week and %s%% on £%s in the next. Reply with at most three plain sentences: what "
    "happened, and the first thing to check."
)

log = logging.getLogger(__name__)


def get_configured_writer(spark: SparkSession) -> RecommendationWriter | None:
    name = spark.conf.get(WRITER_CONF_KEY, None)
    return pkgutil.resolve_name(name) if name else None


def with_recommendations(
    alerts: DataFrame, writer: RecommendationWriter | None
) -> DataFrame:
    """Replace each alert's `message` with the writer's output and record the source in `worded_by`.

    Keep the template message if the writer is missing, raises, returns blank text or times out.
    """
    if writer is None:
        return alerts.withColumn("worded_by", lit("template"))
    timeout = float(
        alerts.sparkSession.conf.get(TIMEOUT_CONF_KEY, str(WRITER_TIMEOUT_SECONDS))
    )

    def call_writer(prompt: str, future: Future) -> None:
        try:
            future.set_result(writer(prompt).strip() or None)
        except Exception as error:
            future.set_exception(error)

    def call_with_timeout(prompt: str) -> str | None:
        # A hung call cannot be cancelled, so use a daemon thread that won't block shutdown.
        future = Future()
        Thread(target=call_writer, args=(prompt, future), daemon=True).start()
        try:
            return future.result(timeout)
        except Exception:
            log.warning(
                "The writer failed, so the fixed message is kept", exc_info=True
            )
            return None

    @pandas_udf("string")
    def recommendation_udf(prompts: pd.Series) -> pd.Series:
        return prompts.map(call_with_timeout)

    prompt = format_string(
        PROMPT,
        "stock_code",
        "description",
        format_decimal(col("prior_margin_pct"), 1),
        "prior_revenue",
        format_decimal(col("recent_margin_pct"), 1),
        "recent_revenue",
    )
    return (
        alerts.withColumn("written", recommendation_udf.asNondeterministic()(prompt))
        .withColumn("message", coalesce("written", "message"))
        .withColumn("worded_by", when(isnull("written"), "template").otherwise("model"))
        .drop("written")
    )


def alert_written_recommendations(
    spark: SparkSession, folder: str, writer: RecommendationWriter | None = None
) -> DataFrame:
    """Return the week's margin alerts, using the given or configured writer where it succeeds."""
    alerts = find_margin_alerts(Warehouse(spark, folder))
    return with_recommendations(alerts, writer or get_configured_writer(spark))
