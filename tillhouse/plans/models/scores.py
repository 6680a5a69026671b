"""Compute and record holdout metrics that compare a model with the baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tillhouse.functions.money import percent
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.warehouse import Warehouse

HOLDOUT_SCORE = TableSpec(
    "holdout_score",
    {
        "model_name": "string",
        "holdout_rows": "bigint",
        "model_wape_pct": "double",
        "baseline_wape_pct": "double",
        "scored_at": "timestamp_ntz",
    },
    stamped="scored_at",
)

log = logging.getLogger(__name__)


def compute_wape(holdout_df: DataFrame) -> DataFrame:
    """Compute the weighted absolute percentage error of `forecast` and `baseline` vs. `actual`."""
    total_abs_actual = expr("sum(abs(actual))")
    return holdout_df.agg(
        count("*").alias("holdout_rows"),
        percent(expr("sum(abs(actual - forecast))"), total_abs_actual).alias(
            "model_wape_pct"
        ),
        percent(expr("sum(abs(actual - baseline))"), total_abs_actual).alias(
            "baseline_wape_pct"
        ),
    )


def record_holdout(
    warehouse: Warehouse, model_name: str, holdout_df: DataFrame
) -> DataFrame:
    """Store and log the holdout's `compute_wape` metrics, and return its materialized rows."""
    materialized_df = materialize(holdout_df)
    metrics_df = compute_wape(materialized_df).withColumn("model_name", lit(model_name))
    appended_df = warehouse.table(HOLDOUT_SCORE).append(metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("Holdout result: %s", appended_df.first().asDict())
    return materialized_df
