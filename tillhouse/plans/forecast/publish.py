"""The forecast job: predict the next full week and save it as a new run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import percent
from tillhouse.operators.frames import get_max_value, create_literal_df
from tillhouse.plans.forecast.baseline import MODEL_NAME, forecast_products
from tillhouse.plans.forecast.history import WeeklyHistory
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import COMPLETED, FORECAST_RUN, FORECAST_SALES
from tillhouse.sources.warehouse import Warehouse

_HEADER_SCHEMA = (
    "forecast_run_id bigint, model_name string, training_end_week date, forecast_week date, "
    "backtest_wape double, sku_count bigint, status string"
)

_PRODUCT_COLUMNS = (
    "stock_code",
    "forecast_week",
    "forecast_revenue",
    "lower_revenue",
    "upper_revenue",
    "prior_four_week_avg",
    "expected_change_pct",
    "confidence_score",
    "risk_level",
)


@dataclass(frozen=True)
class PublishedForecast:
    """A run's input, header and product rows. The DataFrames are empty if nothing was forecast."""

    history: WeeklyHistory
    header: DataFrame
    rows: DataFrame


def publish_forecast(warehouse: Warehouse) -> PublishedForecast:
    """Forecast every active product and append the run to the forecast tables.

    Product rows are written before the header. Readers look up runs by header, so a run becomes
    visible atomically. Both tables are created if missing, even when no run is written.
    """
    for spec in (FORECAST_SALES, FORECAST_RUN):
        warehouse.table(spec).create_if_missing()
    history = WeeklyHistory.of(warehouse)
    forecasts_df, run_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(forecast_products(history)),
        lambda: _next_run_id(warehouse),
    )
    sku_count, wape = forecasts_df.agg(
        count("*"), percent(F.sum("holdout_error"), F.sum("holdout_actual"))
    ).first()
    if not sku_count:
        empty_header_df = create_literal_df(warehouse.spark, [], _HEADER_SCHEMA)
        return PublishedForecast(
            history, empty_header_df, forecasts_df.select(*_PRODUCT_COLUMNS)
        )

    run = {
        "forecast_run_id": run_id,
        "model_name": MODEL_NAME,
        "training_end_week": history.last_week,
        "forecast_week": history.forecast_week,
        "backtest_wape": wape,
        "sku_count": sku_count,
        "status": COMPLETED,
    }
    header_df = create_literal_df(warehouse.spark, [run], _HEADER_SCHEMA)
    run_forecasts_df = forecasts_df.withColumn("forecast_run_id", lit(run_id))
    appended_df = warehouse.table(FORECAST_SALES).append(run_forecasts_df)
    warehouse.table(FORECAST_RUN).append(header_df)
    return PublishedForecast(history, header_df, appended_df.select(*_PRODUCT_COLUMNS))


def _next_run_id(warehouse: Warehouse) -> int:
    """Return the next id across both tables, so a failed run's orphaned rows are never reused."""
    header_ids_df, forecast_ids_df = (
        warehouse.table(spec).read_or_empty().select("forecast_run_id")
        for spec in (FORECAST_RUN, FORECAST_SALES)
    )
    return (
        get_max_value(header_ids_df.union(forecast_ids_df), "forecast_run_id") or 0
    ) + 1


def forecast_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product rows written by the forecast job."""
    return publish_forecast(Warehouse.trial(spark, folder)).rows


def forecast_run_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run header written by the forecast job, including its backtest WAPE."""
    return publish_forecast(Warehouse.trial(spark, folder)).header
