"""Nightly pipeline: load new source data, publish a forecast and dispatch alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import day_literal
from tillhouse.functions.margins import DROP_THRESHOLD_POINTS
from tillhouse.functions.money import or_zero, to_pounds
from tillhouse.plans.alerts.dispatch import DEMAND_DROP, MARGIN_DROP, dispatch_alerts
from tillhouse.plans.alerts.webhook import Sender
from tillhouse.plans.forecast.baseline import MIN_HISTORY_WEEKS, predicted
from tillhouse.plans.forecast.history import explode_weeks
from tillhouse.plans.forecast.publish import PublishedForecast, publish_forecast
from tillhouse.plans.load.loader import LoadOptions, LoadResult, run_load
from tillhouse.sources.invoices import source_path
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class NightlyResult:
    """Results of the load, forecast and alert jobs."""

    load: LoadResult
    forecast: PublishedForecast
    alerts: DataFrame

    def summary(self) -> DataFrame:
        """Return a one-row run summary. Forecast revenue is summed without per-product rounding."""
        history = self.forecast.history
        active_df = history.series(history.is_active(), MIN_HISTORY_WEEKS)

        def count_alerts(alert_type: str) -> Column:
            alerts_df = self.alerts.where(col("alert_type") == alert_type)
            return alerts_df.agg(count("*").cast("int")).scalar()

        return (
            explode_weeks(active_df, history.weeks + 1, history.weeks + 1)
            .agg(
                count("*").alias("sku_count"),
                or_zero(F.sum(predicted())).alias("mills"),
            )
            .select(
                lit(self.load.record.inserted_fact_rows)
                .cast("bigint")
                .alias("inserted_rows"),
                day_literal(history.latest_day).alias("latest_date"),
                day_literal(history.forecast_week).alias("forecast_week"),
                day_literal(history.last_week).alias("training_end_week"),
                "sku_count",
                to_pounds("mills", scale=3).alias("forecast_revenue"),
                count_alerts(MARGIN_DROP).alias("new_margin_alerts"),
                count_alerts(DEMAND_DROP).alias("new_demand_alerts"),
            )
        )


def run_nightly(
    warehouse: Warehouse,
    source: str,
    threshold: float = DROP_THRESHOLD_POINTS,
    send: Sender | None = None,
    options: LoadOptions = LoadOptions(),
) -> NightlyResult:
    """Run the load, forecast and alert jobs in order. Retries do not duplicate facts or alerts.

    If a quality check blocks the load, it is logged as failed and the downstream jobs use the
    existing facts. If the forecast fails, alerts are still dispatched before the error propagates.
    """
    load_result = run_load(warehouse, source, options)
    try:
        forecast = publish_forecast(warehouse)
    finally:
        alerts_df = dispatch_alerts(warehouse, threshold, send)
    return NightlyResult(load_result, forecast, alerts_df)


def scheduled_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly pipeline on a trial warehouse and return its summary."""
    return run_nightly(Warehouse.trial(spark, folder), source_path(folder)).summary()
