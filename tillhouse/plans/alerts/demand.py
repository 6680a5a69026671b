"""Demand alerts: the largest high-confidence declines in the latest saved forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tillhouse.functions.lines import UNKNOWN_DESCRIPTION
from tillhouse.functions.messages import demand_message
from tillhouse.plans.alerts.margins import MAX_ALERTS_PER_CHECK
from tillhouse.plans.forecast.saved import load_latest_forecast
from tillhouse.sources.schemas import DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse


def find_demand_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the largest high-risk declines with messages, or no rows if no forecast is saved."""
    return (
        load_latest_forecast(warehouse)
        .risks(warehouse.read(DIM_PRODUCT))
        .orderBy(asc_nulls_last("expected_change_pct"), "stock_code")
        .limit(MAX_ALERTS_PER_CHECK)
        .fillna({"description": UNKNOWN_DESCRIPTION})
        .select(
            "stock_code",
            "description",
            col("forecast_week").alias("period_end"),
            "forecast_revenue",
            "expected_change_pct",
            "confidence_score",
            demand_message().alias("message"),
        )
    )


def demand_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest demand declines in the latest forecast, with their alert messages."""
    return find_demand_alerts(Warehouse(spark, folder))
