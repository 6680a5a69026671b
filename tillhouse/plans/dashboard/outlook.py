"""Demand outlook reports, built from the latest saved forecast without retraining."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, count_if, desc, lit

from tillhouse.functions.dates import DayRange, day_literal, week_start
from tillhouse.functions.facts import is_sale
from tillhouse.functions.money import total
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.dashboard.leaders import TOP_N
from tillhouse.plans.forecast.saved import SavedForecast, load_latest_forecast
from tillhouse.sources.schemas import DIM_PRODUCT, HIGH_RISK
from tillhouse.sources.warehouse import Warehouse

# The chart starts this many weeks before the last training week.
CHART_LEAD_WEEKS = 7


def summarise_forecast(forecast: SavedForecast) -> DataFrame:
    """Join the run header with its total forecast revenue and high-risk SKU count.

    The result is empty if the run has no forecast rows.
    """
    totals = forecast.rows.groupBy("forecast_run_id").agg(
        total("forecast_revenue").alias("forecast_revenue"),
        count_if(col("risk_level") == HIGH_RISK).alias("high_risk_skus"),
    )
    header_cols = ("forecast_run_id", "forecast_week", "backtest_wape", "sku_count")
    return forecast.header.select(*header_cols).join(totals, "forecast_run_id")


def get_top_risk_products(
    forecast: SavedForecast, products: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top known high-risk products by expected decline, then by highest confidence."""
    decline_order = asc_nulls_last("expected_change_pct")
    sort_order = [decline_order, desc("confidence_score"), asc("stock_code")]
    return top_n_per_group(
        forecast.risks(products), "forecast_run_id", sort_order, limit
    ).select(
        "place",
        "stock_code",
        "description",
        "forecast_revenue",
        "lower_revenue",
        "upper_revenue",
        "expected_change_pct",
        (col("confidence_score") * 100).cast("decimal(7,2)").alias("confidence_pct"),
    )


def build_chart_series(warehouse: Warehouse, forecast: SavedForecast) -> DataFrame:
    """Union weekly sales before the forecast week, including partial weeks, with the forecast."""
    if forecast.week is None:
        recent_facts = warehouse.facts().limit(0)
    else:
        start = forecast.training_end_week - timedelta(weeks=CHART_LEAD_WEEKS)
        recent_facts = warehouse.facts(
            DayRange(start, forecast.week - timedelta(days=1))
        )
    actuals = (
        recent_facts.where(is_sale())
        .groupBy(week_start().alias("week_start"), lit("actual").alias("kind"))
        .agg(total("revenue").alias("actual_revenue"))
    )
    prediction = forecast.rows.groupBy(
        day_literal(forecast.week).alias("week_start"), lit("forecast").alias("kind")
    ).agg(
        total("forecast_revenue").alias("forecast_revenue"),
        total("lower_revenue").alias("lower_forecast_range"),
        total("upper_revenue").alias("upper_forecast_range"),
    )
    return actuals.unionByName(prediction, allowMissingColumns=True)


def demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest saved forecast's revenue, backtest error and high-risk SKU count."""
    return summarise_forecast(load_latest_forecast(Warehouse(spark, folder)))


def forecast_risks_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk products in the latest saved forecast."""
    warehouse = Warehouse(spark, folder)
    return get_top_risk_products(
        load_latest_forecast(warehouse), warehouse.read(DIM_PRODUCT)
    )


def forecast_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent weekly revenue along with the latest forecast's total and range."""
    warehouse = Warehouse(spark, folder)
    return build_chart_series(warehouse, load_latest_forecast(warehouse))
