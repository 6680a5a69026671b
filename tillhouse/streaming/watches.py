"""Streaming monitors on sales facts: week-over-week margin drops and actuals versus forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, isnotnull, when

from tillhouse.functions.dates import day_literal, week_start
from tillhouse.functions.facts import is_sale
from tillhouse.functions.margins import (
    DROP_THRESHOLD_POINTS,
    drop_points,
    is_margin_drop,
)
from tillhouse.functions.money import MONEY, or_zero, percent, total
from tillhouse.plans.forecast.saved import SavedForecast, load_latest_forecast
from tillhouse.sources.schemas import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inputs import run_replay_job
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.live import LiveTable

# `drop_points` is null for weeks with no flagged margin drop, so a later update can clear an alert.
MARGIN_WATCH = LiveTable(
    "live_margin_watch",
    keys={"stock_code": "string", "week_start": "date"},
    values={"prior_revenue": MONEY, "recent_revenue": MONEY, "drop_points": "double"},
)


def margin_watch_job(
    warehouse: Warehouse, facts: DataFrame, threshold: float = DROP_THRESHOLD_POINTS
) -> StreamJob:
    """Build a job that tracks week-over-week margin drops per product in `MARGIN_WATCH`.

    Each sale is emitted twice: as recent for its own week and as prior for the next. A single
    state entry thus holds both sides of a comparison, and a late row updates both weeks' results.
    """
    agg_exprs = (
        total(measure, col("is_recent") == (period == "recent")).alias(
            f"{period}_{measure}"
        )
        for period in ("prior", "recent")
        for measure in ("revenue", "profit")
    )
    comparison_df = (
        facts.where(is_sale() & isnotnull("date_id") & isnotnull("stock_code"))
        .withColumn("week", week_start())
        .selectExpr(
            "*", "stack(2, week, true, week + 7, false) AS (week_start, is_recent)"
        )
        .groupBy("stock_code", "week_start")
        .agg(*agg_exprs)
        .withColumn("drop_points", when(is_margin_drop(threshold), drop_points()))
    )
    return MARGIN_WATCH.fed_by(warehouse, comparison_df)


def open_margin_drops(warehouse: Warehouse) -> DataFrame:
    """Return the active margin drops for products currently in the product dimension."""
    margin_drops_df = MARGIN_WATCH.read(warehouse).where("drop_points IS NOT NULL")
    return margin_drops_df.join(warehouse.read(DIM_PRODUCT), "stock_code", "left_semi")


def _build_forecast_tracking_table(forecast: SavedForecast) -> LiveTable:
    """Define a separate table and checkpoint per forecast week, so its totals start from zero."""
    week_suffix = f"{forecast.week:%Y%m%d}" if forecast.week else "none"
    return LiveTable(
        f"live_sales_week_{week_suffix}",
        {"stock_code": "string"},
        {"actual_revenue": MONEY},
    )


def forecast_tracking_job(warehouse: Warehouse, facts: DataFrame) -> StreamJob:
    """Build a job that tracks sales per product for the latest forecast week as of job creation."""
    forecast = load_latest_forecast(warehouse)
    forecast_start = day_literal(forecast.week)
    in_forecast_week = col("date_id").between(
        forecast_start, date_add(forecast_start, 6)
    )
    sales_df = facts.where(is_sale() & in_forecast_week)
    totals_df = sales_df.groupBy("stock_code").agg(
        total("revenue").alias("actual_revenue")
    )
    return _build_forecast_tracking_table(forecast).fed_by(warehouse, totals_df)


def forecast_tracking(warehouse: Warehouse) -> DataFrame:
    """Compare sales to date with the latest forecast and its bounds for each forecasted product."""
    forecast = load_latest_forecast(warehouse)
    band_position = (
        when(expr("actual_revenue < lower_revenue"), "below")
        .when(expr("actual_revenue > upper_revenue"), "above")
        .otherwise("within")
    )
    return (
        forecast.rows.join(
            _build_forecast_tracking_table(forecast).read(warehouse),
            "stock_code",
            "left",
        )
        .withColumn("actual_revenue", or_zero("actual_revenue"))
        .select(
            "stock_code",
            col("forecast_revenue").cast(MONEY),
            "actual_revenue",
            percent("actual_revenue", "forecast_revenue").alias("attainment_pct"),
            band_position.alias("band_position"),
        )
    )


def stream_margin_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the sales facts and return the active week-over-week margin drops."""
    return open_margin_drops(
        run_replay_job(spark, folder, FACT_SALES, margin_watch_job)
    )


def stream_forecast_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the sales facts and compare actual sales with the latest saved forecast."""
    return forecast_tracking(
        run_replay_job(spark, folder, FACT_SALES, forecast_tracking_job)
    )
