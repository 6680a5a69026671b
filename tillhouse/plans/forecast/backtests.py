"""Walk-forward backtests of the baseline model. Each prediction uses only earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions.money import or_zero, percent, to_pounds
from tillhouse.plans.forecast import baseline
from tillhouse.plans.forecast.history import (
    WeeklyHistory,
    explode_weeks,
    load_weekly_history,
    lag_weeks,
)

# The current, incomplete week falls between the last training week and the forecast week.
FORECAST_LEAD_WEEKS = 2


def compute_residuals(history: WeeklyHistory) -> DataFrame:
    """Compute walk-forward predictions and residuals per active product and week."""
    return baseline.walk_forward(history).select(
        "stock_code",
        history.week_start().alias("week_start"),
        to_pounds(lag_weeks(0)).alias("actual"),
        to_pounds(baseline.predicted(), scale=3).alias("predicted"),
        to_pounds("error", scale=3, precision=24).alias("residual"),
        (col("week_no") == history.weeks).alias("is_holdout"),
    )


def run_weekly_backtests(history: WeeklyHistory) -> DataFrame:
    """Compute the WAPE that the forecast job would have reported at the end of each week."""
    is_active = col("is_active")
    abs_actual = or_zero(F.sum(when(is_active, F.abs(lag_weeks(0)))))
    abs_error = or_zero(
        F.sum(when(is_active, F.abs(baseline.actual() - baseline.predicted())))
    )
    return (
        explode_weeks(history.series(), baseline.MIN_HISTORY_WEEKS, history.weeks)
        .withColumn("is_active", baseline.recent_revenue_mills() > 0)
        .groupBy(history.week_start().alias("week_start"))
        .agg(
            count_if(is_active).alias("sku_count"),
            to_pounds(abs_actual).alias("absolute_actual"),
            to_pounds(abs_error, scale=3, precision=24).alias("absolute_error"),
        )
        .withColumn("wape_pct", percent("absolute_error", "absolute_actual"))
    )


def replay_forecasts(history: WeeklyHistory) -> DataFrame:
    """Compute prediction interval coverage and confirmed risks for each past week's forecast."""
    product_window = Window.partitionBy("stock_code").orderBy("week_no")
    cumulative_window = product_window.rowsBetween(Window.unboundedPreceding, 0)
    last_testable_week = history.weeks - FORECAST_LEAD_WEEKS
    is_active = col("recent") > 0
    is_covered = is_active & col("outcome").between(*baseline.band())
    at_risk = is_active & baseline.is_high_risk()
    return (
        explode_weeks(
            history.series(), baseline.FIRST_PREDICTED_WEEK, last_testable_week
        )
        .select(
            "stock_code",
            "week_no",
            (baseline.actual() - baseline.predicted()).alias("error"),
            baseline.predicted(ahead=1).alias("forecast"),
            baseline.recent_revenue_mills().alias("recent"),
            baseline.actual(ahead=FORECAST_LEAD_WEEKS).alias("outcome"),
        )
        .withColumns(
            {
                "errors": count("*").over(cumulative_window),
                "error_sum": F.sum("error").over(cumulative_window),
                "error_squares": F.sum(baseline.squared("error")).over(
                    cumulative_window
                ),
            }
        )
        .where(col("week_no") >= baseline.MIN_HISTORY_WEEKS)
        .withColumn("spread", when(is_active, baseline.spread()))
        .groupBy(history.week_start().alias("training_end_week"))
        .agg(
            count_if(is_active).alias("sku_count"),
            count_if(is_covered).alias("covered_skus"),
            count_if(at_risk).alias("high_risk_skus"),
            count_if(at_risk & baseline.is_decline(col("outcome"))).alias(
                "confirmed_risks"
            ),
        )
    )


def forecast_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical predictions and residuals per active product and week."""
    return compute_residuals(load_weekly_history(spark, folder))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast's backtest error by week."""
    return run_weekly_backtests(load_weekly_history(spark, folder))


def forecast_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the prediction interval and the high-risk rule for each past week."""
    return replay_forecasts(load_weekly_history(spark, folder))
