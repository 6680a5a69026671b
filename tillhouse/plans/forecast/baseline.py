"""Baseline forecast model: a recency-weighted moving average of the previous four weeks.

Weights are in tenths and revenue is in pence, so predictions and errors are exact integer *mills*
(thousandths of a pound). This avoids floating-point error in threshold checks and rounding ties.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions.dates import day_literal
from tillhouse.functions.money import MONEY, quotient, to_pounds
from tillhouse.plans.forecast.history import (
    ACTIVITY_WEEKS,
    WeeklyHistory,
    explode_weeks,
    sum_lagged_weeks,
    lag_weeks,
)
from tillhouse.sources.schemas import HIGH_RISK, NORMAL_RISK

# Model parameters: weights in tenths (oldest week first), minimum history, prediction interval
# half-width in standard deviations, and the decline and confidence thresholds for high risk.
MODEL_NAME = "recency_weighted_4_week_baseline"
WEIGHTS = (1, 2, 3, 4)
MIN_HISTORY_WEEKS = 8
INTERVAL_Z_SCORE = Decimal("1.96")
RISK_DECLINE_PCT = 20
RISK_CONFIDENCE = Decimal("0.6")

FIRST_PREDICTED_WEEK = len(WEIGHTS) + 1
MILLS_PER_PENNY = 10
MILLS_PER_POUND = 1000


def actual(ahead: int = 0) -> Column:
    """Return the actual revenue in mills for week `week_no + ahead`."""
    return lag_weeks(-ahead) * MILLS_PER_PENNY


def predicted(ahead: int = 0) -> Column:
    """Predict the revenue in mills for week `week_no + ahead` from the weeks preceding it."""
    weights_by_lag = enumerate(reversed(WEIGHTS), start=1)
    return sum(lag_weeks(lag - ahead) * weight for lag, weight in weights_by_lag)


def recent_revenue_mills() -> Column:
    """Return the total revenue in mills over the activity window ending at `week_no`."""
    return sum_lagged_weeks(range(ACTIVITY_WEEKS)) * MILLS_PER_PENNY


def squared(col_name: str) -> Column:
    """Square an integer column, casting to decimal to avoid overflow."""
    return expr(f"CAST({col_name} AS decimal(19,0)) * {col_name}")


def spread() -> Column:
    """Compute the sample stddev in mills from `errors`, `error_sum` and `error_squares`."""
    numerator = col("errors") * col("error_squares") - squared("error_sum")
    variance = try_divide(numerator.cast("double"), expr("errors * (errors - 1)"))
    return sqrt(variance).cast("decimal(27,8)")


def is_decline(revenue_mills: Column) -> Column:
    """Check whether revenue is at least `RISK_DECLINE_PCT` below the `recent` weekly mean."""
    return revenue_mills * (100 * ACTIVITY_WEEKS) <= col("recent") * (
        100 - RISK_DECLINE_PCT
    )


def is_high_risk() -> Column:
    """Check whether `forecast` is a decline with a `spread` low enough for `RISK_CONFIDENCE`."""
    is_confident = col("spread") <= _confidence_scale() * lit(1 - RISK_CONFIDENCE)
    return is_decline(col("forecast")) & is_confident


def band() -> tuple[Column, Column]:
    """Return the lower and upper prediction interval bounds for `forecast`, in mills."""
    half_width = col("spread") * lit(INTERVAL_Z_SCORE)
    return greatest(col("forecast") - half_width, lit(0)), col("forecast") + half_width


def _confidence_scale() -> Column:
    """Return the denominator used to normalise `spread`: the forecast, floored at one pound."""
    return greatest("forecast", lit(MILLS_PER_POUND))


def walk_forward(history: WeeklyHistory) -> DataFrame:
    """Explode each active product's series into one row per predictable week, with its `error`."""
    active_df = history.series(history.is_active(), MIN_HISTORY_WEEKS)
    weekly_df = explode_weeks(active_df, FIRST_PREDICTED_WEEK, history.weeks)
    return weekly_df.withColumn("error", actual() - predicted())


def forecast_products(history: WeeklyHistory) -> DataFrame:
    """Compute each active product's forecast, prediction interval, confidence and risk level.

    `holdout_error` and `holdout_actual` are the product's contribution to the last week's backtest.
    """

    def get_last_week_value(value: Column) -> Column:
        return F.max(when(col("week_no") == history.weeks, value))

    def mills_to_pounds(mills: Column) -> Column:
        return F.round(mills * lit(Decimal(1) / MILLS_PER_POUND), 2).cast(MONEY)

    lower, upper = band()
    forecast = to_pounds("forecast", scale=3)
    recent_revenue = to_pounds("recent", scale=3)
    change_pct = quotient(
        (forecast * ACTIVITY_WEEKS - recent_revenue) * 100, recent_revenue
    )
    confidence = greatest(1 - quotient(col("spread"), _confidence_scale()), lit(0))
    return (
        walk_forward(history)
        .groupBy("stock_code")
        .agg(
            count("*").alias("errors"),
            F.sum("error").alias("error_sum"),
            F.sum(squared("error")).alias("error_squares"),
            get_last_week_value(predicted(ahead=1)).alias("forecast"),
            get_last_week_value(recent_revenue_mills()).alias("recent"),
            get_last_week_value(F.abs("error")).alias("holdout_error"),
            get_last_week_value(F.abs(actual())).alias("holdout_actual"),
        )
        .withColumn("spread", spread())
        .select(
            "stock_code",
            day_literal(history.forecast_week).alias("forecast_week"),
            mills_to_pounds(col("forecast")).alias("forecast_revenue"),
            mills_to_pounds(lower).alias("lower_revenue"),
            mills_to_pounds(upper).alias("upper_revenue"),
            F.round(recent_revenue / ACTIVITY_WEEKS, 2)
            .cast(MONEY)
            .alias("prior_four_week_avg"),
            F.round(change_pct, 2).cast(MONEY).alias("expected_change_pct"),
            F.round(confidence, 4).cast("decimal(5,4)").alias("confidence_score"),
            when(is_high_risk(), HIGH_RISK).otherwise(NORMAL_RISK).alias("risk_level"),
            "holdout_error",
            "holdout_actual",
        )
    )
