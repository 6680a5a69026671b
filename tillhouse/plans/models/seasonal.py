"""Yearly seasonality model that forecasts established products one quarter ahead.

A product's *profile* is its mean revenue around each week of the year, over all years since it
first sold. Its *level* is the median ratio of its latest year to that profile. The median tracks
growth and decline, is robust to outliers such as a bulk order, and minimises absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    median,
    pmod,
    sequence,
    transform,
)

from tillhouse.functions.money import ratio_or_zero, to_pounds
from tillhouse.plans.forecast.baseline import predicted
from tillhouse.plans.forecast.history import (
    WeeklyHistory,
    explode_weeks,
    load_weekly_history,
    lag_weeks,
)
from tillhouse.plans.models.scores import record_holdout
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "seasonal_profile"
YEAR_WEEKS = 52
QUARTER_WEEKS = 13

# The profile averages over this many weeks on either side.
SMOOTHING_HALF_WINDOW = 6


def fit_seasonal_profile(series_df: DataFrame, training_weeks: int) -> DataFrame:
    """Return each product's `forecast` for every `season` (the week number modulo 52).

    Uses only the first `training_weeks`; each product must have a year of sales history by then.
    """
    launch_week = array_position(transform("pence", lambda pence: pence > 0), True)
    window_offsets = sequence(lit(-SMOOTHING_HALF_WINDOW), lit(SMOOTHING_HALF_WINDOW))
    clipped_revenue = greatest(lag_weeks(0), lit(0))
    level = median(ratio_or_zero("latest", "profile")).over(
        Window.partitionBy("stock_code")
    )
    return (
        explode_weeks(series_df.withColumn("launch", launch_week), 1, training_weeks)
        .where("week_no >= launch")
        .groupBy("stock_code", (col("week_no") % YEAR_WEEKS).alias("season"))
        .agg(
            F.sum(clipped_revenue).alias("pence"),
            count("*").alias("weeks"),
            max_by(clipped_revenue, "week_no").alias("latest"),
        )
        .withColumn("offset", explode(window_offsets))
        .groupBy(
            "stock_code", pmod(expr("season + offset"), YEAR_WEEKS).alias("season")
        )
        .agg(
            expr("sum(pence) / sum(weeks) AS profile"),
            expr("max(latest) FILTER (WHERE offset = 0) AS latest"),
        )
        .select(
            "stock_code", "season", (level * col("profile") / 100).alias("forecast")
        )
    )


def forecast_holdout_quarter(history: WeeklyHistory, cutoff_week: int) -> DataFrame:
    """Forecast the 13 weeks after `cutoff_week` for products with at least 52 demand weeks by then.

    Returns the `actual` revenue, with the `baseline` and seasonal `forecast` as of the cutoff.
    """
    demand_weeks = expr(f"count_if(pence > 0 AND week_no <= {cutoff_week})")
    established_df = history.series(having=demand_weeks >= YEAR_WEEKS)
    baseline_df = established_df.withColumn("week_no", lit(cutoff_week + 1)).withColumn(
        "mills", predicted()
    )
    return (
        explode_weeks(baseline_df, cutoff_week + 1, cutoff_week + QUARTER_WEEKS)
        .select(
            "stock_code",
            (col("week_no") % YEAR_WEEKS).alias("season"),
            history.week_start().alias("week_start"),
            to_pounds(lag_weeks(0)).alias("actual"),
            to_pounds("mills", scale=3).alias("baseline"),
        )
        .join(
            fit_seasonal_profile(established_df, cutoff_week), ["stock_code", "season"]
        )
        .drop("season")
    )


def evaluate_seasonal_model(warehouse: Warehouse) -> DataFrame:
    """Forecast the holdout quarter and record the model and baseline WAPE in the warehouse."""
    history = WeeklyHistory.of(warehouse)
    holdout_df = forecast_holdout_quarter(history, history.weeks - QUARTER_WEEKS)
    return record_holdout(warehouse, MODEL_NAME, holdout_df)


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return seasonal forecasts for the last 13 weeks, with the baseline and actuals."""
    return evaluate_seasonal_model(Warehouse.trial(spark, folder))


def seasonal_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return seasonal forecasts for the 13 weeks after the last completed week."""
    history = load_weekly_history(spark, folder)
    return forecast_holdout_quarter(history, history.weeks).drop("actual")
