"""Per-product smoothing rate tuning and backtest-based model selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    explode,
    expr,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    zip_with,
)

from tillhouse.functions.money import to_pounds
from tillhouse.plans.forecast.baseline import (
    MIN_HISTORY_WEEKS,
    WEIGHTS,
    actual,
    predicted,
)
from tillhouse.plans.forecast.history import (
    WeeklyHistory,
    explode_weeks,
    load_weekly_history,
    sum_lagged_weeks,
)

SMOOTHING_RATES_PCT = range(10, 100, 10)

# Squared errors within this factor of the minimum are tied, so that floating-point noise does
# not determine the selected rate.
TIE_FACTOR = 1.000000001

BACKTEST_WEEKS = 13


def _smoothing_fit() -> Column:
    """Return the final `level` and sum of squared errors (`squares`) of smoothing at `alpha_pct`.

    A week's error is its change in revenue plus (1 - alpha) times the previous error, so the
    aggregation over the weekly `changes` can track the error instead of the level.
    """
    decay = col("left_over")

    def update_state(state: Column, change: Column) -> Column:
        error = state["error"]
        return struct(
            (change + decay * error).alias("error"),
            (state["earlier_squares"] + error * error).alias("earlier_squares"),
        )

    def finalize_state(state: Column) -> Column:
        error = state["error"]
        return struct(
            (col("last_revenue") - decay * error).alias("level"),
            (state["earlier_squares"] + error * error).alias("squares"),
        )

    initial_state = expr("struct(0D AS error, 0D AS earlier_squares)")
    return aggregate("changes", initial_state, update_state, finalize_state)


def tune_smoothing(history: WeeklyHistory) -> DataFrame:
    """Grid search the exponential smoothing rate per active product; ties go to the lowest rate."""
    num_steps = max(history.weeks - 1, 1)
    min_sse = F.min("fit.squares").over(Window.partitionBy("stock_code"))
    return (
        history.series(history.is_active(), MIN_HISTORY_WEEKS)
        .select(
            "stock_code",
            (element_at("pence", -1) / 100).alias("last_revenue"),
            zip_with(
                F.slice("pence", 1, num_steps),
                F.slice("pence", 2, num_steps),
                lambda previous, current: (current - previous) / 100,
            ).alias("changes"),
        )
        .withColumn("alpha_pct", explode(lit(list(SMOOTHING_RATES_PCT))))
        .withColumn("left_over", 1 - col("alpha_pct") / 100)
        .withColumn("fit", _smoothing_fit())
        .withColumn("is_best", col("fit.squares") <= min_sse * TIE_FACTOR)
        .where("is_best")
        .groupBy("stock_code")
        .agg(
            F.min("alpha_pct").alias("alpha_pct"),
            sqrt(min_by("fit.squares", "alpha_pct") / num_steps).alias("rmse"),
            min_by("fit.level", "alpha_pct").alias("forecast_revenue"),
        )
    )


def _candidate_models() -> dict[str, Column]:
    """Return each candidate model's prediction for `week_no` in mills, in order of preference."""
    return {
        "baseline": predicted(),
        # A ten-week sum in pence equals the ten-week mean in mills (tenths of a penny).
        "ten_week_mean": sum_lagged_weeks(range(1, 11)),
        "last_year": actual(ahead=-52),
    }


def select_models(history: WeeklyHistory) -> DataFrame:
    """Select the model with the lowest absolute error over the last quarter, per active product."""
    models = _candidate_models()
    is_backtest_week = col("week_no") <= history.weeks
    agg_exprs = []
    for name, prediction in models.items():
        agg_exprs += [
            F.sum(when(is_backtest_week, F.abs(actual() - prediction))).alias(
                f"{name}_error"
            ),
            F.max(when(~is_backtest_week, prediction)).alias(f"{name}_forecast"),
        ]
    candidates = (
        struct(
            col(f"{name}_error").alias("error"),
            lit(rank).alias("rank"),
            lit(name).alias("model"),
            col(f"{name}_forecast").alias("forecast"),
        )
        for rank, name in enumerate(models)
    )
    active_df = history.series(history.is_active(), BACKTEST_WEEKS + len(WEIGHTS))
    return (
        explode_weeks(active_df, history.weeks - BACKTEST_WEEKS + 1, history.weeks + 1)
        .groupBy("stock_code")
        .agg(*agg_exprs)
        .withColumn("winner", least(*candidates))
        .select(
            "stock_code",
            "winner.model",
            to_pounds("baseline_error", scale=3, precision=24).alias("baseline_error"),
            to_pounds("winner.error", scale=3, precision=24).alias("model_error"),
            to_pounds("winner.forecast", scale=3).alias("forecast_revenue"),
        )
    )


def smoothed_forecast_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active product's best smoothing rate, with its RMSE and forecast."""
    return tune_smoothing(load_weekly_history(spark, folder))


def forecast_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active product's best model, keeping the baseline unless strictly beaten."""
    return select_models(load_weekly_history(spark, folder))
