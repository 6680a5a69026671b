"""Global demand model for all products, using lagged revenue, price and calendar features.

The model learns a linear correction to the median of a product's last four weeks. Forecasts are
evaluated by absolute error, so the correction is a median regression, fitted by iteratively
reweighted least squares (IRLS): each example is weighted by its inverse absolute residual.
"""

from __future__ import annotations

from math import inf, tau

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    dayofyear,
    expr,
    greatest,
    least,
    lit,
    sin,
    sqrt,
)

from tillhouse.functions.money import or_zero, ratio, ratio_or_zero, to_pounds
from tillhouse.plans.forecast.baseline import FIRST_PREDICTED_WEEK, predicted
from tillhouse.plans.forecast.history import (
    WeeklyHistory,
    explode_weeks,
    sum_lagged_weeks,
    lag_weeks,
)
from tillhouse.plans.models.scores import record_holdout
from tillhouse.plans.models.training import build_placeholder_examples, build_model_path
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

MODEL_NAME = "demand_regression"
HOLDOUT_WEEKS = 8
MIN_HISTORY_WEEKS = 26
QUARTER_WEEKS = 13

# The fit has converged once an iteration's relative loss improvement falls below this value.
TOLERANCE = 1e-6


def _with_history_stats(weekly_df: DataFrame) -> DataFrame:
    """Add statistics of each product's history before `week_no`, with amounts in pounds."""

    def trailing_quarter_mean(measure: str, value_expr: str) -> Column:
        """Average `value_expr` per week; weeks before the calendar starts count as zero."""
        available_weeks = f"least(week_no - 1, {QUARTER_WEEKS})"
        quarter_slice = (
            f"slice({measure}, week_no - {available_weeks}, {available_weeks})"
        )
        return expr(
            f"aggregate({quarter_slice}, 0L, (sum, value) -> sum + {value_expr}) / {QUARTER_WEEKS}"
        )

    last_four_weeks = [lag_weeks(lag) for lag in range(1, 5)]
    prior_year_after = sum_lagged_weeks(range(49, 53))
    prior_year_before = sum_lagged_weeks(range(53, 57))
    return weekly_df.withColumns(
        {
            "month_mean": sum(last_four_weeks) / 400,
            "median": (
                sum(last_four_weeks)
                - least(*last_four_weeks)
                - greatest(*last_four_weeks)
            )
            / 200,
            "quarter_mean": trailing_quarter_mean("pence", "value") / 100,
            "quarter_units": trailing_quarter_mean("units", "value"),
            "selling_share": trailing_quarter_mean("pence", "int(value > 0)"),
            "last_price": ratio(lag_weeks(1), lag_weeks(1, "units")) / 100,
            "last_years_turn": ratio_or_zero(
                prior_year_after - prior_year_before,
                F.abs(prior_year_after) + F.abs(prior_year_before),
            ),
        }
    )


def _feature_columns() -> list[Column]:
    """Return the feature columns. Nearly all scale with revenue, so one model fits all products."""
    median = col("median")
    price_change = or_zero(
        ratio("last_price", ratio("quarter_mean", "quarter_units")) - 1
    )
    seasonal_angle = dayofyear("week_start") * (tau / 365.25)
    return [
        lag_weeks(1) / 100,
        col("month_mean"),
        sqrt("month_mean"),
        median,
        col("quarter_mean"),
        col("quarter_mean") * col("selling_share"),
        median * greatest(least(price_change, lit(0.5)), lit(-0.5)),
        median * col("last_years_turn"),
        median * sin(seasonal_angle),
        median * cos(seasonal_angle),
    ]


def build_training_examples(history: WeeklyHistory) -> DataFrame:
    """Build one example per product and week, for products active at the start of that week."""
    series_df = history.series(min_weeks=MIN_HISTORY_WEEKS, measures=("pence", "units"))
    return (
        _with_history_stats(
            explode_weeks(series_df, FIRST_PREDICTED_WEEK, history.weeks)
        )
        .where("month_mean > 0")
        .withColumn("week_start", history.week_start())
        .select(
            "stock_code",
            "week_no",
            "week_start",
            to_pounds(lag_weeks(0)).alias("actual"),
            to_pounds(predicted(), scale=3).alias("baseline"),
            "month_mean",
            "median",
            array(_feature_columns()).alias("inputs"),
            (lag_weeks(0) / 100 - col("median")).alias("label"),
        )
    )


def train(
    training_df: DataFrame, tolerance: float = TOLERANCE
) -> LinearRegressionModel:
    """Fit the correction on `build_training_examples` rows. Empty input gives a zero correction.

    Each IRLS iteration lowers a Huber-style loss, which is quadratic for small residuals.
    """
    if training_df.isEmpty():
        placeholder_df = build_placeholder_examples(
            training_df.sparkSession, len(_feature_columns()), labels=[0.0]
        )
        training_df = placeholder_df.withColumn("month_mean", lit(0.0))
    # Residuals below one pound plus 10% of mean weekly revenue all get the same weight.
    residual_floor = expr("1 + month_mean / 10").alias("small")
    features_df = training_df.select(
        array_to_vector("inputs").alias("features"), "label", residual_floor
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, weightCol="weight"
    )
    abs_residual = expr("abs(label - prediction)")
    clipped_residual = greatest(abs_residual, "small")

    predictions_df = features_df.withColumn("prediction", lit(0.0))
    loss = inf
    while True:
        model = regression.fit(
            predictions_df.select(
                "features", "label", (1 / clipped_residual).alias("weight")
            )
        )
        predictions_df = model.transform(features_df)
        previous_loss = loss
        loss = predictions_df.agg(
            F.sum(abs_residual * abs_residual / clipped_residual + clipped_residual)
        ).first()[0]
        if not previous_loss - loss > tolerance * loss:
            return model


def score(model_path: str, examples_df: DataFrame) -> DataFrame:
    """Score examples with the saved model. `forecast` is non-negative and rounded to the penny."""
    model = LinearRegressionModel.load(model_path)
    predictions_df = model.transform(
        examples_df.withColumn("features", array_to_vector("inputs"))
    )
    forecast = F.round(expr("greatest(median + prediction, 0)"), 2).alias("forecast")
    return predictions_df.select(
        "stock_code", "week_start", "actual", "baseline", forecast
    )


def evaluate_demand_model(warehouse: Warehouse) -> DataFrame:
    """Train on all weeks before the holdout, save the model, and score the holdout with it."""
    history = WeeklyHistory.of(warehouse)
    cutoff_week = history.weeks - HOLDOUT_WEEKS
    examples_df = materialize(build_training_examples(history))
    model_path = build_model_path(warehouse, MODEL_NAME)
    train(examples_df.where(col("week_no") <= cutoff_week)).save(model_path)
    return record_holdout(
        warehouse,
        MODEL_NAME,
        score(model_path, examples_df.where(col("week_no") > cutoff_week)),
    )


def feature_based_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand model forecasts for the last eight weeks, with the baseline and actuals."""
    return evaluate_demand_model(Warehouse.trial(spark, folder))
