"""Fit the baseline's four recency weights to all products' history using least squares."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.forecast.baseline import FIRST_PREDICTED_WEEK, WEIGHTS
from tillhouse.plans.forecast.history import (
    WeeklyHistory,
    explode_weeks,
    load_weekly_history,
    lag_weeks,
)

_LAGS = range(len(WEIGHTS) + 1)
_RESULT_SCHEMA = "weeks_back int, weight double, example_count bigint, fitted_rmse double, baseline_rmse double"


def compute_lag_gram_matrix(history: WeeklyHistory) -> tuple[int, np.ndarray]:
    """Return the training example count and the exact Gram matrix of lagged revenue.

    Entry (i, j) sums (revenue at lag i) x (revenue at lag j) over all examples. This 5 x 5 matrix
    is sufficient for least squares. Entries with the same offset j - i differ only in their week
    range, so five cross products per week are enough to compute all fifteen distinct entries.
    """

    def lag_product(offset: int) -> Column:
        current, lagged = lag_weeks(0), lag_weeks(offset)
        return when(
            (current != 0) & (lagged != 0), current.cast("decimal(19,0)") * lagged
        )

    def sum_over_examples(column: str, lag: int) -> str:
        week_filter = (
            f"week_no + {lag} BETWEEN {FIRST_PREDICTED_WEEK} AND {history.weeks}"
        )
        return f"coalesce(sum({column}) FILTER (WHERE {week_filter}), 0)"

    lag_pairs = list(combinations_with_replacement(_LAGS, 2))
    offset_aggs = [
        F.sum(lag_product(offset)).alias(f"gap_{offset}") for offset in _LAGS
    ]
    entry_exprs = [sum_over_examples(f"gap_{j - i}", i) for i, j in lag_pairs]
    example_count, *sums = (
        explode_weeks(history.series(), 1, history.weeks)
        .groupBy("week_no")
        .agg(count("*").alias("products"), *offset_aggs)
        .selectExpr(sum_over_examples("products", 0), *entry_exprs)
        .first()
    )
    gram_matrix = np.empty((len(_LAGS), len(_LAGS)), dtype=object)
    for (i, j), pence_squared in zip(lag_pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = Fraction(int(pence_squared), 100**2)
    return example_count, gram_matrix


def solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of normal equations given as fractions.

    Starting from zero, conjugate gradient iterates stay in the matrix's range. In exact arithmetic
    they converge in at most n steps for n unknowns, so no rank tolerance is needed.
    """
    solution, residual, direction = 0 * rhs, rhs, rhs
    while squared_norm := residual @ residual:
        matvec = matrix @ direction
        step = squared_norm / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def fit_weights(history: WeeklyHistory) -> DataFrame:
    """Return the least-squares weight for each lag, with the fitted and baseline RMSE."""
    spark = history.sales.sparkSession
    example_count, gram_matrix = compute_lag_gram_matrix(history)
    if not example_count:
        return create_literal_df(spark, [], _RESULT_SCHEMA)

    def rmse(weights) -> float:
        residual_coeffs = np.array([-1, *weights], dtype=object)
        return sqrt(residual_coeffs @ gram_matrix @ residual_coeffs / example_count)

    fitted = solve_min_norm(gram_matrix[1:, 1:], gram_matrix[1:, 0])
    metrics = {
        "example_count": example_count,
        "fitted_rmse": rmse(fitted),
        "baseline_rmse": rmse(
            Fraction(weight, sum(WEIGHTS)) for weight in reversed(WEIGHTS)
        ),
    }
    rows = (
        {"weeks_back": lag, "weight": float(w), **metrics}
        for lag, w in enumerate(fitted, 1)
    )
    return create_literal_df(spark, rows, _RESULT_SCHEMA)


def forecast_weights_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four recency weights that minimise squared error on the sales history."""
    return fit_weights(load_weekly_history(spark, folder))
