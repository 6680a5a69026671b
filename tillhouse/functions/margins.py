"""Column expressions for detecting margin drops.

These expressions read `prior_revenue`, `prior_profit`, `recent_revenue` and `recent_profit`,
which are per-product decimal totals for two consecutive periods.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from tillhouse.functions.money import quotient

# A product is flagged if its margin falls by more than DROP_THRESHOLD_POINTS percentage points
# between periods and its prior revenue exceeds MIN_PRIOR_REVENUE pounds.
DROP_THRESHOLD_POINTS = 10
MIN_PRIOR_REVENUE = 50
PERIOD_DAYS = 7


def _margin_drop_fraction() -> tuple[Column, Column]:
    return (
        expr("100 * (prior_profit * recent_revenue - recent_profit * prior_revenue)"),
        expr("prior_revenue * recent_revenue"),
    )


def is_comparable() -> Column:
    """True if both margins are defined and prior revenue is high enough to compare them."""
    return expr(
        f"prior_revenue > {MIN_PRIOR_REVENUE} AND recent_revenue != 0"
        " AND prior_profit IS NOT NULL AND recent_profit IS NOT NULL"
    )


def is_margin_drop(threshold: float = DROP_THRESHOLD_POINTS) -> Column:
    """True if the margin fell by strictly more than `threshold` points. Avoids division."""
    numerator, denominator = _margin_drop_fraction()
    excess = numerator - denominator * lit(Decimal(str(threshold)))
    return is_comparable() & when(col("recent_revenue") > 0, excess > 0).otherwise(
        excess < 0
    )


def drop_points() -> Column:
    """Return prior minus recent margin in percentage points. Equal drops compare exactly equal."""
    return quotient(*_margin_drop_fraction()).cast("double")


def margin_pct(period: str) -> Column:
    """Return the 'prior' or 'recent' margin percentage as a decimal, or null if revenue <= 0."""
    revenue = col(f"{period}_revenue")
    return when(revenue > 0, quotient(col(f"{period}_profit") * 100, revenue))
