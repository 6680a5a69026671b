"""Monetary arithmetic. Amounts are decimals or integer pence; only ratios use doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

MONEY = "decimal(22,2)"

_SCALE_FACTOR = 10**10


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `condition`, returning null if none match."""
    amount = as_column(amount)
    return F.sum(amount if condition is None else when(condition, amount)).cast(MONEY)


def total_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    return or_zero(total(amount, condition))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_pence(amount: Column | str) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def to_pounds(
    units: Column | str, scale: int = 2, precision: int | None = None
) -> Column:
    """Convert integer units of `10**-scale` pounds (pence by default) to exact decimal pounds."""
    pounds = as_column(units).cast("decimal(20,0)") * lit(Decimal(1).scaleb(-scale))
    return pounds.cast(f"decimal({precision or 20 + scale},{scale})")


def ratio(part: Column | str, whole: Column | str, per: int = 1) -> Column:
    """Return `per * part / whole` as a double, or null if `whole` is zero."""
    return try_divide(
        as_column(part).cast("double") * per, as_column(whole).cast("double")
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    return ratio(part, whole, per=100)


def ratio_or_zero(part: Column | str, whole: Column | str, per: int = 1) -> Column:
    """Like `ratio`, but return zero if `whole` is zero or null, to match the dashboards."""
    return when(as_column(whole) != 0, ratio(part, whole, per)).otherwise(0.0)


def percent_or_zero(part: Column | str, whole: Column | str) -> Column:
    return ratio_or_zero(part, whole, per=100)


def percent_change(current: Column | str, prior: Column | str) -> Column:
    """Return the percent change relative to `abs(prior)`, so a smaller loss counts as growth."""
    return percent(as_column(current) - as_column(prior), F.abs(prior))


def quotient(dividend: Column, divisor: Column) -> Column:
    """Divide decimals to 16 decimal places, returning null if the divisor is zero.

    Spark keeps only six decimal places when dividing high-precision decimals, which is too few
    to detect exact rounding ties or to rank results. Dividing the remainder separately keeps ten
    more. Equivalent fractions give identical results.
    """
    remainder = try_mod(dividend, divisor)
    integer_part = try_divide(dividend - remainder, divisor).cast("decimal(20,0)")
    scaled_fraction = coalesce(
        try_divide(try_multiply(remainder, lit(_SCALE_FACTOR)), divisor),
        try_divide(remainder, divisor / _SCALE_FACTOR),
    )
    return integer_part + scaled_fraction.cast("decimal(17,6)") * lit(
        Decimal(1) / _SCALE_FACTOR
    )
