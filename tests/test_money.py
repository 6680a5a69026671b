from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col

from tillhouse.functions.messages import format_decimal
from tillhouse.functions.money import percent_change, percent_or_zero, quotient


def evaluate(spark, column_fn, pairs):
    rows = [
        tuple(None if value is None else Decimal(value) for value in pair)
        for pair in pairs
    ]
    df = spark.createDataFrame(rows, "a decimal(38,4), b decimal(38,4)")
    return [row[0] for row in df.select(column_fn(col("a"), col("b"))).collect()]


def test_quotient_is_accurate_to_16_decimal_places_at_any_magnitude(spark):
    rng, pairs = Random(3), []
    for digits in range(1, 33):
        divisor = rng.randint(1, 10**digits) * rng.choice([1, -1])
        pairs.append((rng.randint(-(10 ** (digits + 1)), 10 ** (digits + 1)), divisor))
    for (dividend, divisor), result in zip(pairs, evaluate(spark, quotient, pairs)):
        assert abs(Fraction(result) - Fraction(dividend, divisor)) <= Fraction(
            1, 10**16
        )


def test_equal_fractions_give_equal_quotients(spark):
    pairs = [(1, 3), (7, 21), ("0.01", "0.03"), (-(10**20), -3 * 10**20)]
    assert len(set(evaluate(spark, quotient, pairs))) == 1


def test_division_by_zero_returns_null_or_zero(spark):
    assert evaluate(spark, quotient, [(1, 0)]) == [None]
    assert evaluate(spark, percent_or_zero, [(1, 0), (1, None), (None, 4)]) == [
        0,
        0,
        None,
    ]
    assert evaluate(spark, percent_change, [(5, 0), (-5, -10)]) == [None, 50]


def test_format_decimal_rounds_half_even_without_negative_zero(spark):
    values = [("0.25", 0), ("0.35", 0), ("-0.04", 0), ("-20.25", 0), (None, 0)]
    formatted = evaluate(spark, lambda value, _: format_decimal(value, 1), values)
    assert formatted == ["0.2", "0.4", "0.0", "-20.2", "n/a"]
