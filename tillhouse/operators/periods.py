"""Single-pass aggregations over overlapping periods, such as each year and all time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, stack

from tillhouse.functions.dates import explode_year_and_all_time


def spread_over_periods(yearly: DataFrame) -> DataFrame:
    """Explode rows pre-aggregated by `year` into their year's `period` and the all-time period.

    A row of nulls is added to the all-time period so that it is reported even without any facts.
    """
    null_row = yearly.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("year")
    )
    return yearly.unionByName(null_row, allowMissingColumns=True).select(
        "*", explode_year_and_all_time()
    )


def collect_distinct_values(
    df: DataFrame, grain: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Unpivot `measures` into distinct, non-null (`measure`, `value`) rows per `grain`.

    Distinct counts are not additive across periods. Deduplicating first means that only these
    rows, rather than all the facts, are repeated for every period that they fall in.
    """
    stack_args = [arg for name, value in measures.items() for arg in (lit(name), value)]
    stacked = stack(lit(len(measures)), *stack_args).alias("measure", "value")
    return df.select(*grain, stacked).where("value IS NOT NULL").distinct()


def count_distinct_values(
    values_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each measure's exact distinct count per `keys` from `collect_distinct_values` rows."""
    counts = [count_if(col("measure") == name).alias(name) for name in measures]
    return (
        values_df.select(*keys, "measure", "value")
        .distinct()
        .groupBy(*keys)
        .agg(*counts)
    )


def filter_by_year(report: DataFrame, year: int | None) -> DataFrame:
    """Filter a report to the `period` of one year, or return it unchanged if `year` is None."""
    return report if year is None else report.where(col("period") == str(year))
