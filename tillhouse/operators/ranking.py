"""Ranks, running totals and medians that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, spark_partition_id

from tillhouse.functions.money import or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.scratch import materialize

MIN_RANGE_SIZE = 2000


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies the row number limit before the shuffle, so a group receives at most
    `n` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    min_range_size: int = MIN_RANGE_SIZE,
) -> DataFrame:
    """Number rows with the same `keys` from 0, ordered by the unique integer `position_col`.

    If all groups are small, a single window is used. Otherwise each group is split into position
    ranges, which are numbered separately and offset by the row count of the preceding ranges.
    The range size is about the square root of the total row count, which bounds both steps. Both
    plans number every row and give the same result. Keys must not be null.
    """

    def row_index(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(position_col))
            - 1
        ).cast("long")

    total_rows, max_group_size = _estimate_sizes(
        df, keys, share=min(1.0, 2 / min_range_size)
    )
    range_size = max(min_range_size, isqrt(total_rows))
    if max_group_size <= range_size:
        return df.withColumn(output_col, row_index(*keys))

    range_keys = [*keys, "_stretch"]
    ranged_df = df.withColumn("_stretch", expr(f"{position_col} div {range_size}"))
    running_window = Window.partitionBy(*keys).orderBy("_stretch")
    offsets = (
        ranged_df.groupBy(*range_keys)
        .count()
        .select(
            *range_keys,
            (F.sum("count").over(running_window) - col("count")).alias("_shift"),
        )
        .where("_shift > 0")
    )
    return (
        ranged_df.withColumn(output_col, row_index(*range_keys))
        .join(offsets, range_keys, "left")
        .withColumn(output_col, col(output_col) + or_zero("_shift"))
        .select(*df.columns, output_col)
    )


def _estimate_sizes(
    df: DataFrame, keys: Sequence[str], share: float
) -> tuple[int, int]:
    """Estimate the row count and largest group size by sampling. Used only to choose a plan."""
    sample_counts = df.sample(share, seed=0).groupBy(*keys).count()
    sample_size, max_count = sample_counts.agg(
        or_zero(F.sum("count")), or_zero(F.max("count"))
    ).first()
    return int(sample_size / share), int(max_count / share)


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add `place` (from 1), `running_total` and `grand_total` over a total order of all rows.

    The rows are range-partitioned by `order_by`. Only each partition's row count and sum are
    collected, and these offset the partitions that follow. `df` should be cheap to read twice.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(partitioned_df)
    range_stats = ranged_df.groupBy("_range").agg(
        count("*").alias("size"), F.sum(amount_col).alias("sum")
    )
    sum_type = range_stats.schema["sum"].dataType.simpleString()

    offset_rows, row_count, running_total = [], 0, 0
    for stats in sorted(range_stats.collect()):
        offset_rows.append(
            {"_range": stats["_range"], "_places": row_count, "_running": running_total}
        )
        row_count = row_count + stats["size"]
        running_total = running_total + stats["sum"]
    schema = f"_range int, _places long, _running {sum_type}"
    offsets = create_literal_df(df.sparkSession, offset_rows, schema)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranged_df.join(offsets, "_range").select(
        *df.columns,
        (col("_places") + row_number().over(running_window)).alias("place"),
        (col("_running") + F.sum(amount_col).over(running_window)).alias(
            "running_total"
        ),
        lit(running_total).cast(sum_type).alias("grand_total"),
    )


def exact_median(
    df: DataFrame, group_col: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute each group's `row_count` and the exact `median` of the non-null decimal `value_col`.

    Equal values are counted before the shuffle, so the work per group scales with its number of
    distinct values rather than its row count. The optional `weight` column holds row frequencies.
    """
    group_window = Window.partitionBy(group_col)
    histogram = (
        df.groupBy(group_col, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .select(
            group_col,
            value_col,
            F.sum("count").over(group_window.orderBy(value_col)).alias("up_to_here"),
            F.sum("count").over(group_window).alias("row_count"),
        )
    )
    lower = expr(f"min({value_col}) FILTER (WHERE 2 * up_to_here >= row_count)")
    upper = expr(f"min({value_col}) FILTER (WHERE 2 * up_to_here > row_count)")
    return histogram.groupBy(group_col, "row_count").agg(
        ((lower + upper) / 2).alias("median")
    )
