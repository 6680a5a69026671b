"""Compact the fact table by month so that date range queries read only the relevant months."""

from __future__ import annotations

from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    isnull,
    lit,
    unix_date,
    xxhash64,
)

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.money import total, total_or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.intake.profile import UNDATED
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import FACT_SALES, build_cast_exprs
from tillhouse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 << 20


def partition_facts(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite all facts in date order into files of roughly the target size, and return them.

    The new version is committed only if its checksum matches, so an interrupted run leaves either
    the old or the new table intact. Later lookups search only a fact's own date and undated rows.
    """
    table = warehouse.table(FACT_SALES)
    facts_df = table.read()

    def verify_checksum(rewritten_df: DataFrame) -> None:
        old, new = run_concurrently(
            warehouse.spark,
            lambda: _compute_checksum(facts_df),
            lambda: _compute_checksum(rewritten_df),
        )
        if old != new:
            raise RuntimeError(
                f"The rewritten facts differ from the stored ones: {new}, not {old}"
            )

    partitioned_df = _repartition_for_compaction(
        facts_df, table.size_in_bytes() / target_file_bytes
    )
    return table.replace(partitioned_df, in_day_order=True, check=verify_checksum)


def _repartition_for_compaction(
    facts_df: DataFrame, estimated_files: float
) -> DataFrame:
    """Range-partition each month by date into its proportional share of `estimated_files`.

    Each task then sorts at most one file of one month. Only one count per date is collected to
    the driver.
    """
    day = unix_date("date_id")
    month = unix_date(month_start())
    daily_counts = (
        facts_df.groupBy(month.alias("month"), day.alias("day")).count().collect()
    )
    daily_counts.sort(key=lambda row: (row.day is None, row.day))
    total_rows = sum(row["count"] for row in daily_counts)
    layout = []
    file_count = 0
    for _, group in groupby(daily_counts, lambda row: row.month):
        counts_by_day = {row.day: row["count"] for row in group}
        month_rows = sum(counts_by_day.values())
        row_offset = 0
        month_files = max(ceil(estimated_files * month_rows / total_rows), 1)
        month_layout = {
            "_first_file": file_count,
            "_file_rows": ceil(month_rows / month_files),
        }
        for epoch_day, day_rows in counts_by_day.items():
            layout.append(
                {
                    "_day": epoch_day,
                    "_size": day_rows,
                    "_before": row_offset,
                    **month_layout,
                }
            )
            row_offset += day_rows
        file_count += month_files

    schema = "_day int, _size long, _before long, _first_file int, _file_rows long"
    layout_df = create_literal_df(facts_df.sparkSession, layout, schema)
    # Salt with a hash of sales_id so that a skewed date, or undated facts, can span several files.
    file_id = expr(
        "_first_file + (_before + pmod(xxhash64(sales_id), _size)) div _file_rows"
    )
    return (
        facts_df.join(layout_df, day.eqNullSafe(col("_day")))
        .select(*facts_df.columns, file_id.cast("int").alias("_file"))
        .repartitionById(max(file_count, 1), "_file")
        .drop("_file")
    )


def _compute_checksum(facts_df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    typed_df = facts_df.selectExpr(*build_cast_exprs(FACT_SALES.stored_columns))
    row_hash = xxhash64(*typed_df.columns, *map(isnull, typed_df.columns)).cast(
        "decimal(20,0)"
    )
    return typed_df.agg(
        count("*").alias("rows"), F.sum(row_hash).alias("hashes")
    ).first()


def describe_months(facts_df: DataFrame) -> DataFrame:
    """Return each month's row, distinct key and file counts, date range, revenue and profit.

    `facts_df` must be read directly from files, as the file count relies on `input_file_name`.
    """
    with_month_df = facts_df.withColumn("month", month_start())
    # Count distinct keys separately so that a task's hash table does not hold buffers for the
    # other aggregates per key.
    key_counts_df = with_month_df.groupBy("month").agg(
        count_distinct("source_row_key").alias("distinct_keys")
    )
    file_stats_df = (
        with_month_df.withColumn("file", input_file_name())
        .groupBy("month", "file")
        .agg(
            count("*").alias("fact_rows"),
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
    )
    return (
        file_stats_df.unionByName(key_counts_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("distinct_keys").alias("distinct_keys"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            total("revenue").alias("net_revenue"),
            total_or_zero("profit").alias("profit"),
            count("file").alias("file_count"),
        )
        .select(coalesce(month_label("month"), lit(UNDATED)).alias("period"), "*")
        .drop("month")
    )


def fact_table_compaction(
    spark: SparkSession, folder: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a trial warehouse's fact table and return monthly statistics and file counts."""
    return describe_months(
        partition_facts(Warehouse.trial(spark, folder), target_file_bytes)
    )
