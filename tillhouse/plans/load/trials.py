"""Dry runs that report what a load would do to the warehouse in a folder without modifying it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillhouse.functions.dates import day_literal
from tillhouse.functions.money import MONEY, total_or_zero
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.intake.quality import count_source
from tillhouse.plans.load.audit import RunRecord
from tillhouse.plans.load.facts import LINE_COLUMNS
from tillhouse.plans.load.loader import (
    LoadOptions,
    StoredChunk,
    load_late_lines,
    run_load,
)
from tillhouse.plans.load.mark import get_pending_ranges, read_mark
from tillhouse.sources.invoices import read_exported_source, source_path
from tillhouse.sources.schemas import DIM_LOCATION, ETL_RUN_LOG
from tillhouse.sources.warehouse import Warehouse

CHUNK_DAYS = 30

_RANGE_SCHEMA = "run_no int, start_date date, end_date date"
_BACKFILL_REPORT_SCHEMA = (
    f"{_RANGE_SCHEMA}, inserted_rows bigint, net_revenue {MONEY}, total_rows bigint"
)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows that an initial load inserts into an empty warehouse."""
    warehouse = Warehouse.trial(spark)
    facts_df = run_load(warehouse, source_path(folder)).facts
    locations_df = warehouse.table(DIM_LOCATION).read_or_empty()
    return facts_df.join(locations_df, "location_id").select(*LINE_COLUMNS, "country")


def incremental_load(
    spark: SparkSession, folder: str, chunk_days: int = 0
) -> DataFrame:
    """Return the fact rows that the next scheduled load inserts into the existing warehouse."""
    result = run_load(
        Warehouse.trial(spark, folder), source_path(folder), LoadOptions(chunk_days)
    )
    return result.facts.select(*LINE_COLUMNS)


def load_run_logging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next scheduled load's run log entry, with its count of late-arriving lines."""
    warehouse = Warehouse.trial(spark, folder)
    record = run_load(warehouse, source_path(folder)).record
    run_log_df = warehouse.read(ETL_RUN_LOG).where(col("run_id") == record.run_id)
    return run_log_df.select(
        "run_id",
        "status",
        "source_rows",
        "clean_rows",
        "rejected_rows",
        "candidate_fact_rows",
        lit(record.late_rows).cast("bigint").alias("late_rows"),
        "inserted_fact_rows",
        "last_source_date",
        "error_message",
    )


def late_lines_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts inserted for late-arriving lines, with their days behind the watermark."""
    warehouse = Warehouse.trial(spark, folder)
    return load_late_lines(warehouse, source_path(folder)).select(
        "source_row_key",
        "invoice_no",
        "stock_code",
        "date_id",
        "quantity",
        "revenue",
        "unit_cost",
        "profit",
        datediff(day_literal(read_mark(warehouse)), "date_id").alias("days_behind"),
    )


def pending_load_ranges(
    spark: SparkSession, folder: str, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Return the date ranges that chunked loads have yet to process, with their line counts."""
    source_counts = count_source(read_exported_source(spark, folder), strict=False)
    pending_ranges = get_pending_ranges(
        read_mark(Warehouse(spark, folder)), source_counts.clean_by_day, chunk_days
    )
    report_rows = (
        {
            "run_no": run_no,
            "start_date": date_range.first,
            "end_date": date_range.last,
            "candidate_rows": source_counts.clean_in(date_range),
        }
        for run_no, date_range in enumerate(pending_ranges, start=1)
    )
    return create_literal_df(
        spark, report_rows, f"{_RANGE_SCHEMA}, candidate_rows bigint"
    )


def staged_backfill(
    spark: SparkSession, folder: str, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Return row counts and net revenue for each chunk of a backfill into an empty warehouse."""
    options = LoadOptions(chunk_days, backfill=True, strict=False)
    result = run_load(Warehouse.trial(spark), source_path(folder), options)
    daily_totals = (
        result.facts.groupBy("date_id").agg(count("*"), F.sum("revenue")).collect()
    )

    report_rows, total_rows = [], 0
    for run_no, chunk in enumerate(result.chunks, start=1):
        inserted_rows = sum(
            row_count for day, row_count, _ in daily_totals if day in chunk.days
        )
        total_rows += inserted_rows
        report_rows.append(
            {
                "run_no": run_no,
                "start_date": chunk.days.first,
                "end_date": chunk.days.last,
                "inserted_rows": inserted_rows,
                "net_revenue": sum(
                    revenue for day, _, revenue in daily_totals if day in chunk.days
                ),
                "total_rows": total_rows,
            }
        )
    return create_literal_df(spark, report_rows, _BACKFILL_REPORT_SCHEMA)


class _SimulatedFailure(Exception):
    """Raised to abort a load after the facts are written but before the watermark advances."""

    def __init__(self, record: RunRecord):
        super().__init__("stopped on purpose by the restart drill")
        self.record = record


def _fail_before_watermark_update(record: RunRecord, chunk: StoredChunk) -> None:
    record.inserted_fact_rows = chunk.facts.count()
    raise _SimulatedFailure(record)


def load_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Report on a load aborted before the watermark update, its retry, and one further run."""
    warehouse = Warehouse.trial(spark, folder)
    attempts = ((CHUNK_DAYS, _fail_before_watermark_update), (0, None), (0, None))
    report_dfs = []
    for attempt, (chunk_days, on_stored) in enumerate(attempts, start=1):
        options = LoadOptions(chunk_days, strict=False)
        try:
            record = run_load(warehouse, source_path(folder), options, on_stored).record
        except _SimulatedFailure as exc:
            record = exc.record
        report_dfs.append(
            warehouse.facts().select(
                lit(attempt).alias("attempt"),
                lit(record.candidate_fact_rows).cast("bigint").alias("candidate_rows"),
                lit(record.inserted_fact_rows).cast("bigint").alias("inserted_rows"),
                count("*").alias("fact_rows"),
                total_or_zero("revenue").alias("net_revenue"),
                day_literal(read_mark(warehouse)).alias("last_loaded_date"),
            )
        )
    return reduce(DataFrame.unionByName, report_dfs)
