"""The incremental load job.

Steps are ordered so that the job can be safely rerun after an interruption at any point: quality
checks, then dimensions, then facts, and the watermark last. A rerun reprocesses the days after the
stored watermark and uses row keys to skip lines that are already loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, floor

from tillhouse.functions.dates import DayRange, day_literal
from tillhouse.plans.intake.cleaning import (
    clean_source_lines,
    quarantine_rejects,
    with_row_keys,
)
from tillhouse.plans.intake.quality import (
    Check,
    SourceCounts,
    count_duplicate_keys,
    count_source,
    evaluate_checks,
    flag_duplicate_keys,
)
from tillhouse.plans.load.audit import RunRecord, log_checks, logged_run
from tillhouse.plans.load.dimensions import update_dimensions
from tillhouse.plans.load.facts import FACT_INPUT_COLUMNS, append_lines, build_new_facts
from tillhouse.plans.load.mark import get_pending_ranges, read_mark, write_watermark
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.invoices import read_invoice_lines, read_source
from tillhouse.sources.schemas import FACT_SALES, FAILED
from tillhouse.sources.warehouse import Warehouse

# A row group is the smallest unit a task can read, so small ones let all cores read one date range.
STAGED_ROW_GROUP_BYTES = 2 << 20


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load run.

    Attributes:
        chunk_days: Maximum number of days to load before advancing the watermark; 0 means no limit.
        backfill: Load all pending chunks instead of only the first.
        strict: Fail if a priced line has no invoice number, stock code or timestamp. Otherwise log
            a warning and load the rest. Such lines are always quarantined with the rejected rows.
    """

    chunk_days: int = 0
    backfill: bool = False
    strict: bool = True


@dataclass(frozen=True)
class StoredChunk:
    """A date range and the facts appended for it."""

    days: DayRange
    facts: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: its audit record, its chunks and all appended facts."""

    record: RunRecord
    chunks: list[StoredChunk]
    facts: DataFrame


def run_load(
    warehouse: Warehouse,
    source_path: str,
    options: LoadOptions = LoadOptions(),
    on_chunk_stored: Callable[[RunRecord, StoredChunk], None] | None = None,
) -> LoadResult:
    """Load source lines dated after the watermark and record the run in the audit log.

    A failed quality check fails the run and leaves the star schema and watermark unchanged; other
    errors are logged and re-raised. `on_chunk_stored` is called for each chunk after its facts are
    written and before the watermark advances.
    """
    spark, chunks = warehouse.spark, []
    with logged_run(warehouse, source_path) as record, Scratch(spark) as scratch:
        source, watermark = run_concurrently(
            spark,
            partial(read_source, spark, source_path),
            partial(read_mark, warehouse),
        )
        counts, pending_lines = run_concurrently(
            spark,
            lambda: count_source(source, options.strict),
            lambda: scratch.materialize(
                _key_lines_after_watermark(clean_source_lines(source), watermark)
            ),
        )
        ranges = get_pending_ranges(watermark, counts.clean_by_day, options.chunk_days)
        range_counts = {
            days: counts.clean_in(days)
            for days in (ranges if options.backfill else ranges[:1])
        }
        _record_counts(record, counts, watermark, range_counts)

        checks = evaluate_checks(
            counts, count_duplicate_keys(pending_lines), options.strict
        )
        if (
            _validate_and_update_dimensions(warehouse, record, source, checks)
            and range_counts
        ):
            for chunk in _append_fact_chunks(
                warehouse, pending_lines, range_counts, scratch
            ):
                if on_chunk_stored:
                    on_chunk_stored(record, chunk)
                write_watermark(warehouse, chunk.days.last)
                chunks.append(chunk)

        appended = [chunk.facts for chunk in chunks] or [
            warehouse.table(FACT_SALES).no_rows()
        ]
        facts = reduce(DataFrame.union, appended)
        record.inserted_fact_rows = facts.count() if chunks else 0
    return LoadResult(record, chunks, facts)


def _key_lines_after_watermark(lines: DataFrame, watermark: date | None) -> DataFrame:
    """Add row keys and duplicate flags to the lines dated after the watermark.

    Identical lines share a date, so filtering out earlier days first does not affect the keys.
    """
    pending = (
        lines
        if watermark is None
        else lines.where(col("date_id") > day_literal(watermark))
    )
    return flag_duplicate_keys(with_row_keys(pending)).select(
        *FACT_INPUT_COLUMNS, "is_repeat"
    )


def _record_counts(
    record: RunRecord,
    counts: SourceCounts,
    watermark: date | None,
    range_counts: Mapping[DayRange, int],
) -> None:
    by_day = counts.clean_by_day
    record.source_rows = counts.source_rows
    record.clean_rows = counts.clean_rows
    record.rejected_rows = counts.source_rows - counts.clean_rows
    record.candidate_fact_rows = sum(range_counts.values())
    record.late_rows = sum(
        count for day, count in by_day.items() if watermark and day <= watermark
    )
    record.last_source_date = max(by_day, default=None)


def _validate_and_update_dimensions(
    warehouse: Warehouse, record: RunRecord, source: DataFrame, checks: list[Check]
) -> bool:
    """Log check results, quarantine rejected rows and update the dimensions unless a check failed.

    Return True if no check failed. Otherwise set `record.error_message` and return False.
    """
    steps = [
        partial(log_checks, warehouse, record.run_id, checks),
        partial(quarantine_rejects, warehouse, source, record.run_id),
    ]
    if failed_checks := [
        check.check_name for check in checks if check.status == FAILED
    ]:
        record.error_message = (
            f"Blocked by failed quality checks: {', '.join(failed_checks)}"
        )
    else:
        steps.append(
            partial(
                update_dimensions, warehouse, clean_source_lines(source), recost=True
            )
        )
    run_concurrently(warehouse.spark, *steps)
    return not failed_checks


def _append_fact_chunks(
    warehouse: Warehouse,
    keyed_lines: DataFrame,
    range_counts: Mapping[DayRange, int],
    scratch: Scratch,
) -> Iterator[StoredChunk]:
    """Append new facts one date range at a time, yielding a chunk after each.

    `range_counts` maps each date range to its number of clean lines.
    """
    table = warehouse.table(FACT_SALES).pinned()
    is_staged = len(range_counts) > 1
    facts = build_new_facts(
        warehouse, keyed_lines, [day for days in range_counts for day in days]
    )
    chunk_dfs = (
        _stage_facts_by_range(facts, table, list(range_counts), scratch)
        if is_staged
        else [facts]
    )
    for (days, line_count), df in zip(range_counts.items(), chunk_dfs, strict=True):
        if line_count:
            yield StoredChunk(
                days, table.append(df.where(days.holds()), in_day_order=is_staged)
            )
        else:
            yield StoredChunk(days, table.no_rows())


def _stage_facts_by_range(
    facts: DataFrame, table: Table, ranges: list[DayRange], scratch: Scratch
) -> Iterator[DataFrame]:
    """Stage facts with their surrogate keys and return one DataFrame per consecutive date range.

    Staging runs the joins only once. Each range has its own partition directory, so Spark splits
    just that range across its tasks rather than the whole dataset.
    """
    start_date = ranges[0].first
    range_length = (ranges[1].first - ranges[0].first).days
    range_no = floor(datediff("date_id", day_literal(start_date)) / range_length)
    sorted_facts = (
        facts.repartitionByRange("date_id", "source_row_key")
        .withColumn("range_no", range_no)
        .sortWithinPartitions("range_no", "date_id")
    )
    write_options = {
        "partitionBy": "range_no",
        "parquet.block.size": STAGED_ROW_GROUP_BYTES,
    }
    staged = scratch.materialize(table.with_serial(sorted_facts), **write_options)
    return (staged.where(col("range_no") == index) for index in range(len(ranges)))


def load_late_lines(warehouse: Warehouse, source_path: str) -> DataFrame:
    """Append and return facts for late-arriving lines dated on or before the watermark.

    Costs come from the current product dimension. The watermark and existing facts are unchanged.
    """
    source = read_invoice_lines(warehouse.spark, source_path)
    late_lines = clean_source_lines(source).where(
        col("date_id") <= day_literal(read_mark(warehouse))
    )
    return append_lines(warehouse, late_lines)
