"""Streaming ingestion of invoice lines into the fact table and CSV files from the landing folder.

Both jobs generate the same row keys as a batch load, so duplicate lines must be numbered across
micro-batches. A ledger table records the digest of every line in each batch. Unlike streaming
state, it can grow as large as the fact table, and each batch reads only the dates it contains.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tillhouse.functions.lines import (
    line_digest,
    line_revenue,
    rejection_reason,
    row_key,
)
from tillhouse.functions.money import or_zero, total
from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.plans.intake.cleaning import (
    LINE_QUARANTINE,
    clean_source_lines,
    get_rejected_lines,
    with_row_keys,
)
from tillhouse.plans.intake.landing import (
    DELIVERED_FILES,
    DELIVERY_QUARANTINE,
    build_quarantine_rows,
)
from tillhouse.plans.load.dimensions import update_dimensions
from tillhouse.plans.load.facts import (
    FACT_INPUT_COLUMNS,
    LINE_COLUMNS,
    collect_distinct_days,
    build_new_facts,
    filter_new_lines,
)
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_landing_folder
from tillhouse.sources.deliveries import Deliveries, add_line_numbers, scan_folder
from tillhouse.sources.schemas import (
    FACT_SALES,
    INVOICE_LINES,
    SOURCE_FIELDS,
    TableSpec,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inputs import REPLAY_BATCHES, replay_table, file_stream_options
from tillhouse.streaming.job import StreamJob

LINE_LEDGER = TableSpec(
    "streamed_line_ledger",
    {"digest": "string", "date_id": "date", "batch_id": "bigint"},
    dated_by="date_id",
    of_stream=True,
)
STREAMED_LINE_QUARANTINE = replace(
    LINE_QUARANTINE, name="streamed_line_quarantine", of_stream=True
)

LANDED_LEDGER = replace(
    LINE_LEDGER,
    name="landed_line_ledger",
    columns={"file_name": "string", **LINE_LEDGER.columns},
)
LANDED_FILES = replace(DELIVERED_FILES, name="landed_files", of_stream=True)
LANDED_QUARANTINE = replace(
    DELIVERY_QUARANTINE, name="landed_quarantine", of_stream=True
)
LANDED_LINES = TableSpec(
    "landed_lines",
    {
        "source_row_key": "string",
        **SOURCE_FIELDS,
        "date_id": "date",
        "is_return": "boolean",
    },
    dated_by="date_id",
)


class _LedgerBatch:
    """Assigns row keys to a micro-batch's cleaned lines and exposes the result as `keyed`.

    Duplicate ordinals continue from earlier batches and restart for each value of `within`. Only
    the requested `columns` are shuffled and materialized, and only once.
    """

    def __init__(
        self,
        ledger: Table,
        batch_id: int,
        lines: DataFrame,
        columns: Collection[str],
        scratch: Scratch,
        within: Sequence[str] = (),
    ):
        self._ledger = ledger
        self._batch_id = batch_id
        self.days = collect_distinct_days(lines)
        join_keys = [*within, "digest"]
        previous_df = ledger.read_or_empty(self.days).where(col("batch_id") < batch_id)
        previous_df = bloom_filter_rows(
            previous_df, lines.select(line_digest().alias("digest")), "digest"
        )
        # Also grouping by date forces a separate shuffle for the join, which Spark can then split.
        duplicate_counts_df = (
            previous_df.groupBy(*join_keys, "date_id").count().drop("date_id")
        )
        ordinal = col("duplicate_ordinal") + or_zero("count")
        self._numbered = scratch.materialize(
            with_row_keys(lines, within)
            .join(duplicate_counts_df.hint("merge"), join_keys, "left")
            .select(*join_keys, ordinal.alias("duplicate_ordinal"), *columns)
            .drop("source_row_key")
        )
        self.keyed = self._numbered.withColumn("source_row_key", row_key()).select(
            *columns
        )

    def record(self) -> None:
        """Append the batch's lines to the ledger."""
        _append_once(self._ledger, self._numbered, self._batch_id)


def _append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Idempotently append rows tagged with `batch_id`, so a retried batch is not written twice."""
    table.compact()
    table.append(df.withColumn("batch_id", lit(batch_id)), label=f"batch{batch_id}")


def fact_load_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build a job that appends all new lines, including late ones, ignoring the load watermark.

    Costs come from the current product dimension, so lines for a new product have no cost
    until a batch load estimates one and the facts are restated.
    """
    return StreamJob(warehouse, "fact_load", source, partial(_load_batch, warehouse))


def _load_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    fact_table = warehouse.table(FACT_SALES)
    quarantine_table = warehouse.table(STREAMED_LINE_QUARANTINE)
    ledger = warehouse.table(LINE_LEDGER)
    lines = clean_source_lines(batch)
    fact_table.compact()
    with Scratch(warehouse.spark) as scratch:
        ledger_batch, *_ = run_concurrently(
            warehouse.spark,
            lambda: _LedgerBatch(ledger, batch_id, lines, FACT_INPUT_COLUMNS, scratch),
            lambda: _append_once(quarantine_table, get_rejected_lines(batch), batch_id),
            lambda: update_dimensions(warehouse, lines, recost=False),
        )
        run_concurrently(
            warehouse.spark,
            ledger_batch.record,
            lambda: fact_table.pinned().append(
                build_new_facts(warehouse, ledger_batch.keyed, ledger_batch.days)
            ),
        )


def landing_job(
    warehouse: Warehouse, landing_folder: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that appends cleaned lines from files in the landing folder to `LANDED_LINES`.

    Identical lines within a file are legitimate, while repeats in another file are redeliveries.
    Numbering duplicates per file gives a redelivered line an existing row key, so it is skipped.
    """
    reader = warehouse.spark.readStream.options(**file_stream_options(files_per_batch))
    process_batch = partial(_process_landing_batch, warehouse, landing_folder)
    return StreamJob(
        warehouse, "csv_landing", scan_folder(reader, landing_folder), process_batch
    )


def _process_landing_batch(
    warehouse: Warehouse, landing_folder: str, batch: DataFrame, batch_id: int
) -> None:
    ledger = warehouse.table(LANDED_LEDGER)
    landed_table = warehouse.table(LANDED_LINES)
    landed_table.compact()
    with Scratch(warehouse.spark) as scratch:
        parsed = Deliveries.parse(
            add_line_numbers(batch, landing_folder, scratch), scratch
        )
        # Duplicates can be ordered arbitrarily if row numbers don't collide across a file's parts.
        row_number = expr("shiftleft(xxhash64(part), 40) + line_no")
        lines = (
            clean_source_lines(parsed.well_formed())
            .withColumn("row_no", row_number)
            .drop("text", "part")
        )
        columns = LANDED_LINES.columns
        ledger_batch = _LedgerBatch(
            ledger, batch_id, lines, columns, scratch, within=["file_name"]
        )
        deduplicated_df = scratch.materialize(ledger_batch.keyed.distinct())
        quarantine_df = build_quarantine_rows(
            parsed.lines, coalesce("fault", rejection_reason())
        )
        run_concurrently(
            warehouse.spark,
            lambda: landed_table.append(
                filter_new_lines(deduplicated_df, landed_table, ledger_batch.days)
            ),
            ledger_batch.record,
            lambda: _append_once(
                warehouse.table(LANDED_FILES), parsed.headers, batch_id
            ),
            lambda: _append_once(
                warehouse.table(LANDED_QUARANTINE), quarantine_df, batch_id
            ),
        )


def landed_by_day(warehouse: Warehouse) -> DataFrame:
    """Aggregate `LANDED_LINES` into daily line counts, return line counts and net revenue."""
    return (
        warehouse.table(LANDED_LINES)
        .read_or_empty()
        .groupBy("date_id")
        .agg(
            count("*").alias("line_count"),
            count_if("is_return").alias("return_lines"),
            total(line_revenue()).alias("net_revenue"),
        )
    )


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return the newly inserted fact rows."""
    warehouse = Warehouse.trial(spark, folder)
    fact_table = warehouse.table(FACT_SALES)
    first_new_id = fact_table.next_serial()
    fact_load_job(warehouse, replay_table(spark, folder, INVOICE_LINES)).try_out()
    return (
        fact_table.read_or_empty()
        .where(col("sales_id") >= first_new_id)
        .select(*LINE_COLUMNS)
    )


def stream_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archived CSV files and compute daily line counts, returns and net revenue."""
    landing_folder = restore_landing_folder(spark, folder)
    file_count = len(scan_folder(spark.read, landing_folder).inputFiles())
    warehouse = Warehouse.trial(spark)
    landing_job(warehouse, landing_folder, ceil(file_count / REPLAY_BATCHES)).try_out()
    return landed_by_day(warehouse)
