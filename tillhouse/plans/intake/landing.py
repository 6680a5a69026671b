"""CSV delivery jobs: header validation, folder ingestion and per-file quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_json,
    when,
)

from tillhouse.functions.lines import is_priced, rejection_reason
from tillhouse.plans.intake.quality import violation_counts, overall_status
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import read_archive, restore_landing_folder
from tillhouse.sources.deliveries import ACCEPTED, Deliveries, read_headers
from tillhouse.sources.schemas import FAILED, SOURCE_FIELDS, TableSpec
from tillhouse.sources.warehouse import Warehouse

FILE_HELD_BACK = "file_held_back"

_FILE_CHECK_COLUMNS = {
    "file_name": "string",
    "source_rows": "bigint",
    "malformed_rows": "bigint",
    "clean_rows": "bigint",
    "missing_values": "bigint",
    "negative_non_returns": "bigint",
    "status": "string",
    "released_rows": "bigint",
}

DELIVERED_FILES = TableSpec(
    "delivered_files",
    {"file_name": "string", "status": "string", "missing_column": "string"},
)
DELIVERED_LINES = TableSpec("delivered_lines", {"file_name": "string", **SOURCE_FIELDS})
RELEASED_LINES = TableSpec(
    "released_lines", {"part": "string", "line_no": "bigint", **DELIVERED_LINES.columns}
)
DELIVERY_CHECK = TableSpec(
    "delivery_check",
    {**_FILE_CHECK_COLUMNS, "checked_at": "timestamp_ntz"},
    stamped="checked_at",
)
DELIVERY_QUARANTINE = TableSpec(
    "delivery_quarantine",
    {
        "file_name": "string",
        "line_no": "bigint",
        "text": "string",
        "reason": "string",
        "quarantined_at": "timestamp_ntz",
    },
    stamped="quarantined_at",
)


def build_quarantine_rows(lines: DataFrame, reason: Column) -> DataFrame:
    """Add a quarantine `reason` column and return the rows where it is not null."""
    return lines.withColumn("reason", reason).where("reason IS NOT NULL")


def ingest_folder(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Write a folder's well-formed lines, typed but not cleaned, to one table and return it.

    Files with a missing column are reported in `delivered_files`. Their lines and all malformed
    lines go to `delivery_quarantine`. Each run overwrites all three tables.
    """
    with Scratch(warehouse.spark) as scratch:
        parsed = Deliveries.in_folder(warehouse.spark, landing_folder, scratch)
        file_report = parsed.headers.select(*DELIVERED_FILES.columns).distinct()
        invalid_lines = build_quarantine_rows(parsed.lines, col("fault"))
        typed_lines, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(DELIVERED_LINES).replace(parsed.well_formed()),
            lambda: warehouse.table(DELIVERED_FILES).replace(file_report),
            lambda: warehouse.table(DELIVERY_QUARANTINE).replace(invalid_lines),
        )
    return typed_lines


def compute_file_checks(parsed: Deliveries) -> DataFrame:
    """Compute quality counts and a status per file with a valid header, even if it has no data."""
    is_well_formed = isnull("fault")
    counts = parsed.lines.groupBy("file_name").agg(
        count_if(is_well_formed).alias("source_rows"),
        count("fault").alias("malformed_rows"),
        *violation_counts(is_well_formed & is_priced()),
    )
    accepted = (
        parsed.headers.where(col("status") == ACCEPTED).select("file_name").distinct()
    )
    return (
        accepted.join(counts, "file_name", "left")
        .fillna(0)
        .withColumn(
            "status", overall_status(expr("source_rows - clean_rows + malformed_rows"))
        )
        .withColumn("released_rows", expr(f"if(status = '{FAILED}', 0, clean_rows)"))
    )


def validate_deliveries(warehouse: Warehouse, parsed: Deliveries) -> DataFrame:
    """Validate each file independently, then log and return the results.

    Clean lines from files that did not fail are written to `released_lines`. All other data
    lines, including every line of a failed file, go to `delivery_quarantine`.
    """
    checks = warehouse.table(DELIVERY_CHECK).append(compute_file_checks(parsed))
    lines = parsed.lines.join(checks.select("file_name", "status"), "file_name", "left")
    failed_file_reason = when(col("status") == FAILED, FILE_HELD_BACK)
    reason = coalesce("fault", rejection_reason(), failed_file_reason)
    # The parser drops the raw text of well-formed lines, so quarantine their fields as JSON.
    lines = lines.withColumn("text", coalesce("text", to_json(struct(*SOURCE_FIELDS))))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RELEASED_LINES).replace(lines.where(reason.isNull())),
        lambda: warehouse.table(DELIVERY_QUARANTINE).replace(
            build_quarantine_rows(lines, reason)
        ),
    )
    return checks.select(*_FILE_CHECK_COLUMNS)


def validate_folder(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Run `validate_deliveries` on every delivery under a folder."""
    with Scratch(warehouse.spark) as scratch:
        parsed = Deliveries.in_folder(warehouse.spark, landing_folder, scratch)
        return validate_deliveries(warehouse, parsed)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived delivery's header status and missing column, if any."""
    headers = read_headers(read_archive(spark, folder))
    return headers.select("file_name", "line_count", "status", "missing_column")


def csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived deliveries to a landing folder and ingest them into one typed table."""
    return ingest_folder(Warehouse.trial(spark), restore_landing_folder(spark, folder))


def csv_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived delivery's quality check results and released row count."""
    with Scratch(spark) as scratch:
        parsed = Deliveries.parse(read_archive(spark, folder), scratch)
        return validate_deliveries(Warehouse.trial(spark), parsed)
