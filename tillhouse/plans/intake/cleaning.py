"""Split a source into clean and rejected lines, and generate row keys for the clean lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions import lines as rules
from tillhouse.operators.ranking import number_duplicates
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.schemas import INVOICE_LINES, SOURCE_FIELDS, TableSpec
from tillhouse.sources.warehouse import Warehouse

LINE_QUARANTINE = TableSpec(
    "line_quarantine",
    {
        **INVOICE_LINES.columns,
        "text": "string",
        "reason": "string",
        "run_id": "bigint",
        "quarantined_at": "timestamp_ntz",
    },
    stamped="quarantined_at",
    defaults={"text": None, "run_id": None},
)


def clean_source_lines(source: DataFrame) -> DataFrame:
    """Return normalised valid lines with `date_id` and `is_return`. Whitespace is not trimmed."""
    derived = {"date_id": rules.invoice_day(), "is_return": rules.is_return()}
    return source.where(rules.is_loadable()).withColumns(
        {**rules.normalised_fields(), **derived}
    )


def get_rejected_lines(source: DataFrame) -> DataFrame:
    """Return the lines that `clean_source_lines` drops, unchanged, with a rejection `reason`.

    A read error in the `fault` column takes precedence over validation failures.
    """
    error_cols = ["fault"] if "fault" in source.columns else []
    reason = coalesce(*error_cols, rules.rejection_reason())
    return source.where(~rules.is_loadable()).withColumn("reason", reason)


def with_row_keys(lines_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add `digest`, `duplicate_ordinal` and `source_row_key` to clean lines.

    Duplicate lines are valid (e.g. an item scanned twice), so they are numbered in file order.
    The resulting set of keys is independent of row order. Numbering restarts for each
    combination of values in the `group_by` columns.
    """
    hashed_df = lines_df.withColumn("digest", rules.line_digest())
    numbered_df = number_duplicates(
        hashed_df, [*group_by, "digest"], "row_no", "duplicate_ordinal"
    )
    return numbered_df.withColumn("source_row_key", rules.row_key())


def quarantine_rejects(
    warehouse: Warehouse, source: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Append rejected lines to the quarantine table with the load's `run_id` and return them."""
    quarantine = warehouse.table(LINE_QUARANTINE)
    quarantine.compact()
    return quarantine.append(
        get_rejected_lines(source).withColumn("run_id", lit(run_id))
    )


def clean_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid source lines with nulls filled, customer ids normalised and returns flagged."""
    return clean_source_lines(read_exported_source(spark, folder)).select(
        "row_no", *SOURCE_FIELDS, "is_return"
    )


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined source lines with their rejection reasons."""
    quarantined_df = quarantine_rejects(
        Warehouse.trial(spark), read_exported_source(spark, folder)
    )
    return quarantined_df.select(
        "row_no", "sheet", "invoice_no", "stock_code", "quantity", "price", "reason"
    )


def source_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row key for each clean source line."""
    return with_row_keys(
        clean_source_lines(read_exported_source(spark, folder))
    ).select("row_no", col("duplicate_ordinal").cast("int"), "source_row_key")
