"""Ingestion of a folder of Excel workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.plans.intake.landing import build_quarantine_rows
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_workbook_folder
from tillhouse.sources.schemas import SOURCE_FIELDS, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workbooks import ParsedWorkbooks

_ROW_LOCATION_COLUMNS = {"file_name": "string", "sheet": "string", "row_no": "bigint"}

WORKBOOK_REPORT = TableSpec(
    "workbook_report",
    {
        "file_name": "string",
        "status": "string",
        "missing_column": "string",
        "error": "string",
    },
)
WORKBOOK_ROWS = TableSpec("workbook_rows", {**_ROW_LOCATION_COLUMNS, **SOURCE_FIELDS})
WORKBOOK_QUARANTINE = TableSpec(
    "workbook_quarantine",
    {
        **_ROW_LOCATION_COLUMNS,
        "cells": "array<string>",
        "reason": "string",
        "quarantined_at": "timestamp_ntz",
    },
    stamped="quarantined_at",
)


def ingest_workbooks(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the valid rows of all sheets, typed but not cleaned, to one table and return it.

    The first row of each sheet is its header. Rows whose source fields are all null are dropped.
    Workbooks that are unreadable or missing a column are reported in `workbook_report` and skipped.
    Rows with an invalid field go to `workbook_quarantine`. Each run overwrites all three tables.
    """
    with Scratch(warehouse.spark) as scratch:
        parsed = ParsedWorkbooks.in_folder(warehouse.spark, folder, scratch)
        valid_rows = parsed.rows.where("fault IS NULL").dropna(
            "all", subset=list(SOURCE_FIELDS)
        )
        invalid_rows = build_quarantine_rows(parsed.rows, col("fault"))
        typed_rows, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(WORKBOOK_ROWS).replace(valid_rows),
            lambda: warehouse.table(WORKBOOK_REPORT).replace(parsed.books),
            lambda: warehouse.table(WORKBOOK_QUARANTINE).replace(invalid_rows),
        )
    return typed_rows


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived workbooks to a folder and ingest them into one typed table."""
    return ingest_workbooks(
        Warehouse.trial(spark), restore_workbook_folder(spark, folder)
    )
