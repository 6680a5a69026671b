"""Validate landing files, deduplicate redeliveries and load the result into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.intake.cleaning import clean_source_lines
from tillhouse.plans.intake.landing import RELEASED_LINES, validate_deliveries
from tillhouse.plans.load.facts import LINE_COLUMNS, append_lines
from tillhouse.scratch import Scratch
from tillhouse.sources.archive import read_archive
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.invoices import add_global_row_numbers
from tillhouse.sources.warehouse import Warehouse


def load_deliveries(warehouse: Warehouse, parsed: Deliveries) -> DataFrame:
    """Append and return facts for the released lines that have not been loaded yet.

    A failed file does not block other files and can be redelivered once fixed, so the watermark
    is ignored. Identical lines are numbered per file, so a redelivered line gets the same key.
    Missing product costs are estimated from the released lines after deduplicating redeliveries.
    """
    validate_deliveries(warehouse, parsed)
    lines = clean_source_lines(add_global_row_numbers(warehouse.read(RELEASED_LINES)))
    return append_lines(warehouse, lines, within=["file_name"], cost_new=True)


def csv_delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts that the archived deliveries add to the existing warehouse."""
    with Scratch(spark) as scratch:
        parsed = Deliveries.parse(read_archive(spark, folder), scratch)
        return load_deliveries(Warehouse.trial(spark, folder), parsed).select(
            *LINE_COLUMNS
        )
