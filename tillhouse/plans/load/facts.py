"""Build and append fact rows from keyed invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import Days
from tillhouse.functions.facts import profit_at_cost
from tillhouse.functions.lines import line_revenue
from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.operators.joins import join_aggregate, find_new_rows
from tillhouse.plans.intake.cleaning import with_row_keys
from tillhouse.plans.load.dimensions import (
    fill_missing_product_costs,
    get_location_ids,
    update_dimensions,
)
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import DIM_LOCATION, DIM_PRODUCT, FACT_SALES
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Columns needed to build a fact row. The description is omitted to reduce shuffle size.
FACT_INPUT_COLUMNS = (
    "source_row_key",
    "invoice_no",
    "stock_code",
    "customer_id",
    "date_id",
    "country",
    "quantity",
    "price",
    "is_return",
)

# Fact columns, excluding the warehouse-generated surrogate keys and load timestamp.
LINE_COLUMNS = (
    "source_row_key",
    "invoice_no",
    "stock_code",
    "customer_id",
    "date_id",
    "quantity",
    "unit_price",
    "unit_cost",
    "revenue",
    "profit",
    "is_return",
)


def collect_distinct_days(lines: DataFrame) -> list[date]:
    """Collect the distinct dates of clean lines. One row per day is small enough for the driver."""
    return [row.date_id for row in lines.select("date_id").distinct().collect()]


def filter_new_lines(keyed_lines: DataFrame, table: Table, days: Days) -> DataFrame:
    """Return the lines whose key is not in the table. All lines must be dated within `days`.

    The key includes the line's timestamp, so existing rows from other days cannot match and are
    pruned. The remaining rows (all rows, for an exported table) go through a Bloom filter of the
    incoming keys, so the shuffle scales with the incoming lines rather than the table's history.
    `keyed_lines` is scanned twice and should be cheap to read.
    """
    existing = bloom_filter_rows(
        table.read_or_empty(days), keyed_lines, "source_row_key"
    )
    # Keys compress poorly, so Spark underestimates their size; the hint prevents a broadcast join.
    return find_new_rows(keyed_lines, existing.hint("merge"), ["source_row_key"])


def build_new_facts(
    warehouse: Warehouse, keyed_lines: DataFrame, days: Days
) -> DataFrame:
    """Build fact rows for lines not yet loaded, using the product dimension's current costs."""
    costs = warehouse.read(DIM_PRODUCT).select("stock_code", "unit_cost")
    new_lines = filter_new_lines(keyed_lines, warehouse.table(FACT_SALES), days)
    return (
        join_aggregate(
            new_lines, get_location_ids(warehouse.read(DIM_LOCATION)), ["country"]
        )
        .join(costs, "stock_code", "left")
        .withColumn("revenue", line_revenue())
        .withColumn("profit", profit_at_cost("unit_cost"))
        .withColumnRenamed("price", "unit_price")
        .select(*LINE_COLUMNS, "location_id")
    )


def append_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    within: Sequence[str] = (),
    cost_new: bool = False,
) -> DataFrame:
    """Append and return facts for clean lines not yet loaded, regardless of the watermark.

    Missing dimension rows are inserted first. Existing product costs are preserved; with
    `cost_new`, missing costs are estimated from these lines. If `within` is given, identical lines
    are numbered per group of those columns, and lines with the same key are deduplicated.
    """
    with Scratch(warehouse.spark) as scratch:

        def stage_lines() -> DataFrame:
            keyed_lines = with_row_keys(lines, within).select(*FACT_INPUT_COLUMNS)
            return scratch.materialize(
                keyed_lines.distinct() if within else keyed_lines
            )

        keyed_lines, _ = run_concurrently(
            warehouse.spark,
            stage_lines,
            lambda: update_dimensions(warehouse, lines, recost=False),
        )
        if cost_new:
            fill_missing_product_costs(warehouse, keyed_lines)
        table = warehouse.table(FACT_SALES).pinned()
        return table.append(
            build_new_facts(warehouse, keyed_lines, collect_distinct_days(keyed_lines))
        )
