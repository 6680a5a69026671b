"""A product-by-month summary table, updated incrementally from newly loaded facts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit

from tillhouse.functions.dates import DayRange, month_start, time_literal
from tillhouse.functions.facts import is_sale
from tillhouse.functions.money import MONEY, or_zero, total_or_zero
from tillhouse.operators.frames import get_max_value
from tillhouse.operators.joins import KEPT, join_for_merge
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.warehouse import Warehouse

RECENT_LOAD_DAYS = 30

_KEYS = {"stock_code": "string", "month_start": "date"}
_MEASURES = {
    "line_count": "bigint",
    "net_units": "bigint",
    "net_revenue": MONEY,
    "net_profit": MONEY,
    "gross_revenue": MONEY,
}

# Each row stores its load-time watermark in `loaded_through`. The watermark is committed in the
# same write as the measures, so an interrupted merge cannot double-count a fact.
MONTHLY_SUMMARY = TableSpec(
    "monthly_summary", {**_KEYS, **_MEASURES, "loaded_through": "timestamp_ntz"}
)


def build_monthly_summary(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts by product and month, excluding rows with a null product or date."""
    return (
        facts_df.dropna(subset=["stock_code", "date_id"])
        .groupBy("stock_code", month_start().alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("net_units"),
            total_or_zero("revenue").alias("net_revenue"),
            total_or_zero("profit").alias("net_profit"),
            total_or_zero("revenue", is_sale()).alias("gross_revenue"),
            F.max("loaded_at").alias("loaded_through"),
        )
    )


def rebuild_summary(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Fully refresh the summary, e.g. after a restatement, excluding facts loaded after `as_of`."""
    facts_df = warehouse.facts()
    if as_of is not None:
        facts_df = facts_df.where(
            isnull("loaded_at") | (col("loaded_at") <= time_literal(as_of))
        )
    warehouse.table(MONTHLY_SUMMARY).replace(build_monthly_summary(facts_df))


def merged(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two summaries by adding their measures, and label each row with its merge `action`."""
    summed_measures = [
        (or_zero(f"stored.{name}") + or_zero(f"incoming.{name}"))
        .cast(dtype)
        .alias(name)
        for name, dtype in _MEASURES.items()
    ]
    watermark = greatest("stored.loaded_through", "incoming.loaded_through")
    joined_df = join_for_merge(stored_df, incoming_df, list(_KEYS))
    return joined_df.select(
        *_KEYS, *summed_measures, watermark.alias("loaded_through"), "action"
    )


def merge_new_facts(warehouse: Warehouse) -> DataFrame:
    """Merge facts loaded after the watermark and return the summary with each row's `action`.

    The Parquet files cannot be pruned by load time, so the date range of the new facts is computed
    first from two narrow columns, and only that range is read in full.
    """
    table = warehouse.table(MONTHLY_SUMMARY)
    stored_df = table.read_or_empty()
    is_new = lit(True)
    if table.exists():
        watermark = get_max_value(stored_df, "loaded_through") or datetime.min
        is_new = col("loaded_at") > time_literal(watermark)
    start, end = (
        warehouse.facts().where(is_new).agg(F.min("date_id"), F.max("date_id")).first()
    )
    if start is None:
        return stored_df.withColumn("action", lit(KEPT))

    new_facts_df = warehouse.facts(DayRange(start, end)).where(is_new)
    summary_df = materialize(merged(stored_df, build_monthly_summary(new_facts_df)))
    table.replace(summary_df)
    return summary_df


def monthly_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the summary as of 30 days before the latest load, then merge in the newer facts."""
    warehouse = Warehouse.trial(spark, folder)
    latest_load = get_max_value(warehouse.facts(), "loaded_at")
    rebuild_summary(
        warehouse, latest_load and latest_load - timedelta(days=RECENT_LOAD_DAYS)
    )
    return merge_new_facts(warehouse).drop("loaded_through")
