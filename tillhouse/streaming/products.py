"""Streaming upserts into the product dimension from invoice lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, min_by, struct

from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.plans.intake.cleaning import clean_source_lines
from tillhouse.scratch import Scratch
from tillhouse.sources.schemas import DIM_PRODUCT, INVOICE_LINES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inputs import run_replay_job
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.live import LiveTable

# Running aggregates per product. `is_new` flags products first inserted by the stream, for which
# a late-arriving line can still move `first_seen_date` earlier.
STREAMED_PRODUCTS = LiveTable(
    "live_products",
    keys={"stock_code": "string"},
    values={
        "description": "string",
        "first_seen_date": "date",
        "line_count": "bigint",
        "is_new": "boolean",
    },
)


def product_upsert_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build a job that upserts products into the dimension, leaving unit costs unchanged."""
    totals_df = (
        clean_source_lines(source)
        .groupBy("stock_code")
        .agg(
            min_by("description", "row_no").alias("description"),
            F.min("date_id").alias("first_seen_date"),
            count("*").alias("line_count"),
        )
    )
    return StreamJob(
        warehouse, STREAMED_PRODUCTS.name, totals_df, partial(_merge_batch, warehouse)
    )


def _merge_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Upsert new and changed products into the dimension, shuffling only the batch's products."""
    dim_table = warehouse.table(DIM_PRODUCT)
    live_table = warehouse.table(STREAMED_PRODUCTS.spec)
    dim_table.compact()
    with Scratch(warehouse.spark) as scratch:
        incoming_df = scratch.materialize(batch)
        existing_df = bloom_filter_rows(
            dim_table.read_or_empty(), incoming_df, "stock_code"
        )
        previous_df = bloom_filter_rows(
            live_table.read_or_empty(), incoming_df, "stock_code"
        )
        joined_df = scratch.materialize(
            incoming_df.join(
                previous_df.select("stock_code", "is_new").distinct(),
                "stock_code",
                "left",
            )
            .join(
                existing_df.select("stock_code", struct("*").alias("stored")),
                "stock_code",
                "left",
            )
            .withColumn("is_new", coalesce("is_new", isnull("stored")))
        )
        # Write `is_new` before updating the dimension so a retried batch sees the same flags.
        STREAMED_PRODUCTS.update(warehouse, joined_df)
        merged_struct = expr(
            "struct(stock_code, description, stored.unit_cost,"
            " if(is_new, first_seen_date, stored.first_seen_date) AS first_seen_date)"
        )
        changed_df = joined_df.withColumn("merged", merged_struct).where(
            "NOT (merged <=> stored)"
        )
        if not changed_df.isEmpty():
            dim_table.update(changed_df.select("merged.*"))


def products_with_line_counts(warehouse: Warehouse) -> DataFrame:
    """Return the product dimension with the number of streamed lines for each product."""
    line_counts_df = STREAMED_PRODUCTS.read(warehouse).select(
        "stock_code", "line_count"
    )
    products_df = warehouse.table(DIM_PRODUCT).read_or_empty()
    return products_df.join(line_counts_df, "stock_code", "left").fillna(
        {"line_count": 0}
    )


def stream_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return the product dimension with line counts."""
    warehouse = run_replay_job(spark, folder, INVOICE_LINES, product_upsert_job)
    return products_with_line_counts(warehouse)
