"""Streaming invoice line aggregates: daily KPIs, weekly sales, customer orders and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from tillhouse.functions.dates import day_literal, week_start
from tillhouse.functions.facts import customer_segment, is_registered, is_sale
from tillhouse.functions.lines import invoice_day, is_priced, line_revenue
from tillhouse.functions.money import MONEY, total, total_or_zero
from tillhouse.plans.intake.cleaning import clean_source_lines
from tillhouse.plans.intake.profile import UNDATED
from tillhouse.plans.intake.quality import violation_counts, overall_status
from tillhouse.plans.load.mark import read_mark
from tillhouse.sources.schemas import INVOICE_LINES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.inputs import run_replay_job
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.live import LiveTable

_STRETCH_ROWS = 10_000

DAILY_KPIS = LiveTable(
    "live_daily_kpis",
    keys={"date_id": "date"},
    values={
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "net_units": "bigint",
        "return_value": MONEY,
        "total_orders": "bigint",
    },
)

WEEKLY_REVENUE = LiveTable(
    "live_weekly_revenue",
    keys={"stock_code": "string", "week_start": "date"},
    values={"revenue": MONEY, "units": "bigint"},
)

CUSTOMER_ORDERS = LiveTable(
    "live_customer_orders",
    keys={"customer_id": "string"},
    values={
        "order_count": "bigint",
        "revenue": MONEY,
        "first_order_at": "timestamp_ntz",
        "last_order_at": "timestamp_ntz",
        "segment": "string",
    },
)

SOURCE_QUALITY = LiveTable(
    "live_source_quality",
    keys={"sheet": "string", "source_day": "string"},
    values={
        "source_rows": "bigint",
        "rejected_rows": "bigint",
        "missing_values": "bigint",
        "negative_non_returns": "bigint",
        "late_rows": "bigint",
        "status": "string",
    },
)


def _clean_with_revenue(source: DataFrame) -> DataFrame:
    return clean_source_lines(source).withColumn("revenue", line_revenue())


def _with_order_markers(lines: DataFrame, group_key: str) -> DataFrame:
    """Append one `is_order` marker row per distinct pair of `group_key` and sales invoice.

    Structured Streaming does not support distinct counts. Counting markers is exact and keeps
    small per-invoice state entries spread across partitions instead of one growing set per key.
    Streaming deduplication runs only after the shuffle, so rows are first deduplicated within
    `row_no` buckets to limit skew from very large invoices.
    """
    order_markers_df = (
        lines.where(is_sale())
        .select(group_key, "invoice_no", expr(f"row_no div {_STRETCH_ROWS} AS stretch"))
        .dropDuplicates()
        .drop("stretch")
        .dropDuplicates()
        .withColumn("is_order", lit(True))
    )
    return lines.unionByName(order_markers_df, allowMissingColumns=True)


def daily_kpis_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build a job that maintains daily revenue, units, returns and orders in `DAILY_KPIS`."""
    totals_df = (
        _with_order_markers(_clean_with_revenue(source), "date_id")
        .groupBy("date_id")
        .agg(
            total_or_zero("revenue", is_sale()).alias("gross_revenue"),
            total("revenue").alias("net_revenue"),
            F.sum("quantity").alias("net_units"),
            F.abs(total_or_zero("revenue", col("is_return"))).alias("return_value"),
            count("is_order").alias("total_orders"),
        )
    )
    return DAILY_KPIS.fed_by(warehouse, totals_df)


def weekly_revenue_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build a job that maintains weekly sales per product in `WEEKLY_REVENUE`.

    Revenue and units are null for weeks that contain only returns.
    """
    totals_df = (
        _clean_with_revenue(source)
        .groupBy("stock_code", week_start().alias("week_start"))
        .agg(
            total("revenue", is_sale()).alias("revenue"),
            F.sum(when(is_sale(), col("quantity"))).alias("units"),
        )
    )
    return WEEKLY_REVENUE.fed_by(warehouse, totals_df)


def weekly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return current weekly totals per product, excluding weeks without sales.

    `is_complete` is computed at read time to avoid rewriting earlier weeks.
    """
    weekly_df = WEEKLY_REVENUE.read(warehouse)
    latest_week_df = (
        warehouse.table(WEEKLY_REVENUE.spec).read_or_empty().agg(F.max("week_start"))
    )
    is_complete = col("week_start") < latest_week_df.scalar()
    return weekly_df.where("units IS NOT NULL").withColumn("is_complete", is_complete)


def customer_orders_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build the `CUSTOMER_ORDERS` job: orders, revenue and segment per registered customer."""
    totals_df = (
        _with_order_markers(
            _clean_with_revenue(source).where(is_sale() & is_registered()),
            "customer_id",
        )
        .groupBy("customer_id")
        .agg(
            count("is_order").alias("order_count"),
            total("revenue").alias("revenue"),
            F.min("invoice_date").alias("first_order_at"),
            F.max("invoice_date").alias("last_order_at"),
        )
    )
    return CUSTOMER_ORDERS.fed_by(
        warehouse, totals_df.withColumn("segment", customer_segment())
    )


def quality_monitor_job(warehouse: Warehouse, source: DataFrame) -> StreamJob:
    """Build a job that maintains data quality metrics per sheet and day in `SOURCE_QUALITY`.

    Late rows are identified using the load watermark at the time the job is built.
    """
    is_late = is_priced() & (invoice_day() <= day_literal(read_mark(warehouse)))
    metrics_df = (
        source.groupBy("sheet", invoice_day().alias("day"))
        .agg(
            count("*").alias("source_rows"),
            *violation_counts(is_priced()),
            count_if(is_late).alias("late_rows"),
        )
        .withColumn("source_day", coalesce(col("day").cast("string"), lit(UNDATED)))
        .withColumn("rejected_rows", expr("source_rows - clean_rows"))
        .withColumn("status", overall_status(col("rejected_rows")))
    )
    return SOURCE_QUALITY.fed_by(warehouse, metrics_df)


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return daily revenue, units, returns and orders."""
    return DAILY_KPIS.read(run_replay_job(spark, folder, INVOICE_LINES, daily_kpis_job))


def stream_weekly_sku_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return weekly sales per product, flagging complete weeks."""
    return weekly_revenue(
        run_replay_job(spark, folder, INVOICE_LINES, weekly_revenue_job)
    )


def stream_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return each registered customer's order totals and segment."""
    return CUSTOMER_ORDERS.read(
        run_replay_job(spark, folder, INVOICE_LINES, customer_orders_job)
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the invoice lines and return invalid and late row counts per sheet and day."""
    return SOURCE_QUALITY.read(
        run_replay_job(spark, folder, INVOICE_LINES, quality_monitor_job)
    )
