"""Revenue ranking, segmentation and cohort retention of registered customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, months_between

from tillhouse.functions.dates import month_start
from tillhouse.functions.facts import (
    customer_segment,
    is_registered,
    is_sale,
    sale_invoice_no,
)
from tillhouse.functions.money import MONEY, percent, percent_or_zero, ratio, total
from tillhouse.operators.ranking import rank_with_running_total
from tillhouse.sources.warehouse import Warehouse


def compute_customer_totals(facts: DataFrame) -> DataFrame:
    """Compute sales `revenue` and `order_count` per registered customer; null and 0 if no sales."""
    return (
        facts.where(is_registered())
        .groupBy("customer_id", sale_invoice_no().alias("invoice_no"))
        .agg(total("revenue", is_sale()).alias("revenue"))
        .groupBy("customer_id")
        .agg(
            total("revenue").alias("revenue"), count("invoice_no").alias("order_count")
        )
    )


def _segment_buyers(facts: DataFrame) -> DataFrame:
    return compute_customer_totals(facts.where(is_sale())).withColumn(
        "segment", customer_segment()
    )


def rank_customers(facts: DataFrame) -> DataFrame:
    """Rank buyers by sales revenue and add the running revenue total and share."""
    sort_order = [desc("revenue"), asc("customer_id")]
    return rank_with_running_total(
        _segment_buyers(facts), sort_order, "revenue"
    ).select(
        "customer_id",
        "revenue",
        "order_count",
        "segment",
        "place",
        col("running_total").cast(MONEY).alias("running_revenue"),
        percent_or_zero("running_total", "grand_total").alias("running_share_pct"),
    )


def compute_segment_totals(facts: DataFrame) -> DataFrame:
    """Aggregate customers, orders and sales revenue for the one-time and repeat buyer segments."""
    return (
        _segment_buyers(facts)
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_customer", ratio("revenue", "customers"))
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention by first-purchase month."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = months_between("month", "cohort_month").cast("int")
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        facts.where(is_sale() & is_registered() & isnotnull("date_id"))
        .groupBy("customer_id", month_start().alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def customer_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return all registered buyers ranked by sales revenue, with running share and segment."""
    return rank_customers(Warehouse(spark, folder).facts())


def customer_segments(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return totals for one-time and repeat buyers, for one year or all time."""
    return compute_segment_totals(Warehouse(spark, folder).facts_of_year(year))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention for monthly cohorts of first-time buyers."""
    return compute_cohort_retention(Warehouse(spark, folder).facts())
