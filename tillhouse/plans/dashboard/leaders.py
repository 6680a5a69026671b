"""Top-ten reports by period: products, customers, revenue concentration and latest alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    when,
)

from tillhouse.functions.dates import explode_year_and_all_time
from tillhouse.functions.facts import is_registered, is_sale
from tillhouse.functions.money import percent_or_zero, total, total_or_zero
from tillhouse.operators.periods import filter_by_year, spread_over_periods
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.schemas import ALERT_LOG, DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse

TOP_N = 10


def get_top_products(
    facts: DataFrame, products: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top products by sales profit for each period.

    Stock codes are grouped by description, since users see those that share one as one product.
    Descriptions whose profit is entirely null rank first so the missing data gets noticed.
    """
    profits = (
        facts.where(is_sale())
        .groupBy(F.year("date_id").alias("year"), "stock_code")
        .agg(F.sum("profit").alias("profit"))
        .join(products, "stock_code")
        .select("description", "profit", explode_year_and_all_time())
        .groupBy("period", "description")
        .agg(total("profit").alias("profit"))
    )
    sort_order = [desc_nulls_first("profit"), asc_nulls_last("description")]
    ranked = top_n_per_group(profits, "period", sort_order, limit)
    return ranked.select("period", "place", "description", "profit")


def _aggregate_customer_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate sales revenue by period and registered customer.

    All other facts are grouped into one row per period with a null customer and revenue, so
    periods with no registered sales are preserved.
    """
    is_registered_sale = is_sale() & is_registered()
    yearly = facts.groupBy(
        F.year("date_id").alias("year"),
        when(is_registered_sale, col("customer_id")).alias("customer_id"),
    ).agg(total("revenue", is_registered_sale).alias("revenue"))
    by_period = spread_over_periods(yearly).groupBy("period", "customer_id")
    return by_period.agg(total("revenue").alias("revenue"))


def _top_customers_per_period(customers: DataFrame, limit: int) -> DataFrame:
    sort_order = [desc_nulls_last("revenue"), asc("customer_id")]
    return top_n_per_group(customers, "period", sort_order, limit)


def get_top_customers(facts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each period's top registered customers by sales revenue before returns."""
    customers = _aggregate_customer_revenue(
        facts.where(is_sale() & is_registered())
    ).dropna()
    return _top_customers_per_period(customers, limit).select(
        "period", "place", "customer_id", "revenue"
    )


def compute_revenue_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top ten customers' share of registered customer sales revenue per period."""
    customers = _aggregate_customer_revenue(facts)
    period_totals = customers.groupBy("period").agg(
        count("customer_id").alias("customer_count"),
        total_or_zero("revenue").alias("registered_revenue"),
    )
    top_by_period = _top_customers_per_period(customers, TOP_N).groupBy("period")
    return period_totals.join(
        top_by_period.agg(total_or_zero("revenue").alias("top_ten_revenue")), "period"
    ).withColumn(
        "top_ten_share_pct", percent_or_zero("top_ten_revenue", "registered_revenue")
    )


def get_latest_alerts(
    alerts: DataFrame, year_of: str = "triggered_at", limit: int = TOP_N
) -> DataFrame:
    """Return the latest alerts per period, taking the year from the `year_of` column.

    Alerts with a null `triggered_at` sort first.
    """
    by_period = alerts.withColumn("year", F.year(year_of)).select(
        "*", explode_year_and_all_time()
    )
    sort_order = [desc_nulls_first("triggered_at"), desc("alert_id")]
    return top_n_per_group(by_period, "period", sort_order, limit).select(
        "period", "place", "alert_id", "triggered_at", "stock_code", "message"
    )


def top_products(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the ten most profitable products for each period."""
    warehouse = Warehouse(spark, folder)
    facts = warehouse.facts_of_year(year)
    products = warehouse.read(DIM_PRODUCT)
    return filter_by_year(get_top_products(facts, products), year)


def top_customers(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the top ten registered customers by sales revenue for each period."""
    return filter_by_year(
        get_top_customers(Warehouse(spark, folder).facts_of_year(year)), year
    )


def customer_concentration(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the revenue share of the top ten customers for each period."""
    return filter_by_year(
        compute_revenue_concentration(Warehouse(spark, folder).facts_of_year(year)),
        year,
    )


def recent_alerts(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    year_of: str = "triggered_at",
) -> DataFrame:
    """Return the ten latest alerts per period, using the year of `triggered_at` or `period_end`."""
    alerts = Warehouse(spark, folder).table(ALERT_LOG).read_or_empty()
    return filter_by_year(get_latest_alerts(alerts, year_of), year)
