"""Headline KPIs by period, over the full history and year over year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    format_string,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from tillhouse.functions import facts as rules
from tillhouse.functions.dates import DayRange, explode_year_and_all_time
from tillhouse.functions.money import (
    percent_change,
    percent_or_zero,
    ratio_or_zero,
    total,
    total_or_zero,
)
from tillhouse.operators.periods import (
    count_distinct_values,
    collect_distinct_values,
    filter_by_year,
    spread_over_periods,
)
from tillhouse.plans.dashboard.customers import compute_customer_totals
from tillhouse.plans.dashboard.leaders import TOP_N
from tillhouse.sources.warehouse import Warehouse

_COMPARISON_METRICS = ("revenue", "profit", "orders", "units")


def distinct_count_columns() -> dict[str, Column]:
    """Map each distinct-count metric on the dashboard to the expression it counts."""
    return {
        "total_orders": rules.sale_invoice_no(),
        "active_skus": rules.sale_stock_code(),
        "registered_customers": rules.registered_customer_id(),
    }


def _sum_aggregates() -> list[Column]:
    return [
        total("revenue", rules.is_sale()).alias("gross_revenue"),
        total("revenue").alias("net_revenue"),
        total("profit").alias("net_profit"),
        F.sum("quantity").alias("net_units"),
        total_or_zero("revenue", col("is_return")).alias("returned"),
    ]


def _kpi_ratios() -> list[Column]:
    return [
        percent_or_zero("net_profit", "net_revenue").alias("margin_pct"),
        ratio_or_zero("net_revenue", "total_orders").alias("order_value"),
        percent_or_zero(F.abs("returned"), "gross_revenue").alias("return_rate_pct"),
    ]


def compute_period_metrics(facts: DataFrame) -> DataFrame:
    """Compute revenue, profit, units, exact distinct counts and KPI ratios for each period."""
    year = F.year("date_id").alias("year")
    distinct_cols = distinct_count_columns()
    amount_cols = ("gross_revenue", "net_revenue", "net_profit")
    sums = (
        spread_over_periods(facts.groupBy(year).agg(*_sum_aggregates()))
        .groupBy("period")
        .agg(
            *(total(name).alias(name) for name in amount_cols),
            total_or_zero("returned").alias("returned"),
            F.sum("net_units").alias("net_units"),
        )
    )
    distinct_values = collect_distinct_values(facts, [year], distinct_cols).select(
        "*", explode_year_and_all_time()
    )
    return (
        sums.join(
            count_distinct_values(distinct_values, ["period"], list(distinct_cols)),
            "period",
            "left",
        )
        .fillna(0, subset=list(distinct_cols))
        .select(
            "period",
            *amount_cols,
            "net_units",
            *distinct_cols,
            F.abs("returned").alias("return_value"),
            *_kpi_ratios(),
        )
    )


def _compute_sums_and_counts(facts: DataFrame) -> DataFrame:
    """Compute `_sum_aggregates`, `total_orders` and `active_skus` over all facts in one scan.

    Each fact is stacked into two rows: one keyed by invoice with no measures, and one keyed by
    product that carries the measures.
    """
    measures = ("revenue", "profit", "quantity")
    invoice_row = [rules.sale_invoice_no(), lit(None), *(lit(None) for _ in measures)]
    product_row = [lit(None), rules.sale_stock_code(), *measures]
    stacked = stack(lit(2), *invoice_row, *product_row).alias(
        "invoice", "product", *measures
    )
    grouped = (
        facts.select("is_return", stacked)
        .groupBy("invoice", "product")
        .agg(*_sum_aggregates())
    )
    return grouped.agg(
        *(
            total(name).alias(name)
            for name in ("gross_revenue", "net_revenue", "net_profit")
        ),
        total_or_zero("returned").alias("returned"),
        F.sum("net_units").alias("net_units"),
        count("invoice").alias("total_orders"),
        count("product").alias("active_skus"),
    )


def compute_all_time_metrics(facts: DataFrame) -> DataFrame:
    """Compute one row of all-time metrics, including one-time and repeat buyer counts.

    `registered_customers` counts only customers with a purchase. Revenue per customer also
    includes customers with only returns, since their returns are part of net revenue.
    """
    customers = compute_customer_totals(facts)
    customer_stats = customers.agg(
        struct(
            count("*").alias("known_customers"),
            count_if(col("order_count") > 0).alias("registered_customers"),
            count_if(col("order_count") == 1).alias("one_time_customers"),
            count_if(col("order_count") > 1).alias("repeat_customers"),
            F.sum("revenue").alias("registered_revenue"),
        )
    )
    top_ten_revenue = (
        customers.orderBy(desc_nulls_last("revenue")).limit(TOP_N).agg(F.sum("revenue"))
    )
    top_ten_share = percent_or_zero("top_ten_revenue", "base.registered_revenue")
    return (
        _compute_sums_and_counts(facts)
        .withColumns(
            {
                "base": customer_stats.scalar(),
                "top_ten_revenue": top_ten_revenue.scalar(),
            }
        )
        .select(
            "gross_revenue",
            "net_revenue",
            "net_profit",
            "net_units",
            "total_orders",
            "active_skus",
            "base.registered_customers",
            "base.one_time_customers",
            "base.repeat_customers",
            ratio_or_zero("net_revenue", "base.known_customers").alias(
                "revenue_per_customer"
            ),
            top_ten_share.alias("top_ten_share_pct"),
            *_kpi_ratios(),
        )
    )


def compare_years(facts: DataFrame) -> DataFrame:
    """Compare metrics year over year. Revenue and orders exclude returns; the others are net."""
    yearly = (
        facts.where("date_id IS NOT NULL")
        .groupBy(F.year("date_id").alias("year"))
        .agg(
            struct(
                total("revenue", rules.is_sale()).alias("revenue"),
                total("profit").alias("profit"),
                count_distinct(rules.sale_invoice_no()).alias("orders"),
                F.sum("quantity").alias("units"),
            ).alias("figures")
        )
    )
    changes = {
        f"{name}_change_pct": percent_change(name, f"prior_{name}")
        for name in _COMPARISON_METRICS
    }
    stack_sql = (
        "stack(2, year, figures, NULL, year + 1, NULL, figures) AS (year, own, prior)"
    )
    return (
        yearly.selectExpr(stack_sql)
        .groupBy("year")
        .agg(F.max("own").alias("own"), F.max("prior").alias("prior"))
        .where("own IS NOT NULL")
        .selectExpr(
            "year",
            "own.*",
            *(f"prior.{name} AS prior_{name}" for name in _COMPARISON_METRICS),
        )
        .fillna(0, subset=["prior_orders"])
        .withColumns(changes)
    )


def format_change_labels(comparison: DataFrame) -> DataFrame:
    """Unpivot `compare_years` output to one row per year and metric, with its KPI card label."""
    changes = [col(f"{name}_change_pct").alias(name) for name in _COMPARISON_METRICS]
    label = when(
        isnotnull("change_pct"), format_string("%+.1f%%", bround("change_pct", 1))
    )
    return comparison.unpivot("year", changes, "metric", "change_pct").withColumn(
        "label", label
    )


def compute_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute daily gross revenue, omitting days with no sales."""
    sales = facts.where(rules.is_sale() & isnotnull("date_id"))
    return sales.groupBy("date_id").agg(total("revenue").alias("revenue"))


def dashboard_selected_period(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the headline KPIs for the period page."""
    return filter_by_year(
        compute_period_metrics(Warehouse(spark, folder).facts_of_year(year)), year
    )


def dashboard_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics for the full-history page as a single row."""
    return compute_all_time_metrics(Warehouse(spark, folder).facts())


def year_over_year(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Compare revenue, profit, orders and units with the prior year, for one year or all years."""
    warehouse = Warehouse(spark, folder)
    if year is None:
        return compare_years(warehouse.facts())
    two_year_range = DayRange(date(year - 1, 1, 1), date(year, 12, 31))
    return compare_years(warehouse.facts(two_year_range)).where(col("year") == year)


def year_change_labels(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the signed percentage labels, such as '+12.5%', shown under the four KPI cards."""
    return format_change_labels(year_over_year(spark, folder, year))


def daily_revenue(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Return the daily revenue trend for one year or all years."""
    return compute_revenue_trend(Warehouse(spark, folder).facts_of_year(year))
