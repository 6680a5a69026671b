"""Week-over-week margin drops: the last seven days of sales compared with the previous seven."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, when

from tillhouse.functions import margins as rule
from tillhouse.functions.dates import DayRange, day_literal
from tillhouse.functions.facts import is_sale
from tillhouse.functions.lines import UNKNOWN_DESCRIPTION
from tillhouse.functions.margins import DROP_THRESHOLD_POINTS, PERIOD_DAYS
from tillhouse.functions.messages import margin_message
from tillhouse.functions.money import MONEY, quotient, ratio, total
from tillhouse.sources.schemas import DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse

# Maximum number of alerts of each type that one check raises.
MAX_ALERTS_PER_CHECK = 5


def read_last_two_periods(warehouse: Warehouse) -> tuple[DataFrame, date | None]:
    """Return the facts for the fourteen days ending on the latest fact date, and that date."""
    as_of_date = warehouse.latest_day()
    if as_of_date is None:
        return warehouse.facts().limit(0), None
    return (
        warehouse.facts(
            DayRange(as_of_date - timedelta(days=2 * PERIOD_DAYS - 1), as_of_date)
        ),
        as_of_date,
    )


def compare_periods(
    facts: DataFrame, products: DataFrame, period_end: date | None
) -> DataFrame:
    """Aggregate each known product's revenue, profit and units for the recent and prior periods."""
    age_days = datediff(day_literal(period_end), "date_id")
    agg_exprs = []
    for period, in_period in (
        ("prior", age_days >= PERIOD_DAYS),
        ("recent", age_days < PERIOD_DAYS),
    ):
        agg_exprs += [
            total("revenue", in_period).alias(f"{period}_revenue"),
            total("profit", in_period).alias(f"{period}_profit"),
            F.sum(when(in_period, col("quantity"))).alias(f"{period}_units"),
        ]
    return (
        facts.where(is_sale() & age_days.between(0, 2 * PERIOD_DAYS - 1))
        .groupBy("stock_code")
        .agg(*agg_exprs)
        .join(products.select("stock_code", "description"), "stock_code")
        .withColumn("period_end", day_literal(period_end))
    )


def get_top_margin_drops(
    period_totals: DataFrame, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Return the largest drops in the `compare_periods` output, with margins and alert messages."""
    margins = {
        f"{period}_margin_pct": rule.margin_pct(period)
        for period in ("prior", "recent")
    }
    return (
        period_totals.where(rule.is_margin_drop(threshold))
        .withColumn("drop_points", rule.drop_points())
        .orderBy(desc("drop_points"), "stock_code")
        .limit(MAX_ALERTS_PER_CHECK)
        .fillna({"description": UNKNOWN_DESCRIPTION})
        .withColumns(margins)
        .select(
            "stock_code",
            "description",
            "period_end",
            "prior_revenue",
            "recent_revenue",
            *(col(name).cast("double") for name in margins),
            margin_message().alias("message"),
        )
    )


def find_margin_alerts(
    warehouse: Warehouse, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Run `get_top_margin_drops` for the seven days ending on the warehouse's latest fact date."""
    facts, as_of_date = read_last_two_periods(warehouse)
    return get_top_margin_drops(
        compare_periods(facts, warehouse.read(DIM_PRODUCT), as_of_date), threshold
    )


def decompose_margin_drops(
    period_totals: DataFrame, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Decompose each margin drop into a price effect and a cost effect, in percentage points.

    Both are changes in cost as a percentage of revenue. The price effect is the change from the
    prior period to prior unit costs at recent prices; the cost effect is the remaining change to
    the recent period.
    """
    prior_cogs = expr("prior_revenue - prior_profit")
    recent_cogs = expr("recent_revenue - recent_profit")
    prior_cost_pct = quotient(prior_cogs * 100, col("prior_revenue"))
    repriced_cost_pct = quotient(
        prior_cogs * col("recent_units") * 100, expr("recent_revenue * prior_units")
    )
    recent_cost_pct = quotient(recent_cogs * 100, col("recent_revenue"))
    sold_in_both_periods = expr(
        "recent_revenue > 0 AND recent_units > 0 AND prior_units > 0"
    )
    return period_totals.where(
        sold_in_both_periods & rule.is_margin_drop(threshold)
    ).select(
        "stock_code",
        rule.drop_points().alias("drop_points"),
        ratio("prior_revenue", "prior_units").alias("prior_price"),
        ratio("recent_revenue", "recent_units").alias("recent_price"),
        ratio(prior_cogs, "prior_units").alias("prior_cost"),
        ratio(recent_cogs, "recent_units").alias("recent_cost"),
        F.round(repriced_cost_pct - prior_cost_pct, 2)
        .cast(MONEY)
        .alias("price_points"),
        F.round(recent_cost_pct - repriced_cost_pct, 2)
        .cast(MONEY)
        .alias("cost_points"),
    )


def margin_alert_messages(
    spark: SparkSession, folder: str, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Return the five largest margin drops of the latest week, with their alert messages."""
    return find_margin_alerts(Warehouse(spark, folder), threshold)


def margin_drop_causes(
    spark: SparkSession, folder: str, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Split the week's margin drops into price and cost effects, ignoring null-profit facts."""
    warehouse = Warehouse(spark, folder)
    facts, as_of_date = read_last_two_periods(warehouse)
    costed_facts = facts.where("profit IS NOT NULL")
    return decompose_margin_drops(
        compare_periods(costed_facts, warehouse.read(DIM_PRODUCT), as_of_date),
        threshold,
    )
