"""Backtest the alert rules: replay them over historical data and evaluate logged alerts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions import margins as rule
from tillhouse.functions.dates import DayRange, day_literal
from tillhouse.functions.facts import is_sale
from tillhouse.functions.margins import DROP_THRESHOLD_POINTS, PERIOD_DAYS
from tillhouse.functions.money import or_zero, to_pence, to_pounds, total
from tillhouse.operators.bit_filter import bloom_filter_rows
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.alerts.dispatch import DEMAND_DROP
from tillhouse.plans.alerts.margins import MAX_ALERTS_PER_CHECK
from tillhouse.plans.forecast.baseline import RISK_DECLINE_PCT
from tillhouse.plans.forecast.history import ACTIVITY_WEEKS
from tillhouse.sources.schemas import ALERT_LOG, DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse

SWEEP_THRESHOLDS = (1, 5, 10, 15, 20, 30)


def _aggregate_known_product_sales(
    facts: DataFrame, products: DataFrame, grain: Column | str
) -> DataFrame:
    return (
        facts.where(is_sale() & isnotnull("date_id"))
        .groupBy("stock_code", grain)
        .agg(total("revenue").alias("revenue"), total("profit").alias("profit"))
        .join(products.select("stock_code"), "stock_code")
    )


def _compute_sliding_totals(daily_sales: DataFrame) -> DataFrame:
    """Compute each product's recent and prior period totals, valid from `since` to `until`.

    A day's sales change these totals only three times: on entering the recent period, on moving
    into the prior one, and on leaving it. Running totals over those three events give the totals
    for every day, at a fifth of the cost of exploding the sales across all fourteen days.
    """
    measures = {
        "revenue": to_pence("revenue"),
        "profit": or_zero(to_pence("profit")),
        "costed_days": isnotnull("profit").cast("long"),
    }
    events = f"""stack(3,
        0, 1, 0,
        {PERIOD_DAYS}, -1, 1,
        {2 * PERIOD_DAYS}, 0, -1) AS (delay, recent, prior)"""
    event_window = Window.partitionBy("stock_code").orderBy("since", "delay")
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    periods = ("recent", "prior")
    running_totals = [
        F.sum(col(period) * col(name)).over(running_window).alias(f"{period}_{name}")
        for period in periods
        for name in measures
    ]
    totals_in_pounds = {}
    for period in periods:
        has_profit = col(f"{period}_costed_days") > 0
        totals_in_pounds[f"{period}_revenue"] = to_pounds(f"{period}_revenue")
        totals_in_pounds[f"{period}_profit"] = when(
            has_profit, to_pounds(f"{period}_profit")
        )
    valid_until = date_sub(lead("since").over(event_window), 1).alias("until")
    return (
        daily_sales.withColumns(measures)
        .selectExpr("*", events)
        .withColumn("since", date_add("date_id", "delay"))
        .select("stock_code", "since", valid_until, *running_totals)
        .where("until >= since AND prior_revenue > 0 AND recent_revenue != 0")
        .withColumns(totals_in_pounds)
    )


def replay_margin_checks(
    facts: DataFrame, products: DataFrame, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Return the alerts that the margin check would have raised on each date in `facts`."""
    drops = (
        _compute_sliding_totals(
            _aggregate_known_product_sales(facts, products, "date_id")
        )
        .where(rule.is_margin_drop(threshold))
        .withColumn("drop_points", rule.drop_points())
        .withColumn("period_end", explode(sequence("since", "until")))
    )
    order_by = [desc("drop_points"), asc("stock_code")]
    trading_days = facts.selectExpr("date_id AS period_end").distinct()
    return (
        top_n_per_group(drops, "period_end", order_by, MAX_ALERTS_PER_CHECK)
        .join(trading_days, "period_end")
        .select(
            "period_end",
            "place",
            "stock_code",
            "prior_revenue",
            "recent_revenue",
            "drop_points",
        )
    )


def sweep_thresholds(
    facts: DataFrame,
    products: DataFrame,
    as_of_date: date | None,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count the drops each threshold flags over seven-day periods going back from `as_of_date`."""
    period = -floor(datediff(day_literal(as_of_date), "date_id") / PERIOD_DAYS)
    product_window = Window.partitionBy("stock_code").orderBy("period")
    lag_cols = ("period", "revenue", "profit")
    cases = (
        _aggregate_known_product_sales(facts, products, period.alias("period"))
        .withColumns(
            {f"prior_{name}": lag(name).over(product_window) for name in lag_cols}
        )
        .withColumnsRenamed({"revenue": "recent_revenue", "profit": "recent_profit"})
        .where(expr("prior_period = period - 1") & rule.is_comparable())
        .withColumn("is_drop", rule.is_margin_drop(min(thresholds)))
    )
    flags = {f"over_{index}": threshold for index, threshold in enumerate(thresholds)}
    flag_exprs = {
        name: col("is_drop") & rule.is_margin_drop(points)
        for name, points in flags.items()
    }
    # Grouping sets count cases per product and per period in one pass; the other key is null.
    counts = (
        cases.withColumns(flag_exprs)
        .groupingSets([["stock_code"], ["period"]], "stock_code", "period")
        .agg(count("*").alias("cases"), *(count_if(name).alias(name) for name in flags))
    )

    def sum_over_periods(value: Column) -> Column:
        return or_zero(F.sum(when(isnotnull("period"), value)))

    def build_summary(flagged_count: Column, threshold: int) -> Column:
        return struct(
            lit(threshold).alias("threshold"),
            sum_over_periods(col("cases")).alias("case_count"),
            sum_over_periods(flagged_count).alias("flagged_cases"),
            count(when(flagged_count > 0, col("stock_code"))).alias("flagged_products"),
            count(when(flagged_count > 0, col("period"))).alias("flagged_periods"),
            sum_over_periods(least(flagged_count, lit(MAX_ALERTS_PER_CHECK))).alias(
                "capped_alerts"
            ),
        )

    summaries = array(
        *(build_summary(col(name), threshold) for name, threshold in flags.items())
    )
    return counts.agg(summaries.alias("outcomes")).select(inline("outcomes"))


def evaluate_demand_alerts(warehouse: Warehouse) -> DataFrame:
    """Compare actual revenue in each demand alert's forecast week with the forecast's baseline.

    The baseline period ends a week before the forecast week begins. Only the alerts' date range
    and products are aggregated. Each product and period is exploded into the dates that it needs,
    which turns a range join into an equi-join.
    """
    keys = ["stock_code", "period_end"]
    lookback_days = 7 * (ACTIVITY_WEEKS + 1)
    alerts = warehouse.read(ALERT_LOG)
    as_of_date = warehouse.latest_day()
    demand_alerts = alerts.where(
        (col("alert_type") == DEMAND_DROP) & isnotnull("stock_code")
    )
    start, end = demand_alerts.agg(
        F.min("period_end") - lookback_days, F.max("period_end") + 6
    ).first()
    facts = (
        warehouse.facts(DayRange(start, end)) if start else warehouse.facts().limit(0)
    )
    sales = bloom_filter_rows(facts.where(is_sale()), demand_alerts, "stock_code")
    daily_sales = sales.groupBy("stock_code", "date_id").agg(
        F.sum("revenue").alias("revenue")
    )
    offsets = f"concat(sequence({-lookback_days}, -8), sequence(0, 6))"
    revenue_totals = (
        demand_alerts.select(keys)
        .distinct()
        .withColumn("offset", explode(expr(offsets)))
        .withColumn("date_id", date_add("period_end", "offset"))
        .join(daily_sales, ["stock_code", "date_id"])
        .groupBy(keys)
        .agg(
            total("revenue", col("offset") < 0).alias("seen"),
            total("revenue", col("offset") >= 0).alias("sold"),
        )
    )
    is_week_complete = datediff(day_literal(as_of_date), "period_end") >= 7
    has_declined = expr(
        f"100 * actual_revenue <= {100 - RISK_DECLINE_PCT} * base_revenue"
    )
    outcome = (
        when(~coalesce(is_week_complete, lit(False)), "pending")
        .when(col("base_revenue") <= 0, "no_base")
        .when(has_declined, "confirmed")
        .otherwise("not_confirmed")
    )
    return (
        join_aggregate(demand_alerts, revenue_totals, keys)
        .select(
            "alert_id",
            *keys,
            (or_zero("seen") / ACTIVITY_WEEKS)
            .cast("decimal(24,4)")
            .alias("base_revenue"),
            or_zero("sold").alias("actual_revenue"),
        )
        .withColumn("outcome", outcome)
    )


def margin_alert_replay(
    spark: SparkSession, folder: str, threshold: float = DROP_THRESHOLD_POINTS
) -> DataFrame:
    """Replay the daily margin check over the full sales history."""
    warehouse = Warehouse(spark, folder)
    return replay_margin_checks(
        warehouse.facts(), warehouse.read(DIM_PRODUCT), threshold
    )


def margin_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the margin alerts that each of six thresholds would raise, for threshold tuning."""
    warehouse = Warehouse(spark, folder)
    return sweep_thresholds(
        warehouse.facts(), warehouse.read(DIM_PRODUCT), warehouse.latest_day()
    )


def demand_alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every logged demand alert against actual sales."""
    return evaluate_demand_alerts(Warehouse(spark, folder))
