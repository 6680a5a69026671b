"""Restate the unit costs captured in facts at load time using current product costs.

Facts whose product has no cost in the dimension are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from tillhouse.functions.facts import profit_at_cost
from tillhouse.functions.money import MONEY, total, total_or_zero
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.warehouse import Warehouse


def _with_current_cost(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    costs_df = products_df.selectExpr("stock_code", "unit_cost AS current_cost")
    is_stale = expr("current_cost IS NOT NULL AND NOT (unit_cost <=> current_cost)")
    return facts_df.join(costs_df, "stock_code", "left").withColumn(
        "is_stale", is_stale
    )


def _current_profit() -> Column:
    return when(col("is_stale"), profit_at_cost("current_cost")).otherwise(
        col("profit")
    )


def restate_facts(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return all facts with unit cost and profit restated at the current product cost."""
    updates = {
        "unit_cost": coalesce("current_cost", "unit_cost"),
        "profit": _current_profit(),
    }
    return (
        _with_current_cost(facts_df, products_df)
        .withColumns(updates)
        .select(facts_df.columns)
    )


def compute_cost_drift(facts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the profit impact of a restatement for each affected product.

    Profit is linear in revenue and quantity, so facts can be pre-aggregated by product and cost.
    """
    by_cost_df = facts_df.groupBy("stock_code", "unit_cost").agg(
        count("*").alias("facts"),
        F.sum("quantity").alias("quantity"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
    )
    return (
        _with_current_cost(by_cost_df, products_df)
        .groupBy("stock_code", col("current_cost").alias("unit_cost"))
        .agg(
            expr("sum(facts) FILTER (WHERE is_stale) AS restated_rows"),
            total_or_zero("profit").alias("old_profit"),
            total_or_zero(_current_profit()).alias("new_profit"),
        )
        .where("restated_rows > 0")
        .withColumn("profit_change", expr("new_profit - old_profit").cast(MONEY))
    )


def restate_costs(warehouse: Warehouse) -> DataFrame:
    """Write the restated facts as a new version if any cost has drifted, and return the drift."""
    table = warehouse.table(FACT_SALES)
    facts_df = table.read()
    products_df = warehouse.read(DIM_PRODUCT)
    drift_df = materialize(compute_cost_drift(facts_df, products_df))
    if not drift_df.isEmpty():
        table.replace(restate_facts(facts_df, products_df))
    return drift_df


def cost_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate costs in a trial warehouse and return the profit change per affected product."""
    return restate_costs(Warehouse.trial(spark, folder))
