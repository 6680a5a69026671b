"""Backfill dates, products and customers that facts reference but the dimensions are missing."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tillhouse.functions.dates import calendar_attributes
from tillhouse.functions.lines import UNKNOWN_DESCRIPTION, UNSPECIFIED_COUNTRY
from tillhouse.functions.money import or_zero, quotient
from tillhouse.operators.joins import find_new_rows
from tillhouse.scratch import Scratch, materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    TableSpec,
)
from tillhouse.sources.warehouse import Warehouse

DIMENSIONS_BY_FOREIGN_KEY = {
    "date_id": DIM_DATE,
    "stock_code": DIM_PRODUCT,
    "customer_id": DIM_CUSTOMER,
    "location_id": DIM_LOCATION,
}

LINK_CHECK = TableSpec(
    "link_check",
    {
        "moment": "string",
        "fact_column": "string",
        "null_rows": "bigint",
        "unknown_rows": "bigint",
        "checked_at": "timestamp_ntz",
    },
    stamped="checked_at",
)


def repair_dimensions(warehouse: Warehouse) -> DataFrame:
    """Append the missing dimension rows, and return one row for each of them.

    The facts are scanned once. Violations of their four foreign keys are counted in `link_check`
    before and after the repair; null keys and unknown locations remain unresolved. Existing rows
    are never updated and each dimension gets one append, so a retry adds only rows still missing.
    """
    with Scratch(warehouse.spark) as scratch:
        uses = scratch.materialize(_aggregate_foreign_keys(warehouse.facts()))
        _record_foreign_key_checks(warehouse, uses, "before")
        steps = (_add_missing_dates, _add_missing_products, _add_missing_customers)
        added_dfs = run_concurrently(
            warehouse.spark, *(partial(step, warehouse, uses) for step in steps)
        )
        _record_foreign_key_checks(warehouse, uses, "after")
    return reduce(DataFrame.unionByName, added_dfs)


def _aggregate_foreign_keys(facts_df: DataFrame) -> DataFrame:
    """Aggregate the facts by each foreign key value, with `fact_column` naming the key column."""
    grouped_by = coalesce(
        *(when(grouping(name) == 0, name) for name in DIMENSIONS_BY_FOREIGN_KEY)
    )
    mean_cost = F.round(quotient(F.sum("unit_cost"), count("unit_cost")), 2)
    return (
        facts_df.withColumns({"day": col("date_id"), "location": col("location_id")})
        .groupingSets(
            [[name] for name in DIMENSIONS_BY_FOREIGN_KEY], *DIMENSIONS_BY_FOREIGN_KEY
        )
        .agg(
            grouped_by.alias("fact_column"),
            count("*").alias("fact_rows"),
            F.min("day").alias("first_date"),
            mean_cost.cast("decimal(10,2)").alias("unit_cost"),
            min_by("location", "sales_id").alias("first_location"),
        )
    )


def _find_unmatched_keys(
    warehouse: Warehouse, uses: DataFrame, column: str
) -> DataFrame:
    """Return the aggregates for `column` values missing from the dimension, including null."""
    dimension_df = warehouse.table(DIMENSIONS_BY_FOREIGN_KEY[column]).read_or_empty()
    return find_new_rows(
        uses.where(col("fact_column") == column), dimension_df, [column]
    )


def _record_foreign_key_checks(
    warehouse: Warehouse, uses: DataFrame, phase: str
) -> None:
    def count_facts_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("fact_rows"))))

    count_dfs = (
        _find_unmatched_keys(warehouse, uses, column).select(
            lit(phase).alias("moment"),
            lit(column).alias("fact_column"),
            count_facts_if(isnull(column)).alias("null_rows"),
            count_facts_if(isnotnull(column)).alias("unknown_rows"),
        )
        for column in DIMENSIONS_BY_FOREIGN_KEY
    )
    warehouse.table(LINK_CHECK).append(reduce(DataFrame.union, count_dfs))


def _add_missing_dates(warehouse: Warehouse, uses: DataFrame) -> DataFrame:
    dates_df = _find_unmatched_keys(warehouse, uses, "date_id").withColumns(
        calendar_attributes()
    )
    return _add_missing_members(
        warehouse, dates_df, "date", "date_id", label="day_of_week"
    )


def _add_missing_products(warehouse: Warehouse, uses: DataFrame) -> DataFrame:
    attributes = {
        "description": lit(UNKNOWN_DESCRIPTION),
        "first_seen_date": col("first_date"),
    }
    products_df = _find_unmatched_keys(warehouse, uses, "stock_code").withColumns(
        attributes
    )
    return _add_missing_members(
        warehouse,
        products_df,
        "product",
        "stock_code",
        label="description",
        cost="unit_cost",
    )


def _add_missing_customers(warehouse: Warehouse, uses: DataFrame) -> DataFrame:
    locations_df = (
        warehouse.table(DIM_LOCATION).read_or_empty().toDF("first_location", "country")
    )
    customers_df = (
        _find_unmatched_keys(warehouse, uses, "customer_id")
        .join(locations_df, "first_location", "left")
        .fillna({"country": UNSPECIFIED_COUNTRY})
        .withColumn("first_order_date", col("first_date"))
    )
    return _add_missing_members(
        warehouse, customers_df, "customer", "customer_id", label="country"
    )


def _add_missing_members(
    warehouse: Warehouse,
    df: DataFrame,
    dimension: str,
    key: str,
    label: str,
    cost: str = "NULL",
) -> DataFrame:
    missing_df = materialize(df.where(isnotnull(key)))
    warehouse.table(DIMENSIONS_BY_FOREIGN_KEY[key]).append(missing_df)
    return missing_df.selectExpr(
        f"'{dimension}' AS dimension",
        f"string({key}) AS member",
        "fact_rows",
        "first_date",
        f"{label} AS label",
        f"CAST({cost} AS decimal(10,2)) AS unit_cost",
    )


def dimension_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a trial warehouse's dimensions and return the added members with their fact counts."""
    return repair_dimensions(Warehouse.trial(spark, folder))
