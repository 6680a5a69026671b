"""Warehouse data coverage and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from tillhouse.functions.dates import day_literal
from tillhouse.functions.money import or_zero
from tillhouse.operators.periods import spread_over_periods
from tillhouse.plans.load.mark import read_mark
from tillhouse.sources.warehouse import Warehouse


def profile_facts(facts: DataFrame) -> DataFrame:
    """Compute the row count, date range and latest load timestamp for each period."""
    yearly = facts.groupBy(year("date_id").alias("year")).agg(
        count("*").alias("row_count"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return (
        spread_over_periods(yearly)
        .groupBy("period")
        .agg(
            or_zero(F.sum("row_count")).alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("latest_transaction_date"),
            F.max("loaded_at").alias("latest_loaded_at"),
        )
    )


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and freshness of the fact table, per year and overall."""
    return profile_facts(Warehouse(spark, folder).facts())


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest transaction date, the latest load timestamp and the load watermark.

    Facts past the watermark come from deliveries and streams, which do not advance it, or from
    an interrupted load.
    """
    warehouse = Warehouse(spark, folder)
    watermark = day_literal(read_mark(warehouse))
    return warehouse.facts().agg(
        F.max("date_id").alias("latest_transaction_date"),
        F.max("loaded_at").alias("latest_loaded_at"),
        watermark.alias("last_loaded_date"),
        count_if(col("date_id") > watermark).alias("facts_beyond_mark"),
    )


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct years for the dashboard's year filter, in ascending order."""
    years = Warehouse(spark, folder).facts().select(year("date_id").alias("year"))
    return years.dropna().distinct().orderBy("year")
