"""Reconcile source lines against the fact table at row level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import day_literal
from tillhouse.functions.lines import line_revenue
from tillhouse.functions.money import or_zero, total
from tillhouse.plans.intake.cleaning import clean_source_lines, with_row_keys
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.warehouse import Warehouse


def reconcile(clean_lines_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return daily total and unmatched row counts and the revenue gap over the source date range.

    The audit cannot assume a consistent warehouse, so keys are matched against all facts,
    regardless of their date or any duplicates.
    """
    min_date, max_date = clean_lines_df.agg(F.min("date_id"), F.max("date_id")).first()
    in_range = col("date_id").between(day_literal(min_date), day_literal(max_date))
    source_df = with_row_keys(clean_lines_df).select(
        "source_row_key", "date_id", lit(1).alias("lines"), line_revenue().alias("gap")
    )
    grouped_facts = facts_df.groupBy(
        "source_row_key", when(in_range, col("date_id")).alias("date_id")
    )
    key_window = Window.partitionBy("source_row_key")

    def count_unmatched(count_col: str, other_count_col: str) -> Column:
        return when(count(other_count_col).over(key_window) == 0, col(count_col))

    return (
        grouped_facts.agg(count("*").alias("facts"), (-total("revenue")).alias("gap"))
        .unionByName(source_df, allowMissingColumns=True)
        .withColumn("missing", count_unmatched("lines", "facts"))
        .withColumn("unexplained", count_unmatched("facts", "lines"))
        .where("date_id IS NOT NULL")
        .groupBy("date_id")
        .agg(
            count("lines").alias("source_rows"),
            or_zero(F.sum("facts")).alias("fact_rows"),
            count("missing").alias("missing_rows"),
            or_zero(F.sum("unexplained")).alias("unexplained_rows"),
            total("gap").alias("revenue_gap"),
        )
    )


def source_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of source lines, stored facts and unmatched rows on each side."""
    return reconcile(
        clean_source_lines(read_exported_source(spark, folder)),
        Warehouse(spark, folder).facts(),
    )
