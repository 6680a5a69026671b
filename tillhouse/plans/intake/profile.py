"""Profiling of raw source data before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, year

from tillhouse.functions.lines import invoice_day, is_loadable
from tillhouse.functions.money import or_zero, total
from tillhouse.operators.periods import spread_over_periods
from tillhouse.scratch import materialize
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.schemas import SOURCE_FIELDS

UNDATED = "undated"


def profile_lines(source: DataFrame) -> DataFrame:
    """Compute the row count, time range and sheet count per year, for undated rows and overall."""
    return (
        source.groupBy(year("invoice_date").alias("year"), "sheet")
        .agg(
            count("*").alias("row_count"),
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
        .withColumn("year", coalesce(col("year").cast("string"), lit(UNDATED)))
        .transform(spread_over_periods)
        .groupBy("period")
        .agg(
            or_zero(F.sum("row_count")).alias("row_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            count_distinct("sheet").alias("sheet_count"),
        )
    )


def find_sheet_overlaps(source: DataFrame) -> DataFrame:
    """Find days with lines duplicated across sheets, along with the double-counted revenue.

    A line's surplus is its total row count minus its highest count on any one sheet, so duplicates
    within a single sheet are not surplus. Only days on multiple sheets are compared line by line.
    """
    lines = source.where(is_loadable()).withColumn("date_id", invoice_day())
    overlapping_days = materialize(
        lines.select("date_id", "sheet")
        .distinct()
        .groupBy("date_id")
        .count()
        .where("count > 1")
    )
    return (
        lines.join(overlapping_days, "date_id", "left_semi")
        .groupBy("date_id", *SOURCE_FIELDS, "sheet")
        .count()
        .groupBy("date_id", *SOURCE_FIELDS)
        .agg(
            F.sum("count").alias("copies"),
            (F.sum("count") - F.max("count")).alias("surplus"),
        )
        .groupBy("date_id")
        .agg(
            F.sum("copies").alias("kept_rows"),
            F.sum("surplus").alias("surplus_rows"),
            total(expr("price * quantity * surplus")).alias("surplus_revenue"),
        )
        .where("surplus_rows > 0")
    )


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported source's row counts and time range, per year and overall."""
    return profile_lines(read_exported_source(spark, folder))


def sheet_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report days whose lines would be loaded twice because they appear on multiple sheets."""
    return find_sheet_overlaps(read_exported_source(spark, folder))
