"""Estimated product costs.

Source data has no costs, so each product gets a synthetic cost of 40 to 70 percent of its median
price. The factor is derived from a hash of the stock code. It is deterministic, so it cannot
trigger margin alerts by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from tillhouse.functions.lines import cost_factor, estimated_cost
from tillhouse.operators.ranking import exact_median
from tillhouse.plans.intake.cleaning import clean_source_lines
from tillhouse.sources.invoices import read_exported_source

_MEDIAN_PRICE_TYPE = "decimal(11,3)"


def product_costs(lines_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute each product's exact median price and cost from clean lines, including returns."""
    return (
        exact_median(lines_df, "stock_code", "price", weight)
        .select(
            "stock_code",
            col("row_count").alias("line_count"),
            col("median").cast(_MEDIAN_PRICE_TYPE).alias("median_price"),
        )
        .withColumns({"cost_factor": cost_factor(), "unit_cost": estimated_cost()})
    )


def approximate_product_costs(lines_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate costs from an approximate median price with relative rank error <= 1 / `accuracy`.

    The quantile sketch for each product has bounded size, regardless of price cardinality.
    """
    median = percentile_approx("price", 0.5, accuracy).cast(_MEDIAN_PRICE_TYPE)
    return (
        lines_df.groupBy("stock_code")
        .agg(count("*").alias("line_count"), median.alias("median_price"))
        .withColumn("unit_cost", estimated_cost())
    )


def sku_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source product's median price, cost factor and estimated unit cost."""
    return product_costs(clean_source_lines(read_exported_source(spark, folder)))


def approx_sku_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source product's unit cost, estimated from an approximate median price."""
    return approximate_product_costs(
        clean_source_lines(read_exported_source(spark, folder))
    )
