"""Stock code families, so reports by product name can track description and code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.lines import UNKNOWN_DESCRIPTION, is_priced
from tillhouse.functions.money import or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_aggregate
from tillhouse.scratch import materialize
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.schemas import DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse


def find_code_families(products: DataFrame) -> DataFrame:
    """Group stock codes that share a description, directly or transitively.

    Each code gets an edge only to the minimum code for each of its descriptions. This yields the
    same connected components as linking all pairs, with one edge per code and description.
    """
    pairs = products.select("stock_code", "description").dropna(subset="stock_code")
    distinct_pairs = materialize(pairs.distinct())
    valid_pairs = distinct_pairs.where(
        f"description != '{UNKNOWN_DESCRIPTION}' AND trim(description) != ''"
    )
    min_codes = valid_pairs.groupBy("description").agg(F.min("stock_code").alias("hub"))
    edges = join_aggregate(valid_pairs, min_codes, ["description"]).select(
        "stock_code", "hub"
    )
    components = connected_components(edges)
    non_root_counts = components.groupBy(col("root").alias("family_code")).count()
    families = (
        distinct_pairs.select("stock_code")
        .distinct()
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select("stock_code", coalesce("root", "stock_code").alias("family_code"))
    )
    return join_aggregate(families, non_root_counts, ["family_code"]).select(
        "stock_code", "family_code", (or_zero("count") + 1).alias("family_size")
    )


def product_code_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the family of every code in the product dimension or on a priced source line."""
    columns = ["stock_code", "description"]
    products = Warehouse(spark, folder).read(DIM_PRODUCT).select(columns)
    return find_code_families(
        products.union(
            read_exported_source(spark, folder).where(is_priced()).select(columns)
        )
    )
