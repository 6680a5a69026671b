"""Build the product, customer, location and date dimensions from clean lines.

Dimensions are insert-only, except for a product's description and cost, which are overwritten
from the latest source (SCD Type 1).
"""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, min_by

from tillhouse.functions.dates import calendar_attributes
from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import find_new_rows, upsert
from tillhouse.plans.intake.cleaning import clean_source_lines
from tillhouse.plans.intake.costs import product_costs
from tillhouse.scratch import Scratch, materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.invoices import read_exported_source
from tillhouse.sources.schemas import DIM_CUSTOMER, DIM_DATE, DIM_LOCATION, DIM_PRODUCT
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def _get_first_occurrences(
    lines: DataFrame, key: str, attribute: str, date_alias: str
) -> DataFrame:
    """Return each key's first `attribute` value in file order and its earliest date.

    Aggregating a string forces a sort, so pre-aggregate to one row per key and attribute value.
    """
    return (
        lines.groupBy(key, attribute)
        .agg(F.min("row_no").alias("row_no"), F.min("date_id").alias("date_id"))
        .groupBy(key)
        .agg(
            min_by(attribute, "row_no").alias(attribute),
            F.min("date_id").alias(date_alias),
        )
    )


def build_product_rows(lines: DataFrame) -> DataFrame:
    return _get_first_occurrences(lines, "stock_code", "description", "first_seen_date")


def build_customer_rows(lines: DataFrame) -> DataFrame:
    return _get_first_occurrences(lines, "customer_id", "country", "first_order_date")


def build_date_rows(lines: DataFrame) -> DataFrame:
    return lines.select("date_id").distinct().withColumns(calendar_attributes())


def merged_products(
    existing: DataFrame, lines: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the product dimension upserted from `lines`, with the merge `action` per product."""
    costs = product_costs(lines, weight).select("stock_code", "unit_cost")
    incoming = build_product_rows(lines).join(costs, "stock_code")
    return upsert(
        existing, incoming, ["stock_code"], overwrite=["description", "unit_cost"]
    )


def get_location_ids(locations: DataFrame) -> DataFrame:
    """Return one location ID per country, using the lowest if the country has duplicate rows."""
    return locations.groupBy("country").agg(F.min("location_id").alias("location_id"))


def upsert_products(
    warehouse: Warehouse, lines: DataFrame, weight: str | None = None
) -> DataFrame:
    """Overwrite the product dimension with the result of `merged_products` and return it."""
    products = warehouse.table(DIM_PRODUCT)
    return products.replace(merged_products(products.read_or_empty(), lines, weight))


def add_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new products with a null cost, since estimating costs requires a full source."""
    incoming = build_product_rows(lines).withColumn("unit_cost", lit(None))
    return _insert_new_rows(warehouse.table(DIM_PRODUCT), incoming, "stock_code")


def fill_missing_product_costs(warehouse: Warehouse, lines: DataFrame) -> None:
    """Fill null costs in the product dimension with estimates from the prices in `lines`."""
    products = warehouse.table(DIM_PRODUCT)
    products_without_cost = products.read().where("unit_cost IS NULL").drop("unit_cost")
    if not products_without_cost.isEmpty():
        products.update(products_without_cost.join(product_costs(lines), "stock_code"))


def add_customers(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    return _insert_new_rows(
        warehouse.table(DIM_CUSTOMER), build_customer_rows(lines), "customer_id"
    )


def add_dates(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    return _insert_new_rows(
        warehouse.table(DIM_DATE), build_date_rows(lines), "date_id"
    )


def add_locations(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new countries, with surrogate keys above the current maximum."""
    return _insert_new_rows(
        warehouse.table(DIM_LOCATION), lines.select("country").distinct(), "country"
    )


def _insert_new_rows(table: Table, incoming: DataFrame, key: str) -> DataFrame:
    """Append and return rows with a new `key`. Any surrogate keys are assigned in `key` order."""
    table.compact()
    new_rows = find_new_rows(incoming, table.read_or_empty(), [key])
    return table.append(new_rows.orderBy(key) if table.spec.serial else new_rows)


def update_dimensions(warehouse: Warehouse, lines: DataFrame, recost: bool) -> None:
    """Ensure that every line has a matching row in all four dimensions.

    With `recost`, `lines` must be a full source and overwrites its products' descriptions and
    costs. The lines are scanned once and pre-aggregated at three grains: product, description and
    price; customer and country; and day.
    """
    grains = [
        ["stock_code", "description", "price"],
        ["customer_id", "country"],
        ["day"],
    ]
    aggregated = (
        lines.withColumn("day", col("date_id"))
        .groupingSets(grains, *chain(*grains))
        .agg(
            F.min("row_no").alias("row_no"),
            F.min("date_id").alias("date_id"),
            count("*").alias("line_count"),
        )
    )
    write_products = (
        partial(upsert_products, weight="line_count") if recost else add_products
    )
    with Scratch(warehouse.spark) as scratch:
        summary = scratch.materialize(aggregated)
        products, customers, days = (
            summary.where(isnotnull(grain[0])) for grain in grains
        )
        run_concurrently(
            warehouse.spark,
            partial(write_products, warehouse, products),
            partial(add_customers, warehouse, customers),
            partial(add_locations, warehouse, customers),
            partial(add_dates, warehouse, days),
        )


def _union_with_new_flag(existing: DataFrame, inserted: DataFrame) -> DataFrame:
    return existing.withColumn("is_new", lit(False)).unionByName(
        inserted.withColumn("is_new", lit(True))
    )


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source's products and return the dimension with each product's merge action."""
    products = Warehouse.trial(spark, folder).table(DIM_PRODUCT)
    merged = materialize(
        merged_products(
            products.read_or_empty(),
            clean_source_lines(read_exported_source(spark, folder)),
        )
    )
    products.replace(merged)
    return merged


def dim_customer_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the source's new customers and return the customer dimension."""
    warehouse = Warehouse.trial(spark, folder)
    existing = warehouse.table(DIM_CUSTOMER).read_or_empty()
    return _union_with_new_flag(
        existing,
        add_customers(
            warehouse, clean_source_lines(read_exported_source(spark, folder))
        ),
    )


def dim_location_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the source's new countries and return the location dimension with line counts."""
    warehouse = Warehouse.trial(spark, folder)
    existing = get_location_ids(warehouse.table(DIM_LOCATION).read_or_empty())
    country_counts = materialize(
        clean_source_lines(read_exported_source(spark, folder))
        .groupBy("country")
        .count()
    )
    return (
        _union_with_new_flag(existing, add_locations(warehouse, country_counts))
        .join(country_counts, "country", "left")
        .select(
            "country", "location_id", "is_new", or_zero("count").alias("line_count")
        )
    )


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the dates of the source's clean lines."""
    return add_dates(
        Warehouse.trial(spark), clean_source_lines(read_exported_source(spark, folder))
    )
