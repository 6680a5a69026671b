"""Product return rates and matching of returns to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, max_by, struct, when

from tillhouse.functions.facts import is_registered, is_sale
from tillhouse.functions.money import or_zero, percent_or_zero, total_or_zero
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.schemas import DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse


def compute_return_rates(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's sales, returns and return value as a percentage of gross revenue."""
    is_return = col("is_return")
    metrics = {
        "gross_revenue": total_or_zero("revenue", is_sale()),
        "sold_units": or_zero(F.sum(when(is_sale(), col("quantity")))),
        "return_value": F.abs(total_or_zero("revenue", is_return)),
        "returned_units": F.abs(or_zero(F.sum(when(is_return, col("quantity"))))),
    }
    return (
        facts.where("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .join(products, "stock_code", "left")
        .select("stock_code", "description", *metrics)
        .withColumn("return_rate_pct", percent_or_zero("return_value", "gross_revenue"))
    )


def match_returns(facts: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before its date.

    This as-of join avoids generating every return-sale pair. Facts are aggregated to one row per
    customer, product and day, so each window partition is bounded by the number of days. The latest
    sale is forward-filled over the window, then joined to returns on customer, product and day.
    """
    join_keys = ["customer_id", "stock_code", "date_id"]
    is_purchase = is_sale() & (col("quantity") > 0)
    purchase_id = when(is_purchase, col("sales_id"))
    sale = when(isnotnull("id"), struct("id", "price", "date_id"))
    history_window = Window.partitionBy("customer_id", "stock_code").orderBy("date_id")
    latest_sales = (
        facts.where(is_registered() & (is_purchase | col("is_return")))
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(
            F.max(purchase_id).alias("id"),
            max_by("unit_price", purchase_id).alias("price"),
            F.max("is_return").alias("has_return"),
        )
        .withColumn("sale", last(sale, ignorenulls=True).over(history_window))
        .where("has_return")
        .select(*join_keys, "sale")
    )
    return join_aggregate(facts.where("is_return"), latest_sales, join_keys).selectExpr(
        "sales_id AS return_id",
        "sale.id AS sale_id",
        "datediff(date_id, sale.date_id) AS days_since_sale",
        "unit_price - sale.price AS price_gap",
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales, returns and the return rate by value for each product."""
    warehouse = Warehouse(spark, folder)
    return compute_return_rates(warehouse.facts(), warehouse.read(DIM_PRODUCT))


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    return match_returns(Warehouse(spark, folder).facts())
