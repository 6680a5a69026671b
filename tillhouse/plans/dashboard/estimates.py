"""Approximate metrics from bounded-size sketches, for when exact results would shuffle too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    year,
)

from tillhouse.functions import dates
from tillhouse.functions.facts import is_registered, is_sale
from tillhouse.functions.money import total
from tillhouse.plans.dashboard.headlines import distinct_count_columns
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import TableSpec
from tillhouse.sources.warehouse import Warehouse

# 2^14 registers give HyperLogLog a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14

SHORT_WINDOW_DAYS = 28
LONG_WINDOW_DAYS = 13 * SHORT_WINDOW_DAYS

PERCENTILES = (50, 90, 99)

_MERGE_BUCKETS = 256
_DISTINCT_COUNT_COLUMNS = ("total_orders", "active_skus", "registered_customers")

DAILY_SKETCH = TableSpec(
    "daily_sketch",
    {
        "date_id": "date",
        "line_count": "bigint",
        **dict.fromkeys(_DISTINCT_COUNT_COLUMNS, "binary"),
    },
)


def _sketch_agg(column: Column) -> Column:
    """Aggregate strings into an HLL sketch. The prefix keeps empty strings from being skipped."""
    return hll_sketch_agg(concat(lit("#"), column), SKETCH_BITS)


def _merge_sketches(sketch: Column | str) -> Column:
    return hll_union_agg(sketch, allowDifferentLgConfigK=True)


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build a daily line count and an HLL sketch for each of the dashboard's distinct counts."""
    sketches = (
        _sketch_agg(col).alias(name) for name, col in distinct_count_columns().items()
    )
    dated = facts.where("date_id IS NOT NULL")
    return dated.groupBy("date_id").agg(count("*").alias("line_count"), *sketches)


def store_daily_sketches(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(DAILY_SKETCH).replace(
        build_daily_sketches(warehouse.facts())
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct counts from `build_daily_sketches` output."""
    period = dates.explode_periods(
        dates.month_label("date_id"), dates.year_label("date_id")
    )
    estimates = (
        hll_sketch_estimate(_merge_sketches(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        sketches.withColumn("period", period)
        .groupBy("period")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def _fan_out_sketches(
    sketches: DataFrame, day_offsets: range, partition_key: Column
) -> DataFrame:
    """Replicate each sketch once per offset, shifting `date_id` forward by that many days.

    The input is small but feeds many merges, so it is repartitioned across the cluster first.
    Rows with the same `partition_key` feed overlapping dates and share a task, which lets partial
    aggregation merge them early.
    """
    num_partitions = sketches.sparkSession.sparkContext.defaultParallelism
    return (
        sketches.repartition(num_partitions, partition_key)
        .withColumn("delay", explode(lit(list(day_offsets))))
        .withColumn("date_id", date_add("date_id", "delay"))
    )


def estimate_rolling_customers(facts: DataFrame) -> DataFrame:
    """Estimate distinct registered buyers in the 28-day and 364-day windows ending on each day.

    Facts are scanned once to build daily sketches. Each 364-day window then merges thirteen
    four-week sketches instead of 364 daily ones.
    """
    daily_sketches = materialize(
        facts.where(is_sale() & is_registered() & isnotnull("date_id"))
        .groupBy("date_id")
        .agg(
            _sketch_agg(F.col("customer_id")).alias("buyers"), count("*").alias("lines")
        )
    )
    sketches_28d = (
        _fan_out_sketches(daily_sketches, range(SHORT_WINDOW_DAYS), dates.month_start())
        .groupBy("date_id")
        .agg(_merge_sketches("buyers").alias("buyers"), F.sum("lines").alias("lines"))
    )
    day_of_cycle = pmod(unix_date("date_id"), SHORT_WINDOW_DAYS)
    is_current = F.col("delay") == 0
    estimates = (
        _fan_out_sketches(
            sketches_28d, range(0, LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS), day_of_cycle
        )
        .groupBy("date_id")
        .agg(
            F.max(when(is_current, hll_sketch_estimate("buyers"))).alias(
                "customers_28d"
            ),
            hll_sketch_estimate(_merge_sketches("buyers")).alias("customers_364d"),
            F.max(when(is_current, F.col("lines"))).alias("lines_28d"),
        )
    )
    calendar = daily_sketches.selectExpr(
        "explode(sequence(min(date_id), max(date_id))) AS date_id"
    )
    return calendar.join(estimates, "date_id", "left").fillna(0)


def estimate_frequent_products(
    facts: DataFrame, min_share: float = 0.0015, max_items: int = 10_000
) -> DataFrame:
    """Estimate which products appear on at least `min_share` of each year's sales lines.

    The frequent-items sketch tracks `max_items` products and overestimates a count by at most
    3.5 / `max_items` of the year's lines. Per-task sketches are merged in two stages so that no
    single task has to merge all of a year's many thousands of sketches.
    """
    merge_sql = f"approx_top_k_combine(sketch, {max_items})"
    top_items = expr(
        f"approx_top_k_estimate({merge_sql}, {min(max_items, int(2 / min_share))})"
    )
    return (
        facts.where(is_sale())
        .dropna(subset=["stock_code", "date_id"])
        .withColumns(
            {"year": year("date_id"), "lane": spark_partition_id() % _MERGE_BUCKETS}
        )
        .groupBy("year", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(stock_code, {max_items}) AS sketch"),
            count("*").alias("lines"),
        )
        .groupBy("year")
        .agg(top_items.alias("leaders"), F.sum("lines").alias("total_lines"))
        .selectExpr(
            "year", "inline(leaders) AS (stock_code, line_estimate)", "total_lines"
        )
        .where(F.col("line_estimate") >= F.col("total_lines") * min_share)
    )


def estimate_order_value_quantiles(facts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate order value `PERCENTILES` per period, with relative rank error <= 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("value", probabilities, accuracy)
    return (
        facts.where(is_sale())
        .groupBy(year("date_id").alias("year"), "invoice_no")
        .agg(F.sum("revenue").alias("value"))
        .select("*", dates.explode_year_and_all_time())
        .groupBy("period", "invoice_no")
        .agg(total("value").alias("value"))
        .groupBy("period")
        .agg(count("*").alias("order_count"), quantiles.alias("values"))
        .select("*", explode(map_from_arrays(lit(list(PERCENTILES)), "values")))
        .selectExpr(
            "period", "key AS percentile", "order_count", "value AS order_value"
        )
    )


def approx_period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order, product and customer counts per period from stored sketches."""
    return estimate_period_counts(store_daily_sketches(Warehouse.trial(spark, folder)))


def approx_rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active customers over the trailing four weeks and year for each day."""
    return estimate_rolling_customers(Warehouse(spark, folder).facts())


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each year's most frequently sold products without counting every product."""
    return estimate_frequent_products(Warehouse(spark, folder).facts())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value to show skew that the mean hides."""
    return estimate_order_value_quantiles(Warehouse(spark, folder).facts())
