"""Classification and forecasting of products with intermittent demand.

Classification follows Syntetos, Boylan and Croston (2005); forecasts use Croston's method (1972).
A *demand week* is one with positive revenue.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, expr, lit, struct, when

from tillhouse.functions.money import quotient
from tillhouse.plans.forecast.baseline import squared
from tillhouse.plans.forecast.history import WeeklyHistory, load_weekly_history

# Inclusive thresholds for infrequent demand (mean demand interval) and for highly variable
# demand (squared coefficient of variation).
INTERMITTENT_INTERVAL_THRESHOLD = Decimal("1.32")
SQUARED_CV_THRESHOLD = Decimal("0.49")

SMOOTHING_RATE = 0.1


def classify_demand(history: WeeklyHistory) -> DataFrame:
    """Classify each product by the frequency and variability of demand since its first sale."""
    scaled_variance = col("demand_weeks") * col("squares") - squared("total")
    squared_cv = F.round(quotient(scaled_variance, squared("total")), 4).cast(
        "decimal(12,4)"
    )
    is_infrequent = col("span") >= col("demand_weeks") * lit(
        INTERMITTENT_INTERVAL_THRESHOLD
    )
    is_variable = col("squared_cv") >= lit(SQUARED_CV_THRESHOLD)
    pattern = (
        when(is_infrequent & is_variable, "lumpy")
        .when(is_infrequent, "intermittent")
        .when(is_variable, "erratic")
        .otherwise("smooth")
    )
    return (
        history.sales.where("pence > 0")
        .groupBy("stock_code")
        .agg(
            count("*").cast("int").alias("demand_weeks"),
            (history.weeks + 1 - F.min("week_no")).alias("span"),
            F.sum("pence").alias("total"),
            F.sum(squared("pence")).alias("squares"),
        )
        .withColumn("mean_interval", expr("span / demand_weeks"))
        .withColumn("squared_cv", squared_cv)
        .withColumn("pattern", pattern)
        .select("stock_code", "demand_weeks", "mean_interval", "squared_cv", "pattern")
    )


def forecast_croston(
    history: WeeklyHistory, alpha: float = SMOOTHING_RATE
) -> DataFrame:
    """Forecast weekly revenue as smoothed demand size divided by smoothed demand interval."""

    def build_state(size: Column, interval: Column, week: Column) -> Column:
        return struct(
            size.alias("size"), interval.cast("double").alias("gap"), week.alias("week")
        )

    def update_state(state: Column, demand: Column) -> Column:
        size = state["size"] + alpha * (demand["revenue"] - state["size"])
        interval = state["gap"] + alpha * (
            demand["week_no"] - state["week"] - state["gap"]
        )
        return build_state(size, interval, demand["week_no"])

    demands = col("demands")
    first, second = demands[0], demands[1]
    initial_state = build_state(
        first["revenue"], second["week_no"] - first["week_no"], first["week_no"]
    )
    return (
        history.sales.where("pence > 0")
        .groupBy("stock_code")
        .agg(
            expr(
                "sort_array(collect_list(struct(week_no, pence / 100 AS revenue))) AS demands"
            )
        )
        .where(F.size(demands) >= 2)
        .withColumn(
            "final",
            aggregate(
                F.slice(demands, 2, F.size(demands)), initial_state, update_state
            ),
        )
        .selectExpr(
            "stock_code",
            "size(demands) AS demand_weeks",
            "final.size AS demand_size",
            "final.gap AS demand_interval",
            "final.size / final.gap AS forecast_revenue",
        )
    )


def demand_pattern_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    return classify_demand(load_weekly_history(spark, folder))


def intermittent_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weekly revenue for each product with at least two demand weeks."""
    return forecast_croston(load_weekly_history(spark, folder))
