"""Load and compare saved forecast runs, and score them against actual sales."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnull, when

from tillhouse.functions.dates import DayRange, day_literal
from tillhouse.functions.facts import is_sale
from tillhouse.functions.money import MONEY, or_zero, percent, percent_change, total
from tillhouse.sources.schemas import COMPLETED, FORECAST_RUN, FORECAST_SALES, HIGH_RISK
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SavedForecast:
    """A completed run. If no run exists, the DataFrames are empty and the other fields are None."""

    header: DataFrame
    rows: DataFrame
    run_id: int | None = None
    training_end_week: date | None = None
    week: date | None = None

    def risks(self, products_df: DataFrame) -> DataFrame:
        """Return the high-risk rows for products in `products_df`, with their `description`."""
        high_risk_df = self.rows.where(col("risk_level") == HIGH_RISK)
        return high_risk_df.join(
            products_df.select("stock_code", "description"), "stock_code"
        )


def load_latest_forecasts(warehouse: Warehouse, count: int) -> list[SavedForecast]:
    """Load the latest `count` completed runs, newest first, padding with empty forecasts.

    Missing tables are treated as empty.
    """
    headers_df = warehouse.table(FORECAST_RUN).read_or_empty()
    forecasts_df = warehouse.table(FORECAST_SALES).read_or_empty()
    latest_runs = (
        headers_df.where(col("status") == COMPLETED)
        .orderBy(desc("created_at"), desc("forecast_run_id"))
        .select("forecast_run_id", "training_end_week", "forecast_week")
        .take(count)
    )
    runs = []
    for run in latest_runs:
        in_run = col("forecast_run_id") == run.forecast_run_id
        runs.append(
            SavedForecast(headers_df.where(in_run), forecasts_df.where(in_run), *run)
        )
    return runs + [SavedForecast(headers_df.limit(0), forecasts_df.limit(0))] * (
        count - len(runs)
    )


def load_latest_forecast(warehouse: Warehouse) -> SavedForecast:
    return load_latest_forecasts(warehouse, 1)[0]


def compare_runs(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare each product's forecast revenue and risk level between two runs."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "stock_code",
            col("forecast_revenue").cast(MONEY).alias(f"{prefix}_revenue"),
            (col("risk_level") == HIGH_RISK).alias(f"{prefix}_risk"),
        )

    change_type = (
        when(isnull("previous_risk"), "new")
        .when(isnull("current_risk"), "dropped")
        .when(col("current_risk") == col("previous_risk"), "same_risk")
        .when(col("current_risk"), "risk_raised")
        .otherwise("risk_cleared")
    )
    return (
        select_with_prefix(previous_df, "previous")
        .join(select_with_prefix(current_df, "current"), "stock_code", "full")
        .select(
            "stock_code",
            "previous_revenue",
            "current_revenue",
            percent_change("current_revenue", "previous_revenue").alias("revision_pct"),
            change_type.alias("movement"),
        )
    )


def score_runs(
    runs_df: DataFrame, forecasts_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Compute each run's WAPE and interval coverage against actual sales in its forecast week."""
    runs_df = runs_df.select("forecast_run_id", "forecast_week")
    forecast_days_df = (
        runs_df.select("forecast_week")
        .distinct()
        .withColumn(
            "date_id", expr("explode(sequence(forecast_week, forecast_week + 6))")
        )
    )
    actuals_df = (
        facts_df.where(is_sale())
        .join(forecast_days_df, "date_id")
        .groupBy("forecast_week", "stock_code")
        .agg(total("revenue").alias("actual"))
    )
    is_covered = col("actual").between(col("lower_revenue"), col("upper_revenue"))
    abs_error = F.sum(F.abs(col("actual") - col("forecast_revenue")))
    return (
        forecasts_df.drop("forecast_week")
        .join(runs_df, "forecast_run_id")
        .join(actuals_df, ["forecast_week", "stock_code"], "left")
        .withColumn("actual", or_zero("actual"))
        .groupBy("forecast_run_id", "forecast_week")
        .agg(
            F.count("*").alias("scored_skus"),
            total("forecast_revenue").alias("forecast_total"),
            total("actual").alias("actual_total"),
            percent(abs_error, F.sum(F.abs("actual"))).alias("wape_pct"),
            percent(count_if(is_covered), F.count("*")).alias("coverage_pct"),
        )
    )


def forecast_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return revisions, new and dropped products, and risk changes between the last two runs."""
    current, previous = load_latest_forecasts(Warehouse(spark, folder), 2)
    return compare_runs(previous.rows, current.rows)


def stored_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy metrics for every completed run whose forecast week has ended."""
    warehouse = Warehouse(spark, folder)
    as_of = warehouse.latest_day()
    has_ended = col("forecast_week") <= day_literal(
        as_of and as_of - timedelta(weeks=1)
    )
    runs_df = warehouse.read(FORECAST_RUN).where(
        (col("status") == COMPLETED) & has_ended
    )
    first_week = runs_df.agg(F.min("forecast_week")).first()[0]
    facts_df = warehouse.facts(first_week and DayRange(first_week, as_of))
    return score_runs(runs_df, warehouse.read(FORECAST_SALES), facts_df)
