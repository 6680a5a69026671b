"""Sales by country and by month, quarter, year and all time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import dates
from tillhouse.functions.facts import is_sale, sale_invoice_no, registered_customer_id
from tillhouse.functions.lines import UNSPECIFIED_COUNTRY
from tillhouse.functions.money import total, total_or_zero
from tillhouse.operators.periods import count_distinct_values, collect_distinct_values
from tillhouse.sources.schemas import DIM_LOCATION
from tillhouse.sources.warehouse import Warehouse


def roll_up_by_country(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute sums and exact distinct counts of dated facts by country and period.

    Facts are pre-aggregated by month before being exploded into periods.
    """
    dated = facts.where("date_id IS NOT NULL")
    grain = ["location_id", dates.month_start().alias("month")]
    sum_exprs = {
        "net_revenue": total("revenue"),
        "net_profit": total("profit"),
        "gross_revenue": total("revenue", is_sale()),
        "weekend_revenue": total("revenue", is_sale() & dates.is_weekend()),
    }
    distinct_cols = {
        "orders": sale_invoice_no(),
        "registered_customers": registered_customer_id(),
    }

    def with_country_and_period(monthly: DataFrame) -> DataFrame:
        label_fns = (dates.month_label, dates.quarter_label, dates.year_label)
        return (
            monthly.join(locations, "location_id", "left")
            .fillna({"country": UNSPECIFIED_COUNTRY})
            .withColumn(
                "period", dates.explode_periods(*(fn("month") for fn in label_fns))
            )
        )

    keys = ["country", "period"]
    monthly = dated.groupBy(grain).agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    sums = (
        with_country_and_period(monthly)
        .groupBy(keys)
        .agg(*(total_or_zero(name).alias(name) for name in sum_exprs))
    )
    distinct_values = with_country_and_period(
        collect_distinct_values(dated, grain, distinct_cols)
    )
    counts = count_distinct_values(distinct_values, keys, list(distinct_cols))
    return sums.join(counts, keys, "left").fillna(0, subset=list(distinct_cols))


def country_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, orders and customers for each country and calendar period."""
    warehouse = Warehouse(spark, folder)
    return roll_up_by_country(warehouse.facts(), warehouse.read(DIM_LOCATION))
