"""Weekly sales per product, used as the input to every forecast.

All products share one calendar of weeks starting on Monday, numbered from 1. Weeks without sales
are zero-filled. The week of the latest fact is treated as incomplete, even on a Sunday, and is
excluded from training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import day_literal, get_week_start, week_start
from tillhouse.functions.facts import sale_stock_code
from tillhouse.functions.money import to_pence, to_pounds
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import DIM_PRODUCT
from tillhouse.sources.warehouse import Warehouse

# A product is active if its revenue over this many trailing weeks is positive.
ACTIVITY_WEEKS = 4


@dataclass(frozen=True)
class WeeklyHistory:
    """Sales for the completed weeks of all products in the product dimension.

    Attributes:
        sales: One row per product and week with sales: `stock_code`, `week_no`, revenue in
            `pence`, and `units`.
        first_week: The Monday of week 1.
        weeks: The number of calendar weeks from the first to the last week with sales.
        latest_day: The latest date across all facts.
    """

    sales: DataFrame
    first_week: date | None
    weeks: int
    latest_day: date | None

    @classmethod
    def from_facts(cls, facts_df: DataFrame, products_df: DataFrame) -> WeeklyHistory:
        """Build the history from a materialized weekly aggregate, scanning the facts only once."""
        weekly_df = materialize(
            facts_df.where("date_id IS NOT NULL")
            .groupBy(sale_stock_code().alias("stock_code"), week_start().alias("week"))
            .agg(
                to_pence(F.sum("revenue")).alias("pence"),
                F.sum("quantity").alias("units"),
                F.max("date_id").alias("last_day"),
            )
            .join(
                products_df.selectExpr("stock_code", "true AS is_known"),
                "stock_code",
                "left",
            )
        )
        latest_day, sales_weeks = weekly_df.selectExpr(
            "max(last_day)", "collect_set(week) FILTER (WHERE is_known)"
        ).first()
        completed = [week for week in sales_weeks if week < get_week_start(latest_day)]
        first = min(completed, default=None)
        last = max(completed, default=None)
        week_no = (datediff("week", day_literal(first)) / 7 + 1).cast("int")
        sales_df = weekly_df.where(
            col("is_known") & (col("week") <= day_literal(last))
        ).select("stock_code", week_no.alias("week_no"), "pence", "units")
        return cls(
            sales_df,
            first,
            (last - first).days // 7 + 1 if completed else 0,
            latest_day,
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> WeeklyHistory:
        return cls.from_facts(warehouse.facts(), warehouse.read(DIM_PRODUCT))

    @property
    def last_week(self) -> date | None:
        return self.first_week and self.first_week + timedelta(weeks=self.weeks - 1)

    @property
    def current_week(self) -> date | None:
        return self.latest_day and get_week_start(self.latest_day)

    @property
    def forecast_week(self) -> date | None:
        """The Monday of the week after `current_week`."""
        return self.current_week and self.current_week + timedelta(weeks=1)

    def week_start(self) -> Column:
        """Return the Monday of `week_no`."""
        return date_add(day_literal(self.first_week), expr("7 * (week_no - 1)"))

    def is_active(self) -> Column:
        """Return an aggregate predicate on `sales` for products active as of the last week."""
        return expr(
            f"sum(pence) FILTER (WHERE week_no > {self.weeks - ACTIVITY_WEEKS}) > 0"
        )

    def series(
        self,
        having: Column | None = None,
        min_weeks: int = 1,
        measures: Sequence[str] = ("pence",),
    ) -> DataFrame:
        """Return one row per product, with each measure as a dense array of weekly values.

        Array size is bounded by the calendar length, so best-selling products do not cause skew.
        `having` is an aggregate predicate that filters products. The result is empty if the
        calendar is shorter than `min_weeks`.
        """
        sales_df = self.sales if self.weeks >= min_weeks else self.sales.limit(0)
        sold = sort_array(collect_list(struct("week_no", *measures)))
        return (
            sales_df.groupBy("stock_code")
            .agg(
                sold.alias("sold"),
                (lit(True) if having is None else having).alias("is_wanted"),
            )
            .where("is_wanted")
            .select(
                "stock_code",
                *(self._without_gaps(name).alias(name) for name in measures),
            )
        )

    def _without_gaps(self, measure: str) -> Column:
        """Convert the sparse `sold` array to a dense `measure` array, zero-filling the gaps."""
        return expr(f"""
            flatten(zip_with(sold, array_prepend(sold.week_no, 0), (week, previous) -> if(
                week IS NULL,
                array_repeat(0L, {self.weeks} - previous),
                array_append(array_repeat(0L, week.week_no - previous - 1), week.{measure}))))
        """)


def load_weekly_history(spark: SparkSession, folder: str) -> WeeklyHistory:
    """Load the weekly history from the warehouse in `folder`."""
    return WeeklyHistory.of(Warehouse(spark, folder))


def explode_weeks(df: DataFrame, first: int, last: int) -> DataFrame:
    """Repeat each product's series for every `week_no` from `first` to `last`, inclusive."""
    weeks = sequence(lit(first), lit(max(first, last)))
    return (df if first <= last else df.limit(0)).withColumn("week_no", explode(weeks))


def lag_weeks(offset: int, measure: str = "pence") -> Column:
    """Return the series value `offset` weeks before `week_no`, or zero if out of range."""
    return expr(_lag_sql(offset, measure))


def sum_lagged_weeks(offsets: Sequence[int], measure: str = "pence") -> Column:
    """Sum `lag_weeks` over the given offsets."""
    return expr(" + ".join(_lag_sql(offset, measure) for offset in offsets))


def _lag_sql(offset: int, measure: str) -> str:
    return f"coalesce(get({measure}, week_no - ({offset + 1})), 0L)"


def densify_weekly_series(history: WeeklyHistory) -> DataFrame:
    """Return one row per product and week, with its trailing average and derived `is_active`."""
    trailing = when(
        col("week_no") >= ACTIVITY_WEEKS, sum_lagged_weeks(range(ACTIVITY_WEEKS))
    )
    return explode_weeks(history.series(), 1, history.weeks).select(
        "stock_code",
        history.week_start().alias("week_start"),
        "week_no",
        to_pounds(lag_weeks(0)).alias("revenue"),
        to_pounds(trailing * (100 // ACTIVITY_WEEKS), scale=4).alias("four_week_avg"),
        coalesce(trailing > 0, lit(False)).alias("is_active"),
    )


def weekly_sku_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales revenue per known product and completed week, omitting weeks without sales."""
    warehouse = Warehouse(spark, folder)
    history = WeeklyHistory.of(warehouse)
    return history.sales.join(warehouse.read(DIM_PRODUCT), "stock_code").select(
        "stock_code",
        history.week_start().alias("week_start"),
        "description",
        day_literal(history.current_week).alias("current_week"),
        to_pounds("pence").alias("revenue"),
    )


def weekly_series_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled weekly revenue for all products on a shared calendar."""
    return densify_weekly_series(load_weekly_history(spark, folder))
