"""Helpers for dates, Monday-based weeks and reporting periods, independent of session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    explode,
    expr,
    lit,
    lpad,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
)

ALL_TIME = "all"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def of_year(cls, year: int) -> DayRange:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def of_month(cls, day: date) -> DayRange:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds(self, column: str = "date_id") -> Column:
        """Return a range predicate with literal bounds, allowing Parquet predicate pushdown."""
        return col(column).between(day_literal(self.first), day_literal(self.last))


Days = DayRange | Sequence[date]


def day_literal(day: date | None) -> Column:
    """Return a date literal. None becomes null, so comparisons against it match no rows."""
    return lit(day and day.isoformat()).cast("date")


def time_literal(timestamp: datetime | None) -> Column:
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def week_start(day: Column | str = "date_id") -> Column:
    return trunc(day, "week")


def month_start(day: Column | str = "date_id") -> Column:
    return trunc(day, "month")


def is_weekend(day: Column | str = "date_id") -> Column:
    return weekday(day) >= 5


def explode_periods(*labels: Column) -> Column:
    """Explode each row into one row per period label, plus an all-time row."""
    return explode(array(*labels, lit(ALL_TIME)))


def explode_year_and_all_time() -> Column:
    """Explode each row into one row for its `year`, if not null, plus an all-time row."""
    labels = f"if(year IS NULL, array('{ALL_TIME}'), array(string(year), '{ALL_TIME}'))"
    return expr(f"explode({labels})").alias("period")


def year_label(day: str) -> Column:
    return F.year(day).cast("string")


def quarter_label(day: str) -> Column:
    return concat(year_label(day), lit("-Q"), quarter(day))


def month_label(day: str) -> Column:
    return concat(year_label(day), lit("-"), lpad(month(day).cast("string"), 2, "0"))


def calendar_attributes(day: str = "date_id") -> dict[str, Column]:
    """Return the date dimension columns, with English names and ISO 8601 week numbers."""
    return {
        "year": F.year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week": weekofyear(day),
        "day_of_week": date_format(day, "EEEE"),
        "is_weekend": is_weekend(day),
    }
