"""Load watermark: the latest source date known to be loaded."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from tillhouse.functions.dates import DayRange
from tillhouse.operators.frames import get_max_value, create_literal_df
from tillhouse.sources.schemas import ETL_CONTROL
from tillhouse.sources.warehouse import Warehouse


def read_mark(warehouse: Warehouse) -> date | None:
    """Return the stored watermark, or None if nothing has been loaded."""
    return get_max_value(
        warehouse.table(ETL_CONTROL).read_or_empty(), "last_loaded_date"
    )


def write_watermark(warehouse: Warehouse, watermark: date | None) -> None:
    """Write the watermark. All facts up to that date must already be written."""
    watermark_df = create_literal_df(
        warehouse.spark, [{"last_loaded_date": watermark}], "last_loaded_date date"
    )
    warehouse.table(ETL_CONTROL).replace(watermark_df)


def get_pending_ranges(
    watermark: date | None, source_dates: Collection[date], chunk_days: int = 0
) -> list[DayRange]:
    """Split the dates after the watermark, up to the last source date, into `chunk_days` ranges.

    A `chunk_days` of 0 gives a single range. Ranges are contiguous, so a load that resumes from
    the watermark of any range continues with the same boundaries. A range may contain no lines.
    """
    if not source_dates:
        return []
    first_ordinal = (
        min(source_dates).toordinal()
        if watermark is None
        else watermark.toordinal() + 1
    )
    last_ordinal = max(source_dates).toordinal()
    range_days = (
        chunk_days if chunk_days > 0 else max(last_ordinal - first_ordinal + 1, 1)
    )
    return [
        DayRange(
            date.fromordinal(start),
            date.fromordinal(min(start + range_days - 1, last_ordinal)),
        )
        for start in range(first_ordinal, last_ordinal + 1, range_days)
    ]
