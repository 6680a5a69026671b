"""Parse CSV text against an explicit grammar, returning null for invalid input.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting,
and its casts trim and round. None of this is acceptable for deliveries, which use `STRICT`.
Plain CSV sources use `TOLERANT`, which also accepts common spreadsheet export formats.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CELL_WITH_BARE_QUOTES = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_INTEGER = r"\A[+-]?\d++\z"
_WHOLE_NUMBER = r"\A[+-]?(?=\.?\d)\d*+(?:\.0*+)?\z"
_WHOLE_PENCE = r"\A[+-]?(?=\.?\d)\d*+(?:\.\d{0,2}0*+)?\z"
_DECIMAL = r"\A[+-]?(?=\.?\d)\d*+(?:\.\d*+)?\z"

# The two strict timestamp formats: yyyy-MM-dd HH:mm:ss and M/d/yyyy H:mm.
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
_SHORT_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d)?\z"
_ANY_ISO_TIME = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d++)?)?)?\z"


def split_cells(line: Column, cell: str = _CELL) -> Column:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({cell}),"), 1)
    is_unquoted = ~line.contains('"')
    is_well_formed = line.rlike(rf"\A{cell}(?:,{cell})*+\z")
    return when(is_unquoted, F.split(line, ",")).when(is_well_formed, quoted_cells)


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a cell, returning null if it is empty."""
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def parse_quantity(text: Column) -> Column:
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_whole_number(text: Column) -> Column:
    """Like `parse_quantity`, but also accept an all-zero fractional part, such as `3.0`."""
    return when(
        text.rlike(_WHOLE_NUMBER), text.try_cast("decimal(10,0)").try_cast("int")
    )


def parse_price(text: Column) -> Column:
    """Parse a plain decimal that fits decimal(10,2) without rounding."""
    return when(text.rlike(_WHOLE_PENCE), text.try_cast("decimal(10,2)"))


def parse_rounded_price(text: Column) -> Column:
    """Parse a plain decimal as decimal(10,2), rounding half away from zero. Overflow is null."""
    return when(text.rlike(_DECIMAL), text.try_cast("decimal(10,2)"))


def parse_time(text: Column) -> Column:
    iso_text = when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_MONTH_FIRST_TIME),
        regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00"),
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_short_time(text: Column) -> Column:
    """Like `parse_time`, but also accept ISO dates and ISO timestamps without seconds."""
    short_timestamp = when(text.rlike(_SHORT_ISO_TIME), text.try_cast("timestamp_ntz"))
    return short_timestamp.otherwise(parse_time(text))


def parse_any_time(text: Column) -> Column:
    """Parse a year- or month-first date with optional time, seconds and fractional seconds."""
    iso_text = regexp_replace(trim(text), r"\A(\d\d?)/(\d\d?)/(\d{4})\b", "$3-$1-$2")
    return when(iso_text.rlike(_ANY_ISO_TIME), iso_text.try_cast("timestamp_ntz"))


def first_parse_error(raw_columns: Mapping[str, Column]) -> Column:
    """Return `invalid_<name>` for the first column whose non-null raw value parsed to null."""
    failures = {
        name: isnull(name) & raw.isNotNull() for name, raw in raw_columns.items()
    }
    return coalesce(
        *(when(failed, f"invalid_{name}") for name, failed in failures.items())
    )


@dataclass(frozen=True)
class CsvDialect:
    """Rules for splitting a line into cells and parsing its non-string fields."""

    split: Callable[[Column], Column]
    parsers: Mapping[str, Callable[[Column], Column]]


STRICT = CsvDialect(
    split_cells,
    {"quantity": parse_quantity, "price": parse_price, "invoice_date": parse_time},
)
TOLERANT = CsvDialect(
    partial(split_cells, cell=_CELL_WITH_BARE_QUOTES),
    {
        "quantity": lambda text: parse_whole_number(trim(text)),
        "price": lambda text: parse_rounded_price(trim(text)),
        "invoice_date": parse_any_time,
    },
)
