"""Map a source's column headers to the eight required source fields."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    expr,
    lit,
    transform,
    translate,
    try_element_at,
)

from tillhouse.sources.schemas import SOURCE_FIELDS

# Aliases of the source fields, after trimming, lowercasing and replacing spaces with '_'.
HEADER_SYNONYMS = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "customerid": "customer_id",
    "invoicedate": "invoice_date",
    "unitprice": "price",
}

_WHITESPACE = " \t\r\n"


class MissingColumnError(ValueError):
    """Raised when a source is missing one of the eight required fields."""

    def __init__(self, column: str, source: str):
        super().__init__(f"{source} has no column for {column}")
        self.column = column


def normalise_header(header: str) -> str:
    """Normalise a header and resolve any known alias to its source field name."""
    name = header.strip(_WHITESPACE).lower().replace(" ", "_")
    return HEADER_SYNONYMS.get(name, name)


def columns_by_field(rows: DataFrame, source: str) -> dict[str, Column]:
    """Map normalised field names to columns, keeping the first of any duplicates.

    Raises `MissingColumnError` if a required field is missing.
    """
    columns: dict[str, Column] = {}
    for header in rows.columns:
        columns.setdefault(
            normalise_header(header), rows[f"`{header.replace('`', '``')}`"]
        )
    for name in SOURCE_FIELDS:
        if name not in columns:
            raise MissingColumnError(name, source)
    return columns


def with_positions(rows: DataFrame, headers: Column) -> DataFrame:
    """Add a `positions` struct with each field's 1-based index in `headers`, or 0 if missing."""
    synonyms = create_map(
        *(lit(name) for pair in HEADER_SYNONYMS.items() for name in pair)
    )

    def normalise(header: Column) -> Column:
        trimmed = btrim(header, lit(_WHITESPACE))
        name = translate(trimmed, f"{ascii_uppercase} ", f"{ascii_lowercase}_")
        return coalesce(try_element_at(synonyms, name), name)

    indices = ", ".join(
        f"int(array_position(names, '{name}')) AS {name}" for name in SOURCE_FIELDS
    )
    return (
        rows.withColumn("names", transform(headers, normalise))
        .withColumn("positions", expr(f"struct({indices})"))
        .drop("names")
    )


def first_missing_field() -> Column:
    """Return the first source field marked missing in `positions`, or null if all are present."""
    cases = " ".join(
        f"WHEN positions.{name} = 0 THEN '{name}'" for name in SOURCE_FIELDS
    )
    return expr(f"CASE {cases} END")


def get_field_value(field: str) -> Column:
    """Look up a field's value in the `cells` array using its index in `positions`."""
    return expr(f"get(cells, positions.{field} - 1)")
