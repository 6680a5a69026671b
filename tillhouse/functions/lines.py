"""Validation, normalisation, key generation and cost estimation for source invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    isnull,
    lit,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from tillhouse.functions.money import MONEY, quotient

# Defaults for a null customer, description and country, and the invoice prefix for returns.
GUEST = "GUEST"
UNKNOWN_DESCRIPTION = "UNKNOWN"
UNSPECIFIED_COUNTRY = "Unspecified"
RETURN_PREFIX = "C"

# Bounds on a product's estimated cost, as percentages of its median price.
MIN_COST_PCT = 40
MAX_COST_PCT = 70

IDENTIFYING_FIELDS = ("invoice_no", "stock_code", "invoice_date")

_FIELD_SEPARATOR = "\x1f"
_DIGEST_LENGTH = 32
_MAX_HASH_VALUE = 0xFFFFFFFF


def is_priced() -> Column:
    """True if the line has the positive price and non-null quantity needed to compute revenue."""
    return expr("price IS NOT NULL AND price > 0 AND quantity IS NOT NULL")


def is_loadable() -> Column:
    """True if the line is priced and has an invoice number, stock code and invoice date."""
    return is_priced() & expr(
        " AND ".join(f"{name} IS NOT NULL" for name in IDENTIFYING_FIELDS)
    )


def missing_values() -> Column:
    """Count the identifying fields that are null."""
    return expr(" + ".join(f"int({name} IS NULL)" for name in IDENTIFYING_FIELDS))


def rejection_reason() -> Column:
    """Return the reason for the first failed validation check, or null if the line is valid."""
    return (
        when(isnull("price"), "missing_price")
        .when(isnull("quantity"), "missing_quantity")
        .when(col("price") <= 0, "price_not_positive")
        .when(missing_values() > 0, "missing_required_value")
    )


def is_return() -> Column:
    """True if the invoice number has the return prefix, regardless of the quantity's sign."""
    return coalesce(col("invoice_no").startswith(RETURN_PREFIX), lit(False))


def is_unmarked_negative() -> Column:
    """True if the quantity is negative but the invoice is not marked as a return."""
    return (col("quantity") < 0) & ~is_return()


def invoice_day() -> Column:
    return col("invoice_date").cast("date")


def line_revenue() -> Column:
    return (col("price") * col("quantity")).cast(MONEY)


def normalised_fields() -> dict[str, Column]:
    """Fill nulls in optional fields and strip the '.0' that spreadsheets add to customer IDs."""
    return {
        "description": coalesce("description", lit(UNKNOWN_DESCRIPTION)),
        "customer_id": coalesce(replace("customer_id", lit(".0")), lit(GUEST)),
        "country": coalesce("country", lit(UNSPECIFIED_COUNTRY)),
    }


def line_digest() -> Column:
    """Hash the eight fields of a normalised line. Duplicate lines have the same digest."""
    # Date formatting would apply the session time zone and shift timestamps in a DST gap.
    truncated_timestamp = substring_index(col("invoice_date").cast("string"), ".", 1)
    hash_input = concat_ws(
        _FIELD_SEPARATOR,
        "invoice_no",
        "stock_code",
        "description",
        col("quantity").cast("string"),
        truncated_timestamp,
        col("price").cast("string"),
        "customer_id",
        "country",
    )
    return substring(sha2(hash_input, 256), 1, _DIGEST_LENGTH)


def row_key() -> Column:
    """Build the row key from the line's `digest` and its `duplicate_ordinal` among duplicates."""
    return concat_ws("-", "digest", col("duplicate_ordinal").cast("string"))


def _cost_factor() -> Column:
    """Derive the cost factor from a hash of the stock code, scaled by `100 * _MAX_HASH_VALUE`."""
    hash_value = conv(substring(sha2("stock_code", 256), 1, 8), 16, 10).cast("bigint")
    return hash_value * (MAX_COST_PCT - MIN_COST_PCT) + MIN_COST_PCT * _MAX_HASH_VALUE


def cost_factor() -> Column:
    """Return an arbitrary but deterministic cost-to-price ratio for the product."""
    return _cost_factor() / (100.0 * _MAX_HASH_VALUE)


def estimated_cost(median_price_col: str = "median_price") -> Column:
    """Multiply the median price by the cost factor and round to the nearest penny."""
    unrounded_cost = quotient(
        col(median_price_col) * _cost_factor(), lit(100 * _MAX_HASH_VALUE)
    )
    return F.round(unrounded_cost, 2).cast("decimal(10,2)")
