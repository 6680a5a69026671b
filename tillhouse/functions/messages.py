"""Alert message templates and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    format_number,
    format_string,
    lit,
)

# Message templates for margin and demand alerts.
MARGIN_MESSAGE_TEMPLATE = (
    "Product %s (%s) margin dropped from %s%% to %s%% week over week. "
    "Consider reviewing pricing, discounting, or supplier cost for this item."
)
DEMAND_MESSAGE_TEMPLATE = (
    "Product %s (%s) is forecast to generate £%s next week, "
    "a %s%% change from its recent four-week average. "
    "Model confidence: %s%%. Review demand, stock, and promotion plans."
)
NOT_AVAILABLE = "n/a"


def format_decimal(value: Column, scale: int) -> Column:
    """Format a decimal to `scale` places, with half-even rounding and no negative zero."""
    return coalesce(bround(value, scale).cast("string"), lit(NOT_AVAILABLE))


def margin_message() -> Column:
    return format_string(
        MARGIN_MESSAGE_TEMPLATE,
        "stock_code",
        "description",
        format_decimal(col("prior_margin_pct"), 1),
        format_decimal(col("recent_margin_pct"), 1),
    )


def demand_message() -> Column:
    return format_string(
        DEMAND_MESSAGE_TEMPLATE,
        "stock_code",
        "description",
        format_number(bround("forecast_revenue", 0), 0),
        format_decimal(col("expected_change_pct"), 1),
        format_decimal(col("confidence_score") * 100, 0),
    )
