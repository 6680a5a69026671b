"""Column expressions for the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tillhouse.functions.lines import GUEST
from tillhouse.functions.money import MONEY


def is_sale() -> Column:
    """True if the row is a sale. A null `is_return` counts as neither a sale nor a return."""
    return expr("is_return = false")


def is_registered() -> Column:
    """True if the customer is not the shared guest account."""
    return col("customer_id") != GUEST


def profit_at_cost(unit_cost_col: str) -> Column:
    """Compute the row's profit using the unit cost in `unit_cost_col`."""
    return (col("revenue") - col(unit_cost_col) * col("quantity")).cast(MONEY)


def customer_segment(order_count_col: str = "order_count") -> Column:
    return when(col(order_count_col) > 1, "repeat").otherwise("one_time")


def sale_invoice_no() -> Column:
    """Return the invoice number for sales, otherwise null. Used to count orders."""
    return when(is_sale(), col("invoice_no"))


def sale_stock_code() -> Column:
    """Return the stock code for sales, otherwise null. Used to count active products."""
    return when(is_sale(), col("stock_code"))


def registered_customer_id() -> Column:
    """Return the customer ID, or null for guests. Used to count customers, including on returns."""
    return when(is_registered(), col("customer_id"))
