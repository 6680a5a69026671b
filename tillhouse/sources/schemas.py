"""Schema definitions for the source data and the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tillhouse.functions.money import MONEY


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def build_cast_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that select the given columns and cast them to their declared types."""
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, and the values generated for columns omitted on write.

    Attributes:
        columns: Column names and types, as they appear in a plain Parquet export of the table.
        widened: Wider types for the rows that jobs write, where a large business's counts or
            amounts would overflow the exported type.
        key: The key column that `Table.update` uses to match the rows it replaces.
        serial: A surrogate key column. Generated values exceed all existing ones and may have gaps.
        stamped: An audit column populated with the write timestamp.
        defaults: Constant default values by column name.
        dated_by: A date column; rows are partitioned by its month and sorted by it.
        of_stream: Whether the table is tied to a streaming checkpoint. Trial runs start without
            such tables.
    """

    name: str
    columns: Mapping[str, str]
    widened: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    serial: str | None = None
    stamped: str | None = None
    defaults: Mapping[str, Any] = field(default_factory=dict)
    dated_by: str | None = None
    of_stream: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.widened}


# The eight required source fields. Their order determines which missing field is reported first.
SOURCE_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "decimal(10,2)",
    "customer_id": "string",
    "country": "string",
}

INVOICE_LINES = TableSpec(
    "invoice_lines", {"row_no": "bigint", "sheet": "string", **SOURCE_FIELDS}
)

LANDING_LINES = TableSpec(
    "landing_lines", {"file_name": "string", "line_no": "bigint", "content": "binary"}
)

WORKBOOK_FILES = TableSpec(
    "workbook_files", {"file_name": "string", "content": "binary"}
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "stock_code": "string",
        "description": "string",
        "unit_cost": "decimal(10,2)",
        "first_seen_date": "date",
    },
    key="stock_code",
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {"customer_id": "string", "country": "string", "first_order_date": "date"},
)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
)

DIM_LOCATION = TableSpec(
    "dim_location", {"location_id": "bigint", "country": "string"}, serial="location_id"
)

FACT_SALES = TableSpec(
    "fact_sales",
    {
        "sales_id": "bigint",
        "invoice_no": "string",
        "stock_code": "string",
        "customer_id": "string",
        "date_id": "date",
        "location_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "unit_cost": "decimal(10,2)",
        "revenue": "decimal(12,2)",
        "profit": "decimal(12,2)",
        "is_return": "boolean",
        "source_row_key": "string",
        "loaded_at": "timestamp_ntz",
    },
    widened={"revenue": MONEY, "profit": MONEY},
    serial="sales_id",
    stamped="loaded_at",
    defaults={"is_return": False},
    dated_by="date_id",
)

ETL_CONTROL = TableSpec(
    "etl_control", {"id": "bigint", "last_loaded_date": "date"}, defaults={"id": 1}
)

_RUN_COUNTS = (
    "source_rows",
    "clean_rows",
    "candidate_fact_rows",
    "inserted_fact_rows",
    "rejected_rows",
)

ETL_RUN_LOG = TableSpec(
    "etl_run_log",
    {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "source_path": "string",
        **dict.fromkeys(_RUN_COUNTS, "int"),
        "last_source_date": "date",
        "error_message": "string",
    },
    widened=dict.fromkeys(_RUN_COUNTS, "bigint"),
    serial="run_id",
    stamped="started_at",
)

ETL_QUALITY_CHECK = TableSpec(
    "etl_quality_check",
    {
        "quality_check_id": "bigint",
        "run_id": "bigint",
        "check_name": "string",
        "status": "string",
        "observed_value": "int",
        "details": "string",
        "checked_at": "timestamp_ntz",
    },
    widened={"observed_value": "bigint"},
    serial="quality_check_id",
    stamped="checked_at",
)

FORECAST_RUN = TableSpec(
    "forecast_run",
    {
        "forecast_run_id": "bigint",
        "created_at": "timestamp_ntz",
        "model_name": "string",
        "training_end_week": "date",
        "forecast_week": "date",
        "backtest_wape": "decimal(8,4)",
        "sku_count": "int",
        "status": "string",
    },
    widened={"backtest_wape": "decimal(24,4)"},
    stamped="created_at",
    defaults={"status": "completed"},
)

_FORECAST_AMOUNTS = (
    "forecast_revenue",
    "lower_revenue",
    "upper_revenue",
    "prior_four_week_avg",
)

FORECAST_SALES = TableSpec(
    "forecast_sales",
    {
        "forecast_run_id": "bigint",
        "stock_code": "string",
        "forecast_week": "date",
        **dict.fromkeys(_FORECAST_AMOUNTS, "decimal(12,2)"),
        "expected_change_pct": "decimal(8,2)",
        "risk_level": "string",
        "confidence_score": "decimal(5,4)",
    },
    widened=dict.fromkeys((*_FORECAST_AMOUNTS, "expected_change_pct"), MONEY),
    defaults={"risk_level": "normal"},
)

ALERT_LOG = TableSpec(
    "alert_log",
    {
        "alert_id": "bigint",
        "triggered_at": "timestamp_ntz",
        "alert_type": "string",
        "stock_code": "string",
        "message": "string",
        "metric_value": "decimal(12,2)",
        "period_end": "date",
    },
    widened={"metric_value": MONEY},
    serial="alert_id",
    stamped="triggered_at",
)

WAREHOUSE_TABLES = (
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    FACT_SALES,
    ETL_CONTROL,
    ETL_RUN_LOG,
    ETL_QUALITY_CHECK,
    FORECAST_RUN,
    FORECAST_SALES,
    ALERT_LOG,
)

# Statuses of load and forecast runs, outcomes of quality checks, and forecast risk levels.
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"
PASSED, WARNING = "passed", "warning"
HIGH_RISK, NORMAL_RISK = "high", "normal"
