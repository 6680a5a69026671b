"""Builders for small test tables. All shops, products and customers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources import schemas

EXPORTED_TABLES = {
    spec.name: spec
    for spec in (
        *schemas.WAREHOUSE_TABLES,
        schemas.INVOICE_LINES,
        schemas.LANDING_LINES,
    )
    if spec is not schemas.DIM_DATE
}

MONDAY = date(2024, 1, 1)
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date at the given offset from day 0, which is a Monday."""
    return MONDAY + timedelta(days=offset)


def noon(day_offset: int) -> datetime:
    return datetime(*day(day_offset).timetuple()[:3], 12)


def amount(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def line(day_offset: int = 0, **overrides) -> dict:
    return {
        "sheet": "one",
        "invoice_no": "100",
        "stock_code": "MUG",
        "description": "Blue mug",
        "quantity": 2,
        "invoice_date": noon(day_offset),
        "price": 5,
        "customer_id": "7.0",
        "country": "Norland",
        **overrides,
    }


def expected_row_key(source_line: dict, ordinal: int = 0) -> str:
    """Compute a source line's expected row key without Spark."""
    normalized = {
        "description": "UNKNOWN",
        "customer_id": "GUEST",
        "country": "Unspecified",
    }
    normalized |= {
        name: value for name, value in source_line.items() if value is not None
    }
    normalized["customer_id"] = normalized["customer_id"].replace(".0", "")
    normalized["invoice_date"] = f"{normalized['invoice_date']:%Y-%m-%d %H:%M:%S}"
    normalized["price"] = f"{amount(normalized['price']):.2f}"
    hash_input = "\x1f".join(str(normalized[name]) for name in schemas.SOURCE_FIELDS)
    return f"{hashlib.sha256(hash_input.encode()).hexdigest()[:32]}-{ordinal}"


def make_fact(day_offset: int | None = 0, revenue=10, profit=4, **overrides) -> dict:
    return {
        "invoice_no": "100",
        "stock_code": "MUG",
        "customer_id": "7",
        "date_id": None if day_offset is None else day(day_offset),
        "location_id": 1,
        "quantity": 1,
        "unit_price": 10,
        "unit_cost": 6,
        "revenue": revenue,
        "profit": profit,
        "is_return": False,
        "loaded_at": noon(0),
        **overrides,
    }


def make_weekly_facts(stock_code: str, revenues: Sequence) -> list[dict]:
    """Build one sale per week from day 0, plus a trailing sale so the last week is complete."""
    weeks = enumerate([*revenues, 1])
    return [
        make_fact(7 * week, revenue, stock_code=stock_code) for week, revenue in weeks
    ]


def product(stock_code: str = "MUG", **overrides) -> dict:
    defaults = {
        "description": f"Old {stock_code}",
        "unit_cost": 1,
        "first_seen_date": day(-99),
    }
    return {"stock_code": stock_code, **defaults, **overrides}


def forecast_run(run_id: int = 1, week_start_day: int = 14, **overrides) -> dict:
    return {
        "forecast_run_id": run_id,
        "created_at": noon(run_id),
        "model_name": "trial",
        "training_end_week": day(week_start_day - 14),
        "forecast_week": day(week_start_day),
        "sku_count": 1,
        "status": "completed",
        **overrides,
    }


def make_forecast_row(
    stock_code: str = "MUG", run_id: int = 1, week_start_day: int = 14, **overrides
) -> dict:
    return {
        "forecast_run_id": run_id,
        "stock_code": stock_code,
        "forecast_week": day(week_start_day),
        "forecast_revenue": 70,
        "lower_revenue": 50,
        "upper_revenue": 90,
        "prior_four_week_avg": 100,
        "expected_change_pct": -30,
        "risk_level": "high",
        "confidence_score": 0.8,
        **overrides,
    }


def make_landing_lines(
    file_name: str, lines: Iterable[str], first_line_no: int = 1
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "content": text.encode("latin-1")}
        for line_no, text in enumerate(lines, first_line_no)
    ]


def write_csv(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_end for text in lines).encode("latin-1"))
    return str(path)


def write_table(path: Path, columns: Mapping[str, str], rows: Sequence[dict]) -> str:
    """Write rows to one Parquet file.

    The leading ID column and source_row_key default to values based on the row's position.
    """
    id_column = next(iter(columns))
    rows_with_defaults = [
        {id_column: position, "source_row_key": f"stored-{position}", **row}
        for position, row in enumerate(rows, start=1)
    ]
    arrays = {}
    for name, data_type in columns.items():
        values = [row.get(name) for row in rows_with_defaults]
        if data_type in _ARROW_TYPES:
            arrays[name] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            precision_and_scale = map(int, re.findall(r"\d+", data_type))
            arrays[name] = pa.array(
                map(amount, values), pa.decimal128(*precision_and_scale)
            )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)
    return str(path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    assert tables.keys() <= EXPORTED_TABLES.keys()
    for name, spec in EXPORTED_TABLES.items():
        write_table(folder / f"{name}.parquet", spec.columns, tables.get(name, []))
    return str(folder)
