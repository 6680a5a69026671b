"""Compare Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = Sequence[dict]

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "HUGEINT": "bigint",
    "DECIMAL": "decimal",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str | Path, statement: str) -> list[dict]:
    """Run SQL in DuckDB, with each Parquet dataset in `data_dir` as a view of the same name."""
    return run_typed_sql(data_dir, statement)[0]


def run_typed_sql(
    data_dir: str | Path, statement: str
) -> tuple[list[dict], dict[str, str]]:
    """Return the same rows as `run_sql`, along with each column's DuckDB type."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        types = {name: str(dtype) for name, dtype, *_ in result.description}
        return [dict(zip(types, row)) for row in result.fetchall()], types


def assert_same_types(
    actual: Sequence[tuple[str, str]], expected: dict[str, str]
) -> None:
    """Assert that types match, ignoring decimal precision and scale because DuckDB widens sums."""
    actual_types = {name: dtype.partition("(")[0] for name, dtype in actual}
    assert actual_types == {
        name: _SPARK_TYPES[dtype.partition("(")[0]] for name, dtype in expected.items()
    }


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in sorted(rows, key=_row_sort_key)]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that column names, column order and values match, with a tolerance for doubles."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row: dict) -> list:
    return [
        (value is None, 0 if isinstance(value, float) else value)
        for value in row.values()
    ]
