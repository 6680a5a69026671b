"""Check the schema's unique, foreign key and not-null constraints, which Parquet cannot enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources import schemas
from tillhouse.sources.warehouse import Warehouse

UNIQUE_KEYS = (
    (schemas.FACT_SALES, ("sales_id",)),
    (schemas.FACT_SALES, ("source_row_key",)),
    (schemas.DIM_PRODUCT, ("stock_code",)),
    (schemas.DIM_CUSTOMER, ("customer_id",)),
    (schemas.DIM_LOCATION, ("country",)),
    (schemas.FORECAST_SALES, ("forecast_run_id", "stock_code")),
    (schemas.ALERT_LOG, ("alert_type", "stock_code", "period_end")),
)

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (schemas.FACT_SALES, "stock_code", schemas.DIM_PRODUCT),
    (schemas.FACT_SALES, "customer_id", schemas.DIM_CUSTOMER),
    (schemas.FACT_SALES, "location_id", schemas.DIM_LOCATION),
    (schemas.FORECAST_SALES, "stock_code", schemas.DIM_PRODUCT),
    (schemas.FORECAST_SALES, "forecast_run_id", schemas.FORECAST_RUN),
    (schemas.ETL_QUALITY_CHECK, "run_id", schemas.ETL_RUN_LOG),
)

REQUIRED_FACT_COLUMNS = (
    "invoice_no",
    "quantity",
    "unit_price",
    "revenue",
    "source_row_key",
)


def _count_duplicates(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Count rows beyond the first for each key, ignoring keys that contain a null."""
    key_counts_df = df.dropna(subset=key_columns).groupBy(*key_columns).count()
    return key_counts_df.selectExpr("coalesce(sum(count - 1), 0) AS violations")


def _count_orphans(child_df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Count rows whose non-null key has no parent row, pre-aggregating to avoid join skew."""
    key_counts_df = child_df.dropna(subset=column).groupBy(column).count()
    unmatched_df = key_counts_df.join(parent_df, column, "left_anti")
    return unmatched_df.selectExpr("coalesce(sum(count), 0) AS violations")


def check_integrity(warehouse: Warehouse, dates: bool = False) -> DataFrame:
    """Return one row per constraint with its violation count.

    The `date_id` foreign key is checked only if `dates` is set, as exports have no date dimension.
    """
    specs = [spec for spec in schemas.WAREHOUSE_TABLES if spec is not schemas.DIM_DATE]
    tables = {spec.name: warehouse.read(spec) for spec in specs}

    checks = {}
    for spec, key_columns in UNIQUE_KEYS:
        target_name = (
            f"{spec.name}.{key_columns[0]}" if len(key_columns) == 1 else spec.name
        )
        checks[f"unique:{target_name}"] = _count_duplicates(
            tables[spec.name], key_columns
        )
    for spec, column, parent in FOREIGN_KEYS:
        orphan_count_df = _count_orphans(tables[spec.name], column, tables[parent.name])
        checks[f"reference:{spec.name}.{column}"] = orphan_count_df
    if dates:
        dates_df = warehouse.table(schemas.DIM_DATE).read_or_empty()
        checks["reference:fact_sales.date_id"] = _count_orphans(
            tables["fact_sales"], "date_id", dates_df
        )
    has_null = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FACT_COLUMNS)
    facts_df = tables[schemas.FACT_SALES.name]
    control_df = tables[schemas.ETL_CONTROL.name]
    checks["required:fact_sales"] = facts_df.selectExpr(
        f"count_if({has_null}) AS violations"
    )
    checks["single_row:etl_control"] = control_df.selectExpr(
        "abs(count(*) - 1) AS violations"
    )

    result_dfs = (
        df.select(lit(name).alias("check_name"), "*") for name, df in checks.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def warehouse_integrity_report(
    spark: SparkSession, folder: str, dates: bool = False
) -> DataFrame:
    """Return the number of rows that violate each warehouse constraint."""
    return check_integrity(Warehouse(spark, folder), dates)
