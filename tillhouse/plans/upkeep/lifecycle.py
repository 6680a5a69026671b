"""Set up and reset a warehouse, and clean up after failed runs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tillhouse.functions.money import or_zero, total
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import (
    COMPLETED,
    ETL_CONTROL,
    FORECAST_RUN,
    FORECAST_SALES,
    WAREHOUSE_TABLES,
    TableSpec,
    to_ddl,
)
from tillhouse.sources.tables import MAX_APPENDS
from tillhouse.sources.warehouse import Warehouse, export_path


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop every table and recreate the eleven core tables.

    The new tables are empty except for one control row with no watermark. The switch is atomic.
    Files of dropped tables are no longer read, but they are not deleted.
    """
    spark = warehouse.spark

    def create_table(spec: TableSpec, folder: str) -> None:
        rows = [spec.defaults] if spec is ETL_CONTROL else []
        create_literal_df(spark, rows, to_ddl(spec.columns)).write.parquet(
            export_path(folder, spec)
        )

    with warehouse.next_generation() as folder:
        run_concurrently(
            spark, *(partial(create_table, spec, folder) for spec in WAREHOUSE_TABLES)
        )


def compact(warehouse: Warehouse, most_appends: int = MAX_APPENDS) -> list[str]:
    """Compact each core table that has more than `most_appends` appends.

    Returns the superseded folders of all tables, for the storage owner to expire once in-flight
    queries have finished reading them.
    """
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec).compact(most_appends)
    tables = (
        warehouse.table(TableSpec(name, {})) for name in warehouse.written_tables()
    )
    return [folder for table in tables for folder in table.superseded_folders()]


def delete_unfinished_forecasts(warehouse: Warehouse) -> None:
    """Keep only completed forecast runs and their product rows.

    Both writes preserve every completed run in full, so an interruption between them is safe.
    """
    runs_table = warehouse.table(FORECAST_RUN)
    sales_table = warehouse.table(FORECAST_SALES)
    completed_df = runs_table.read().where(col("status") == COMPLETED)
    sales_table.replace(
        sales_table.read().join(completed_df, "forecast_run_id", "left_semi")
    )
    runs_table.replace(completed_df)


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each core table. Missing tables report zero rows."""
    tables = {
        spec.name: warehouse.table(spec).read_or_empty() for spec in WAREHOUSE_TABLES
    }
    size_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, size_dfs)


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a trial warehouse and return each table's dropped row count and new size."""
    warehouse = Warehouse.trial(spark, folder)
    before_df = get_table_sizes(warehouse).selectExpr(
        "table_name", "row_count AS rows_dropped"
    )
    reset_warehouse(warehouse)
    after_df = get_table_sizes(warehouse).withColumnRenamed("row_count", "rows_after")
    return before_df.join(after_df, "table_name")


def forecast_run_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Delete a trial warehouse's unfinished forecasts and return each run's action and totals."""
    warehouse = Warehouse.trial(spark, folder)
    runs_df = warehouse.read(FORECAST_RUN)
    before_df = warehouse.read(FORECAST_SALES).groupBy("forecast_run_id").count()
    delete_unfinished_forecasts(warehouse)
    after_df = (
        warehouse.read(FORECAST_SALES)
        .groupBy("forecast_run_id")
        .agg(
            count("*").alias("rows_after"),
            total("forecast_revenue").alias("revenue_after"),
        )
    )
    action = when(isnull("status"), "orphaned").when(col("status") == COMPLETED, "kept")
    run_stats_df = before_df.join(after_df, "forecast_run_id", "left")
    return runs_df.join(run_stats_df, "forecast_run_id", "full").select(
        "forecast_run_id",
        action.otherwise("deleted").alias("action"),
        or_zero("count").alias("rows_before"),
        or_zero("rows_after").alias("rows_after"),
        or_zero("revenue_after").alias("revenue_after"),
    )
