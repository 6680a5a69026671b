"""DuckDB SQL equivalents of the maintenance queries, each named after its query."""

from tillhouse.plans.sql_parts import KEYED_LINES_CTE, nearest, pence, scaled_to_decimal

_EXPORTED_TABLES = (
    "fact_sales",
    "dim_product",
    "dim_customer",
    "dim_location",
    "etl_control",
    "etl_run_log",
    "etl_quality_check",
    "forecast_run",
    "forecast_sales",
    "alert_log",
)


def _table_reset_report_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS rows_dropped,
            {int(table == "etl_control")}::BIGINT AS rows_after,
            (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count
        FROM {table}"""


def _unique_check_sql(check_name: str, table: str, *key_columns: str) -> str:
    return f"""
        SELECT 'unique:{check_name}' AS check_name,
            count(*) - count(DISTINCT ({", ".join(key_columns)})) AS violations
        FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}"""


def _foreign_key_check_sql(table: str, column: str, parent_table: str) -> str:
    return f"""
        SELECT 'reference:{table}.{column}', count({column})
        FROM {table} ANTI JOIN {parent_table} USING ({column})"""


WAREHOUSE_SETUP = " UNION ALL ".join(
    [*map(_table_reset_report_sql, _EXPORTED_TABLES), "SELECT 'dim_date', 0, 0, 8"]
)

WAREHOUSE_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _unique_check_sql("fact_sales.sales_id", "fact_sales", "sales_id"),
        _unique_check_sql("fact_sales.source_row_key", "fact_sales", "source_row_key"),
        _unique_check_sql("dim_product.stock_code", "dim_product", "stock_code"),
        _unique_check_sql("dim_customer.customer_id", "dim_customer", "customer_id"),
        _unique_check_sql("dim_location.country", "dim_location", "country"),
        _unique_check_sql(
            "forecast_sales", "forecast_sales", "forecast_run_id", "stock_code"
        ),
        _unique_check_sql(
            "alert_log", "alert_log", "alert_type", "stock_code", "period_end"
        ),
        _foreign_key_check_sql("fact_sales", "stock_code", "dim_product"),
        _foreign_key_check_sql("fact_sales", "customer_id", "dim_customer"),
        _foreign_key_check_sql("fact_sales", "location_id", "dim_location"),
        _foreign_key_check_sql("forecast_sales", "stock_code", "dim_product"),
        _foreign_key_check_sql("forecast_sales", "forecast_run_id", "forecast_run"),
        _foreign_key_check_sql("etl_quality_check", "run_id", "etl_run_log"),
        """SELECT 'required:fact_sales', count(*) FROM fact_sales
        WHERE invoice_no IS NULL OR quantity IS NULL OR unit_price IS NULL OR revenue IS NULL
            OR source_row_key IS NULL""",
        "SELECT 'single_row:etl_control', abs(count(*) - 1) FROM etl_control",
    ]
)

FORECAST_RUN_CLEANUP = """
SELECT forecast_run_id,
    CASE WHEN status IS NULL THEN 'orphaned' WHEN status = 'completed' THEN 'kept'
        ELSE 'deleted' END AS action,
    count(stock_code) AS rows_before, count(stock_code) FILTER (status = 'completed') AS rows_after,
    coalesce(sum(forecast_revenue) FILTER (status = 'completed'), 0) AS revenue_after
FROM forecast_run FULL JOIN forecast_sales USING (forecast_run_id) GROUP BY ALL
"""

SOURCE_WAREHOUSE_RECONCILIATION = f"""
WITH {KEYED_LINES_CTE},
sides AS (
    SELECT date_id, true AS is_source, revenue,
        source_row_key NOT IN (SELECT source_row_key FROM fact_sales) AS is_alone
    FROM keyed
    UNION ALL
    SELECT date_id, false, -revenue, source_row_key NOT IN (SELECT source_row_key FROM keyed)
    FROM fact_sales)
SELECT date_id, count(*) FILTER (is_source) AS source_rows,
    count(*) FILTER (NOT is_source) AS fact_rows,
    count(*) FILTER (is_source AND is_alone) AS missing_rows,
    count(*) FILTER (NOT is_source AND is_alone) AS unexplained_rows, sum(revenue) AS revenue_gap
FROM sides WHERE date_id BETWEEN (SELECT min(date_id) FROM kept) AND (SELECT max(date_id) FROM kept)
GROUP BY date_id
"""

COST_RESTATEMENT = """
WITH compared AS (
    SELECT stock_code, p.unit_cost, profit, f.unit_cost IS DISTINCT FROM p.unit_cost AS is_stale,
        if(is_stale, revenue - p.unit_cost::DECIMAL(22, 2) * quantity, profit) AS restated
    FROM fact_sales f JOIN dim_product p USING (stock_code) WHERE p.unit_cost IS NOT NULL)
SELECT stock_code, unit_cost, count(*) FILTER (is_stale) AS restated_rows,
    coalesce(sum(profit), 0) AS old_profit, coalesce(sum(restated), 0) AS new_profit,
    new_profit - old_profit AS profit_change
FROM compared GROUP BY stock_code, unit_cost HAVING restated_rows > 0
"""

MONTHLY_SUMMARY_MERGE = """
WITH aged AS (
    SELECT *, coalesce(loaded_at > max(loaded_at) OVER () - INTERVAL 30 DAY, false) AS is_new
    FROM fact_sales)
SELECT stock_code, date_trunc('month', date_id)::DATE AS month_start, count(*) AS line_count,
    sum(quantity)::BIGINT AS net_units, sum(revenue) AS net_revenue,
    coalesce(sum(profit), 0) AS net_profit,
    coalesce(sum(revenue) FILTER (NOT is_return), 0) AS gross_revenue,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'kept' END AS action
FROM aged WHERE stock_code IS NOT NULL AND date_id IS NOT NULL GROUP BY stock_code, month_start
"""

_MEAN_COST = scaled_to_decimal(
    nearest(pence("sum(unit_cost)"), "nullif(count(unit_cost), 0)"), 2
)

DIMENSION_REPAIR = f"""
SELECT 'date' AS dimension, date_id::VARCHAR AS member, count(*) AS fact_rows,
    date_id AS first_date, dayname(date_id) AS label, NULL AS unit_cost
FROM fact_sales WHERE date_id IS NOT NULL GROUP BY date_id
UNION ALL SELECT 'product', stock_code, count(*), min(date_id), 'UNKNOWN', {_MEAN_COST}
FROM fact_sales ANTI JOIN dim_product USING (stock_code)
WHERE stock_code IS NOT NULL GROUP BY stock_code
UNION ALL SELECT 'customer', customer_id, count(*), min(date_id),
    arg_min(coalesce(country, 'Unspecified'), sales_id), NULL
FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
LEFT JOIN dim_location USING (location_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Assumes one file per month, which holds while each month is below the target file size.
FACT_TABLE_COMPACTION = """
SELECT coalesce(strftime(date_id, '%Y-%m'), 'undated') AS period, count(*) AS fact_rows,
    count(DISTINCT source_row_key) AS distinct_keys, min(date_id) AS first_day,
    max(date_id) AS last_day, sum(revenue) AS net_revenue, coalesce(sum(profit), 0) AS profit,
    1::BIGINT AS file_count
FROM fact_sales GROUP BY period
"""
