"""DuckDB SQL equivalents of the load queries, each named after its query."""

from tillhouse.plans.sql_parts import (
    COSTS_CTE,
    DELIVERIES_CTE,
    CLEAN_LINES_CTE,
    KEYED_LINES_CTE,
    WATERMARK,
    PRICED_CTE,
)

_NEW_LINES_CTE = f"""{KEYED_LINES_CTE},
unstored AS (
    SELECT * FROM keyed WHERE source_row_key NOT IN (SELECT source_row_key FROM fact_sales))"""

_IS_AFTER_WATERMARK = f"date_id IS NOT NULL AND coalesce(date_id > {WATERMARK}, true)"
_PASSES_COMPLETENESS_CHECK = "NOT EXISTS (SELECT * FROM priced WHERE gaps > 0)"

_FACT_COLUMNS = """source_row_key, invoice_no, stock_code, customer_id, date_id, quantity,
    price AS unit_price, unit_cost, revenue,
    revenue - unit_cost::DECIMAL(22, 2) * quantity AS profit, is_return"""

DIM_PRODUCT_UPSERT = f"""
WITH {CLEAN_LINES_CTE}, {COSTS_CTE},
incoming AS (
    SELECT stock_code, arg_min(description, row_no) AS description, unit_cost,
        min(date_id) AS first_seen_date
    FROM kept JOIN costs USING (stock_code) GROUP BY stock_code, unit_cost)
SELECT *, 'inserted' AS action FROM incoming ANTI JOIN dim_product USING (stock_code)
UNION ALL SELECT *, 'kept' FROM dim_product ANTI JOIN incoming USING (stock_code)
UNION ALL SELECT stock_code, i.description, i.unit_cost, p.first_seen_date, 'updated'
FROM incoming i JOIN dim_product p USING (stock_code)
"""

DIM_CUSTOMER_INSERT = f"""
WITH {CLEAN_LINES_CTE}
SELECT *, false AS is_new FROM dim_customer
UNION ALL SELECT customer_id, arg_min(country, row_no), min(date_id), true
FROM kept ANTI JOIN dim_customer USING (customer_id) GROUP BY customer_id
"""

# The updated location dimension, excluding its surrogate keys, which may have gaps.
LOCATION_LINE_COUNTS = f"""
WITH {CLEAN_LINES_CTE}
SELECT country, country NOT IN (SELECT country FROM dim_location) AS is_new,
    (SELECT count(*) FROM kept WHERE kept.country = everywhere.country) AS line_count
FROM (SELECT country FROM dim_location UNION SELECT country FROM kept) everywhere
"""

DIM_DATE_BUILD = f"""
WITH {CLEAN_LINES_CTE}
SELECT DISTINCT date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter,
    month(date_id)::INT AS month, monthname(date_id) AS month_name, week(date_id)::INT AS week,
    dayname(date_id) AS day_of_week, isodow(date_id) > 5 AS is_weekend
FROM kept
"""

INITIAL_LOAD = f"""
WITH {KEYED_LINES_CTE}, {COSTS_CTE}, {PRICED_CTE}
SELECT {_FACT_COLUMNS}, country FROM keyed JOIN costs USING (stock_code) WHERE {_PASSES_COMPLETENESS_CHECK}
"""

INCREMENTAL_LOAD = f"""
WITH {_NEW_LINES_CTE}, {COSTS_CTE}, {PRICED_CTE}
SELECT {_FACT_COLUMNS} FROM unstored JOIN costs USING (stock_code)
WHERE {_IS_AFTER_WATERMARK} AND {_PASSES_COMPLETENESS_CHECK}
"""

LOAD_RUN_LOGGING = f"""
WITH {_NEW_LINES_CTE}, {PRICED_CTE},
counted AS (
    SELECT count(*) AS source_rows, count(*) FILTER (is_priced) AS clean_rows,
        count(*) FILTER (NOT is_priced) AS rejected_rows,
        count(*) FILTER (is_priced AND {_IS_AFTER_WATERMARK}) AS candidate_fact_rows,
        count(*) FILTER (is_priced AND date_id <= {WATERMARK}) AS late_rows,
        max(date_id) FILTER (is_priced) AS last_source_date
    FROM marked),
gated AS (
    SELECT *, CASE WHEN clean_rows = 0 THEN 'clean_rows_available'
        WHEN NOT {_PASSES_COMPLETENESS_CHECK} THEN 'required_fact_values_present' END AS failed_check
    FROM counted)
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM etl_run_log) AS run_id,
    if(failed_check IS NULL, 'completed', 'failed') AS status,
    source_rows, clean_rows, rejected_rows, candidate_fact_rows, late_rows,
    if(failed_check IS NULL, (SELECT count(*) FROM unstored WHERE {_IS_AFTER_WATERMARK}), 0)
        AS inserted_fact_rows,
    last_source_date, 'Blocked by failed quality checks: ' || failed_check AS error_message
FROM gated
"""

LATE_LINES_CATCH_UP = f"""
WITH {_NEW_LINES_CTE}
SELECT source_row_key, invoice_no, stock_code, date_id, quantity, revenue, unit_cost,
    revenue - unit_cost::DECIMAL(22, 2) * quantity AS profit, ({WATERMARK} - date_id)::INT AS days_behind
FROM unstored LEFT JOIN dim_product USING (stock_code) WHERE date_id <= {WATERMARK}
"""

STAGED_BACKFILL = f"""
WITH {CLEAN_LINES_CTE},
starts AS (
    SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 30 DAY))::DATE AS start_date,
        max(date_id) AS last_day
    FROM kept),
runs AS (
    SELECT start_date, least(start_date + 29, last_day) AS end_date, count(row_no) AS inserted_rows,
        coalesce(sum(revenue), 0) AS net_revenue
    FROM starts LEFT JOIN kept ON date_id BETWEEN start_date AND start_date + 29 GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY start_date))::INT AS run_no, *,
    (sum(inserted_rows) OVER (ORDER BY start_date))::BIGINT AS total_rows
FROM runs
"""

PENDING_LOAD_RANGES = f"""
WITH {CLEAN_LINES_CTE},
starts AS (
    SELECT max(date_id) AS last_day, unnest(generate_series(
        coalesce({WATERMARK} + 1, min(date_id)), max(date_id), INTERVAL 30 DAY))::DATE AS start_date
    FROM kept)
SELECT (row_number() OVER (ORDER BY start_date))::INT AS run_no, start_date,
    least(start_date + 29, last_day) AS end_date, count(row_no) AS candidate_rows
FROM starts LEFT JOIN kept ON date_id BETWEEN start_date AND start_date + 29
GROUP BY start_date, last_day
"""

# Well-formed lines from the files that pass validation replace `invoice_lines`.
CSV_DELIVERY_LOAD = f"""
WITH {DELIVERIES_CTE},
invoice_lines AS (
    SELECT *, 0 AS row_no, file_name AS sheet FROM delivered
    WHERE is_well_formed AND price > 0 AND quantity IS NOT NULL
    QUALIFY bool_and(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL)
        OVER (PARTITION BY file_name)),
{KEYED_LINES_CTE},
keyed_per_file AS (
    SELECT * REPLACE (left(source_row_key, 33)
        || row_number() OVER (PARTITION BY sheet, identity) - 1 AS source_row_key)
    FROM keyed),
product_costs AS (
    WITH kept AS (SELECT DISTINCT source_row_key, stock_code, price FROM keyed_per_file), {COSTS_CTE}
    SELECT stock_code, coalesce(dim_product.unit_cost, costs.unit_cost) AS unit_cost
    FROM costs LEFT JOIN dim_product USING (stock_code))
SELECT DISTINCT {_FACT_COLUMNS} FROM keyed_per_file JOIN product_costs USING (stock_code)
WHERE source_row_key NOT IN (SELECT source_row_key FROM fact_sales)
"""

LOAD_RESTART_AFTER_STOP = f"""
WITH {KEYED_LINES_CTE},
due AS (
    SELECT *, source_row_key NOT IN (SELECT source_row_key FROM fact_sales) AS is_new,
        if(date_id < coalesce({WATERMARK} + 1, min(date_id) OVER ()) + 30, 1, 2) AS first_attempt
    FROM keyed WHERE {_IS_AFTER_WATERMARK})
SELECT attempt, count(*) FILTER (first_attempt <= attempt AND attempt < 3) AS candidate_rows,
    count(*) FILTER (is_new AND first_attempt = attempt) AS inserted_rows,
    (SELECT count(*) FROM fact_sales) + count(*) FILTER (is_new) AS fact_rows,
    (SELECT coalesce(sum(revenue), 0) FROM fact_sales) + coalesce(sum(revenue) FILTER (is_new), 0)
        AS net_revenue,
    coalesce(max(date_id) FILTER (attempt > 1), {WATERMARK}) AS last_loaded_date
FROM (VALUES (1), (2), (3)) attempts(attempt) LEFT JOIN due ON first_attempt <= attempt
GROUP BY attempt
"""

LOAD_AUDIT_HISTORY = """
WITH counting AS (
    SELECT run_id, check_name, status AS outcome FROM etl_quality_check
    QUALIFY row_number() OVER (
        PARTITION BY run_id, check_name ORDER BY checked_at DESC, quality_check_id DESC) = 1),
runs AS (
    SELECT run_id, status,
        date_diff('microsecond', started_at, finished_at) / 1e6 AS duration_seconds,
        (SELECT later.run_id FROM etl_run_log later
            WHERE run.status != 'completed' AND later.status = 'completed'
                AND (later.started_at, later.run_id) > (run.started_at, run.run_id)
            ORDER BY later.started_at, later.run_id LIMIT 1) AS recovered_by
    FROM etl_run_log run)
SELECT run_id, status, duration_seconds, count(check_name) AS check_count,
    count(*) FILTER (outcome = 'warning') AS warning_count,
    string_agg(check_name, ',' ORDER BY check_name) FILTER (outcome = 'failed') AS failed_checks,
    recovered_by
FROM runs LEFT JOIN counting USING (run_id) GROUP BY ALL
"""
