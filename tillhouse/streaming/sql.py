"""DuckDB batch SQL for the expected result of each streaming query, named after that query."""

from tillhouse.plans.sql_parts import (
    DELIVERIES_CTE,
    MARGIN_DROP_POINTS,
    CLEAN_LINES_CTE,
    KEYED_LINES_CTE,
    LATEST_RUN_CTE,
    WATERMARK,
    PRICED_CTE,
    is_margin_drop,
)

STREAM_FACT_LOAD = f"""
WITH {KEYED_LINES_CTE}
SELECT source_row_key, invoice_no, stock_code, customer_id, date_id, quantity, price AS unit_price,
    unit_cost, revenue, revenue - unit_cost::DECIMAL(22, 2) * quantity AS profit, is_return
FROM keyed LEFT JOIN dim_product USING (stock_code)
WHERE source_row_key NOT IN (SELECT source_row_key FROM fact_sales)
"""

STREAM_CSV_LANDING = f"""
WITH {DELIVERIES_CTE},
per_file AS (
    SELECT file_name, invoice_no, stock_code, coalesce(description, 'UNKNOWN') AS product, quantity,
        invoice_date, price, coalesce(replace(customer_id, '.0', ''), 'GUEST') AS customer,
        coalesce(country, 'Unspecified') AS place, count(*) AS copies
    FROM delivered
    WHERE is_well_formed AND price > 0 AND quantity IS NOT NULL AND invoice_no IS NOT NULL
        AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL),
per_line AS (SELECT * EXCLUDE (file_name, copies), max(copies) AS stored FROM per_file GROUP BY ALL)
SELECT invoice_date::DATE AS date_id, sum(stored)::BIGINT AS line_count,
    sum(if(invoice_no LIKE 'C%', stored, 0))::BIGINT AS return_lines,
    sum(price::DECIMAL(22, 2) * (quantity * stored)) AS net_revenue
FROM per_line GROUP BY date_id
"""

STREAM_PRODUCT_UPSERT = f"""
WITH {CLEAN_LINES_CTE},
seen AS (
    SELECT stock_code, arg_min(description, row_no) AS description, min(date_id) AS first_day,
        count(*) AS lines
    FROM kept GROUP BY stock_code)
SELECT stock_code, coalesce(seen.description, p.description) AS description, unit_cost,
    if(p.stock_code IS NULL, first_day, first_seen_date) AS first_seen_date,
    coalesce(lines, 0) AS line_count
FROM dim_product p FULL JOIN seen USING (stock_code)
"""

STREAM_DAILY_KPIS = f"""
WITH {CLEAN_LINES_CTE}
SELECT date_id, sum(if(is_return, 0, revenue)) AS gross_revenue, sum(revenue) AS net_revenue,
    sum(quantity)::BIGINT AS net_units, abs(sum(if(is_return, revenue, 0))) AS return_value,
    count(DISTINCT invoice_no) FILTER (NOT is_return) AS total_orders
FROM kept GROUP BY date_id
"""

STREAM_WEEKLY_SKU_REVENUE = f"""
WITH {CLEAN_LINES_CTE},
weeks AS (
    SELECT stock_code, date_trunc('week', date_id)::DATE AS week_start, sum(revenue) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM kept WHERE NOT is_return GROUP BY ALL)
SELECT *, week_start + 6 < (SELECT max(date_id) FROM kept) AS is_complete FROM weeks
"""

STREAM_CUSTOMER_ORDERS = f"""
WITH {CLEAN_LINES_CTE}
SELECT customer_id, count(DISTINCT invoice_no) AS order_count, sum(revenue) AS revenue,
    min(invoice_date) AS first_order_at, max(invoice_date) AS last_order_at,
    if(order_count = 1, 'one_time', 'repeat') AS segment
FROM kept WHERE NOT is_return AND customer_id != 'GUEST' GROUP BY customer_id
"""

STREAM_QUALITY_MONITOR = f"""
WITH {PRICED_CTE}
SELECT sheet, coalesce(date_id::VARCHAR, 'undated') AS source_day, count(*) AS source_rows,
    count(*) FILTER (NOT is_priced) AS rejected_rows,
    sum(if(is_priced, gaps, 0))::BIGINT AS missing_values,
    count(*) FILTER (is_priced AND is_unmarked) AS negative_non_returns,
    count(*) FILTER (is_priced AND date_id <= {WATERMARK}) AS late_rows,
    CASE WHEN rejected_rows = source_rows OR missing_values > 0 THEN 'failed'
        WHEN rejected_rows > 0 OR negative_non_returns > 0 THEN 'warning'
        ELSE 'passed' END AS status
FROM marked GROUP BY sheet, source_day
"""

STREAM_MARGIN_WATCH = f"""
WITH weeks AS (
    SELECT stock_code, date_trunc('week', date_id)::DATE AS week_start, sum(revenue) AS revenue,
        sum(profit) AS profit
    FROM fact_sales JOIN dim_product USING (stock_code) WHERE NOT is_return GROUP BY ALL),
pairs AS (
    SELECT r.stock_code, r.week_start, p.revenue AS prior_revenue, p.profit AS prior_profit,
        r.revenue AS recent_revenue, r.profit AS recent_profit
    FROM weeks r JOIN weeks p ON p.stock_code = r.stock_code AND p.week_start = r.week_start - 7)
SELECT stock_code, week_start, prior_revenue, recent_revenue, {MARGIN_DROP_POINTS} AS drop_points
FROM pairs WHERE {is_margin_drop()}
"""

STREAM_FORECAST_TRACKING = f"""
WITH {LATEST_RUN_CTE},
sales AS (
    SELECT stock_code, sum(revenue) AS sold
    FROM fact_sales JOIN latest_run ON date_id BETWEEN forecast_week AND forecast_week + 6
    WHERE NOT is_return GROUP BY stock_code)
SELECT stock_code, forecast_revenue, coalesce(sold, 0) AS actual_revenue,
    100 * actual_revenue / nullif(forecast_revenue, 0) AS attainment_pct,
    CASE WHEN actual_revenue < lower_revenue THEN 'below'
        WHEN actual_revenue > upper_revenue THEN 'above' ELSE 'within' END AS band_position
FROM latest_rows LEFT JOIN sales USING (stock_code)
"""
