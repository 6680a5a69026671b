"""DuckDB SQL equivalents of the dashboard queries, each named after the corresponding query."""

from tillhouse.plans.sql_parts import LATEST_RUN_CTE, WATERMARK, expand_by_period

_FACTS_BY_PERIOD = f"""
spread AS {expand_by_period("fact_sales", "date_id")},
periods AS (SELECT period FROM spread UNION SELECT 'all')"""

_PERIOD_METRICS = f"""{_FACTS_BY_PERIOD},
figures AS (
    SELECT period, sum(revenue) FILTER (NOT is_return) AS gross_revenue,
        sum(revenue) AS net_revenue, sum(profit) AS net_profit, sum(quantity)::BIGINT AS net_units,
        count(DISTINCT invoice_no) FILTER (NOT is_return) AS total_orders,
        count(DISTINCT stock_code) FILTER (NOT is_return) AS active_skus,
        count(DISTINCT nullif(customer_id, 'GUEST')) AS registered_customers,
        abs(sum(if(is_return, revenue, 0))) AS return_value,
        if(net_revenue != 0, 100 * net_profit / net_revenue, 0) AS margin_pct,
        if(total_orders != 0, net_revenue / total_orders, 0) AS order_value,
        if(gross_revenue != 0, 100 * return_value / gross_revenue, 0) AS return_rate_pct
    FROM periods LEFT JOIN spread USING (period) GROUP BY period)"""

_BUYERS = """
buyers AS (
    SELECT period, customer_id, sum(revenue) AS revenue, count(DISTINCT invoice_no) AS order_count,
        if(order_count = 1, 'one_time', 'repeat') AS segment,
        row_number() OVER (PARTITION BY period ORDER BY sum(revenue) DESC, customer_id) AS place
    FROM spread WHERE NOT is_return AND customer_id != 'GUEST' GROUP BY period, customer_id)"""

DASHBOARD_SELECTED_PERIOD = f"WITH {_PERIOD_METRICS} SELECT * FROM figures"

DASHBOARD_FULL_HISTORY = f"""
WITH {_PERIOD_METRICS}, {_BUYERS},
base AS (
    SELECT count(*) AS buyer_count, count(*) FILTER (order_count = 1) AS one_time_customers,
        count(*) FILTER (order_count > 1) AS repeat_customers,
        if(sum(revenue) != 0, 100 * sum(if(place <= 10, revenue, 0)) / sum(revenue), 0) AS share
    FROM buyers WHERE period = 'all')
SELECT gross_revenue, net_revenue, net_profit, net_units, total_orders, active_skus,
    buyer_count AS registered_customers, one_time_customers, repeat_customers,
    if(f.registered_customers > 0, net_revenue / f.registered_customers, 0) AS revenue_per_customer,
    share AS top_ten_share_pct, margin_pct, order_value, return_rate_pct
FROM figures f, base WHERE period = 'all'
"""

YEAR_OVER_YEAR = f"""
WITH {_PERIOD_METRICS},
years AS (
    SELECT TRY_CAST(period AS INT) AS year, gross_revenue AS revenue, net_profit AS profit,
        total_orders AS orders, net_units AS units
    FROM figures WHERE period != 'all')
SELECT y.*, p.revenue AS prior_revenue, p.profit AS prior_profit,
    coalesce(p.orders, 0) AS prior_orders, p.units AS prior_units,
    100 * (y.revenue - p.revenue) / nullif(abs(p.revenue), 0) AS revenue_change_pct,
    100 * (y.profit - p.profit) / nullif(abs(p.profit), 0) AS profit_change_pct,
    100 * (y.orders - p.orders) / nullif(abs(p.orders), 0) AS orders_change_pct,
    100 * (y.units - p.units) / nullif(abs(p.units), 0) AS units_change_pct
FROM years y LEFT JOIN years p ON p.year = y.year - 1
"""

YEAR_CHANGE_LABELS = f"""
SELECT *, printf('%+.1f%%', change_pct) AS label FROM (
    SELECT year, unnest(['revenue', 'profit', 'orders', 'units']) AS metric,
        unnest([revenue_change_pct, profit_change_pct, orders_change_pct, units_change_pct])
            AS change_pct
    FROM ({YEAR_OVER_YEAR}))
"""

DAILY_REVENUE = """
SELECT date_id, sum(revenue) AS revenue FROM fact_sales
WHERE NOT is_return AND date_id IS NOT NULL GROUP BY ALL
"""

WAREHOUSE_PROFILE = f"""
WITH {_FACTS_BY_PERIOD}
SELECT period, count(sales_id) AS row_count, min(date_id) AS first_date,
    max(date_id) AS latest_transaction_date, max(loaded_at) AS latest_loaded_at
FROM periods LEFT JOIN spread USING (period) GROUP BY period
"""

DATA_FRESHNESS = f"""
SELECT max(date_id) AS latest_transaction_date, max(loaded_at) AS latest_loaded_at,
    {WATERMARK} AS last_loaded_date, count(*) FILTER (date_id > {WATERMARK}) AS facts_beyond_mark
FROM fact_sales
"""

AVAILABLE_YEARS = """
SELECT DISTINCT year(date_id)::INT AS year FROM fact_sales WHERE date_id IS NOT NULL ORDER BY 1
"""

TOP_PRODUCTS = f"""
WITH {_FACTS_BY_PERIOD}
SELECT period, (row_number() OVER (
        PARTITION BY period ORDER BY sum(profit) DESC NULLS FIRST, description NULLS LAST))::INT
    AS place, description, sum(profit) AS profit
FROM spread JOIN dim_product USING (stock_code) WHERE NOT is_return
GROUP BY period, description QUALIFY place <= 10
"""

TOP_CUSTOMERS = f"""
WITH {_FACTS_BY_PERIOD}, {_BUYERS}
SELECT period, place::INT AS place, customer_id, revenue FROM buyers WHERE place <= 10
"""

CUSTOMER_CONCENTRATION = f"""
WITH {_FACTS_BY_PERIOD}, {_BUYERS}
SELECT period, count(customer_id) AS customer_count,
    coalesce(sum(revenue), 0) AS registered_revenue,
    sum(if(place <= 10, revenue, 0)) AS top_ten_revenue,
    if(registered_revenue != 0, 100 * top_ten_revenue / registered_revenue, 0) AS top_ten_share_pct
FROM periods LEFT JOIN buyers USING (period) GROUP BY period
"""

CUSTOMER_REVENUE_RANKING = f"""
WITH {_FACTS_BY_PERIOD}, {_BUYERS}
SELECT * EXCLUDE (period), sum(revenue) OVER (ORDER BY place) AS running_revenue,
    coalesce(100 * running_revenue / nullif(sum(revenue) OVER (), 0), 0) AS running_share_pct
FROM buyers WHERE period = 'all'
"""

CUSTOMER_SEGMENTS = f"""
WITH {_FACTS_BY_PERIOD}, {_BUYERS}
SELECT segment, count(*) AS customers, sum(order_count)::BIGINT AS orders, sum(revenue) AS revenue,
    avg(revenue) AS revenue_per_customer
FROM buyers WHERE period = 'all' GROUP BY segment
"""

RECENT_ALERTS = f"""
SELECT period, (row_number() OVER (
        PARTITION BY period ORDER BY triggered_at DESC NULLS FIRST, alert_id DESC))::INT AS place,
    alert_id, triggered_at, stock_code, message
FROM {expand_by_period("alert_log", "triggered_at")} QUALIFY place <= 10
"""

CUSTOMER_COHORT_RETENTION = """
WITH sales AS (
    SELECT *,
        date_trunc('month', min(date_id) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales WHERE NOT is_return AND date_id IS NOT NULL AND customer_id != 'GUEST'),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date_id)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(revenue) AS revenue,
    100 * active_customers / cohort_size AS retention_pct
FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

COUNTRY_CALENDAR_ROLLUP = """
SELECT coalesce(country, 'Unspecified') AS country, period, sum(revenue) AS net_revenue,
    coalesce(sum(profit), 0) AS net_profit, sum(if(NOT is_return, revenue, 0)) AS gross_revenue,
    sum(if(NOT is_return AND isodow(date_id) > 5, revenue, 0)) AS weekend_revenue,
    count(DISTINCT invoice_no) FILTER (NOT is_return) AS orders,
    count(DISTINCT nullif(customer_id, 'GUEST')) AS registered_customers
FROM (
    SELECT *, unnest([strftime(date_id, '%Y-%m'), year(date_id) || '-Q' || quarter(date_id),
        strftime(date_id, '%Y'), 'all']) AS period
    FROM fact_sales WHERE date_id IS NOT NULL)
LEFT JOIN dim_location USING (location_id) GROUP BY ALL
"""

PRODUCT_RETURN_RATES = """
SELECT stock_code, description, sum(if(NOT is_return, revenue, 0)) AS gross_revenue,
    sum(if(NOT is_return, quantity, 0))::BIGINT AS sold_units,
    abs(sum(if(is_return, revenue, 0))) AS return_value,
    abs(sum(if(is_return, quantity, 0)))::BIGINT AS returned_units,
    if(gross_revenue != 0, 100 * return_value / gross_revenue, 0) AS return_rate_pct
FROM fact_sales LEFT JOIN dim_product USING (stock_code) WHERE stock_code IS NOT NULL
GROUP BY stock_code, description
"""

RETURNS_MATCHED_TO_SALES = """
SELECT r.sales_id AS return_id, s.sales_id AS sale_id,
    (r.date_id - s.date_id)::INT AS days_since_sale, r.unit_price - s.unit_price AS price_gap
FROM (SELECT * FROM fact_sales WHERE is_return) r
LEFT JOIN (
    SELECT * FROM fact_sales WHERE NOT is_return AND quantity > 0 AND customer_id != 'GUEST') s
    ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.date_id <= r.date_id
QUALIFY row_number() OVER (PARTITION BY r.sales_id ORDER BY s.date_id DESC, s.sales_id DESC) = 1
"""

PRODUCT_CODE_FAMILIES = """
WITH RECURSIVE named AS (
    SELECT stock_code, description FROM dim_product
    UNION SELECT stock_code, description FROM invoice_lines
    WHERE price > 0 AND quantity IS NOT NULL AND stock_code IS NOT NULL),
links AS (
    SELECT one.stock_code AS relative, other.stock_code AS further
    FROM named one JOIN named other USING (description)
    WHERE description != 'UNKNOWN' AND trim(description, ' ') != ''),
reach(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM named
    UNION SELECT stock_code, further FROM reach JOIN links USING (relative))
SELECT stock_code, min(relative) AS family_code, count(DISTINCT relative) AS family_size
FROM reach GROUP BY stock_code
"""

DEMAND_OUTLOOK = f"""
WITH {LATEST_RUN_CTE}
SELECT forecast_run_id, latest_run.forecast_week, backtest_wape, sku_count,
    sum(forecast_revenue) AS forecast_revenue,
    count(*) FILTER (risk_level = 'high') AS high_risk_skus
FROM latest_run JOIN latest_rows USING (forecast_run_id) GROUP BY ALL
"""

FORECAST_RISKS_TOP10 = f"""
WITH {LATEST_RUN_CTE}
SELECT (row_number() OVER (
        ORDER BY expected_change_pct NULLS LAST, confidence_score DESC, stock_code))::INT AS place,
    stock_code, description, forecast_revenue, lower_revenue, upper_revenue, expected_change_pct,
    (100 * confidence_score)::DECIMAL(7, 2) AS confidence_pct
FROM latest_rows JOIN dim_product USING (stock_code) WHERE risk_level = 'high' QUALIFY place <= 10
"""

FORECAST_CHART = f"""
WITH {LATEST_RUN_CTE}
SELECT date_trunc('week', date_id)::DATE AS week_start, 'actual' AS kind,
    sum(revenue) AS actual_revenue
FROM fact_sales JOIN latest_run ON date_id BETWEEN training_end_week - 49 AND forecast_week - 1
WHERE NOT is_return GROUP BY week_start
UNION ALL BY NAME
SELECT latest_run.forecast_week AS week_start, 'forecast' AS kind,
    sum(forecast_revenue) AS forecast_revenue, sum(lower_revenue) AS lower_forecast_range,
    sum(upper_revenue) AS upper_forecast_range
FROM latest_run JOIN latest_rows USING (forecast_run_id) GROUP BY week_start
"""

# Exact reference results for the approximate queries.

EXACT_PERIOD_COUNTS = """
SELECT period, count(*) AS line_count,
    count(DISTINCT invoice_no) FILTER (NOT is_return) AS total_orders,
    count(DISTINCT stock_code) FILTER (NOT is_return) AS active_skus,
    count(DISTINCT nullif(customer_id, 'GUEST')) AS registered_customers
FROM (
    SELECT *, unnest([strftime(date_id, '%Y-%m'), strftime(date_id, '%Y'), 'all']) AS period
    FROM fact_sales WHERE date_id IS NOT NULL)
GROUP BY period
"""

EXACT_ROLLING_CUSTOMERS = """
WITH visits AS (
    SELECT date_id AS bought_on, customer_id, count(*) AS lines FROM fact_sales
    WHERE NOT is_return AND date_id IS NOT NULL AND customer_id != 'GUEST' GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS date_id
    FROM visits)
SELECT date_id, count(DISTINCT customer_id) FILTER (bought_on > date_id - 28) AS customers_28d,
    count(DISTINCT customer_id) AS customers_364d,
    sum(if(bought_on > date_id - 28, lines, 0))::BIGINT AS lines_28d
FROM days LEFT JOIN visits ON bought_on BETWEEN date_id - 363 AND date_id GROUP BY date_id
"""

EXACT_PRODUCT_LINES = """
SELECT year(date_id) AS year, stock_code, count(*) AS lines,
    (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS total_lines
FROM fact_sales WHERE NOT is_return AND stock_code IS NOT NULL AND date_id IS NOT NULL
GROUP BY year, stock_code
"""

EXACT_ORDER_VALUES = f"""
WITH {_FACTS_BY_PERIOD}
SELECT period, sum(revenue) AS order_value FROM spread WHERE NOT is_return
GROUP BY period, invoice_no
"""
