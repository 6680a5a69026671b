"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

The queries favour clarity over performance and share no logic with the Spark code. Each `*_CTE`
constant holds one or more common table expressions for a WITH clause.
"""

from __future__ import annotations


def nearest(dividend: str, divisor: str) -> str:
    """Return SQL that divides an integer by a positive integer, rounding half away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + ({divisor})) // (2 * ({divisor}))))"


def divide_half_even(dividend: str, divisor: str) -> str:
    """Return SQL that divides like `nearest`, but rounds half to even."""
    is_half_above_even = f"(2 * abs({dividend})) % (4 * ({divisor})) = ({divisor})"
    return f"({nearest(dividend, divisor)} - if({is_half_above_even}, sign({dividend}), 0))"


def pence(pounds: str) -> str:
    return f"CAST(({pounds}) * 100 AS HUGEINT)"


def scaled_to_decimal(int_expr: str, scale: int) -> str:
    """Return SQL that converts an integer with `scale` implied decimal places to a decimal."""
    return f"(CAST({int_expr} AS DECIMAL(30, 0)) * 0.{'1'.zfill(scale)})"


def expand_by_period(table: str, date_col: str) -> str:
    """Return a subquery that emits each row for its year, if dated, and for the 'all' period."""
    return f"""(
        SELECT CAST(year({date_col}) AS VARCHAR) AS period, * FROM {table} WHERE {date_col} IS NOT NULL
        UNION ALL SELECT 'all', * FROM {table})"""


CLEAN_LINES_CTE = """
kept AS (
    SELECT row_no, sheet, invoice_no, stock_code, coalesce(description, 'UNKNOWN') AS description,
        quantity, invoice_date, price,
        coalesce(replace(customer_id, '.0', ''), 'GUEST') AS customer_id,
        coalesce(country, 'Unspecified') AS country, starts_with(invoice_no, 'C') AS is_return,
        CAST(invoice_date AS DATE) AS date_id, CAST(price AS DECIMAL(22, 2)) * quantity AS revenue
    FROM invoice_lines
    WHERE price > 0 AND quantity IS NOT NULL AND invoice_no IS NOT NULL
        AND stock_code IS NOT NULL AND invoice_date IS NOT NULL)"""

KEYED_LINES_CTE = f"""{CLEAN_LINES_CTE},
identified AS (
    SELECT *, concat_ws(chr(31), invoice_no, stock_code, description, quantity,
        strftime(invoice_date, '%Y-%m-%d %H:%M:%S'), price, customer_id, country) AS identity
    FROM kept),
keyed AS (
    SELECT *, row_number() OVER (PARTITION BY identity ORDER BY row_no) - 1 AS duplicate_ordinal,
        left(sha256(identity), 32) || '-' || duplicate_ordinal AS source_row_key
    FROM identified)"""

_COST_PENCE = nearest("doubled_median * (4 * 4294967295 + 3 * draw)", "20 * 4294967295")

COSTS_CTE = f"""
medians AS (
    SELECT stock_code, count(*) AS line_count,
        CAST(2 * median(CAST({pence("price")} AS DOUBLE)) AS HUGEINT) AS doubled_median,
        CAST('0x' || left(sha256(stock_code), 8) AS BIGINT) AS draw
    FROM kept GROUP BY stock_code),
costs AS (
    SELECT stock_code, line_count, {scaled_to_decimal("5 * doubled_median", 3)} AS median_price,
        0.4 + 0.3 * (draw / 4294967295) AS cost_factor, {scaled_to_decimal(_COST_PENCE, 2)} AS unit_cost
    FROM medians)"""

PRICED_CTE = """
marked AS (
    SELECT *, coalesce(price > 0 AND quantity IS NOT NULL, false) AS is_priced,
        CAST(invoice_date AS DATE) AS date_id,
        (invoice_no IS NULL)::INT + (stock_code IS NULL)::INT + (invoice_date IS NULL)::INT AS gaps,
        quantity < 0 AND NOT coalesce(starts_with(invoice_no, 'C'), false) AS is_unmarked
    FROM invoice_lines),
priced AS (SELECT * FROM marked WHERE is_priced)"""

WATERMARK = "(SELECT max(last_loaded_date) FROM etl_control)"
LATEST_SALES_DATE = "(SELECT max(date_id) FROM fact_sales)"
CURRENT_WEEK = f"CAST(date_trunc('week', {LATEST_SALES_DATE}) AS DATE)"

LATEST_RUN_CTE = """
latest_run AS (
    SELECT * FROM forecast_run WHERE status = 'completed'
    ORDER BY created_at DESC, forecast_run_id DESC LIMIT 1),
latest_rows AS (
    SELECT * FROM forecast_sales SEMI JOIN latest_run USING (forecast_run_id))"""

WEEKLY_CTE = f"""
weekly AS (
    SELECT stock_code, date_trunc('week', date_id)::DATE AS week_start, sum(revenue) AS revenue
    FROM fact_sales JOIN dim_product USING (stock_code)
    WHERE NOT is_return AND date_id < {CURRENT_WEEK} GROUP BY ALL),
mondays AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS monday
    FROM weekly),
calendar AS (
    SELECT CAST(monday AS DATE) AS week_start, row_number() OVER (ORDER BY monday) AS week_no,
        count(*) OVER () AS weeks
    FROM mondays),
dense AS (
    SELECT stock_code, week_start, week_no, weeks, coalesce(revenue, 0) AS revenue
    FROM (SELECT * FROM (SELECT DISTINCT stock_code FROM weekly), calendar)
    LEFT JOIN weekly USING (stock_code, week_start)),
series AS (
    SELECT *, sum(revenue) OVER (timeline ROWS 3 PRECEDING) AS four_weeks,
        0.4 * lag(revenue, 1) OVER timeline + 0.3 * lag(revenue, 2) OVER timeline
            + 0.2 * lag(revenue, 3) OVER timeline + 0.1 * lag(revenue, 4) OVER timeline
            AS predicted,
        0.4 * revenue + 0.3 * lag(revenue, 1) OVER timeline
            + 0.2 * lag(revenue, 2) OVER timeline + 0.1 * lag(revenue, 3) OVER timeline AS next_week
    FROM dense WINDOW timeline AS (PARTITION BY stock_code ORDER BY week_no)),
active_series AS (
    SELECT * FROM series WHERE weeks >= 8 AND stock_code IN (
        SELECT stock_code FROM series WHERE week_no = weeks AND four_weeks > 0))"""

_MARGIN_DROP_NUMERATOR = f"""100 * ({pence("prior_profit")} * {pence("recent_revenue")}
    - {pence("recent_profit")} * {pence("prior_revenue")}) * sign(recent_revenue)"""
_MARGIN_DROP_DENOMINATOR = f"abs({pence('prior_revenue')} * {pence('recent_revenue')})"

MARGIN_DROP_POINTS = f"({_MARGIN_DROP_NUMERATOR}) / {_MARGIN_DROP_DENOMINATOR}"


def is_margin_drop(threshold: str = "10") -> str:
    return f"prior_revenue > 50 AND recent_revenue != 0 AND {_MARGIN_DROP_NUMERATOR} > {threshold} * {_MARGIN_DROP_DENOMINATOR}"


TOP_MARGIN_DROPS_CTE = f"""
two_weeks AS (
    SELECT stock_code, description,
        sum(revenue) FILTER (age BETWEEN 7 AND 13) AS prior_revenue,
        sum(profit) FILTER (age BETWEEN 7 AND 13) AS prior_profit,
        sum(revenue) FILTER (age < 7) AS recent_revenue,
        sum(profit) FILTER (age < 7) AS recent_profit
    FROM (SELECT *, {LATEST_SALES_DATE} - date_id AS age FROM fact_sales) JOIN dim_product USING (stock_code)
    WHERE NOT is_return GROUP BY ALL),
top_drops AS (
    SELECT *, {LATEST_SALES_DATE} AS period_end FROM two_weeks WHERE {is_margin_drop()}
    ORDER BY {MARGIN_DROP_POINTS} DESC, stock_code LIMIT 5)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

_FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

DELIVERIES_CTE = rf"""
decoded AS (
    SELECT file_name, line_no, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), ''), '') AS line
    FROM (SELECT DISTINCT * FROM landing_lines)),
celled AS (
    SELECT *, if(regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'), list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda c: nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')), NULL) AS cells
    FROM decoded),
named AS (
    SELECT file_name, line_no AS header_line, count(*) OVER (PARTITION BY file_name) AS line_count,
        list_transform(list_transform(cells, lambda c: replace(lower(trim(c)), ' ', '_')),
            lambda c: CASE c WHEN 'invoice' THEN 'invoice_no' WHEN 'stockcode' THEN 'stock_code'
                WHEN 'customerid' THEN 'customer_id' WHEN 'invoicedate' THEN 'invoice_date'
                WHEN 'unitprice' THEN 'price' ELSE c END) AS fields
    FROM celled QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
headers AS (
    SELECT *, if(file_name LIKE '%.csv', list_filter({list(_FIELDS)},
            lambda f: NOT coalesce(list_contains(fields, f), false))[1], NULL) AS missing_column,
        CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
            WHEN missing_column IS NULL THEN 'accepted' ELSE 'rejected' END AS status
    FROM named),
texts AS (
    SELECT file_name, coalesce(len(cells) = len(fields), false) AS has_shape,
        {", ".join(f"cells[list_position(fields, '{name}')] AS {name}_text" for name in _FIELDS)}
    FROM celled JOIN headers USING (file_name)
    WHERE status = 'accepted' AND line_no > header_line AND line != ''),
delivered AS (
    SELECT file_name, invoice_no_text AS invoice_no, stock_code_text AS stock_code,
        description_text AS description,
        TRY_CAST(regexp_extract(quantity_text, '^[+-]?\d+$') AS INT) AS quantity,
        coalesce(
            try_strptime(regexp_extract(invoice_date_text, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                '%Y-%m-%d %H:%M:%S'),
            try_strptime(regexp_extract(invoice_date_text, '^\d\d?/\d\d?/\d{{4}} \d\d?:\d\d$'),
                '%m/%d/%Y %H:%M')) AS invoice_date,
        TRY_CAST(regexp_extract(price_text, '^[+-]?\d*(\.\d?\d?0*)?$') AS DECIMAL(10, 2)) AS price,
        customer_id_text AS customer_id, country_text AS country,
        has_shape AND (quantity IS NULL) = (quantity_text IS NULL)
            AND (price IS NULL) = (price_text IS NULL)
            AND (invoice_date IS NULL) = (invoice_date_text IS NULL) AS is_well_formed
    FROM texts)"""
