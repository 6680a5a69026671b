"""DuckDB SQL equivalents of the alert queries, each named after its query function."""

from tillhouse.plans.sql_parts import (
    MARGIN_DROP_POINTS,
    LATEST_RUN_CTE,
    LATEST_SALES_DATE,
    TOP_MARGIN_DROPS_CTE,
    is_margin_drop,
    nearest,
    divide_half_even,
    pence,
    scaled_to_decimal,
)

# The two templates are duplicated on purpose, so that changes to the library's messages are caught.
_MARGIN_MESSAGE_TEMPLATE = (
    "Product %s (%s) margin dropped from %s%% to %s%% week over week. "
    "Consider reviewing pricing, discounting, or supplier cost for this item."
)
_DEMAND_MESSAGE_TEMPLATE = (
    "Product %s (%s) is forecast to generate £%s next week, "
    "a %s%% change from its recent four-week average. "
    "Model confidence: %s%%. Review demand, stock, and promotion plans."
)

_TOP_RISKS = f"""{LATEST_RUN_CTE},
top_risks AS (
    SELECT * FROM latest_rows JOIN dim_product USING (stock_code) WHERE risk_level = 'high'
    ORDER BY expected_change_pct NULLS LAST, stock_code LIMIT 5)"""

_KNOWN_SALES = f"""
sales AS (
    SELECT *, {LATEST_SALES_DATE} - date_id AS age FROM fact_sales SEMI JOIN dim_product USING (stock_code)
    WHERE NOT is_return AND date_id IS NOT NULL)"""


def _format_margin_sql(period: str) -> str:
    tenths = divide_half_even(
        f"1000 * {pence(f'{period}_profit')}", pence(f"{period}_revenue")
    )
    return f"if({period}_revenue > 0, {scaled_to_decimal(tenths, 1)}::VARCHAR, 'n/a')"


MARGIN_ALERT_MESSAGES = f"""
WITH {TOP_MARGIN_DROPS_CTE}
SELECT stock_code, coalesce(description, 'UNKNOWN') AS description, period_end, prior_revenue,
    recent_revenue, 100 * prior_profit / prior_revenue AS prior_margin_pct,
    if(recent_revenue > 0, 100 * recent_profit / recent_revenue, NULL) AS recent_margin_pct,
    printf('{_MARGIN_MESSAGE_TEMPLATE}', stock_code, coalesce(description, 'UNKNOWN'),
        {_format_margin_sql("prior")}, {_format_margin_sql("recent")}) AS message
FROM top_drops
"""

DEMAND_ALERT_MESSAGES = f"""
WITH {_TOP_RISKS}
SELECT stock_code, coalesce(description, 'UNKNOWN') AS description, forecast_week AS period_end,
    forecast_revenue, expected_change_pct, confidence_score,
    printf('{_DEMAND_MESSAGE_TEMPLATE}', stock_code, coalesce(description, 'UNKNOWN'),
        format('{{:,}}', {divide_half_even(pence("forecast_revenue"), "100")}::BIGINT),
        coalesce({scaled_to_decimal(divide_half_even(pence("expected_change_pct"), "10"), 1)}::VARCHAR, 'n/a'),
        {divide_half_even(pence("100 * confidence_score"), "100")}::VARCHAR) AS message
FROM top_risks
"""

_RECENT_MARGIN = nearest(f"10000 * {pence('recent_profit')}", pence("recent_revenue"))

ALERT_RUN = f"""
WITH {TOP_MARGIN_DROPS_CTE}, {_TOP_RISKS},
found AS (
    SELECT 'margin_drop' AS alert_type, stock_code, period_end,
        if(recent_revenue > 0, {scaled_to_decimal(_RECENT_MARGIN, 2)}, NULL) AS metric_value
    FROM top_drops
    UNION ALL
    SELECT 'forecast_demand_drop', stock_code, forecast_week, expected_change_pct FROM top_risks)
SELECT * FROM found ANTI JOIN alert_log USING (alert_type, stock_code, period_end)
"""

_PRICE_POINTS = nearest("10000 * c0 * (q1 * r0 - q0 * r1)", "q0 * r0 * r1")
_COST_POINTS = nearest("10000 * (c1 * q0 - c0 * q1)", "q0 * r1")

# r = revenue in pence, c = cost in pence, q = quantity; 0 = prior period, 1 = recent period.
MARGIN_DROP_CAUSES = f"""
WITH {_KNOWN_SALES},
periods AS (
    SELECT stock_code,
        sum(revenue) FILTER (age >= 7) AS prior_revenue,
        sum(profit) FILTER (age >= 7) AS prior_profit,
        sum(revenue) FILTER (age < 7) AS recent_revenue,
        sum(profit) FILTER (age < 7) AS recent_profit,
        sum(quantity) FILTER (age >= 7) AS q0, sum(quantity) FILTER (age < 7) AS q1,
        {pence("prior_revenue")} AS r0, {pence("prior_revenue - prior_profit")} AS c0,
        {pence("recent_revenue")} AS r1, {pence("recent_revenue - recent_profit")} AS c1
    FROM sales WHERE profit IS NOT NULL AND age < 14 GROUP BY stock_code)
SELECT stock_code, {MARGIN_DROP_POINTS} AS drop_points, prior_revenue / q0 AS prior_price,
    recent_revenue / q1 AS recent_price, c0 / q0 / 100 AS prior_cost, c1 / q1 / 100 AS recent_cost,
    {scaled_to_decimal(_PRICE_POINTS, 2)} AS price_points, {scaled_to_decimal(_COST_POINTS, 2)} AS cost_points
FROM periods WHERE r1 > 0 AND q0 > 0 AND q1 > 0 AND {is_margin_drop()}
"""

MARGIN_ALERT_REPLAY = f"""
WITH {_KNOWN_SALES},
periods AS (
    SELECT date_id + delay::INT AS period_end, stock_code,
        sum(revenue) FILTER (delay >= 7) AS prior_revenue,
        sum(profit) FILTER (delay >= 7) AS prior_profit,
        sum(revenue) FILTER (delay < 7) AS recent_revenue,
        sum(profit) FILTER (delay < 7) AS recent_profit
    FROM sales, range(14) delays(delay) GROUP BY ALL)
SELECT period_end,
    (row_number() OVER (PARTITION BY period_end ORDER BY {MARGIN_DROP_POINTS} DESC, stock_code))::INT
        AS place,
    stock_code, prior_revenue, recent_revenue, {MARGIN_DROP_POINTS} AS drop_points
FROM periods WHERE {is_margin_drop()} AND period_end IN (SELECT date_id FROM fact_sales)
QUALIFY place <= 5
"""

MARGIN_THRESHOLD_SWEEP = f"""
WITH {_KNOWN_SALES},
periods AS (
    SELECT stock_code, age // 7 AS back, sum(revenue) AS revenue, sum(profit) AS profit
    FROM sales GROUP BY ALL HAVING count(profit) > 0),
cases AS (
    SELECT r.stock_code, r.back, r.revenue AS recent_revenue, r.profit AS recent_profit,
        p.revenue AS prior_revenue, p.profit AS prior_profit
    FROM periods r JOIN periods p ON p.stock_code = r.stock_code AND p.back = r.back + 1
    WHERE p.revenue > 50 AND r.revenue != 0),
thresholds AS (SELECT unnest([1, 5, 10, 15, 20, 30]) AS threshold),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY threshold, back) AS place FROM thresholds, cases
    WHERE {is_margin_drop("threshold")})
SELECT threshold, (SELECT count(*) FROM cases) AS case_count, count(place) AS flagged_cases,
    count(DISTINCT stock_code) AS flagged_products, count(DISTINCT back) AS flagged_periods,
    count(*) FILTER (place <= 5) AS capped_alerts
FROM thresholds LEFT JOIN flagged USING (threshold) GROUP BY threshold
"""

DEMAND_ALERT_OUTCOMES = f"""
SELECT alert_id, stock_code, period_end,
    0.25 * sum(if(period_end - date_id BETWEEN 8 AND 35, revenue, 0)) AS base_revenue,
    sum(if(date_id - period_end BETWEEN 0 AND 6, revenue, 0)) AS actual_revenue,
    CASE WHEN ({LATEST_SALES_DATE} >= period_end + 7) IS NOT TRUE THEN 'pending'
        WHEN base_revenue <= 0 THEN 'no_base'
        WHEN actual_revenue <= 0.8 * base_revenue THEN 'confirmed'
        ELSE 'not_confirmed' END AS outcome
FROM alert_log LEFT JOIN (SELECT * FROM fact_sales WHERE NOT is_return) USING (stock_code)
WHERE alert_type = 'forecast_demand_drop' AND stock_code IS NOT NULL
GROUP BY alert_id, stock_code, period_end
"""
