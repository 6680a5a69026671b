"""DuckDB SQL equivalents of the model queries, each named after its query or the part it covers."""

from tillhouse.plans.sql_parts import (
    CURRENT_WEEK,
    LATEST_SALES_DATE,
    WEEKLY_CTE,
    nearest,
    pence,
    scaled_to_decimal,
)

_SQUARED_CV = nearest(
    "10000 * (demand_weeks * squares - total * total)", "total * total"
)

DEMAND_PATTERN_CLASSES = f"""
WITH {WEEKLY_CTE},
demand AS (
    SELECT stock_code, count(*)::INT AS demand_weeks, max(weeks - week_no + 1) AS span,
        sum({pence("revenue")}) AS total, sum({pence("revenue")} * {pence("revenue")}) AS squares
    FROM dense WHERE revenue > 0 GROUP BY stock_code)
SELECT stock_code, demand_weeks, span / demand_weeks AS mean_interval,
    {scaled_to_decimal(_SQUARED_CV, 4)} AS squared_cv,
    if(span < 1.32 * demand_weeks, if(squared_cv < 0.49, 'smooth', 'erratic'),
        if(squared_cv < 0.49, 'intermittent', 'lumpy')) AS pattern
FROM demand
"""

# Exponential smoothing in closed form, as a geometrically weighted sum.
INTERMITTENT_DEMAND_FORECAST = f"""
WITH {WEEKLY_CTE},
demands AS (
    SELECT stock_code, revenue, row_number() OVER timeline AS position,
        coalesce(week_no - lag(week_no) OVER timeline, lead(week_no) OVER timeline - week_no)
            AS gap,
        if(position = 1, 1, 0.1) * pow(0.9, count(*) OVER (PARTITION BY stock_code) - position)
            AS weight
    FROM dense WHERE revenue > 0 WINDOW timeline AS (PARTITION BY stock_code ORDER BY week_no))
SELECT stock_code, count(*)::INT AS demand_weeks, sum(weight * revenue) AS demand_size,
    sum(weight * gap) AS demand_interval, demand_size / demand_interval AS forecast_revenue
FROM demands GROUP BY stock_code HAVING count(*) >= 2
"""

SMOOTHED_FORECAST_TUNING = f"""
WITH {WEEKLY_CTE},
histories AS (
    SELECT stock_code, weeks, list([revenue::DOUBLE, 0] ORDER BY week_no) AS steps
    FROM active_series GROUP BY ALL),
fits AS (
    SELECT *, list_reduce(steps, lambda fit, week:
        [fit[1] + alpha_pct / 100 * (week[1] - fit[1]), fit[2] + pow(week[1] - fit[1], 2)]) AS final
    FROM histories, range(10, 100, 10) rates(alpha_pct)
    QUALIFY final[2] <= 1.000000001 * min(final[2]) OVER (PARTITION BY stock_code))
SELECT stock_code, alpha_pct::INT AS alpha_pct, sqrt(final[2] / (weeks - 1)) AS rmse,
    final[1] AS forecast_revenue
FROM fits QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY alpha_pct) = 1
"""

FORECAST_MODEL_SELECTION = f"""
WITH {WEEKLY_CTE},
predictions AS (
    SELECT *, 1 AS preference, 'baseline' AS model, predicted AS this_week, next_week AS upcoming
    FROM active_series
    UNION ALL
    SELECT *, 2, 'ten_week_mean',
        0.1 * sum(revenue) OVER (timeline ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        0.1 * sum(revenue) OVER (timeline ROWS 9 PRECEDING)
    FROM active_series WINDOW timeline AS (PARTITION BY stock_code ORDER BY week_no)
    UNION ALL
    SELECT *, 3, 'last_year', 1.0 * lag(revenue, 52, 0) OVER by_week,
        1.0 * lag(revenue, 51, 0) OVER by_week
    FROM active_series WINDOW by_week AS (PARTITION BY stock_code ORDER BY week_no)),
scores AS (
    SELECT stock_code, preference, model, sum(abs(revenue - this_week)) AS model_error,
        arg_max(upcoming, week_no) AS forecast_revenue
    FROM predictions WHERE weeks >= 17 AND week_no > weeks - 13 GROUP BY ALL)
SELECT stock_code, model,
    first_value(model_error) OVER (PARTITION BY stock_code ORDER BY preference) AS baseline_error,
    model_error, forecast_revenue
FROM scores QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY model_error, preference) = 1
"""

PRICE_RESPONSE_FIT = f"""
WITH weeks AS (
    SELECT stock_code, {pence("sum(revenue)")} AS takings, sum(quantity) AS units,
        takings / (100 * units) AS price
    FROM fact_sales
    WHERE NOT is_return AND quantity > 0 AND revenue > 0 AND date_id < {CURRENT_WEEK}
    GROUP BY stock_code, date_trunc('week', date_id))
SELECT stock_code, count(*)::INT AS week_count,
    if(min(units) = max(units), 0, regr_slope(ln(units), ln(price))) AS elasticity,
    geomean(price) AS typical_price, geomean(units) AS typical_units
FROM weeks
WHERE stock_code IN (
    SELECT stock_code FROM weeks dear JOIN weeks cheap USING (stock_code)
    WHERE 100 * dear.takings * cheap.units > 105 * cheap.takings * dear.units)
GROUP BY stock_code HAVING count(*) >= 8
"""

# The queries below return the expected rows, omitting the columns that come from a fitted model.

SEASONAL_HOLDOUT_ROWS = f"""
WITH {WEEKLY_CTE}
SELECT stock_code, week_start, revenue AS actual,
    max(next_week) FILTER (week_no = weeks - 13) OVER product AS baseline
FROM series WINDOW product AS (PARTITION BY stock_code)
QUALIFY week_no > weeks - 13
    AND count(*) FILTER (revenue > 0 AND week_no <= weeks - 13) OVER product >= 52
"""

DEMAND_MODEL_HOLDOUT_ROWS = f"""
WITH {WEEKLY_CTE}
SELECT stock_code, week_start, revenue AS actual, predicted AS baseline FROM series
QUALIFY weeks >= 26 AND week_no > weeks - 8
    AND lag(four_weeks) OVER (PARTITION BY stock_code ORDER BY week_no) > 0
"""

REPEAT_PURCHASE_OUTCOMES = f"""
SELECT customer_id, count(DISTINCT invoice_no) FILTER (age >= 0) AS order_count,
    (min(age) FILTER (age >= 0))::INT AS days_since_order, bool_or(age < 0) AS ordered_again
FROM (SELECT *, {LATEST_SALES_DATE} - 90 - date_id AS age FROM fact_sales)
WHERE NOT is_return AND customer_id != 'GUEST' GROUP BY customer_id HAVING order_count > 0
"""
