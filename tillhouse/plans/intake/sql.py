"""DuckDB SQL equivalents of the intake queries, each named after its PySpark counterpart."""

from tillhouse.plans.intake.quality import CHECK_DETAILS
from tillhouse.plans.sql_parts import (
    COSTS_CTE,
    DELIVERIES_CTE,
    CLEAN_LINES_CTE,
    KEYED_LINES_CTE,
    PRICED_CTE,
)

SOURCE_PROFILE = """
SELECT coalesce(CAST(year(invoice_date) AS VARCHAR), 'undated') AS period, count(*) AS row_count,
    min(invoice_date) AS first_at, max(invoice_date) AS last_at,
    count(DISTINCT sheet) AS sheet_count
FROM invoice_lines GROUP BY period
UNION ALL
SELECT 'all', count(*), min(invoice_date), max(invoice_date), count(DISTINCT sheet)
FROM invoice_lines
"""

SHEET_OVERLAP_REPORT = f"""
WITH {CLEAN_LINES_CTE},
per_sheet AS (
    SELECT * EXCLUDE (row_no), count(*) AS copies FROM invoice_lines
    WHERE row_no IN (SELECT row_no FROM kept) GROUP BY ALL),
per_line AS (
    SELECT * EXCLUDE (sheet, copies), sum(copies) AS total, sum(copies) - max(copies) AS surplus
    FROM per_sheet GROUP BY ALL)
SELECT CAST(invoice_date AS DATE) AS date_id, sum(total)::BIGINT AS kept_rows,
    sum(surplus)::BIGINT AS surplus_rows,
    sum(price::DECIMAL(22, 2) * (quantity * surplus::BIGINT)) AS surplus_revenue
FROM per_line GROUP BY date_id HAVING surplus_rows > 0
"""

CLEAN_INVOICE_LINES = (
    f"WITH {CLEAN_LINES_CTE} SELECT * EXCLUDE (sheet, date_id, revenue) FROM kept"
)

REJECTED_LINES = """
SELECT * FROM (
    SELECT row_no, sheet, invoice_no, stock_code, quantity, price,
        CASE WHEN price IS NULL THEN 'missing_price' WHEN quantity IS NULL THEN 'missing_quantity'
            WHEN price <= 0 THEN 'price_not_positive'
            WHEN invoice_no IS NULL OR stock_code IS NULL OR invoice_date IS NULL
                THEN 'missing_required_value' END AS reason
    FROM invoice_lines)
WHERE reason IS NOT NULL
"""

SOURCE_ROW_KEYS = f"""
WITH {KEYED_LINES_CTE} SELECT row_no, duplicate_ordinal::INT AS duplicate_ordinal, source_row_key FROM keyed
"""

SKU_UNIT_COST = f"WITH {CLEAN_LINES_CTE}, {COSTS_CTE} SELECT * FROM costs"

SOURCE_QUALITY_CHECKS = f"""
WITH {KEYED_LINES_CTE}, {PRICED_CTE},
faults(check_name, found, severity) AS (
    SELECT 'unique_source_row_keys', count(*) - count(DISTINCT source_row_key), 'failed' FROM keyed
    UNION ALL SELECT 'required_fact_values_present', coalesce(sum(gaps), 0), 'failed' FROM priced
    UNION ALL SELECT 'rejected_source_rows', count(*), 'warning' FROM marked WHERE NOT is_priced
    UNION ALL SELECT 'negative_quantities_marked_as_returns', count(*), 'warning' FROM priced
        WHERE is_unmarked),
outcomes(check_name, observed_value, status) AS (
    SELECT check_name, found::BIGINT, if(found > 0, severity, 'passed') FROM faults
    UNION ALL SELECT 'clean_rows_available', count(*), if(count(*) = 0, 'failed', 'passed')
    FROM priced),
explanations(check_name, details) AS (VALUES {", ".join(map(str, CHECK_DETAILS.items()))})
SELECT * FROM outcomes JOIN explanations USING (check_name)
"""

CSV_HEADER_CHECK = f"""
WITH {DELIVERIES_CTE} SELECT file_name, line_count, status, missing_column FROM headers
"""

CSV_FOLDER_INGEST = f"""
WITH {DELIVERIES_CTE} SELECT * EXCLUDE (is_well_formed) FROM delivered WHERE is_well_formed
"""

CSV_QUALITY_GATE = f"""
WITH {DELIVERIES_CTE},
marked AS (
    SELECT *, is_well_formed AND price > 0 AND quantity IS NOT NULL AS is_clean FROM delivered),
counted AS (
    SELECT file_name, count(*) FILTER (is_well_formed) AS source_rows,
        count(*) FILTER (NOT is_well_formed) AS malformed_rows,
        count(*) FILTER (is_clean) AS clean_rows,
        count(*) FILTER (is_clean AND invoice_no IS NULL)
            + count(*) FILTER (is_clean AND stock_code IS NULL)
            + count(*) FILTER (is_clean AND invoice_date IS NULL) AS missing_values,
        count(*) FILTER (is_clean AND quantity < 0 AND coalesce(invoice_no, '') NOT LIKE 'C%')
            AS negative_non_returns
    FROM headers LEFT JOIN marked USING (file_name) WHERE status = 'accepted' GROUP BY file_name)
SELECT *,
    CASE WHEN clean_rows = 0 OR missing_values > 0 THEN 'failed'
        WHEN clean_rows < source_rows OR malformed_rows > 0 OR negative_non_returns > 0
            THEN 'warning' ELSE 'passed' END AS status,
    if(status = 'failed', 0, clean_rows) AS released_rows
FROM counted
"""
