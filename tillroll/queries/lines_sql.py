"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.lines`."""


def _parse_invoice_date_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
            THEN try_strptime({column}, '%m/%d/%Y %H:%M')
    END"""


VALID_SALE_PREDICATE = """customer_id IS NOT NULL
    AND quantity > 0 AND quantity <= 10000 AND unit_price > 0 AND unit_price <= 10000"""

WITH_SALES = f"""
WITH RECURSIVE timed_lines AS (
    SELECT * REPLACE ({_parse_invoice_date_sql("invoice_date")} AS invoice_date),
           quantity * unit_price AS total_amount
    FROM invoice_lines
), sales AS (
    SELECT * REPLACE (
        trim(stock_code, ' ') AS stock_code, upper(trim(description, ' ')) AS description)
    FROM timed_lines
    WHERE {VALID_SALE_PREDICATE}
)"""

PREPROCESS_JOB = f"""{WITH_SALES}
SELECT *,
       year(invoice_date)::INT AS year,
       month(invoice_date)::INT AS month,
       day(invoice_date)::INT AS day,
       (dayofweek(invoice_date) + 1)::INT AS day_of_week,
       hour(invoice_date)::INT AS hour,
       quarter(invoice_date)::INT AS quarter,
       weekofyear(invoice_date)::INT AS week_of_year
FROM sales
"""

VALIDATION_JOB = """
WITH missing AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price) AS unit_price)
          FROM invoice_lines)
), findings(check_name, column_name, issue_count) AS (
    SELECT 'missing_values', name, value FROM (UNPIVOT missing ON COLUMNS(*))
    UNION ALL
    SELECT 'duplicates', 'invoice_no,stock_code', count(*)
    FROM (SELECT 1 FROM invoice_lines GROUP BY invoice_no, stock_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'data_types', column_name, (column_type IS DISTINCT FROM wanted)::BIGINT
    FROM (VALUES ('invoice_no', 'VARCHAR'), ('stock_code', 'VARCHAR'),
                 ('quantity', 'INTEGER'), ('unit_price', 'DOUBLE')) expected(column_name, wanted)
    LEFT JOIN (DESCRIBE invoice_lines) USING (column_name)
    UNION ALL
    SELECT 'range_violations', 'quantity', count(*)
    FROM invoice_lines WHERE quantity NOT BETWEEN 0 AND 10000
    UNION ALL
    SELECT 'range_violations', 'unit_price', count(*)
    FROM invoice_lines WHERE unit_price NOT BETWEEN 0 AND 10000 AND NOT isnan(unit_price)
), totalled AS (
    SELECT *, (SELECT count(*) FROM invoice_lines) AS total_rows FROM findings
)
SELECT check_name, column_name, issue_count,
       CASE WHEN check_name = 'data_types' THEN NULL
            WHEN total_rows = 0 THEN 0
            ELSE round(100 * issue_count / total_rows, 2) END AS issue_pct,
       total_rows
FROM totalled
"""

CSV_INGEST_JOB = rf"""
WITH decoded AS (
    SELECT file_name, line_no,
           array_to_string([chr(('0x' || pair)::INT)
                            FOR pair IN regexp_extract_all(hex(raw_line), '..')], '') || ',' AS line
    FROM invoice_exports
    WHERE line_no <> 1 AND octet_length(raw_line) > 0
), split AS (
    SELECT *, regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written FROM decoded
), unquoted AS (
    SELECT *, [nullif(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS f
    FROM split
), loaded AS (
    SELECT file_name, line_no, f
    FROM unquoted
    WHERE len(f) = 8 AND array_to_string(written, ',') || ',' = line
      AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d+') AND try_cast(f[4] AS INT) NOT NULL)
      AND (f[6] IS NULL OR regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
)
SELECT file_name, line_no, if(f IS NULL, 'rejected', 'loaded') AS status,
       f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
       try_cast(f[4] AS INT) AS quantity,
       {_parse_invoice_date_sql("f[5]")} AS invoice_date, try_cast(f[6] AS DOUBLE) AS unit_price,
       regexp_replace(f[7], '\.0$', '') AS customer_id, f[8] AS country
FROM decoded LEFT JOIN loaded USING (file_name, line_no)
"""

FILE_FORMAT_CONVERSION = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT nullif(country, '') AS country,
           count(*) AS line_count,
           count(DISTINCT nullif(stock_code, '')) AS product_count,
           sum(quantity)::BIGINT AS quantity_total,
           sum(unit_price) FILTER (isfinite(unit_price)) AS price_total,
           count(*) FILTER (nullif(description, '') IS NULL) AS null_descriptions,
           coalesce(sum(length(description)), 0)::BIGINT AS description_chars
    FROM invoice_lines
    GROUP BY 1
)
"""

STOCK_CHANGES_MERGE = """
WITH requests AS (
    SELECT stock_code, change_kind, current_stock, shelf, change_id,
           row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM stock_changes
    WHERE stock_code IS NOT NULL AND change_kind IN ('index', 'update', 'delete')
    UNION ALL
    SELECT stock_code, 'index', current_stock, shelf, NULL, 0 FROM stock_levels
), since_last_reset AS (
    SELECT * FROM requests
    QUALIFY step >= max(step) FILTER (change_kind <> 'update') OVER (PARTITION BY stock_code)
)
SELECT stock_code,
       last(current_stock ORDER BY step) FILTER (current_stock IS NOT NULL) AS current_stock,
       last(shelf ORDER BY step) FILTER (shelf IS NOT NULL) AS shelf,
       last(change_id ORDER BY step) AS last_change_id
FROM since_last_reset
GROUP BY stock_code
HAVING first(change_kind ORDER BY step) = 'index'
"""

CLEANING_ACCOUNTING = """
SELECT count(*) AS initial_count,
       count(*) FILTER (reason = 'customer') AS null_customer_count,
       count(*) FILTER (reason = 'invalid') AS invalid_count,
       count(*) FILTER (reason = 'outlier') AS outlier_count,
       count(*) - count(reason) AS final_count,
       count(reason) AS removed_count,
       100 * count(reason) / nullif(count(*), 0) AS removal_rate
FROM (
    SELECT CASE WHEN customer_id IS NULL THEN 'customer'
                WHEN coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0 THEN 'invalid'
                WHEN quantity > 10000 OR unit_price > 10000 OR isnan(unit_price) THEN 'outlier'
           END AS reason
    FROM invoice_lines
)
"""

RETURNS_EXTRACT = "SELECT * FROM invoice_lines WHERE quantity < 0"

_PROFILE_AGGREGATES = """count(*) AS total_records,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT stock_code) AS total_products,
       count(DISTINCT country) AS total_countries,
       count(DISTINCT invoice_no) AS total_invoices,
       min(invoice_date) AS first_time,
       max(invoice_date) AS last_time,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_revenue,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_line_value"""

DATA_PROFILE = f"""{WITH_SALES}
SELECT 'raw' AS stage, {_PROFILE_AGGREGATES} FROM timed_lines
UNION ALL
SELECT 'clean', {_PROFILE_AGGREGATES} FROM sales
"""

DUPLICATE_LINES = """
SELECT invoice_no, stock_code, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       line_count - distinct_lines AS exact_copies
FROM invoice_lines line
GROUP BY invoice_no, stock_code
HAVING count(*) > 1
"""

ORPHAN_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table,
           count(*) AS total_records,
           count(*) FILTER (known IS NULL) AS orphaned_records,
           count(DISTINCT stock_code) FILTER (known IS NULL) AS orphaned_codes,
           coalesce(round(100 * orphaned_records / nullif(total_records, 0), 2), 0) AS orphaned_pct
    FROM {child}
    LEFT JOIN (SELECT DISTINCT stock_code AS known FROM {parent}) ON stock_code = known
    """
    for child in ("invoice_lines", "purchase_events")
    for parent in ("product_names", "stock_levels")
)

COLUMN_SUMMARY = WITH_SALES + " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, avg(x) AS mean_value, median(x) AS median_value,
           min(x) AS min_value, max(x) AS max_value, stddev_samp(x) AS std_value
    FROM (SELECT {metric}::DOUBLE AS x FROM sales)
    """ for metric in ("quantity", "unit_price", "total_amount"))

REVENUE_HEATMAP = f"""{WITH_SALES}
SELECT hour(invoice_date)::INT AS hour_of_day,
       sum(total_amount) FILTER (isodow(invoice_date) = 1) AS monday,
       sum(total_amount) FILTER (isodow(invoice_date) = 2) AS tuesday,
       sum(total_amount) FILTER (isodow(invoice_date) = 3) AS wednesday,
       sum(total_amount) FILTER (isodow(invoice_date) = 4) AS thursday,
       sum(total_amount) FILTER (isodow(invoice_date) = 5) AS friday,
       sum(total_amount) FILTER (isodow(invoice_date) = 6) AS saturday,
       sum(total_amount) FILTER (isodow(invoice_date) = 7) AS sunday
FROM sales
WHERE invoice_date IS NOT NULL
GROUP BY 1
"""

MONTHLY_REVENUE_GROWTH = f"""{WITH_SALES}, months AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS month_start,
           sum(total_amount) AS revenue
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(previous.revenue, 0) AS previous_revenue,
           100 * (this.revenue - previous.revenue) / previous.revenue AS growth
    FROM months this
    LEFT JOIN months previous ON this.country IS NOT DISTINCT FROM previous.country
        AND this.month_start = previous.month_start + INTERVAL 1 MONTH
)
SELECT * EXCLUDE (growth), if(abs(growth) > 1e-9, growth, 0) AS growth_pct FROM compared
"""

BATCH_AND_LIVE_DAILY_SALES = f"""{WITH_SALES}, counted AS (
    SELECT invoice_date AS sold_at, country, quantity, unit_price, 'batch' AS source
    FROM sales
    WHERE invoice_date IS NOT NULL
    UNION ALL
    SELECT make_timestamp(epoch_us(event_time)) AS sold_at, country, quantity, unit_price, 'live'
    FROM purchase_events
    WHERE {VALID_SALE_PREDICATE} AND sold_at > (SELECT coalesce(max(invoice_date), '-infinity') FROM sales)
)
SELECT sold_at::DATE AS sale_date, country, sum(quantity)::BIGINT AS quantity,
       sum(quantity * unit_price) AS revenue,
       count(*) FILTER (source = 'batch') AS batch_lines,
       count(*) FILTER (source = 'live') AS live_events
FROM counted
GROUP BY 1, 2
"""
