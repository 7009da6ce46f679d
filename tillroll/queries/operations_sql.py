"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.operations`."""

from tillroll.queries.lines_sql import CSV_INGEST_JOB
from tillroll.queries.streams_sql import windows

HISTORY_REPLAY_JOB = f"""
WITH sent AS (
    SELECT *, invoice_date AS event_time, quantity * unit_price AS amount
    FROM ({CSV_INGEST_JOB})
    WHERE customer_id IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
), stored AS (
    SELECT 'revenue' AS sink, window_start, count(*) AS events,
           sum(amount) FILTER (isfinite(amount)) AS revenue, NULL::BIGINT AS units
    FROM {windows("sent", 5, 1)} GROUP BY window_start, country
    UNION ALL
    SELECT 'products', window_start, count(*), sum(amount) FILTER (isfinite(amount)), sum(quantity)
    FROM {windows("sent", 10, 2)} GROUP BY window_start, stock_code, description
    UNION ALL
    SELECT 'alerts', window_start, NULL, NULL, sum(quantity)
    FROM {windows("sent", 15, 5)} GROUP BY window_start, stock_code, description
    HAVING sum(quantity) > 2.5 * avg(quantity)
)
SELECT sink, window_start::DATE AS window_date, count(*) AS row_count,
       sum(events)::BIGINT AS event_total, sum(revenue) AS revenue_total,
       sum(units)::BIGINT AS quantity_total
FROM stored
GROUP BY ALL
"""
