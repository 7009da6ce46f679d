"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.dashboard`."""

from tillroll.queries.streams_sql import (
    WITH_ALERTS,
    WITH_EVENTS,
    WITH_METRICS,
    with_max_event_time,
)

_NOW = "(SELECT max(received_at) FROM events)"
_BY_REVENUE = "round(total_revenue, 4) DESC NULLS LAST"
_BY_PRODUCT = "stock_code NULLS FIRST, description NULLS FIRST"

LIVE_KPIS = f"""{WITH_EVENTS}
SELECT coalesce(sum(total_amount), 0) AS total_revenue, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       total_revenue / greatest(transaction_count, 1) AS avg_order_value
FROM events
WHERE event_time >= {_NOW} - INTERVAL 15 MINUTE
"""

LIVE_KPI_CARDS = f"""{WITH_EVENTS}, periods AS (
    SELECT is_recent, coalesce(sum(total_amount), 0) AS total_revenue,
           count(event_time)::DOUBLE AS transaction_count,
           count(DISTINCT customer_id)::DOUBLE AS unique_customers,
           total_revenue / greatest(transaction_count, 1) AS avg_order_value
    FROM (VALUES (true), (false)) periods(is_recent)
    LEFT JOIN (SELECT *, event_time >= {_NOW} - INTERVAL 15 MINUTE AS is_recent
               FROM events WHERE event_time >= {_NOW} - INTERVAL 30 MINUTE) USING (is_recent)
    GROUP BY is_recent
)
SELECT name AS kpi, max(value) FILTER (is_recent) AS current_value,
       max(value) FILTER (NOT is_recent) AS previous_value,
       if(previous_value = 0, 0, 100 * (current_value - previous_value) / abs(previous_value))
           AS growth_pct,
       format(if(kpi IN ('total_revenue', 'avg_order_value'), '£{{:,.2f}}', '{{:,.0f}}'),
              current_value) AS value_text,
       format(if(growth_pct > 0, '+{{:,.1f}}%', '{{:,.1f}}%'), growth_pct) AS growth_text
FROM (UNPIVOT periods ON COLUMNS(* EXCLUDE (is_recent)))
GROUP BY name
"""

LIVE_TOP_PRODUCTS = f"""{WITH_EVENTS}, recent AS (
    SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity,
           sum(total_amount) AS total_revenue, count(*) AS transaction_count
    FROM events
    WHERE event_time >= {_NOW} - INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY {_BY_REVENUE}, {_BY_PRODUCT})::INT AS position, *
FROM recent
QUALIFY position <= 10
"""

LIVE_COUNTRY_REVENUE = f"""{WITH_EVENTS}, recent AS (
    SELECT country, sum(total_amount) AS total_revenue, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM events
    WHERE event_time >= {_NOW} - INTERVAL 15 MINUTE
    GROUP BY country
)
SELECT *, row_number() OVER (ORDER BY {_BY_REVENUE}, country NULLS FIRST)::INT AS position,
       position <= 10 AS in_top_ten
FROM recent
"""

RECENT_REVENUE_WINDOWS = f"""{WITH_METRICS}
SELECT row_number() OVER (ORDER BY window_start DESC, country NULLS FIRST)::INT AS position,
       window_start, window_end, country, total_revenue, transaction_count, unique_customers
FROM revenue
WHERE window_start >= {_NOW} - INTERVAL 15 MINUTE
QUALIFY position <= 1000
"""

RECENT_TOP_PRODUCT_WINDOWS = f"""{WITH_METRICS}
SELECT row_number() OVER (ORDER BY {_BY_REVENUE}, window_start, {_BY_PRODUCT})::INT AS position,
       window_start, window_end, stock_code, description,
       total_quantity, total_revenue, transaction_count
FROM products
WHERE window_start >= {_NOW} - INTERVAL 10 MINUTE
QUALIFY position <= 10
"""

_WITH_ALL_ALERTS = f"""{WITH_ALERTS}, alerts AS (
    SELECT * FROM high_demand
    UNION ALL BY NAME SELECT * FROM stock_out_risk
    UNION ALL BY NAME SELECT * FROM high_sell_rate
    UNION ALL BY NAME SELECT * FROM price_anomalies
    UNION ALL BY NAME SELECT * FROM suspicious_customers
)"""

ALERT_SUMMARY = f"""{_WITH_ALL_ALERTS}
SELECT alert_type, count(*) AS alert_count, (sum(count(*)) OVER ())::BIGINT AS total_alerts,
       count(*) FILTER (round(demand_increase, 9) > 5) AS critical_count,
       list_sort(list_distinct(list(stock_code))) AS affected_products,
       count(DISTINCT customer_id) AS affected_customers
FROM alerts
GROUP BY alert_type
"""

RECENT_ALERT_CARDS = f"""{_WITH_ALL_ALERTS}
SELECT row_number() OVER (
           ORDER BY alert_time DESC, alert_type, {_BY_PRODUCT},
                    customer_id NULLS FIRST, country NULLS FIRST)::INT AS position,
       alert_type, alert_time, stock_code, description, customer_id, country,
       CASE alert_type WHEN 'HIGH_DEMAND' THEN 'error' WHEN 'STOCK_OUT_RISK' THEN 'warning'
                       ELSE 'info' END AS severity,
       (epoch_us({_NOW}) - epoch_us(alert_time)) / 3600e6 AS age_hours,
       if(avg_quantity > 0, 100 * (current_quantity - avg_quantity) / avg_quantity, NULL)
           AS increase_pct
FROM alerts
WHERE alert_time >= {_NOW} - INTERVAL 1 HOUR
QUALIFY position <= 100
"""

LATE_EVENT_AUDIT = f"""{with_max_event_time("30 SECOND")}
SELECT bound_minutes, (SELECT count(*) FROM arrivals) AS total_events,
       count(event_time) AS late_events, coalesce(sum(total_amount), 0) AS late_revenue
FROM (VALUES (10), (15), (20), (30), (60)) bounds(bound_minutes)
LEFT JOIN arrivals ON frontier - event_time > to_minutes(bound_minutes)
GROUP BY bound_minutes
"""
