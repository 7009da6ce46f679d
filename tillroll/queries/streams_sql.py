"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.streams`."""

from tillroll.queries.demand_sql import WITH_FORECAST
from tillroll.queries.lines_sql import VALID_SALE_PREDICATE


def windows(table: str, window_minutes: int, slide_minutes: int) -> str:
    """Build a subquery that expands each event into one row per window containing it."""
    return f"""(
        SELECT *, window_start + INTERVAL {window_minutes} MINUTE AS window_end
        FROM (SELECT *, time_bucket(INTERVAL {slide_minutes} MINUTE, event_time, TIMESTAMP '1970-01-01')
                        - to_minutes(unnest(range(0, {window_minutes}, {slide_minutes}))) AS window_start
              FROM {table} WHERE event_time IS NOT NULL)
    )"""


WITH_EVENTS = """
WITH events AS (
    SELECT * REPLACE (
        if(isfinite(unit_price), unit_price, NULL) AS unit_price,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM purchase_events
)"""


def _extract_json_number_sql(field: str, json_types: str, sql_type: str) -> str:
    value = f"try_cast(body->>'{field}' AS {sql_type})"
    is_valid = f"json_type(body, '$.{field}') IN ({json_types}) AND isfinite({value})"
    return f"if({is_valid}, {value}, NULL)"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"

_WITH_DECODED = rf"""
WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body,
           regexp_extract(body->>'EventTime',
               '^(\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:?\d\d)?$',
               ['clock', 'zone']) AS written
    FROM topic_messages
), decoded AS (
    SELECT topic_partition, topic_offset, make_timestamp(epoch_us(received_at)) AS received_at,
           body->>'InvoiceNo' AS invoice_no,
           body->>'StockCode' AS stock_code,
           body->>'Description' AS description,
           {_extract_json_number_sql("Quantity", _JSON_INTEGER_TYPES, "INT")} AS quantity,
           body->>'InvoiceDate' AS invoice_date,
           {_extract_json_number_sql("UnitPrice", _JSON_NUMERIC_TYPES, "DOUBLE")} AS unit_price,
           body->>'CustomerID' AS customer_id,
           body->>'Country' AS country,
           {_extract_json_number_sql("TotalAmount", _JSON_NUMERIC_TYPES, "DOUBLE")} AS total_amount,
           make_timestamp(epoch_us(try_cast(
               written.clock || coalesce(nullif(written.zone, ''), 'Z') AS TIMESTAMPTZ
           ))) AS event_time
    FROM parsed
)"""

STREAM_MESSAGE_DECODE = f"{_WITH_DECODED} SELECT * FROM decoded"

STREAM_RESTART_JOB = f"""{_WITH_DECODED}
SELECT sha1(concat_ws('||', strftime(window_start, '%Y-%m-%d %H:%M:%S'), country)) AS doc_id,
       window_start, window_end, country,
       sum(total_amount) AS total_revenue, count(*) AS transaction_count
FROM {windows("decoded", 5, 1)}
GROUP BY ALL
"""

WITH_METRICS = f"""{WITH_EVENTS}, revenue AS (
    SELECT window_start, window_end, country, sum(total_amount) AS total_revenue,
           count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
           avg(total_amount) AS avg_order_value, sum(quantity)::BIGINT AS total_quantity,
           total_revenue / nullif(unique_customers, 0) AS revenue_per_customer
    FROM {windows("events", 5, 1)}
    GROUP BY 1, 2, 3
), products AS (
    SELECT window_start, window_end, stock_code, description,
           sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
           count(*) AS transaction_count, avg(unit_price) AS avg_price,
           count(DISTINCT customer_id) AS unique_customers,
           total_revenue / transaction_count AS revenue_per_transaction
    FROM {windows("events", 10, 2)}
    GROUP BY 1, 2, 3, 4
), customers AS (
    SELECT window_start, window_end, customer_id, country, sum(total_amount) AS customer_spend,
           count(*) AS transaction_count, sum(quantity)::BIGINT AS total_items,
           count(DISTINCT stock_code) AS unique_products, avg(total_amount) AS avg_transaction_value
    FROM {windows("events", 15, 5)}
    GROUP BY 1, 2, 3, 4
), hourly AS (
    SELECT window_start, window_end, hour(window_start)::INT AS hour_of_day,
           sum(total_amount) AS hourly_revenue, count(*) AS hourly_transactions,
           count(DISTINCT customer_id) AS hourly_customers
    FROM {windows("events", 60, 60)}
    GROUP BY 1, 2
), countries AS (
    SELECT window_start, window_end, country, sum(total_amount) AS country_revenue,
           count(*) AS country_transactions, count(DISTINCT customer_id) AS country_customers,
           count(DISTINCT stock_code) AS unique_products, avg(total_amount) AS avg_order_value,
           country_revenue / nullif(country_customers, 0) AS revenue_per_customer
    FROM {windows("events", 10, 10)}
    GROUP BY 1, 2, 3
)"""

STREAM_REVENUE_METRICS = f"{WITH_METRICS} SELECT * FROM revenue"
STREAM_PRODUCT_METRICS = f"{WITH_METRICS} SELECT * FROM products"
STREAM_CUSTOMER_METRICS = f"{WITH_METRICS} SELECT * FROM customers"
STREAM_HOURLY_TRENDS = f"{WITH_METRICS} SELECT * FROM hourly"
STREAM_COUNTRY_METRICS = f"{WITH_METRICS} SELECT * FROM countries"

STREAM_METRICS_JOB = WITH_METRICS + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           min(window_start) AS first_window, max(window_start) AS last_window,
           sum({count_column})::BIGINT AS event_total, sum({revenue_column}) AS revenue_total
    FROM {table}
    """
    for table, count_column, revenue_column in (
        ("revenue", "transaction_count", "total_revenue"),
        ("products", "transaction_count", "total_revenue"),
        ("customers", "transaction_count", "customer_spend"),
        ("hourly", "hourly_transactions", "hourly_revenue"),
        ("countries", "country_transactions", "country_revenue"),
    )
)

STREAM_CUSTOMER_ACTIVITY = f"""{WITH_EVENTS}
SELECT window_start, window_end, customer_id,
       sum(total_amount) AS customer_spend, count(*) AS transaction_count
FROM {windows("events", 5, 5)}
GROUP BY ALL
"""


def with_max_event_time(batch_interval: str) -> str:
    """Build the ``arrivals`` CTE: events with the maximum event time of all earlier batches."""
    return f"""{WITH_EVENTS}, arrivals AS (
        SELECT *, max(event_time) OVER (
            ORDER BY time_bucket(INTERVAL {batch_interval}, received_at, TIMESTAMP '1970-01-01')
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL {batch_interval} PRECEDING) AS frontier
        FROM events
        WHERE event_time IS NOT NULL
    )"""


STREAM_REVENUE_LATE_DROP = f"""{with_max_event_time("6 HOUR")}
SELECT window_start, window_end, country,
       sum(total_amount) AS total_revenue, count(*) AS transaction_count
FROM {windows("arrivals", 5, 1)}
WHERE frontier IS NULL OR window_end > frontier - INTERVAL 10 MINUTE
GROUP BY ALL
"""

STREAM_DEDUPLICATED_REVENUE = f"""
WITH sent_once AS (
    SELECT DISTINCT * EXCLUDE (event_id, received_at)
        REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
    FROM purchase_events
)
SELECT window_start, window_end, country,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_revenue,
       count(*) AS transaction_count
FROM {windows("sent_once", 10, 10)}
GROUP BY ALL
"""

WITH_ALERTS = f"""{WITH_EVENTS}, high_demand AS (
    SELECT window_start, stock_code, description, sum(quantity)::BIGINT AS current_quantity,
           avg(quantity) AS avg_quantity, count(*) AS current_transactions,
           current_quantity / avg_quantity - 1 AS demand_increase,
           'HIGH_DEMAND' AS alert_type, window_end AS alert_time,
           'Product experiencing unusually high demand' AS message
    FROM {windows("events", 15, 5)}
    GROUP BY window_start, window_end, stock_code, description
    HAVING current_quantity > 2.5 * avg_quantity
), sell_rates AS (
    SELECT window_start, window_end, stock_code, description,
           sum(quantity)::BIGINT AS sold_quantity, 2 * sold_quantity::DOUBLE AS hourly_sell_rate
    FROM {windows("events", 30, 30)}
    GROUP BY 1, 2, 3, 4
), stock_out_risk AS (
    SELECT window_start, stock_code, description, sold_quantity, hourly_sell_rate, current_stock,
           current_stock / nullif(hourly_sell_rate, 0) AS hours_to_stock_out,
           'STOCK_OUT_RISK' AS alert_type, window_end AS alert_time
    FROM sell_rates JOIN stock_levels USING (stock_code)
    WHERE hours_to_stock_out < 24
), high_sell_rate AS (
    SELECT window_start, stock_code, description, hourly_sell_rate,
           'HIGH_SELL_RATE' AS alert_type, window_end AS alert_time,
           'Product selling at high rate - check inventory' AS message
    FROM sell_rates
    WHERE hourly_sell_rate > 100
), price_anomalies AS (
    SELECT window_start, stock_code, description, avg(unit_price) AS avg_price,
           min(unit_price) AS min_price, max(unit_price) AS max_price,
           'PRICE_ANOMALY' AS alert_type, window_end AS alert_time,
           'Unusual price variation detected' AS message
    FROM {windows("events", 20, 20)}
    GROUP BY window_start, window_end, stock_code, description
    HAVING max_price > 1.5 * avg_price OR min_price < 0.5 * avg_price
), suspicious_customers AS (
    SELECT window_start, customer_id, country, sum(total_amount) AS hourly_spend,
           count(*) AS hourly_transactions, max(total_amount) AS max_transaction,
           avg(total_amount) AS avg_transaction,
           'SUSPICIOUS_ACTIVITY' AS alert_type, window_end AS alert_time,
           'Unusual customer activity detected' AS message
    FROM {windows("events", 60, 60)}
    GROUP BY window_start, window_end, customer_id, country
    HAVING max_transaction > 5 * avg_transaction OR hourly_transactions > 50 OR hourly_spend > 10000
)"""

STREAM_HIGH_DEMAND_ALERTS = f"{WITH_ALERTS} SELECT * FROM high_demand"
STREAM_STOCK_OUT_RISK = f"{WITH_ALERTS} SELECT * FROM stock_out_risk"
STREAM_HIGH_SELL_RATE = f"{WITH_ALERTS} SELECT * FROM high_sell_rate"
STREAM_PRICE_ANOMALIES = f"{WITH_ALERTS} SELECT * FROM price_anomalies"
STREAM_SUSPICIOUS_CUSTOMERS = f"{WITH_ALERTS} SELECT * FROM suspicious_customers"

STREAM_ALERTS_JOB = f"""{WITH_ALERTS}
SELECT alert_type, window_start, alert_time, stock_code, description, customer_id, country, observed
FROM (
    SELECT *, current_quantity::DOUBLE AS observed FROM high_demand
    UNION ALL BY NAME SELECT *, hourly_sell_rate AS observed FROM high_sell_rate
    UNION ALL BY NAME SELECT *, avg_price AS observed FROM price_anomalies
    UNION ALL BY NAME SELECT *, hourly_spend AS observed FROM suspicious_customers
)
"""


def _with_window_sums(window_minutes: int) -> str:
    return f"""{WITH_EVENTS}, sums AS (
        SELECT window_start, window_end, stock_code, sum(quantity)::BIGINT AS units
        FROM {windows("events", window_minutes, window_minutes)}
        WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    )"""


STREAM_DEMAND_BASELINE_ALERTS = f"""{_with_window_sums(15)}
SELECT window_start, window_end, stock_code, units AS current_quantity,
       avg(units) OVER earlier AS baseline_quantity, count(*) OVER earlier AS earlier_windows,
       units / baseline_quantity AS demand_ratio
FROM sums
WINDOW earlier AS (
    PARTITION BY stock_code ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY baseline_quantity > 0 AND 2 * units * earlier_windows > 5 * sum(units) OVER earlier
"""

STREAM_LOW_STOCK_ALERTS = f"""{_with_window_sums(30)}, low AS (
    SELECT stock_code, window_start, window_end, current_stock,
           (sum(units) OVER (PARTITION BY stock_code ORDER BY window_start))::BIGINT
               AS sold_quantity,
           current_stock - sold_quantity AS remaining_stock
    FROM sums JOIN stock_levels USING (stock_code)
    WHERE current_stock > 0
    QUALIFY 10 * remaining_stock < 3 * current_stock::BIGINT
)
SELECT DISTINCT ON (stock_code) * FROM low ORDER BY window_start
"""

STREAM_DEMAND_VS_FORECAST = f"""{WITH_FORECAST}, live AS (
    SELECT trim(stock_code, ' ') AS stock_code,
           make_timestamp(epoch_us(event_time))::DATE AS forecast_date,
           sum(quantity)::BIGINT AS live_quantity
    FROM purchase_events
    WHERE {VALID_SALE_PREDICATE}
    GROUP BY 1, 2
)
SELECT stock_code, forecast_date AS sale_date, live_quantity, forecast_quantity, upper_bound,
       live_quantity > upper_bound + 1e-9 AS above_forecast
FROM live JOIN forecast USING (stock_code, forecast_date)
"""
