"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.demand`."""

from tillroll.queries.lines_sql import WITH_SALES

_WITH_DAILY = f"""{WITH_SALES}, daily AS MATERIALIZED (
    SELECT stock_code, invoice_date::DATE AS sale_date, sum(quantity)::BIGINT AS quantity,
           sum(total_amount) AS revenue
    FROM sales
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY 1, 2
)"""


def _series_ctes(holdout_days: int) -> str:
    """Build the ``profiles`` and ``prepared`` CTEs, excluding the last ``holdout_days`` days."""
    return f"""known AS (
        SELECT * FROM daily WHERE sale_date <= (SELECT max(sale_date) - {holdout_days} FROM daily)
    ), calendar AS (
        SELECT stock_code,
               unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
                   AS sale_date
        FROM known
        GROUP BY stock_code
        HAVING count(*) >= 10
    ), filled AS (
        SELECT stock_code, sale_date AS series_date, coalesce(quantity, 0) AS quantity
        FROM calendar LEFT JOIN known USING (stock_code, sale_date)
    ), profiles AS (
        SELECT stock_code, min(series_date) AS first_sale_date, max(series_date) AS last_sale_date,
               (count(*) FILTER (quantity > 0))::INT AS sale_days, count(*)::INT AS total_days,
               (total_days - sale_days) / total_days AS sparsity,
               if(sparsity > 0.6, 'intermittent', 'regular') AS strategy,
               quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
               if(strategy = 'regular', q3 + 1.5 * (q3 - q1), NULL) AS quantity_cap
        FROM filled
        GROUP BY stock_code
    ), prepared AS (
        SELECT filled.*, strategy,
               if(strategy = 'regular', ln(1 + least(quantity, quantity_cap)), quantity) AS y
        FROM filled JOIN profiles USING (stock_code)
    )"""


def _fit_ctes(observations_sql: str) -> str:
    """Build CTEs that fit the trend and weekday model, with its 30-day forecast in ``ahead``."""
    prediction_expr = """if(strategy = 'intermittent',
        (intercept + slope * day) * weekday_y / mean_y,
        intercept + slope * day + coalesce(weekday_residual, 0))"""
    return f"""observed AS (
        SELECT *, series_date - DATE '2000-01-01' AS day, isodow(series_date) AS weekday
        FROM ({observations_sql})
    ), trends AS (
        SELECT stock_code, regr_intercept(y, day) AS intercept, regr_slope(y, day) AS slope,
               avg(y) AS mean_y
        FROM observed
        GROUP BY stock_code
    ), weekdays AS (
        SELECT stock_code, weekday, avg(y) AS weekday_y,
               avg(y - intercept - slope * day) AS weekday_residual
        FROM observed JOIN trends USING (stock_code)
        GROUP BY ALL
    ), horizon AS (
        SELECT stock_code, strategy, 1.2815515655 * stddev_samp(y - {prediction_expr}) AS margin,
               max(series_date) + unnest(generate_series(1, 30))::INT AS forecast_date
        FROM observed JOIN trends USING (stock_code) JOIN weekdays USING (stock_code, weekday)
        GROUP BY stock_code, strategy
    ), ahead AS (
        SELECT stock_code, forecast_date, strategy, {prediction_expr} AS fit,
               [fit, fit - margin, fit + margin] AS band
        FROM (SELECT *, forecast_date - DATE '2000-01-01' AS day, isodow(forecast_date) AS weekday
              FROM horizon)
        JOIN trends USING (stock_code)
        LEFT JOIN weekdays USING (stock_code, weekday)
    )"""


_INTERVAL_COLUMNS = (
    "units[1] AS forecast_quantity, units[2] AS lower_bound, units[3] AS upper_bound"
)

_ACTIVE_SERIES = """SELECT * FROM prepared
    QUALIFY max(series_date) OVER (PARTITION BY stock_code)
        >= (SELECT max(sale_date) - 30 FROM known)"""


def _forecast_sql(holdout_days: int) -> str:
    return f"""WITH {_series_ctes(holdout_days)}, {_fit_ctes(_ACTIVE_SERIES)}
    SELECT stock_code, forecast_date, strategy, {_INTERVAL_COLUMNS}
    FROM (SELECT *, [if(strategy = 'regular', exp(v) - 1, v) FOR v IN band] AS restored,
                 [if(v < 1e-9, 0, v) FOR v IN restored] AS units
          FROM ahead)"""


WITH_FORECAST = f"{_WITH_DAILY}, forecast AS MATERIALIZED ({_forecast_sql(0)})"

DAILY_PRODUCT_SALES = f"{_WITH_DAILY} SELECT * FROM daily"

FORECAST_CANDIDATES = f"""{_WITH_DAILY}, best AS (
    SELECT stock_code,
           row_number() OVER (ORDER BY sum(quantity) DESC, stock_code)::INT AS sales_rank,
           sum(quantity)::BIGINT AS total_quantity, max(sale_date) AS last_sale_date,
           count(*)::INT AS sale_days
    FROM daily
    GROUP BY stock_code
    QUALIFY sales_rank <= 50
)
SELECT * FROM best WHERE last_sale_date >= (SELECT max(last_sale_date) - 30 FROM best)
"""

DEMAND_SERIES_PROFILE = f"{_WITH_DAILY}, {_series_ctes(0)} SELECT * FROM profiles"

DEMAND_SERIES_PREPARED = f"{_WITH_DAILY}, {_series_ctes(0)} SELECT * FROM prepared"

HOLIDAY_DEMAND_EFFECT = f"""{_WITH_DAILY}, {_series_ctes(0)}
SELECT stock_code,
       (count(*) FILTER (is_holiday))::INT AS holiday_days,
       (count(*) FILTER (NOT is_holiday))::INT AS other_days,
       avg(quantity) FILTER (is_holiday) AS holiday_mean,
       avg(quantity) FILTER (NOT is_holiday) AS other_mean,
       holiday_mean / nullif(other_mean, 0) AS holiday_ratio
FROM (SELECT *, series_date IN (SELECT holiday_date FROM holiday_calendar) AS is_holiday
      FROM filled)
GROUP BY stock_code
"""

TREND_WEEKDAY_FORECAST = f"{WITH_FORECAST} SELECT * FROM forecast"

_RAW_SALE_DAYS = """SELECT stock_code, sale_date AS series_date, 'raw' AS strategy, quantity AS y
    FROM daily QUALIFY count(*) OVER (PARTITION BY stock_code) >= 10"""

BASELINE_FORECAST = f"""{_WITH_DAILY}, {_fit_ctes(_RAW_SALE_DAYS)}
SELECT stock_code, forecast_date, {_INTERVAL_COLUMNS}
FROM (SELECT *, [if(abs(v) <= 1e-9, 0, v) FOR v IN band] AS units FROM ahead)
"""

_WITH_FORECAST_VS_ACTUAL = f"""{_WITH_DAILY}, forecast AS ({_forecast_sql(30)}), compared AS (
    SELECT forecast.*, coalesce(quantity, 0) AS actual_quantity,
           actual_quantity BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9 AS within_interval
    FROM forecast
    LEFT JOIN daily ON forecast.stock_code = daily.stock_code AND forecast_date = sale_date
    WHERE forecast_date > (SELECT max(sale_date) - 30 FROM daily)
)"""

FORECAST_VS_ACTUAL = f"{_WITH_FORECAST_VS_ACTUAL} SELECT * FROM compared"

FORECAST_BACKTEST = f"""{_WITH_FORECAST_VS_ACTUAL}
SELECT stock_code, strategy, count(*)::INT AS compared_days,
       sum(actual_quantity)::BIGINT AS actual_total, sum(forecast_quantity) AS forecast_total,
       avg(abs(actual_quantity - forecast_quantity)) AS mae,
       sqrt(avg((actual_quantity - forecast_quantity) ^ 2)) AS rmse,
       avg(within_interval::INT) AS coverage
FROM compared
GROUP BY ALL
"""

FORECAST_REFRESH_UPSERT = f"""{WITH_FORECAST}, earlier AS ({_forecast_sql(7)}), merged AS (
    SELECT *, 'later' AS source_run FROM forecast
    UNION ALL
    SELECT *, 'earlier' FROM earlier ANTI JOIN forecast USING (stock_code, forecast_date)
)
SELECT stock_code || '_' || forecast_date::VARCHAR AS doc_id, * EXCLUDE (strategy) FROM merged
"""

_WITH_NUMBERED_FORECAST = f"""{WITH_FORECAST}, numbered AS (
    SELECT row_number() OVER (PARTITION BY stock_code ORDER BY forecast_date)::INT AS position, *
    FROM forecast
)"""

FORECAST_HORIZON_KPIS = f"""{_WITH_NUMBERED_FORECAST}
SELECT stock_code, horizon_days, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
       avg(forecast_quantity) AS avg_demand, sum(forecast_quantity) AS total_demand,
       max(forecast_quantity) AS peak_demand, min(forecast_quantity) AS min_demand
FROM numbered JOIN (VALUES (7), (30)) horizons(horizon_days) ON position <= horizon_days
GROUP BY ALL
"""

FORECAST_TOP_WITH_PINNED = f"""{WITH_FORECAST}, ranked AS (
    SELECT stock_code,
           row_number() OVER (ORDER BY round(sum(forecast_quantity), 6) DESC, stock_code)
               AS demand_rank,
           sum(forecast_quantity) AS total_forecast, max(forecast_quantity) AS peak_demand,
           stock_code = max(stock_code) OVER () AS is_selected
    FROM forecast
    GROUP BY stock_code
)
SELECT * FROM ranked
WHERE is_selected
   OR demand_rank <= (SELECT if(demand_rank <= 10, 10, 9) FROM ranked WHERE is_selected)
"""

PRODUCT_FORECAST_EXPORT = f"""{_WITH_NUMBERED_FORECAST}
SELECT * EXCLUDE (strategy) FROM numbered WHERE stock_code = (SELECT min(stock_code) FROM forecast)
"""
