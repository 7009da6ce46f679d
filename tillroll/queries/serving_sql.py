"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.serving`."""

from tillroll.queries.dashboard_sql import RECENT_REVENUE_WINDOWS
from tillroll.queries.demand_sql import TREND_WEEKDAY_FORECAST
from tillroll.queries.stock_sql import SAFETY_STOCK_LEVELS

STORED_FORECASTS_PAGES = f"""
SELECT ((row_number() OVER (ORDER BY stock_code, forecast_date) - 1) // 10000 + 1)::INT AS page,
    stock_code || '_' || strftime(forecast_date, '%Y-%m-%d') AS doc_id,
    stock_code, forecast_date, forecast_quantity, lower_bound, upper_bound,
    count(*) OVER () AS total_rows
FROM ({TREND_WEEKDAY_FORECAST})
"""

STORED_SAFETY_STOCK_PAGES = f"""
SELECT ((row_number() OVER (ORDER BY stock_code) - 1) // 10000 + 1)::INT AS page,
    stock_code, mean_demand, max_upper, min_lower, std_demand, safety_stock, reorder_point,
    count(*) OVER () AS total_rows
FROM ({SAFETY_STOCK_LEVELS})
"""

STORED_REVENUE_WINDOWS = RECENT_REVENUE_WINDOWS
