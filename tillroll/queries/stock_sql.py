"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.stock`."""

from tillroll.queries.baskets_sql import histogram_sql
from tillroll.queries.demand_sql import WITH_FORECAST
from tillroll.queries.lines_sql import WITH_SALES

_WITH_LEVELS = f"""{WITH_FORECAST}, levels AS MATERIALIZED (
    SELECT stock_code, avg(forecast_quantity) AS mean_demand, max(upper_bound) AS max_upper,
           min(lower_bound) AS min_lower, (max_upper - min_lower) / 4 AS std_demand,
           1.6448536269514715 * std_demand AS safety_stock,
           if(mean_demand < 1 OR std_demand > mean_demand, 0.8 * max_upper, mean_demand)
               + safety_stock AS reorder_point,
           floor(safety_stock / nullif(mean_demand, 0)) AS cover_days
    FROM forecast
    GROUP BY stock_code
)"""

SAFETY_STOCK_LEVELS = f"{_WITH_LEVELS} SELECT * FROM levels"

REORDER_LIST = f"""{_WITH_LEVELS}
SELECT stock_code, current_stock, safety_stock, reorder_point,
       reorder_point - current_stock AS shortfall,
       current_stock < safety_stock AS below_safety_stock
FROM levels JOIN stock_levels USING (stock_code)
WHERE current_stock < reorder_point
"""

SAFETY_STOCK_SEARCH_TOP = f"""{_WITH_LEVELS}, scored AS (
    SELECT *, unnest(['safety_stock', 'reorder_point', 'mean_demand']) AS sort_by,
           unnest([safety_stock, reorder_point, mean_demand]) AS score
    FROM levels
    WHERE stock_code ILIKE '%a%'
)
SELECT sort_by,
       row_number() OVER (PARTITION BY sort_by ORDER BY round(score, 6) DESC, stock_code)::INT
           AS position,
       stock_code, mean_demand, safety_stock, reorder_point
FROM scored
QUALIFY position <= 20
"""

SAFETY_STOCK_STATISTICS = f"""{_WITH_LEVELS}, boxed AS (
    SELECT stock_code, safety_stock AS x,
           quantile_cont(x, 0.25) OVER () AS low, quantile_cont(x, 0.75) OVER () AS high,
           x < low - 1.5 * (high - low) OR x > high + 1.5 * (high - low) AS is_outlier
    FROM levels
)
SELECT count(*) AS product_count, sum(x) AS total_stock, avg(x) AS avg_stock, max(x) AS max_stock,
       max(low) AS q1, median(x) AS median, max(high) AS q3,
       min(x) FILTER (NOT is_outlier) AS lower_whisker,
       max(x) FILTER (NOT is_outlier) AS upper_whisker,
       count(*) FILTER (is_outlier) AS outlier_count,
       coalesce(list(stock_code ORDER BY stock_code) FILTER (is_outlier), []) AS outlier_codes
FROM boxed
"""

SAFETY_STOCK_HISTOGRAM = _WITH_LEVELS + histogram_sql(
    "levels", "safety_stock", "product_count"
)

ABC_CLASSIFICATION = f"""{WITH_SALES}, products AS (
    SELECT stock_code, sum(total_amount) AS revenue, sum(sum(total_amount)) OVER () AS total
    FROM sales
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
)
SELECT stock_code, revenue, row_number() OVER best_first AS revenue_rank,
       sum(revenue) OVER best_first / total AS cumulative_share,
       CASE WHEN cumulative_share - revenue / total < 0.8 THEN 'A'
            WHEN cumulative_share - revenue / total < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
WINDOW best_first AS (ORDER BY round(revenue, 4) DESC, stock_code)
"""

RETURN_RATE_ALERTS = """
SELECT trim(stock_code, ' ') AS stock_code,
       (sum(quantity) FILTER (quantity > 0))::BIGINT AS sold_quantity,
       (-sum(quantity) FILTER (quantity < 0))::BIGINT AS returned_quantity,
       returned_quantity / sold_quantity AS return_rate
FROM invoice_lines
WHERE stock_code IS NOT NULL
GROUP BY 1
HAVING 5 * returned_quantity > sold_quantity
"""
