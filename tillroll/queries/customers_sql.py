"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.customers`."""

from tillroll.queries.lines_sql import WITH_SALES


def _rfm_scores_sql(sales_table: str) -> str:
    return f"""WITH measures AS (
        SELECT customer_id,
               (max(max(invoice_date::DATE)) OVER () + 1 - max(invoice_date::DATE))::INT AS recency,
               count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
        FROM {sales_table}
        GROUP BY customer_id
        QUALIFY recency IS NOT NULL AND frequency > 0
    ), quintiles AS (
        SELECT *, (6 - ntile(5) OVER (ORDER BY recency, customer_id))::INT AS r_score,
               ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
               ntile(5) OVER (ORDER BY round(monetary, 4), customer_id)::INT AS m_score
        FROM measures
    )
    SELECT *, concat(r_score, f_score, m_score) AS rfm_score,
           CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
                WHEN least(r_score, f_score) >= 3 THEN 'Loyal Customers'
                WHEN r_score >= 4 AND f_score <= 2 THEN 'Potential Loyalists'
                WHEN r_score >= 3 AND m_score >= 4 THEN 'Big Spenders'
                WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                WHEN greatest(r_score, f_score) <= 2 THEN 'Lost Customers'
                ELSE 'Others' END AS segment
    FROM quintiles"""


def _z(column: str) -> str:
    z_score = (
        f"({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0)"
    )
    return f"coalesce({z_score}, 0) AS {column}_z"


_WITH_SCORES = f"""{WITH_SALES}, scores AS MATERIALIZED ({_rfm_scores_sql("sales")}), points AS (
    SELECT *, {_z("recency")}, {_z("frequency")}, {_z("monetary")} FROM scores
)"""

CUSTOMER_RFM_SCORES = f"{_WITH_SCORES} SELECT * FROM scores"

SEGMENT_DISTRIBUTION = f"""{_WITH_SCORES}
SELECT segment, count(*) AS customer_count, (sum(count(*)) OVER ())::BIGINT AS total_customers,
       customer_count / total_customers AS customer_share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       sum(monetary) AS total_monetary
FROM scores
GROUP BY segment
"""

SEGMENT_MIGRATION = f"""{_WITH_SCORES}, earlier_sales AS (
    SELECT * FROM sales WHERE invoice_date::DATE <= (SELECT max(invoice_date)::DATE - 90 FROM sales)
), earlier AS ({_rfm_scores_sql("earlier_sales")})
SELECT coalesce(earlier.segment, 'New') AS from_segment, scores.segment AS to_segment,
       count(*) AS customer_count, sum(scores.monetary) AS total_monetary
FROM scores LEFT JOIN earlier USING (customer_id)
GROUP BY ALL
"""

SEGMENT_CUSTOMER_SEARCH = f"""{_WITH_SCORES}
SELECT row_number() OVER (ORDER BY round(monetary, 4) DESC, customer_id)::INT AS position,
       customer_id, recency, frequency, monetary, rfm_score, count(*) OVER () AS match_count
FROM scores
WHERE segment = 'At Risk'
QUALIFY position <= 100
"""

RFM_STANDARDIZED = f"""{_WITH_SCORES}
SELECT customer_id, recency, frequency, monetary, recency_z, frequency_z, monetary_z FROM points
"""

# Computes the silhouette from all pairwise customer distances, so it only suits small tables.
SEGMENT_SILHOUETTE = f"""{_WITH_SCORES}, distances AS (
    SELECT p.customer_id, p.segment = q.segment AS is_own,
           avg((p.recency_z - q.recency_z) ^ 2 + (p.frequency_z - q.frequency_z) ^ 2
               + (p.monetary_z - q.monetary_z) ^ 2) AS distance
    FROM points p JOIN points q ON p.customer_id <> q.customer_id
    GROUP BY p.customer_id, p.segment, q.segment
), nearest AS (
    SELECT customer_id, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM distances
    GROUP BY customer_id
), silhouettes AS (
    SELECT segment,
           CASE WHEN b IS NULL THEN NULL
                WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                ELSE (b - a) / greatest(a, b) END AS s
    FROM points LEFT JOIN nearest USING (customer_id)
)
SELECT segment, count(*) AS customer_count, avg(s) AS silhouette,
       (SELECT avg(s) FROM silhouettes) AS overall_silhouette
FROM silhouettes
GROUP BY segment
"""
