"""DuckDB reference SQL for the queries in :mod:`tillroll.queries.baskets`."""

from tillroll.queries.lines_sql import WITH_SALES


def _with_baskets(min_size: int) -> str:
    return f"""{WITH_SALES}, baskets AS (
        SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS stock_codes
        FROM sales
        WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
        GROUP BY invoice_no
    ), mined AS (
        SELECT * FROM baskets WHERE len(stock_codes) >= {min_size}
    )"""


def _with_itemsets(min_size: int, min_support: float) -> str:
    """Build CTEs that recursively extend frequent itemsets by one item, in stock code order."""
    min_count_expr = f"{min_support} * (SELECT count(*) FROM mined)"
    return f"""{_with_baskets(min_size)}, items AS MATERIALIZED (
        SELECT * FROM (SELECT invoice_no, unnest(stock_codes) AS code FROM mined)
        QUALIFY count(*) OVER (PARTITION BY code) >= {min_count_expr}
    ), occurrences AS (
        SELECT invoice_no, [code] AS itemset FROM items
        UNION ALL
        SELECT invoice_no, list_append(itemset, code)
        FROM occurrences JOIN items USING (invoice_no)
        WHERE code > itemset[-1]
        QUALIFY count(*) OVER (PARTITION BY itemset, code) >= {min_count_expr}
    ), itemsets AS MATERIALIZED (
        SELECT itemset, count(*) AS n, (SELECT count(*) FROM mined) AS total
        FROM occurrences
        GROUP BY itemset
    ), splits AS (
        SELECT a.itemset AS antecedent, b.itemset AS consequent,
               array_to_string(a.itemset, ', ') AS antecedent_str,
               array_to_string(b.itemset, ', ') AS consequent_str,
               whole.n / a.n AS confidence,
               whole.n * whole.total / (a.n * b.n) AS lift,
               whole.n / whole.total AS support
        FROM itemsets whole
        JOIN itemsets a ON list_has_all(whole.itemset, a.itemset)
        JOIN itemsets b ON b.itemset = [c FOR c IN whole.itemset IF NOT list_contains(a.itemset, c)]
    )"""


def histogram_sql(table: str, column: str, count_alias: str) -> str:
    """Build the trailing CTEs and SELECT for a histogram of ``column`` with 30 equal-width bins."""
    return f""", span AS (
        SELECT min({column}) AS low, max({column}) AS high, if(low = high, 1, 30) AS bin_count
        FROM {table}
        HAVING count(*) > 0
    ), bins AS (
        SELECT bin, bin = bin_count AS is_last,
               low + (bin - 1) * (high - low) / bin_count AS lower_edge,
               low + bin * (high - low) / bin_count AS upper_edge
        FROM (SELECT *, unnest(generate_series(1, bin_count))::INT AS bin FROM span)
    )
    SELECT bin, lower_edge, upper_edge, count({column}) AS {count_alias}
    FROM bins LEFT JOIN {table} ON {column} >= lower_edge AND ({column} < upper_edge OR is_last)
    GROUP BY ALL
    """


_RULE_COLUMNS = "antecedent_str, consequent_str, confidence, lift, support"
_ORDER_BY_LIFT = "ORDER BY round(lift, 9) DESC, antecedent_str, consequent_str"

_WITH_RULES = f"""{_with_itemsets(2, 0.01)}, rules AS MATERIALIZED (
    SELECT * FROM splits WHERE len(consequent) = 1 AND confidence >= 0.3
), strong AS (
    SELECT * FROM rules WHERE round(lift, 9) >= 2
)"""

ASSOCIATION_RULES_JOB = f"""{_WITH_RULES}
SELECT sha1(to_json([antecedent, consequent])::VARCHAR) AS rule_id, antecedent, consequent,
       {_RULE_COLUMNS}
FROM rules
"""

INVOICE_BASKETS = (
    f"{_with_baskets(2)} SELECT *, len(stock_codes)::INT AS basket_size FROM mined"
)

_ITEMSET_REPORT = """
SELECT array_to_string(itemset, ', ') AS itemset_str, itemset, len(itemset)::INT AS itemset_size,
       n AS basket_count, n / total AS support
FROM itemsets
"""

FREQUENT_ITEMSETS = _with_itemsets(2, 0.01) + _ITEMSET_REPORT

LONG_TAIL_ITEMSETS = _with_itemsets(2, 0.005) + _ITEMSET_REPORT

FREQUENT_PAIRS = f"""{_with_itemsets(1, 0.02)}
SELECT itemset[1] AS code_a, itemset[2] AS code_b, n AS basket_count, n / total AS support
FROM itemsets
WHERE len(itemset) = 2
"""

LIFT_RULES_ALL_SPLITS = f"""{_with_itemsets(1, 0.01)}
SELECT {_RULE_COLUMNS} FROM splits WHERE lift >= 1
"""

RULES_WITH_NAMES = f"""{_WITH_RULES}, names AS (
    SELECT code, coalesce(min(description), code) AS name
    FROM (SELECT DISTINCT code FROM items) LEFT JOIN product_names ON trim(stock_code, ' ') = code
    GROUP BY code
)
SELECT {_RULE_COLUMNS},
       (SELECT list(name ORDER BY code) FROM names WHERE list_contains(antecedent, code))
           AS antecedent_names,
       (SELECT name FROM names WHERE code = consequent[1]) AS consequent_name
FROM rules
"""

TOP_RULES = f"""{_WITH_RULES}, scored AS (
    SELECT *, unnest(['lift', 'confidence', 'support']) AS sort_by,
           unnest([lift, confidence, support]) AS score
    FROM rules
)
SELECT sort_by,
       row_number() OVER (
           PARTITION BY sort_by ORDER BY round(score, 9) DESC, antecedent_str, consequent_str
       )::INT AS position,
       array_to_string([if(length(side) > 25, left(side, 25) || '...', side)
                        FOR side IN [antecedent_str, consequent_str]], ' ➡ ') AS rule_name,
       {_RULE_COLUMNS}
FROM scored
QUALIFY position <= 20
"""

RULES_SEARCH_EXPORT = f"""{_WITH_RULES}
SELECT row_number() OVER ({_ORDER_BY_LIFT})::INT AS position, {_RULE_COLUMNS}
FROM rules
WHERE lift >= 1
QUALIFY position <= 100
"""

RULE_SUMMARY = f"""{_WITH_RULES}
SELECT 'all' AS scope, count(*) AS rule_count, avg(confidence) AS avg_confidence,
       avg(lift) AS avg_lift, avg(support) AS avg_support
FROM rules
UNION ALL
SELECT 'shown', count(*), avg(confidence), avg(lift), avg(support)
FROM (SELECT * FROM strong {_ORDER_BY_LIFT} LIMIT 20)
"""

RULE_LIFT_HISTOGRAM = _WITH_RULES + histogram_sql("rules", "lift", "rule_count")

RELATED_RULES_NETWORK = f"""{_WITH_RULES}
SELECT stock_code, row_number() OVER (PARTITION BY stock_code {_ORDER_BY_LIFT})::INT AS position,
       antecedent_str AS source_node, consequent_str AS target_node, lift AS weight, confidence
FROM (SELECT *, unnest(antecedent || consequent) AS stock_code FROM strong)
QUALIFY position <= 20
"""

RULE_NETWORK_NODES = f"""{_WITH_RULES}
SELECT node,
       count(*) FILTER (node = antecedent_str) AS out_degree,
       count(*) FILTER (node = consequent_str) AS in_degree,
       sum(lift) AS total_weight
FROM (SELECT *, unnest([antecedent_str, consequent_str]) AS node FROM strong)
GROUP BY node
"""

PRODUCT_BUNDLES = f"""{_WITH_RULES}, links(code, other) AS (
    SELECT antecedent[1], consequent[1] FROM rules WHERE len(antecedent) = 1 AND lift >= 2
    UNION
    SELECT consequent[1], antecedent[1] FROM rules WHERE len(antecedent) = 1 AND lift >= 2
), reachable(stock_code, code) AS (
    SELECT code, code FROM links
    UNION
    SELECT stock_code, other FROM reachable JOIN links USING (code)
)
SELECT stock_code, min(code) AS bundle_id, count(*) AS bundle_size,
       (SELECT count(*) FROM links WHERE links.code = stock_code) AS link_count
FROM reachable
GROUP BY stock_code
"""

BASKET_RECOMMENDATIONS = f"""{_WITH_RULES}
SELECT invoice_no, consequent[1] AS recommended_code, count(*) AS rule_count,
       max(confidence) AS best_confidence, max(lift) AS best_lift
FROM baskets
JOIN rules ON list_has_all(stock_codes, antecedent) AND NOT list_has_any(stock_codes, consequent)
GROUP BY ALL
"""
