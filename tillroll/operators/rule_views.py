"""Dashboard queries over association rules: rankings, search, summaries and the rule network."""

from pyspark.sql import DataFrame

from tillroll.functions.expressions import desc_nulls_last, double, named_columns
from tillroll.functions.labels import contains_ignoring_case, truncate_text
from tillroll.operators.ranking import top_n, top_n_per_measure

RULE_COLUMNS = ("antecedent_str", "consequent_str", "confidence", "lift", "support")

_RULE_SIDE_COLUMNS = ("antecedent_str", "consequent_str")
_DECIMALS = 9
_ROUNDED_LIFT = f"round(lift, {_DECIMALS})"


def filter_strong_rules(rules: DataFrame, min_lift: float = 2.0) -> DataFrame:
    """Keep rules whose rounded lift is at least ``min_lift``."""
    return rules.filter(f"{_ROUNDED_LIFT} >= {double(min_lift)}")


def search_rules(
    rules: DataFrame,
    min_confidence: float = 0.3,
    min_lift: float = 1.0,
    min_support: float = 0.01,
    product: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the top rules by lift that meet the thresholds and match ``product``, if given."""
    matches = rules.filter(
        f"confidence >= {double(min_confidence)} AND lift >= {double(min_lift)}"
        f" AND support >= {double(min_support)}"
    )
    if product is not None:
        matches = matches.filter(
            " OR ".join(
                contains_ignoring_case(side, product) for side in _RULE_SIDE_COLUMNS
            )
        )
    return top_n(
        matches.select(*RULE_COLUMNS),
        [desc_nulls_last(_ROUNDED_LIFT), *_RULE_SIDE_COLUMNS],
        limit,
    )


def strongest_rules(rules: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top rules by each of lift, confidence and support.

    Adds a short ``rule_name`` for chart labels.
    """
    label_expr = f"concat({truncate_text('antecedent_str')}, ' ➡ ', {truncate_text('consequent_str')})"
    labelled_df = rules.select(*named_columns(rule_name=label_expr), *RULE_COLUMNS)
    return top_n_per_measure(
        labelled_df,
        ["lift", "confidence", "support"],
        _RULE_SIDE_COLUMNS,
        limit,
        _DECIMALS,
    )


def summarise_rules(rules: DataFrame) -> DataFrame:
    """Return one row with the rule count and the average confidence, lift and support."""
    return rules.agg(
        *named_columns(
            rule_count="count(*)",
            avg_confidence="avg(confidence)",
            avg_lift="avg(lift)",
            avg_support="avg(support)",
        )
    )


def network_edges(
    rules: DataFrame, min_lift: float = 2.0, limit: int = 20
) -> DataFrame:
    """Return the highest-lift rules containing each product, as edges weighted by lift."""
    lift_window = f"PARTITION BY stock_code ORDER BY {_ROUNDED_LIFT} DESC, {', '.join(_RULE_SIDE_COLUMNS)}"
    return (
        filter_strong_rules(rules, min_lift)
        .selectExpr("*", "explode(concat(antecedent, consequent)) AS stock_code")
        .select(
            "stock_code",
            *named_columns(
                position=f"row_number() OVER ({lift_window})",
                source_node="antecedent_str",
                target_node="consequent_str",
                weight="lift",
            ),
            "confidence",
        )
        .filter(f"position <= {limit:d}")
    )


def network_nodes(rules: DataFrame, min_lift: float = 2.0) -> DataFrame:
    """Return strong rules' antecedents and consequents as nodes, with degrees and total lift."""
    return (
        filter_strong_rules(rules, min_lift)
        .selectExpr(
            "lift", "posexplode(array(antecedent_str, consequent_str)) AS (side, node)"
        )
        .groupBy("node")
        .agg(
            *named_columns(
                out_degree="count_if(side = 0)",
                in_degree="count_if(side = 1)",
                total_weight="sum(lift)",
            )
        )
    )
