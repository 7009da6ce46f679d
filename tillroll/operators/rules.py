"""Derive association rules from frequent itemsets and use them for recommendations and bundles.

A rules DataFrame has sorted ``antecedent`` and ``consequent`` arrays, their ``_str`` labels,
``confidence``, ``lift``, ``support`` and a ``rule_id`` that depends only on the two arrays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import double, named_columns
from tillroll.functions.keys import RULE_ID
from tillroll.functions.labels import join_codes
from tillroll.operators.baskets import basket_items
from tillroll.operators.cleaning import TRIMMED_STOCK_CODE
from tillroll.operators.graph import connected_components
from tillroll.operators.itemsets import Itemsets, mine_itemsets
from tillroll.settings import AssociationRuleSettings
from tillroll.workspace import prepare_join_side

_SINGLE_ITEM_CONSEQUENTS = "transform(itemset, code -> array(code))"
_ALL_CONSEQUENTS = """transform(
    sequence(1L, shiftleft(1L, size(itemset)) - 2),
    chosen -> filter(itemset, (code, place) -> getbit(chosen, place) = 1))"""


def mine_rules(
    cleaned_df: DataFrame, settings: AssociationRuleSettings = AssociationRuleSettings()
) -> DataFrame:
    """Mine rules with a single-product consequent that meet the configured thresholds."""
    itemsets = mine_itemsets(cleaned_df, settings.min_support, settings.min_basket_size)
    return derive_rules(itemsets, min_confidence=settings.min_confidence)


def derive_rules(
    itemsets: Itemsets,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
    all_splits: bool = False,
) -> DataFrame:
    """Generate association rules from frequent itemsets.

    Consequents are single products, or all non-empty proper subsets if ``all_splits`` is set. Each
    metric is a single division of integer values, so a rule exactly at a threshold passes and a
    rule and its reverse have identical lift.
    """
    itemsets_df = itemsets.sets
    total_baskets = double(itemsets.baskets)
    consequents_expr = _ALL_CONSEQUENTS if all_splits else _SINGLE_ITEM_CONSEQUENTS
    return (
        itemsets_df.filter("size(itemset) > 1")
        .withColumn("consequent", F.expr(f"explode({consequents_expr})"))
        .withColumn("antecedent", F.expr("array_except(itemset, consequent)"))
        .join(itemsets_df.toDF("antecedent", "antecedent_count"), "antecedent")
        .join(itemsets_df.toDF("consequent", "consequent_count"), "consequent")
        .select(
            *named_columns(rule_id=RULE_ID),
            "antecedent",
            "consequent",
            *named_columns(
                antecedent_str=join_codes("antecedent"),
                consequent_str=join_codes("consequent"),
                confidence="basket_count / antecedent_count",
                lift=f"basket_count * {total_baskets} / (double(antecedent_count) * consequent_count)",
                support=f"basket_count / {total_baskets}",
            ),
        )
        .filter(
            f"confidence >= {double(min_confidence)} AND lift >= {double(min_lift)}"
        )
    )


def with_product_names(rules: DataFrame, product_names: DataFrame) -> DataFrame:
    """Add ``antecedent_names`` and ``consequent_names``, in the same order as the stock codes.

    If a product has several names, use the first in sort order. If it has none, use its code.
    """
    name_lookup = product_names.groupBy(*named_columns(code=TRIMMED_STOCK_CODE)).agg(
        *named_columns(name="min(description)")
    )
    ordered_names = (
        "sort_array(collect_list(struct(place, coalesce(name, code) AS name))).name"
    )
    return (
        rules.selectExpr(
            "*", "posexplode(concat(antecedent, consequent)) AS (place, code)"
        )
        .join(name_lookup, "code", "left")
        .groupBy(*rules.columns)
        .agg(
            *named_columns(
                antecedent_names=f"slice({ordered_names}, 1, size(antecedent))",
                consequent_names=f"slice({ordered_names}, size(antecedent) + 1, size(consequent))",
            )
        )
    )


def recommend(cleaned_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply rules to each invoice to recommend products that are not already in its basket.

    Baskets are filtered to products that occur in rules, which bounds their size. Rules are grouped
    by antecedent and joined to baskets on the antecedent's first product.
    """
    rules_by_antecedent = prepare_join_side(
        rules.selectExpr("*", "explode(consequent) AS recommended_code")
        .groupBy("antecedent")
        .agg(
            *named_columns(
                stock_code="antecedent[0]",
                outcomes="collect_list(struct(recommended_code, confidence, lift))",
            )
        ),
        weight="size(outcomes)",
    )
    products_expr = (
        "explode(concat(antecedent, outcomes.recommended_code)) AS stock_code"
    )
    rule_products = prepare_join_side(
        rules_by_antecedent.selectExpr(products_expr).distinct()
    )
    contains_antecedent = """size(antecedent) = 1
        OR size(antecedent) <= size(basket) AND size(array_except(antecedent, basket)) = 0"""
    return (
        basket_items(cleaned_df)
        .join(rule_products, "stock_code", "left_semi")
        .groupBy("invoice_no")
        .agg(*named_columns(basket="collect_set(stock_code)"))
        .withColumn("stock_code", F.expr("explode(basket)"))
        .join(rules_by_antecedent, "stock_code")
        .filter(contains_antecedent)
        .selectExpr("invoice_no", "basket", "inline(outcomes)")
        .filter("NOT array_contains(basket, recommended_code)")
        .groupBy("invoice_no", "recommended_code")
        .agg(
            *named_columns(
                rule_count="count(*)",
                best_confidence="max(confidence)",
                best_lift="max(lift)",
            )
        )
    )


def find_bundles(
    cleaned_df: DataFrame,
    settings: AssociationRuleSettings = AssociationRuleSettings(),
    min_lift: float = 2.0,
) -> DataFrame:
    """Find product bundles as connected components in the graph of strong one-to-one rules."""
    itemsets = mine_itemsets(
        cleaned_df, settings.min_support, settings.min_basket_size, max_size=2
    )
    endpoints = "antecedent[0], consequent[0]"
    edges = derive_rules(itemsets, settings.min_confidence, min_lift).select(
        *named_columns(a=f"least({endpoints})", b=f"greatest({endpoints})")
    )
    return connected_components(edges.distinct()).select(
        *named_columns(
            stock_code="node",
            bundle_id="component",
            bundle_size="component_size",
            link_count="degree",
        )
    )
