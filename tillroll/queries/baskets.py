"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expressions import double, named_columns
from tillroll.functions.labels import join_codes
from tillroll.operators import rule_views
from tillroll.operators.basket_clusters import cluster_baskets, describe_basket_clusters
from tillroll.operators.basket_models import compare_basket_models
from tillroll.operators.baskets import build_baskets
from tillroll.operators.itemsets import Itemsets, mine_itemsets
from tillroll.operators.rule_views import RULE_COLUMNS
from tillroll.operators.rules import (
    derive_rules,
    find_bundles,
    mine_rules,
    recommend,
    with_product_names,
)
from tillroll.operators.statistics import histogram
from tillroll.plans.association import RULES_TABLE, mine_associations
from tillroll.queries.inputs import create_batch_run, sales, union_with_label
from tillroll.settings import AssociationRuleSettings
from tillroll.sources.formats import export_csv
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and publish the association rules, and return the published table."""
    return mine_associations(create_batch_run(spark, data_dir)).tables[RULES_TABLE]


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket of each invoice with at least two distinct products."""
    return build_baskets(sales(spark, data_dir))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Return all itemsets that meet ``min_support``."""
    return _itemset_report(mine_itemsets(sales(spark, data_dir), min_support))


def long_tail_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Return frequent itemsets at a lower support threshold to include niche combinations."""
    return frequent_itemsets(spark, data_dir, min_support)


def _itemset_report(itemsets: Itemsets) -> DataFrame:
    return itemsets.sets.selectExpr(
        f"{join_codes('itemset')} AS itemset_str",
        "itemset",
        "size(itemset) AS itemset_size",
        "basket_count",
        f"basket_count / {double(itemsets.baskets)} AS support",
    )


def frequent_pairs(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Return frequent product pairs. The support denominator includes single-product invoices."""
    itemsets = mine_itemsets(
        sales(spark, data_dir), min_support, min_basket_size=1, max_size=2
    )
    pairs = _itemset_report(itemsets).filter("itemset_size = 2")
    code_cols = named_columns(code_a="get(itemset, 0)", code_b="get(itemset, 1)")
    return pairs.select(*code_cols, "basket_count", "support")


def lift_rules_all_splits(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Return rules with lift >= 1 from all antecedent/consequent splits of frequent itemsets."""
    itemsets = mine_itemsets(sales(spark, data_dir), min_support, min_basket_size=1)
    return derive_rules(itemsets, min_lift=1.0, all_splits=True).select(*RULE_COLUMNS)


def rules_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules enriched with product names."""
    rules = mine_rules(sales(spark, data_dir))
    return with_product_names(
        rules, read_table(spark, data_dir, "product_names")
    ).select(
        *RULE_COLUMNS,
        "antecedent_names",
        *named_columns(consequent_name="consequent_names[0]"),
    )


def top_rules(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top rules for each metric: lift, confidence and support."""
    return rule_views.strongest_rules(mine_rules(sales(spark, data_dir)), limit)


def rules_search_export(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.3,
    min_lift: float = 1.0,
    min_support: float = 0.01,
    limit: int = 100,
) -> DataFrame:
    """Export the top rules that meet all three thresholds to CSV and return them."""
    rules = mine_rules(
        sales(spark, data_dir), AssociationRuleSettings(min_support, min_confidence)
    )
    matches = rule_views.search_rules(
        rules, min_confidence, min_lift, min_support, limit=limit
    )
    return export_csv(matches, f"{new_run_folder(spark)}/rules")


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean metrics for all rules and the dashboard's top 20 strong rules."""
    rules = mine_rules(sales(spark, data_dir))
    scopes = {
        "all": rules,
        "shown": rule_views.search_rules(
            rule_views.filter_strong_rules(rules), limit=20
        ),
    }
    summaries = {scope: rule_views.summarise_rules(df) for scope, df in scopes.items()}
    return union_with_label("scope", summaries)


def rule_lift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of lift over all rules."""
    return histogram(mine_rules(sales(spark, data_dir)), "lift", "rule_count")


def related_rules_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top rules as edges of the co-purchase graph."""
    return rule_views.network_edges(mine_rules(sales(spark, data_dir)))


def rule_network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-purchase graph's nodes with their degrees, used to size nodes in a chart."""
    return rule_views.network_nodes(mine_rules(sales(spark, data_dir)))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bundles: connected components of products linked by strong rules."""
    return find_bundles(sales(spark, data_dir))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend additional products for each invoice using association rules."""
    sales_df = sales(spark, data_dir)
    return recommend(sales_df, mine_rules(sales_df))


def basket_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile five k-means basket clusters by size, value and typical products."""
    return describe_basket_clusters(cluster_baskets(sales(spark, data_dir)))


def basket_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's k-means and Gaussian mixture clusters, with silhouette scores."""
    return compare_basket_models(sales(spark, data_dir))
