"""Market basket analysis jobs: association rule mining and product recommendations."""

from tillroll.operators.itemsets import mine_itemsets
from tillroll.operators.rule_views import search_rules
from tillroll.operators.rules import derive_rules, recommend
from tillroll.plans.context import BatchRun, JobResult, report_job_result
from tillroll.sources.formats import overwrite
from tillroll.workspace import run_concurrently

RULES_TABLE = "association_rules"
RECOMMENDATIONS_TABLE = "recommendations"

_MAX_REPORTED_RULES = 20


def mine_associations(run: BatchRun) -> JobResult:
    """Mine and publish association rules, and report counts and the top rules by lift."""
    settings = run.settings.rules
    itemsets = mine_itemsets(
        run.sales(), settings.min_support, settings.min_basket_size
    )
    rules_df = run.publish(RULES_TABLE, derive_rules(itemsets, settings.min_confidence))
    top_rules_df = search_rules(
        rules_df, min_confidence=0, min_lift=0, min_support=0, limit=_MAX_REPORTED_RULES
    )
    itemset_count, rule_count, top_rules = run_concurrently(
        run.spark, [itemsets.sets.count, rules_df.count, top_rules_df.collect]
    )
    return report_job_result(
        "association",
        {RULES_TABLE: rules_df},
        baskets=itemsets.baskets,
        itemsets=itemset_count,
        rules=rule_count,
        strongest_rules=[
            (row.antecedent_str, row.consequent_str, row.lift) for row in top_rules
        ],
    )


def recommend_products(run: BatchRun) -> JobResult:
    """Recommend products for every input invoice using the rules stored in the output folder."""
    rules_df = run.spark.read.parquet(run.path(RULES_TABLE))
    recommendations_df = overwrite(
        recommend(run.sales(), rules_df), run.path(RECOMMENDATIONS_TABLE)
    )
    return report_job_result(
        "recommendations", {RECOMMENDATIONS_TABLE: recommendations_df}
    )
