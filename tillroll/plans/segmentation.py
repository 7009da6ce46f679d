"""Customer segmentation job: RFM scores, rule-based segments and k-means clusters."""

from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.clustering import (
    describe_clusters,
    sweep_cluster_counts,
    prepare_training_points,
)
from tillroll.operators.customers import compute_rfm, score_columns
from tillroll.plans.context import BatchRun, JobResult, report_job_result
from tillroll.workspace import run_concurrently, create_local_dataframe

SEGMENTS_TABLE = "customer_segments"

# The report compares these values of k to show whether the configured k is still appropriate.
_CANDIDATE_CLUSTER_COUNTS = range(3, 8)


def segment_customers(run: BatchRun) -> JobResult:
    """Publish each customer's RFM scores, segment and cluster, and report clustering metrics."""
    settings = run.settings.clustering
    rfm = compute_rfm(run.sales(), run.as_of)
    cluster_counts = sorted({*_CANDIDATE_CLUSTER_COUNTS, settings.clusters})
    score_cols, sweep = run_concurrently(
        run.spark,
        [
            lambda: score_columns(rfm),
            lambda: sweep_cluster_counts(
                prepare_training_points(rfm), cluster_counts, settings
            ),
        ],
    )
    selected_fit, silhouette = sweep[settings.clusters]

    cluster_profiles = sorted(describe_clusters(selected_fit).collect())
    labels = create_local_dataframe(
        run.spark,
        [(row.cluster, row.cluster_label) for row in cluster_profiles],
        "cluster int, cluster_label string",
    )
    segments = selected_fit.grouping.rows.join(F.broadcast(labels), "cluster").select(
        *rfm.columns, *score_cols, "cluster", "cluster_label"
    )
    customers_per_label = Counter()
    for row in cluster_profiles:
        customers_per_label[row.cluster_label] += row.customer_count
    return report_job_result(
        "segmentation",
        {SEGMENTS_TABLE: run.publish(SEGMENTS_TABLE, segments)},
        cluster_counts={
            k: {"cost": fit.cost, "silhouette": s} for k, (fit, s) in sweep.items()
        },
        silhouette=silhouette,
        clusters=[row.asDict() for row in cluster_profiles],
        customers_per_label=dict(customers_per_label),
    )
