"""Customer analytics queries: RFM scoring, segmentation and clustering."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import clustering, customers, density, mixture
from tillroll.plans.segmentation import SEGMENTS_TABLE, segment_customers
from tillroll.queries.inputs import create_batch_run, sales


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.compute_rfm(sales(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> clustering.Points:
    return clustering.prepare_training_points(_values(spark, data_dir))


def customer_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer segmentation job and return the published table."""
    return segment_customers(create_batch_run(spark, data_dir)).tables[SEGMENTS_TABLE]


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (1-5) and assign a segment."""
    return customers.score_customers(_values(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and spend by segment."""
    return customers.summarise_segments(customer_rfm_scores(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, days_back: int = 90
) -> DataFrame:
    """Summarise customer transitions between segments, relative to ``days_back`` days earlier."""
    return customers.compute_segment_migration(sales(spark, data_dir), days_back)


def segment_customer_search(
    spark: SparkSession,
    data_dir: str,
    segment: str = "At Risk",
    limit: int = 100,
    customer_id: str | None = None,
) -> DataFrame:
    """Return a segment's top customers by spend, or only the row for ``customer_id`` if given."""
    scores = customer_rfm_scores(spark, data_dir)
    if customer_id is not None:
        return customers.find_customer(scores, customer_id)
    return customers.top_customers_by_spend(scores, segment, limit)


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM values and their z-scores."""
    return clustering.standardise(_values(spark, data_dir)).rows


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the rule-based segments."""
    points = clustering.standardise(customer_rfm_scores(spark, data_dir))
    return clustering.silhouette_by_group(
        clustering.group_points(points.rows, "segment")
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five k-means clusters with their centroids, means and labels."""
    return clustering.describe_clusters(clustering.fit_kmeans(_points(spark, data_dir)))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and silhouette score for k = 2 to 10, to help choose k."""
    return clustering.summarise_cluster_sweep(_points(spark, data_dir))


def customer_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's membership probabilities under a five-component Gaussian mixture."""
    return mixture.fit_mixture(_points(spark, data_dir)).drop(*clustering.FEATURES)


def customer_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Assign customers to density-based clusters, labelling outliers as noise."""
    clustered = density.cluster_by_density(
        rfm_standardized(spark, data_dir), radius, min_points
    )
    return clustered.drop(*clustering.FEATURES)


def clustering_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster under three models, with each model's silhouette score."""
    return mixture.compare_models(_points(spark, data_dir))
