"""Customer clustering on standardised RFM features, and cluster evaluation."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    desc_nulls_last,
    double,
    case_when,
    named_columns,
    text,
)
from tillroll.operators.customers import RFM_MEASURES
from tillroll.settings import ClusteringSettings
from tillroll.workspace import checkpoint, run_concurrently, create_local_dataframe

FEATURES = tuple(f"{measure}_z" for measure in RFM_MEASURES)
POINT = f"array({', '.join(FEATURES)})"

# Conditions are evaluated in order against each cluster's mean RFM values; the first match applies.
CLUSTER_LABELS = {
    "VIP Customers": "avg_recency < 50 AND avg_frequency > 10 AND avg_monetary > 1000",
    "Loyal Customers": "avg_recency < 100 AND avg_frequency > 5",
    "New Customers": "avg_recency < 50 AND avg_frequency <= 5",
    "At Risk": "avg_recency > 200 AND avg_frequency > 5",
    "Lost Customers": "avg_recency > 300",
}
OTHER_LABEL = "Regular Customers"

# Floating-point tolerances for a standard deviation (relative to the mean) and a squared distance.
_STDDEV_EPSILON = 1e-12
_DISTANCE_EPSILON = 1e-24

_MAX_ROWS_PER_TASK = 100_000

Centre = Sequence[float]


@dataclass(frozen=True)
class Points:
    """Customer rows with feature columns, checkpointed when used for iterative training."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Grouping:
    """Points grouped by a low-cardinality ``label`` column, with per-group statistics."""

    rows: DataFrame
    label: str
    groups: Sequence[Row]


@dataclass(frozen=True)
class KMeansFit:
    """The centres of the non-empty k-means clusters, and the points grouped by ``cluster``."""

    centres: Sequence[Centre]
    grouping: Grouping

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its cluster centre (WSSSE)."""
        return sum(
            group.size
            * (group.variance + math.dist(group.mean, self.centres[group.label]) ** 2)
            for group in self.grouping.groups
        )


def standardise(rfm_df: DataFrame) -> Points:
    """Add a z-score per RFM measure using the sample standard deviation, or 0 if it is constant."""
    stat_exprs = {name: f"array(avg({name}), stddev({name}))" for name in RFM_MEASURES}
    stats = rfm_df.agg(*named_columns(customers="count(*)", **stat_exprs)).first()
    z_scores = {}
    for measure, feature in zip(RFM_MEASURES, FEATURES):
        mean, stddev = stats[measure]
        has_variance = stddev is not None and stddev > _STDDEV_EPSILON * abs(mean)
        z_scores[feature] = (
            f"({measure} - {double(mean)}) / {double(stddev)}" if has_variance else "0D"
        )
    return Points(rfm_df.select("*", *named_columns(**z_scores)), stats.customers)


def prepare_training_points(rfm_df: DataFrame) -> Points:
    """Standardise RFM values, then repartition and checkpoint them for training."""
    points = standardise(rfm_df)
    return replace(
        points, rows=repartition_for_training(points.rows, "customer_id", points.count)
    )


def repartition_for_training(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort deterministically by a unique ``key``, then checkpoint.

    Spark ML initialises models by sampling each partition, so a seeded run is only reproducible
    with the same partitioning and row order. Square-root scaling keeps the task count low for small
    inputs, where per-iteration overhead dominates. Large inputs get enough partitions to bound the
    rows per task.
    """
    num_partitions = math.ceil(
        max(math.sqrt(row_count / 2000), row_count / _MAX_ROWS_PER_TASK, 1)
    )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))


def feature_vector(array_expr: str = POINT) -> Column:
    """Convert an array expression to the ``features`` vector column used by Spark ML."""
    return array_to_vector(F.expr(array_expr)).alias("features")


def group_points(df: DataFrame, label_col: str) -> Grouping:
    """Group points by ``label_col`` and compute each group's size, centroid and total variance."""
    stats_df = df.groupBy(*named_columns(label=label_col)).agg(
        *named_columns(
            size="count(*)",
            mean=f"array({', '.join(f'avg({feature})' for feature in FEATURES)})",
            variance=" + ".join(f"var_pop({feature})" for feature in FEATURES),
        )
    )
    return Grouping(df, label_col, sorted(stats_df.collect()))


def fit_kmeans(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> KMeansFit:
    """Fit k-means, returning fewer than k clusters only if there are too few distinct points."""
    centres = []
    if points.count > settings.clusters:
        estimator = KMeans(
            k=settings.clusters, maxIter=settings.max_iterations, seed=settings.seed
        )
        model = estimator.fit(points.rows.select(feature_vector()))
        centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        nearest = _nearest_centre(centres)
        assigned_df = points.rows.withColumn("cluster", F.expr(f"{nearest}.cluster"))
        grouping = group_points(assigned_df, "cluster")
        new_centres = [
            centres[group.label] for group in grouping.groups if group.label is not None
        ]
        if len(new_centres) < settings.clusters:
            # Training can leave a cluster empty. Reseed it with the point farthest from its centre.
            distances_df = points.rows.select(
                *named_columns(distance=f"{nearest}.distance", point=POINT)
            )
            farthest_df = distances_df.filter("distance > 0").orderBy(
                desc_nulls_last("distance"), "point"
            )
            new_centres += [row.point for row in farthest_df.take(1)]
        if new_centres == centres:
            return KMeansFit(centres, grouping)
        centres = new_centres


def fit_bisecting_kmeans(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> DataFrame:
    """Fit bisecting k-means and return the points with their assigned ``cluster``."""
    if not points.count:
        return points.rows.withColumn("cluster", F.expr("0"))
    # Spark initialises a split by perturbing the centre in proportion to its norm. Standardised
    # points are centred on the origin, so they would never be split without an offset.
    shifted_features = ", ".join(f"{feature} + 10" for feature in FEATURES)
    features_df = points.rows.select("*", feature_vector(f"array({shifted_features})"))
    estimator = BisectingKMeans(
        k=settings.clusters,
        maxIter=settings.max_iterations,
        seed=settings.seed,
        predictionCol="cluster",
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def describe_clusters(fit: KMeansFit) -> DataFrame:
    """Return one row per cluster with its centre, size, mean RFM values and label."""
    centres = ", ".join(
        f"array({', '.join(map(double, centre))})" for centre in fit.centres
    )
    return fit.grouping.rows.groupBy("cluster").agg(
        *named_columns(
            centre=f"get(CAST(array({centres}) AS ARRAY<ARRAY<DOUBLE>>), cluster)",
            customer_count="count(*)",
            **{f"avg_{measure}": f"avg({measure})" for measure in RFM_MEASURES},
            cluster_label=case_when(CLUSTER_LABELS, OTHER_LABEL),
        )
    )


def with_silhouette(grouping: Grouping) -> DataFrame:
    """Add each point's squared Euclidean silhouette score, or null with fewer than two groups.

    The mean squared distance from a point to a group is the squared distance to the group's
    centroid plus the group's variance, so the result is exact without pairwise comparisons.
    """
    if len(grouping.groups) < 2:
        return grouping.rows.withColumn("silhouette", F.expr("double(NULL)"))
    groups = [
        (
            f"string({grouping.label}) = {text(str(group.label))}",
            group.size,
            f"{_squared_distance(group.mean)} + {double(group.variance)}",
        )
        for group in grouping.groups
    ]
    scored_df = grouping.rows.select("*", *silhouette_columns(groups))
    return scored_df.select(*grouping.rows.columns, "silhouette")


def silhouette_columns(groups: Sequence[tuple[str, float, str]]) -> list[Column]:
    """Build the intermediate distance columns, followed by the ``silhouette`` column.

    Each group is a tuple of (membership predicate, size, mean squared distance expression).
    """
    distances = {}
    intra_distances = []
    inter_distances = []
    for index, (is_member, size, distance) in enumerate(groups):
        name = f"_to_{index}"
        distances[name] = distance
        inter_distances.append(f"if({is_member}, NULL, {name})")
        if size > 1:
            intra_distances.append(
                f"if({is_member}, {name} * {double(size / (size - 1))}, NULL)"
            )
    max_distance = "greatest(_own, _other)"
    is_defined = f"_own IS NOT NULL AND {max_distance} > {double(_DISTANCE_EPSILON)}"
    return named_columns(
        **distances,
        _own=f"coalesce({', '.join([*intra_distances, 'double(NULL)'])})",
        _other=f"least({', '.join(inter_distances)})",
        silhouette=f"if({is_defined}, (_other - _own) / {max_distance}, 0D)",
    )


def mean_silhouette(grouping: Grouping) -> float | None:
    """Return the mean silhouette score (-1 to 1), or None with fewer than two groups."""
    return with_silhouette(grouping).agg(F.expr("avg(silhouette)")).first()[0]


def silhouette_by_group(grouping: Grouping) -> DataFrame:
    """Return each group's size and mean silhouette score, along with the mean over all points."""
    overall_mean = (
        "sum(silhouette * customer_count) OVER () / sum(customer_count) OVER ()"
    )
    return (
        with_silhouette(grouping)
        .groupBy(grouping.label)
        .agg(*named_columns(customer_count="count(*)", silhouette="avg(silhouette)"))
        .withColumn("overall_silhouette", F.expr(overall_mean))
    )


def sweep_cluster_counts(
    points: Points,
    k_values: Iterable[int],
    settings: ClusteringSettings = ClusteringSettings(),
) -> dict[int, tuple[KMeansFit, float | None]]:
    """Fit k-means concurrently for each k and return the fits and silhouette scores, keyed by k."""

    def fit_and_score(k: int) -> tuple[int, tuple[KMeansFit, float | None]]:
        fit = fit_kmeans(points, replace(settings, clusters=k))
        return k, (fit, mean_silhouette(fit.grouping))

    return dict(
        run_concurrently(
            points.rows.sparkSession, [partial(fit_and_score, k) for k in k_values]
        )
    )


def summarise_cluster_sweep(
    points: Points, k_values: Iterable[int] = range(2, 11)
) -> DataFrame:
    """Return centres, WSSSE and silhouette score for each k that yields k non-empty clusters."""
    rows = [
        (k, fit.centres, fit.cost, silhouette)
        for k, (fit, silhouette) in sweep_cluster_counts(points, k_values).items()
        if len(fit.centres) == k
    ]
    schema = "k int, centres array<array<double>>, wssse double, silhouette double"
    return create_local_dataframe(points.rows.sparkSession, rows, schema)


def _squared_distance(centre: Centre) -> str:
    return " + ".join(
        f"pow({name} - {double(coord)}, 2)" for name, coord in zip(FEATURES, centre)
    )


def _nearest_centre(centres: Sequence[Centre]) -> str:
    """Build a SQL struct of the nearest centre's squared ``distance`` and ``cluster`` index."""
    candidates = [
        f"struct({_squared_distance(centre)} AS distance, {index} AS cluster)"
        for index, centre in enumerate(centres)
    ]
    fallback = "struct(double('inf') AS distance, int(NULL) AS cluster)"
    return f"array_min(array({', '.join(candidates or [fallback])}))"
