"""Tests for customer clustering, checked against brute-force pairwise distances."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.operators import clustering, mixture
from tillroll.queries import customers as queries
from tillroll.queries.serving import cluster_label_distribution
from tillroll.workspace import create_local_dataframe

RFM_SCHEMA = "customer_id string, recency int, frequency bigint, monetary double"
SEGMENT_PROFILES = {
    "VIP Customers": (10, 20, 5000.0),
    "Loyal Customers": (60, 6, 300.0),
    "New Customers": (10, 5, 20.0),
    "At Risk": (400, 6, 300.0),
    "Lost Customers": (400, 5, 300.0),
}


def collect_by_customer_id(df):
    return df.toArrow().to_pandas().sort_values("customer_id", ignore_index=True)


def squared_distances(points, other_points):
    return np.square(points[:, None] - np.asarray(other_points)[None]).sum(axis=2)


def find_nearest_centroids(points, centroids):
    return squared_distances(points, centroids).argmin(axis=1)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouette(points, labels):
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        other_member_count = np.sum(labels == label) - 1
        intra_dist = distances[labels == label].sum() / max(other_member_count, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if other_member_count
            else 0
        )
    return np.mean(scores)


@pytest.fixture(scope="module")
def customers(spark, data_dir):
    return collect_by_customer_id(queries.rfm_standardized(spark, data_dir))


@pytest.fixture(scope="module")
def points(customers):
    return customers[list(clustering.FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def profiles(spark, data_dir):
    return records(queries.cluster_profiles(spark, data_dir).orderBy("cluster"))


def test_profiles_aggregate_customers_by_nearest_centroid(profiles, customers, points):
    assert [row["cluster"] for row in profiles] == [0, 1, 2, 3, 4]
    labels = find_nearest_centroids(points, [row["centre"] for row in profiles])
    for row in profiles:
        members = customers[labels == row["cluster"]]
        assert row["customer_count"] == len(members)
        assert row["avg_recency"] == pytest.approx(members.recency.mean())
        assert row["avg_monetary"] == pytest.approx(members.monetary.mean())


def test_segmentation_job_reproduces_clusters_and_rfm_scores(
    spark, data_dir, profiles, points
):
    segments_df = queries.customer_segmentation_job(spark, data_dir)
    scores_df = queries.customer_rfm_scores(spark, data_dir)
    assert_rows_equal(
        segments_df.drop("cluster", "cluster_label"), normalize_rows(scores_df)
    )
    actual = collect_by_customer_id(segments_df)
    labels = find_nearest_centroids(points, [row["centre"] for row in profiles])
    assert list(actual.cluster) == list(labels)
    assert list(actual.cluster_label) == [
        profiles[label]["cluster_label"] for label in labels
    ]


def test_label_distribution_sums_customer_counts_across_clusters(spark, data_dir):
    profiles = records(queries.cluster_profiles(spark, data_dir))
    distribution = records(cluster_label_distribution(spark, data_dir))
    assert sorted(cluster for row in distribution for cluster in row["clusters"]) == [
        0,
        1,
        2,
        3,
        4,
    ]
    for row in distribution:
        label_profiles = [
            profile for profile in profiles if profile["cluster"] in row["clusters"]
        ]
        assert {profile["cluster_label"] for profile in label_profiles} == {
            row["cluster_label"]
        }
        assert (
            sum(profile["customer_count"] for profile in label_profiles)
            == row["customer_count"]
        )


def test_k_sweep_reports_wssse_and_silhouette_of_converged_centroids(
    spark, data_dir, points
):
    sweep = records(queries.cluster_count_sweep(spark, data_dir))
    assert sorted(row["k"] for row in sweep) == list(range(2, 11))
    for row in sweep:
        labels = find_nearest_centroids(points, row["centres"])
        assert len(set(labels)) == row["k"]
        assert row["wssse"] == pytest.approx(
            squared_distances(points, row["centres"]).min(1).sum()
        )
        assert row["silhouette"] == pytest.approx(silhouette(points, labels))
        assert (
            np.square(points - compute_centroids(points, labels)[labels]).sum()
            > 0.97 * row["wssse"]
        )


def test_mixture_fits_better_than_single_gaussian(spark, data_dir, points):
    predictions = collect_by_customer_id(
        queries.customer_gaussian_mixture(spark, data_dir)
    )
    probabilities = np.stack(predictions.probabilities)
    assert probabilities.shape == (len(points), 5)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert list(predictions.component) == list(probabilities.argmax(axis=1))
    assert predictions.component.nunique() > 2
    _, log_det = np.linalg.slogdet(2 * np.pi * np.e * np.cov(points.T, ddof=0))
    assert predictions.log_density.mean() > -log_det / 2


def test_model_comparison_reports_silhouette_per_model(spark, data_dir, points):
    by_model = collect_by_customer_id(
        queries.clustering_model_comparison(spark, data_dir)
    ).groupby("model")
    assert set(by_model.groups) == {"kmeans", "bisecting_kmeans", "gaussian_mixture"}
    for _, group in by_model:
        assert np.allclose(
            group.silhouette, silhouette(points, group.cluster.to_numpy())
        )


@pytest.fixture(scope="module", params=[0, 200])
def five_kinds(spark, request):
    """Return one training point per segment, plus 0 or 200 copies of the "New Customers" point."""
    rfm_values = [
        *SEGMENT_PROFILES.values(),
        *[SEGMENT_PROFILES["New Customers"]] * request.param,
    ]
    rfm_df = create_local_dataframe(
        spark, [(str(i), *rfm) for i, rfm in enumerate(rfm_values)], RFM_SCHEMA
    )
    return clustering.prepare_training_points(rfm_df)


def test_five_distinct_points_form_five_clusters_regardless_of_skew(five_kinds):
    clusters_df = clustering.describe_clusters(clustering.fit_kmeans(five_kinds))
    expected_sizes = dict.fromkeys(SEGMENT_PROFILES, 1) | {
        "New Customers": five_kinds.count - 4
    }
    assert_rows_equal(
        clusters_df.select("cluster_label", "customer_count"), expected_sizes.items()
    )


def test_every_model_splits_distinct_points_into_multiple_clusters(five_kinds):
    by_model = collect_by_customer_id(mixture.compare_models(five_kinds)).groupby(
        "model"
    )
    assert by_model.cluster.nunique().min() > 1


@pytest.mark.parametrize("count", [1, 8])
def test_every_model_assigns_identical_points_to_one_cluster(spark, count):
    rfm_df = create_local_dataframe(
        spark, [(str(i), 3, 1, 0.1) for i in range(count)], RFM_SCHEMA
    )
    comparison_df = mixture.compare_models(clustering.prepare_training_points(rfm_df))
    sizes_df = comparison_df.groupBy("model", "cluster", "silhouette").count()
    assert normalize_rows(sizes_df.select("silhouette", "count")) == [(None, count)] * 3
