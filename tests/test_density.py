"""Tests for density-based clustering, checked against a brute-force DBSCAN reference."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, normalize_rows
from tillroll.operators.clustering import FEATURES
from tillroll.operators.density import cluster_by_density
from tillroll.queries import customers as queries
from tillroll.workspace import create_local_dataframe


def reference_dbscan(rows, radius=0.5, min_points=5):
    rows = sorted(rows)
    points = np.array([row[1:] for row in rows])
    squared_distances = np.square(points[:, None] - points[None]).sum(axis=2)
    is_core = (squared_distances <= radius**2).sum(axis=1) >= min_points
    core_neighbours = (squared_distances <= radius**2) & is_core
    labels, prev_labels = np.arange(len(rows)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(core_neighbours, labels, len(rows)).min(axis=1),
            labels,
        )
    nearest_core = np.where(core_neighbours, squared_distances, np.inf).argmin(axis=1)
    for i, (customer_id, *_) in enumerate(rows):
        if core_neighbours[i].any():
            yield customer_id, "core" if is_core[i] else "border", rows[
                labels[nearest_core[i]]
            ][0]
        else:
            yield customer_id, "noise", None


@pytest.mark.usefixtures("either_join")
def test_matches_reference_when_cluster_gaps_are_close_to_radius(spark):
    rng = np.random.default_rng(10)
    blobs = [rng.uniform(0, 0.2, (40, 3)) + 0.42 * step for step in range(-6, 6)]
    noise = rng.uniform(-3, 3, (500, 3))
    duplicates = np.full((300, 3), 4.0)
    points = np.vstack([*blobs, noise, duplicates]).tolist()
    rows = [(f"C{i}", *point) for i, point in enumerate(points)]
    expected = list(reference_dbscan(rows))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert 3 < len({cluster for _, _, cluster in expected}) < len(blobs)

    schema = ", ".join(["customer_id string", *(f"{name} double" for name in FEATURES)])
    assert_rows_equal(
        cluster_by_density(create_local_dataframe(spark, rows, schema)).drop(*FEATURES),
        expected,
    )


def test_matches_reference_on_sample_customers(spark, data_dir):
    rows = normalize_rows(
        queries.rfm_standardized(spark, data_dir).select("customer_id", *FEATURES)
    )
    clusters_df = queries.customer_density_clusters(spark, data_dir)
    assert_rows_equal(
        clusters_df.select("customer_id", "role", "cluster"), reference_dbscan(rows)
    )
