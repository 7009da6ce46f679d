"""Test clustering of invoices by the products they contain."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.building import make_basket_lines, cleaned, line
from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.operators import basket_models
from tillroll.operators.basket_clusters import cluster_baskets, describe_basket_clusters
from tillroll.operators.basket_models import compare_basket_models
from tillroll.operators.baskets import basket_items
from tillroll.queries.baskets import basket_cluster_profiles, basket_model_comparison
from tillroll.queries.inputs import sales
from tillroll.settings import ClusteringSettings


def test_recovers_known_clusters_despite_shared_best_seller(spark):
    tea, garden = ["CUP", "POT"], ["HOE", "SEED"]
    baskets = [tea, garden, [*tea, "BAG"], [*garden, "BAG"]] * 2 + [
        ["CUP"],
        ["HOE"],
        [None],
    ]
    lines = cleaned(
        spark, [*make_basket_lines(baskets), line(invoice_no=None, stock_code="CUP")]
    )
    profiles_df = describe_basket_clusters(
        cluster_baskets(lines, ClusteringSettings(clusters=2))
    )
    assert_rows_equal(
        profiles_df.selectExpr("* EXCEPT (cluster, silhouette)", "silhouette > 0.6"),
        [
            (5, 4.4, ["CUP", "POT", "BAG"], 0.5, True),
            (5, 4.4, ["HOE", "SEED", "BAG"], 0.5, True),
        ],
    )


def test_finds_cluster_of_only_rare_products(spark):
    rng = random.Random(3)
    popular_codes = [f"P{i}" for i in range(120)]
    baskets = [rng.sample(popular_codes, 110) for _ in range(40)] + [
        ["ZINC", "TIN"]
    ] * 8
    clustered = cluster_baskets(
        cleaned(spark, make_basket_lines(baskets)), ClusteringSettings(clusters=2)
    )
    rare_cluster_df = describe_basket_clusters(clustered).where("basket_count = 8")
    assert_rows_equal(rare_cluster_df.select("typical_products"), [(["TIN", "ZINC"],)])


def test_cluster_basket_counts_and_values_reconcile_with_sales(spark, data_dir):
    lines = records(sales(spark, data_dir).where("invoice_no IS NOT NULL"))
    invoice_totals = Counter(
        {sale["invoice_no"]: 0 for sale in lines if sale["stock_code"] is not None}
    )
    for sale in (sale for sale in lines if sale["invoice_no"] in invoice_totals):
        invoice_totals[sale["invoice_no"]] += sale["total_amount"]
    clusters = records(basket_cluster_profiles(spark, data_dir))
    assert {row["cluster"] for row in clusters} == {0, 1, 2, 3, 4}
    assert sum(row["basket_count"] for row in clusters) == len(invoice_totals)
    total = sum(row["basket_count"] * row["avg_basket_value"] for row in clusters)
    assert total == pytest.approx(invoice_totals.total())


def compute_pairwise_silhouette(points, labels):
    squared_norms = np.square(points).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    membership = labels[:, None] == np.unique(labels)
    distance_sums = distances @ membership
    sizes = membership.sum(axis=0)
    intra_dist = (distance_sums / np.maximum(sizes - 1, 1))[membership]
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        membership @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_both_models_agree_with_dense_standardized_matrix(spark, data_dir, caplog):
    items = basket_items(sales(spark, data_dir)).toArrow().to_pandas()
    row_indices, invoices = pd.factorize(items.invoice_no)
    col_indices, codes = pd.factorize(items.stock_code)
    basket_matrix = np.zeros((len(invoices), len(codes)))
    basket_matrix[row_indices, col_indices] = 1
    points = (basket_matrix - basket_matrix.mean(axis=0)) / basket_matrix.std(axis=0)

    with caplog.at_level("INFO", "tillroll"):
        results = basket_model_comparison(spark, data_dir).toArrow().to_pandas()
    assert (
        len([message for message in caplog.messages if "by silhouette" in message]) == 2
    )
    assert len(results) == 2 * len(invoices)
    for model, predictions in results.groupby("model"):
        labels = predictions.set_index("invoice_no").cluster[invoices].to_numpy()
        assert np.allclose(
            predictions.silhouette, compute_pairwise_silhouette(points, labels)
        )
        centroids = pd.DataFrame(points).groupby(labels).mean()
        explained_variance_ratio = (
            np.square(centroids).sum(axis=1)[labels].sum() / np.square(points).sum()
        )
        assert explained_variance_ratio > 8 / len(invoices)
        if model == "kmeans":
            distances = (
                np.square(centroids.to_numpy()).sum(axis=1)
                - 2 * points @ centroids.to_numpy().T
            )
            assert np.mean(centroids.index[distances.argmin(axis=1)] == labels) > 0.99
            assert predictions.probability.isna().all()
        else:
            assert predictions.probability.between(0.2, 1).all()


@pytest.mark.parametrize(
    ("kinds", "silhouette"), [(["AB"], None), (["AB", "AC", "ACD"], 1.0)]
)
def test_one_cluster_per_distinct_basket_when_fewer_than_k(spark, kinds, silhouette):
    results = compare_basket_models(cleaned(spark, make_basket_lines(kinds * 3)))
    sizes = Counter(
        normalize_rows(results.selectExpr("model", "cluster", "round(silhouette, 9)"))
    )
    assert [*sizes.values()] == [3] * 2 * len(kinds)
    assert {score for _, _, score in sizes} == {silhouette}


def test_cluster_statistics_are_not_recomputed_when_assignments_are_unchanged(
    spark, monkeypatch
):
    original_measure = basket_models._BasketSpace._measure
    fits = []

    def spy_measure(space, baskets):
        fits.append(original_measure(space, baskets))
        return fits[-1]

    monkeypatch.setattr(basket_models._BasketSpace, "_measure", spy_measure)
    distinct_baskets = ["AB", "CD", "EF", "GH", "IJ"]
    assert (
        compare_basket_models(
            cleaned(spark, make_basket_lines(distinct_baskets * 3))
        ).count()
        == 30
    )
    assert [len(fit.clusters) for fit in fits] == [1, 5]


@pytest.mark.usefixtures("either_join")
def test_incremental_centroid_updates_match_dense_reference(spark):
    basket_matrix = np.random.default_rng(3).random((150, 6)) < [
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
    ]
    basket_matrix = basket_matrix[basket_matrix.any(axis=1)]
    points = (basket_matrix - basket_matrix.mean(axis=0)) / basket_matrix.std(axis=0)
    lines = make_basket_lines(map(str, np.flatnonzero(row)) for row in basket_matrix)
    results = compare_basket_models(
        cleaned(spark, lines), ClusteringSettings(max_iterations=3)
    )
    for _, predictions in results.toArrow().to_pandas().groupby("model"):
        labels = predictions.cluster.to_numpy()[
            np.argsort(predictions.invoice_no.astype(int).to_numpy())
        ]
        assert np.bincount(labels).max() < 0.7 * len(points)
        assert np.allclose(
            predictions.silhouette, compute_pairwise_silhouette(points, labels)
        )
