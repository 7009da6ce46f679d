"""K-means and Gaussian mixture clustering of baskets, with one standardised feature per product.

Each feature is a 0/1 indicator divided by its standard deviation over all baskets. Centring would
not change any distance, so it is skipped and the data stays sparse: one row per invoice and
product. A basket only needs its dot products with the centroids, which each iteration updates
incrementally from the reassigned baskets. Neither baskets nor centroids are ever materialised as
vectors, so this scales to any number of products and invoices.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import (
    desc_nulls_last,
    double,
    named_columns,
    struct,
    text,
)
from tillroll.operators.baskets import basket_items
from tillroll.operators.clustering import silhouette_columns
from tillroll.settings import ClusteringSettings
from tillroll.workspace import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    prepare_join_side,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "model string, invoice_no string, cluster int, probability double, silhouette double"
# Minimum per-feature variance of a mixture component.
_VARIANCE_FLOOR = 1e-6
# A fit has converged when at most this fraction of the baskets changes cluster.
_CONVERGENCE_TOLERANCE = 0.001


@dataclass(frozen=True)
class _ClusterStats:
    """A cluster's total membership weight and mean squared distance to its centroid."""

    number: int
    size: float
    variance: float


@dataclass(frozen=True)
class _FitState:
    """Baskets with their membership weights (``shares``) and squared ``distances`` to centroids.

    ``dots`` holds a basket's dot product with each cluster's membership-weighted sum of points.
    """

    baskets: DataFrame
    clusters: Sequence[_ClusterStats]


def compare_basket_models(
    cleaned: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> DataFrame:
    """Return each invoice's cluster under both models, with each model's silhouette score.

    The mixture is initialised from the k-means clusters and has spherical components, each with
    its own variance. Invoices with no products are excluded. Logs the ranking by silhouette.
    """
    items = checkpoint(basket_items(cleaned).distinct())
    if items.isEmpty():
        return create_local_dataframe(cleaned.sparkSession, [], _RESULT_SCHEMA)
    space = _BasketSpace(items, settings)
    kmeans = space.refine(
        space.start(), lambda cluster: f"-distances[{cluster.number}]", soft=False
    )
    mixture = space.refine(kmeans, space.log_density, soft=True)

    model_scores, results = [], []
    for model, state, probability in (
        ("kmeans", kmeans, "double(NULL)"),
        ("gaussian_mixture", mixture, "shares[cluster]"),
    ):
        silhouette = "double(NULL)"
        if (score := space.silhouette(state)) is not None:
            model_scores.append((score, model))
            silhouette = double(score)
        columns = (
            "invoice_no",
            "cluster",
            *named_columns(probability=probability, silhouette=silhouette),
        )
        results.append(
            state.baskets.select(*named_columns(model=text(model)), *columns)
        )
    for rank, (score, model) in enumerate(sorted(model_scores, reverse=True), start=1):
        log.info("Basket model %d by silhouette: %s (%.4f)", rank, model, score)
    return reduce(DataFrame.union, results)


class _BasketSpace:
    """The standardised basket features and the fitting steps shared by both models."""

    def __init__(self, items: DataFrame, settings: ClusteringSettings):
        self._settings = settings
        self._numbers = range(settings.clusters)
        self._count = items.select("invoice_no").distinct().count()
        support = f"count(*) / {self._count}"
        # A product's weight is its squared feature value in the baskets that contain it.
        weight = f"coalesce(try_divide(1D, {support} * (1 - {support})), 0D)"
        weights, metrics = checkpoint_with_metrics(
            items.groupBy("stock_code").agg(
                *named_columns(weight=weight, holders="count(*)")
            ),
            products="count(*)",
            varying="count_if(weight > 0)",
        )
        self._items = items
        self._dimensions = max(metrics["varying"], 1)
        self._weights = broadcast_if_small(weights, metrics["products"])

    def start(self) -> _FitState:
        """Seed clusters with the groups of identical baskets that contribute the most variance."""
        initial = self._all_in_one()
        groups = initial.baskets.groupBy("content").agg(
            *named_columns(spread="float(sum(distances[0]))")
        )
        seeds = groups.orderBy(desc_nulls_last("spread"), "content").take(
            len(self._numbers) - 1
        )
        seed_hashes = ", ".join(f"{seed.content}L" for seed in seeds)
        cluster = (
            f"int(array_position(CAST(array({seed_hashes}) AS ARRAY<BIGINT>), content))"
        )
        state, _ = self._move(
            initial, new_cluster=cluster, new_shares=self._wholly_in(cluster)
        )
        return state

    def refine(
        self, state: _FitState, score_fn: Callable[[_ClusterStats], str], soft: bool
    ) -> _FitState:
        """Alternate between assigning baskets to their best clusters and updating the centroids.

        If ``soft``, scores are treated as logits and their softmax gives the membership weights.
        """
        best_cluster = "int(array_position(scores, array_max(scores)) - 1)"
        memberships = self._wholly_in("new_cluster")
        if soft:
            odds = "exp(scores[{0}] - scores[new_cluster])"
            memberships = self._each(
                f"{odds} / ({' + '.join(map(odds.format, self._numbers))})"
            )
        for _ in range(self._settings.max_iterations):
            # Round so that summation order cannot split identical baskets across tied clusters.
            score_by_id = {
                cluster.number: f"round({score_fn(cluster)}, 6)"
                for cluster in state.clusters
            }
            scores = ", ".join(
                score_by_id.get(cluster_id, "double('-inf')")
                for cluster_id in self._numbers
            )
            state, n_reassigned = self._move(
                state,
                scores=f"array({scores})",
                new_cluster=best_cluster,
                new_shares=memberships,
            )
            if n_reassigned <= _CONVERGENCE_TOLERANCE * self._count:
                break
        return state

    def log_density(self, cluster: _ClusterStats) -> str:
        """Build a SQL expression for a component's log(weight * density), up to a constant."""
        variance = max(cluster.variance / self._dimensions, _VARIANCE_FLOOR)
        log_peak = math.log(cluster.size) - self._dimensions * math.log(variance) / 2
        return (
            f"{double(log_peak)} - distances[{cluster.number}] / {double(2 * variance)}"
        )

    def silhouette(self, state: _FitState) -> float | None:
        """Return the mean silhouette under hard assignment, or None for fewer than two clusters."""
        hard_state, _ = self._move(
            state, new_cluster="cluster", new_shares=self._wholly_in("cluster")
        )
        if len(hard_state.clusters) < 2:
            return None
        groups = [
            (
                f"cluster = {c.number}",
                c.size,
                f"distances[{c.number}] + {double(c.variance)}",
            )
            for c in hard_state.clusters
        ]
        silhouettes = hard_state.baskets.select(*silhouette_columns(groups))
        return silhouettes.agg(*named_columns(mean="avg(silhouette)")).first().mean

    def _each(self, template: str) -> str:
        return f"array({', '.join(map(template.format, self._numbers))})"

    def _wholly_in(self, cluster: str) -> str:
        return self._each(f"double({cluster} = {{0}})")

    def _all_in_one(self) -> _FitState:
        """Assign all baskets to cluster 0, deriving its sum of points from the product counts."""
        aggregates = named_columns(
            square="sum(weight)",
            content="bit_xor(xxhash64(stock_code))",
            dots=self._each("if({0} = 0, sum(weight * holders), 0D)"),
        )
        baskets = (
            self._items.join(self._weights, "stock_code")
            .groupBy("invoice_no")
            .agg(*aggregates)
        )
        return self._measure(
            baskets.select(
                "*", *named_columns(cluster="0", shares=self._wholly_in("0"))
            )
        )

    def _move(self, state: _FitState, **expressions: str) -> tuple[_FitState, int]:
        """Reassign baskets using the ``new_cluster`` and ``new_shares`` expressions.

        Returns the state with updated centroids and the number of baskets that changed cluster.
        Only baskets whose membership weights changed affect a centroid, and only for their own
        products, so fewer changes mean smaller joins.
        """
        update_struct = struct(
            new_cluster="new_cluster",
            new_shares="new_shares",
            gains=self._each("new_shares[{0}] - shares[{0}]"),
            changed="new_shares <> shares",
            moved="new_cluster <> cluster",
        )
        # The generator blocks filter pushdown, which would re-evaluate the expressions at each use.
        updates, metrics = checkpoint_with_metrics(
            state.baskets.select("*", *named_columns(**expressions))
            .selectExpr("invoice_no", f"inline(array({update_struct}))")
            .filter("changed"),
            changed="count(*)",
            moved="count_if(moved)",
        )
        if not metrics["changed"]:
            return state, 0

        updates = broadcast_if_small(updates, metrics["changed"])
        product_deltas = prepare_join_side(
            self._items.join(updates, "invoice_no")
            .groupBy("stock_code")
            .agg(*named_columns(gains=self._each("sum(gains[{0}])")))
            .join(self._weights, "stock_code")
            .select(
                "stock_code", *named_columns(shifts=self._each("gains[{0}] * weight"))
            )
        )
        dot_deltas = (
            self._items.join(product_deltas, "stock_code")
            .groupBy("invoice_no")
            .agg(*named_columns(corrections=self._each("sum(shifts[{0}])")))
        )
        updated_columns = named_columns(
            dots=self._each("dots[{0}] + coalesce(corrections[{0}], 0D)"),
            cluster="coalesce(new_cluster, cluster)",
            shares="coalesce(new_shares, shares)",
        )
        baskets = (
            state.baskets.join(dot_deltas, "invoice_no", "left")
            .join(updates, "invoice_no", "left")
            .select("invoice_no", "square", "content", *updated_columns)
        )
        return self._measure(baskets), metrics["moved"]

    def _measure(self, baskets: DataFrame) -> _FitState:
        """Checkpoint baskets and compute squared centroid distances from ``shares`` and ``dots``."""
        aggregates = {}
        for cluster_id in self._numbers:
            for name, value in (
                ("size", "1"),
                ("square", "square"),
                ("dot", f"dots[{cluster_id}]"),
            ):
                aggregates[f"{name}_{cluster_id}"] = (
                    f"sum(shares[{cluster_id}] * {value})"
                )
        baskets, metrics = checkpoint_with_metrics(baskets, **aggregates)

        clusters = []
        distances = ["double(NULL)"] * len(self._numbers)
        for cluster_id in self._numbers:
            if (size := metrics[f"size_{cluster_id}"]) > 1e-9:
                centroid_sq_norm = metrics[f"dot_{cluster_id}"] / size**2
                variance = metrics[f"square_{cluster_id}"] / size - centroid_sq_norm
                clusters.append(
                    _ClusterStats(
                        cluster_id,
                        size,
                        _zero_if_negligible(variance, centroid_sq_norm),
                    )
                )
                sq_distance = f"square - dots[{cluster_id}] * {double(2 / size)} + {double(centroid_sq_norm)}"
                distances[cluster_id] = (
                    f"if({sq_distance} > 1e-12D * square, {sq_distance}, 0D)"
                )
        with_distances = baskets.select(
            "*", *named_columns(distances=f"array({', '.join(distances)})")
        )
        return _FitState(with_distances, clusters)


def _zero_if_negligible(difference: float, magnitude: float) -> float:
    """Return ``difference``, or 0 if it does not exceed floating-point cancellation error."""
    return difference if difference > 1e-12 * magnitude else 0.0
