"""Soft clustering of customers with a Gaussian mixture, and clustering model comparison."""

import logging
import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.ml.clustering import GaussianMixture
from pyspark.sql import DataFrame

from tillroll.functions.expressions import double, named_columns, text
from tillroll.operators.clustering import (
    FEATURES,
    Grouping,
    Points,
    feature_vector,
    fit_bisecting_kmeans,
    fit_kmeans,
    group_points,
    mean_silhouette,
)
from tillroll.settings import ClusteringSettings
from tillroll.workspace import run_concurrently

log = logging.getLogger(__name__)

# Minimum variance of a component in any direction.
VARIANCE_FLOOR = 1e-6

# Convergence tolerance for the improvement in mean log-likelihood.
_TOLERANCE = 1e-3

# Weight, mean and covariance.
_Component = tuple[float, np.ndarray, np.ndarray]


def fit_mixture(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> DataFrame:
    """Fit a Gaussian mixture and score each point.

    Adds the most likely ``component``, all component ``probabilities`` and ``log_density``. Scoring
    uses log-sum-exp to avoid underflow, so outliers far from every component, such as wholesalers,
    still get meaningful probabilities.
    """
    log_terms = ", ".join(
        _log_weighted_density(*component) for component in _train(points, settings)
    )
    sum_exp = "aggregate(_terms, 0D, (so_far, term) -> so_far + exp(term - _best))"
    return (
        points.rows.select(
            "*", *named_columns(_terms=f"array({log_terms})", _best="array_max(_terms)")
        )
        .select("*", *named_columns(log_density=f"_best + ln({sum_exp})"))
        .select(
            *points.rows.columns,
            *named_columns(
                component="int(array_position(_terms, _best) - 1)",
                probabilities="transform(_terms, term -> exp(term - log_density))",
            ),
            "log_density",
        )
    )


def _train(points: Points, settings: ClusteringSettings) -> list[_Component]:
    if not points.count:
        return [(1.0, np.zeros(len(FEATURES)), np.eye(len(FEATURES)))]
    # Many customers have the same frequency, which can make a component's covariance singular.
    # Spark's model has no variance floor; adding Gaussian jitter to the inputs has the same effect.
    jittered_features = ", ".join(
        f"{name} + {double(math.sqrt(VARIANCE_FLOOR))} * randn({settings.seed + (axis << 32)})"
        for axis, name in enumerate(FEATURES)
    )
    estimator = GaussianMixture(
        k=settings.clusters, seed=settings.seed, tol=_TOLERANCE * points.count
    )
    model = estimator.fit(
        points.rows.select(feature_vector(f"array({jittered_features})"))
    )
    return [
        (weight, gaussian.mean.toArray(), gaussian.cov.toArray())
        for weight, gaussian in zip(model.weights, model.gaussians)
    ]


def _log_weighted_density(
    weight: float, mean: np.ndarray, covariance: np.ndarray
) -> str:
    """Build SQL for a component's log(weight * density), computed along its principal axes."""
    variances, axes = np.linalg.eigh(covariance)
    variances = np.maximum(variances, VARIANCE_FLOOR)
    log_coefficient = math.log(weight) - np.log(2 * math.pi * variances).sum() / 2
    offsets = [
        f"({name} - {double(feature_mean)})"
        for name, feature_mean in zip(FEATURES, mean)
    ]
    whitened_coords = (
        " + ".join(
            f"{double(factor)} * {offset}" for factor, offset in zip(axis, offsets)
        )
        for axis in (axes / np.sqrt(variances)).T
    )
    return f"{double(log_coefficient)} - ({' + '.join(f'pow({coord}, 2)' for coord in whitened_coords)}) / 2"


def compare_models(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> DataFrame:
    """Return cluster assignments and silhouette scores for three models, and log their ranking."""

    def fit_mixture_grouping() -> Grouping:
        assignments = fit_mixture(points, settings).withColumnRenamed(
            "component", "cluster"
        )
        return group_points(assignments, "cluster")

    def evaluate_model(
        model_name: str, fit: Callable[[], Grouping]
    ) -> tuple[str, float | None, DataFrame]:
        grouping = fit()
        score = mean_silhouette(grouping)
        assignments = grouping.rows.select(
            *named_columns(model=text(model_name)),
            "customer_id",
            "cluster",
            *named_columns(
                silhouette="double(NULL)" if score is None else double(score)
            ),
        )
        return model_name, score, assignments

    models = {
        "kmeans": lambda: fit_kmeans(points, settings).grouping,
        "bisecting_kmeans": lambda: group_points(
            fit_bisecting_kmeans(points, settings), "cluster"
        ),
        "gaussian_mixture": fit_mixture_grouping,
    }
    results = run_concurrently(
        points.rows.sparkSession, [partial(evaluate_model, *m) for m in models.items()]
    )
    model_scores = [
        (score, model_name) for model_name, score, _ in results if score is not None
    ]
    for rank, (score, model_name) in enumerate(
        sorted(model_scores, reverse=True), start=1
    ):
        log.info(
            "Clustering model %d by silhouette: %s (%.4f)", rank, model_name, score
        )
    return reduce(DataFrame.unionByName, (assignments for _, _, assignments in results))
