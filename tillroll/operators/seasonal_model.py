"""The seasonal model of one product's series, fitted inside a task.

It has the form of Taylor and Letham's "Forecasting at Scale" (2018): a piecewise linear trend with
weekly and yearly Fourier terms and an effect per holiday. Normal priors make the fit a ridge
regression. They are relative to the series' mean and not to its peak, so that a single bulk order
counts as noise instead of passing for a trend or a season.
"""

from typing import NamedTuple

import numpy as np

MAX_BENDS = 25
BENDS_WITHIN_SHARE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
YEAR_DAYS = 365.25

_NOISE_ESTIMATES = 3
_LEAST_NOISE = 1e-6


class PriorScales(NamedTuple):
    """The prior deviation of each group of terms, as a share of the series' mean."""

    slope: float
    bends: float
    weekly: float
    yearly: float
    holidays: float


# Intermittent demand may change course abruptly; regular demand gets a smooth trend.
MULTIPLICATIVE_PRIORS = PriorScales(
    slope=0.5, bends=0.25, weekly=0.25, yearly=0.25, holidays=0.5
)
ADDITIVE_PRIORS = PriorScales(
    slope=1.0, bends=0.1, weekly=0.5, yearly=0.5, holidays=1.0
)


class Components(NamedTuple):
    """The parts of a fit for each day of history and horizon, and the value that they give.

    Additive effects are added to the trend. Multiplicative ones are shares of the trend.
    """

    trend: np.ndarray
    weekly: np.ndarray
    yearly: np.ndarray
    holiday: np.ndarray
    fitted: np.ndarray


def fit_series(
    y: np.ndarray, days: np.ndarray, holidays: np.ndarray, multiplicative: bool
) -> Components:
    """Fit daily demand ``y`` and evaluate the model on ``days``, which begin with those of ``y``.

    ``days`` count from the epoch. ``holidays`` holds each day's holiday number, or 0 for none.
    """
    history, mean = len(y), y.mean()
    if not np.isfinite(mean):
        raise FloatingPointError("The series has values that are not finite")
    if np.ptp(y) == 0:
        level = np.full(len(days), y[0])
        return Components(level, *np.zeros((3, len(days))), level)

    time = np.arange(len(days))[:, None] / (history - 1)
    bends = np.unique(
        np.linspace(0, BENDS_WITHIN_SHARE * (history - 1), MAX_BENDS + 1).round()
    )[1:]
    priors = MULTIPLICATIVE_PRIORS if multiplicative else ADDITIVE_PRIORS
    trend_terms = [
        (np.ones_like(time), np.inf),
        (time, priors.slope),
        (np.maximum(time - bends / (history - 1), 0), priors.bends),
    ]
    # The less of a year the history shows, the less it can tell a yearly wave from the trend.
    year_seen = np.tanh((history / YEAR_DAYS) ** 2)
    calendar_terms = [
        (_fourier_terms(days, 7, WEEKLY_ORDER), priors.weekly),
        # Damping the faster waves favours a smooth year.
        (
            _fourier_terms(days, YEAR_DAYS, YEARLY_ORDER, damping=1.0),
            priors.yearly * year_seen,
        ),
        (holidays[:, None] == np.setdiff1d(holidays[:history], [0]), priors.holidays),
    ]

    parts = _fit_ridge(y / mean, trend_terms + calendar_terms)
    trend, effects = sum(parts[: len(trend_terms)]), parts[len(trend_terms) :]
    if not multiplicative:
        return Components(*(mean * part for part in (trend, *effects, sum(parts))))
    # A product of two factors is linear in each: fit the effects to this trend, then the reverse.
    effects = _fit_ridge(y / mean - trend[:history], calendar_terms, factor=trend)
    trend = mean * sum(_fit_ridge(y / mean, trend_terms, factor=1 + sum(effects)))
    return Components(trend, *effects, trend * (1 + sum(effects)))


def _fourier_terms(
    days: np.ndarray, period: float, order: int, damping: float = 0.0
) -> np.ndarray:
    """Sines and cosines of the period's first ``order`` harmonics."""
    turn = np.exp(2j * np.pi * (days % period) / period)
    harmonics = np.cumprod(np.repeat(turn[:, None], order, axis=1), axis=1)
    harmonics *= np.arange(1, order + 1) ** -damping
    return np.hstack([harmonics.real, harmonics.imag])


def _fit_ridge(
    y: np.ndarray,
    groups: list[tuple[np.ndarray, float]],
    factor: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Regress ``y`` on groups of terms, each with its prior scale, all multiplied by ``factor``.

    Returns each group's contribution without that factor.
    """
    terms, scales = zip(*groups)
    sizes = [own.shape[1] for own in terms]
    design = np.hstack(terms)[: len(y)]
    if factor is not None:
        design = design * factor[: len(y), None]
    gram, moments = design.T @ design, y @ design
    precisions = np.diag(np.repeat(scales, sizes) ** -2.0)

    # The priors weigh the more the noisier the series is, which only the residuals can tell.
    residuals = y
    for _ in range(_NOISE_ESTIMATES):
        noise = max(residuals.var(), _LEAST_NOISE)
        weights = np.linalg.solve(gram + noise * precisions, moments)
        residuals = y - design @ weights
    return [
        own @ part for own, part in zip(terms, np.split(weights, np.cumsum(sizes)[:-1]))
    ]
