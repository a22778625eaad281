"""Holt-Winters with smoothing parameters and the full initial state estimated by least squares.

For fixed parameters the errors are linear in the initial state, so one regression solves for it.
The three smoothing parameters are then optimized by a deterministic, derivative-free pattern
search, subject to 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha.
"""

import sys
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillcast.forecasting.grid_search import SEASONAL_GRID

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Start from the fixed grid, so the fit is never worse than it, plus a grid spanning the bounds.
_INITIAL_CANDIDATES = np.array(
    [*SEASONAL_GRID, *product((0, 0.25, 0.5, 0.75, 1), repeat=3)]
)
_SEARCH_STEPS = np.vstack(
    [list(product((-step, 0, step), repeat=3)) for step in (0.1, 0.01, 0.001)]
)
_MIN_IMPROVEMENT = 1e-7

_FIT_TYPE = """struct<
    alpha: double, beta: double, gamma: double,
    start_level: double, start_trend: double, start_seasons: array<double>,
    sse: double, final_level: double, final_trend: double, seasons: array<double>
>"""


class _CandidateFit(NamedTuple):
    """Smoothing parameters and their optimal initial state. States are [level, trend, *seasons]."""

    sse: float
    constants: np.ndarray
    start: np.ndarray
    final: np.ndarray


def optimize_holt_winters(values: Column, season_length: int) -> Column:
    """Fit Holt-Winters to an array of 2+ seasons; forecast with `grid_search.forecast_from`."""

    @arrow_udf(_FIT_TYPE)
    def fit_holt_winters(batch: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(
                [_fit(series.values.to_numpy(), season_length) for series in batch]
            )

    return fit_holt_winters(values.cast("array<double>"))


def _fit(values: np.ndarray, season_length: int) -> dict[str, object]:
    best = _find_best_candidate(values, season_length, _INITIAL_CANDIDATES)
    while True:
        candidate = _find_best_candidate(
            values, season_length, best.constants + _SEARCH_STEPS
        )
        if not candidate.sse < best.sse * (1 - _MIN_IMPROVEMENT):
            break
        best = candidate
    return {
        **dict(zip(("alpha", "beta", "gamma"), best.constants)),
        "start_level": best.start[0],
        "start_trend": best.start[1],
        "start_seasons": best.start[2:],
        "sse": best.sse,
        "final_level": best.final[0],
        "final_trend": best.final[1],
        "seasons": np.roll(best.final[2:], -len(values)),
    }


def _clip_to_bounds(candidates: np.ndarray) -> np.ndarray:
    alpha, beta, gamma = np.clip(candidates.round(6), 0, 1).T + 0.0
    bounded = np.column_stack(
        [alpha, np.minimum(beta, alpha), np.minimum(gamma, 1 - alpha)]
    )
    return np.unique(bounded, axis=0)


def _find_best_candidate(
    values: np.ndarray, season_length: int, candidates: np.ndarray
) -> _CandidateFit:
    """Solve for each candidate's optimal initial state and return the fit with the lowest SSE.

    On the last axis, index 0 smooths the data from a zero state. Each other index smooths zeros
    from a basis state: unit level, unit trend, or +1 in one season and -1 in the last season.
    """
    candidates = _clip_to_bounds(candidates)
    alpha, beta, gamma = candidates.T[:, :, None]
    basis = np.eye(2 + season_length, k=1)
    basis[-1, 3:] = -1
    state = np.repeat(basis[:, None, :], len(candidates), axis=1)
    level = state[0]
    trend = state[1]
    seasons = state[2:]
    errors = np.zeros((len(candidates), len(values), len(basis)))
    errors[:, :, 0] = values
    for index in range(len(values)):
        error = errors[:, index]
        season = seasons[index % season_length]
        error -= level + trend + season
        level += trend + alpha * error
        trend += alpha * beta * error
        season += gamma * error

    q, r = np.linalg.qr(errors[:, :, 1:])
    coeffs = np.linalg.solve(r, -q.swapaxes(1, 2) @ errors[:, :, :1])
    weights = np.insert(coeffs, 0, 1.0, axis=1)
    sse = np.square(errors @ weights).sum(axis=(1, 2))
    best_idx = np.argmin(np.nan_to_num(sse, nan=np.inf))
    best_weights = weights[best_idx, :, 0]
    return _CandidateFit(
        sse[best_idx],
        candidates[best_idx],
        basis @ best_weights,
        state[:, best_idx] @ best_weights,
    )
