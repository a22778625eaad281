"""Grid search over smoothing parameters for each time series.

Additive Holt-Winters (Winters 1960) in error-correction form applies these updates to each
observation y in order, cycling through the seasonal components:

    error = y - level - trend - season
    level += trend + alpha * error
    trend += alpha * beta * error
    season += gamma * error

Spark builds the series and distributes them across tasks. Within a task, NumPy vectorizes the
updates over all series and candidates: a column-level fold would interpret each candidate
separately and copy the seasonal array at every step.
"""

import sys
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get, size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SmoothingParams = tuple[float, float, float]

# Candidate (alpha, beta, gamma) values for the seasonal sales model.
SEASONAL_GRID: tuple[SmoothingParams, ...] = tuple(
    (alpha, beta, gamma)
    for alpha in (0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
    for beta in (0.0, 0.01, 0.05, 0.2)
    for gamma in (0.0, 0.05, 0.1, 0.3)
    if beta <= alpha and gamma <= 1 - alpha
)

# Candidates for tuning the non-seasonal demand model.
TREND_GRID: tuple[SmoothingParams, ...] = tuple(
    (alpha / 10, beta / 10, 0.0) for alpha, beta in product(range(1, 10), repeat=2)
)

# Candidates within this relative tolerance of the minimum SSE tie; the smallest tuple is selected.
TIE_TOLERANCE = 1e-9

_FIT_FIELDS = ("alpha", "beta", "gamma", "sse", "final_level", "final_trend")
_FIT_TYPE = f"struct<points: int, {': double, '.join(_FIT_FIELDS)}: double, seasons: array<double>>"


def best_fit(
    values: Column, season_length: int, grid: Sequence[SmoothingParams] = SEASONAL_GRID
) -> Column:
    """Return the fit with the lowest SSE for an array spanning at least two seasonal cycles.

    The struct contains the series' `points`, `alpha`, `beta`, `gamma`, `sse`, `final_level`,
    `final_trend` and `seasons`, ordered from the next period onward. A `season_length` of 1 gives
    Holt's non-seasonal model.
    """
    return _grid_search_fits(values, season_length, grid, at_every_length=False)[0]


def rolling_fits(
    values: Column, season_length: int, grid: Sequence[SmoothingParams] = SEASONAL_GRID
) -> Column:
    """Return the `best_fit` for every prefix of the series spanning at least two seasonal cycles.

    The initial state depends only on the first two cycles, so a single pass yields every fit.
    """
    return _grid_search_fits(values, season_length, grid, at_every_length=True)


def forecast_from(fit: Column, horizon: Column) -> Column:
    """Return the forecast `horizon` steps after the fit's last observation."""
    season = get(fit.seasons, (horizon - 1) % size(fit.seasons))
    return fit.final_level + horizon * fit.final_trend + season


def _grid_search_fits(
    values: Column,
    season_length: int,
    grid: Sequence[SmoothingParams],
    at_every_length: bool,
) -> Column:
    candidates = np.array(sorted(grid), dtype=float)

    @arrow_udf(f"array<{_FIT_TYPE}>")
    def search_grid(series: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            return _search_batch(series, season_length, candidates, at_every_length)

    return search_grid(values.cast("array<double>"))


def _search_batch(
    series: pa.Array, season_length: int, candidates: np.ndarray, at_every_length: bool
) -> pa.Array:
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    min_points = (
        np.full_like(lengths, 2 * season_length) if at_every_length else lengths
    )
    fit_offsets = np.concatenate([[0], np.cumsum(lengths - min_points + 1)])
    fits = np.empty((fit_offsets[-1], 1 + len(_FIT_FIELDS) + season_length))

    # Sort by descending length so the active series always form a leading slice.
    order = np.argsort(-lengths)
    offsets = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    min_points = min_points[order]
    fit_rows = fit_offsets[order]

    initial_values = values[offsets[:, None] + np.arange(2 * season_length)]
    level, trend, seasons = (
        np.repeat(x[..., None], len(candidates), -1)
        for x in _estimate_initial_state(initial_values)
    )
    sse = np.zeros_like(level)
    alpha, beta, gamma = candidates.T
    trend_gain = alpha * beta

    for points in range(1, lengths.max(initial=0) + 1):
        active = slice(np.count_nonzero(lengths >= points))
        season = seasons[(points - 1) % season_length, active]
        error = (
            values[offsets[active] + points - 1, None]
            - level[active]
            - trend[active]
            - season
        )
        level[active] += trend[active] + alpha * error
        trend[active] += trend_gain * error
        season += gamma * error
        sse[active] += error * error

        emit_idx = np.flatnonzero(min_points[active] <= points)
        if emit_idx.size:
            best_idx = _argmin_with_tolerance(sse[emit_idx])
            state = [x[emit_idx, best_idx] for x in (sse, level, trend)]
            next_seasons = np.roll(seasons[:, emit_idx, best_idx].T, -points, axis=1)
            fits[fit_rows[emit_idx] + points - min_points[emit_idx]] = np.column_stack(
                [
                    np.full(emit_idx.size, points),
                    candidates[best_idx],
                    *state,
                    next_seasons,
                ]
            )
    return _fits_to_arrow(fits, fit_offsets, season_length)


def _estimate_initial_state(
    initial_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each series' initial level, trend and seasonality from its first two cycles."""
    first_cycle, second_cycle = np.split(initial_values, 2, axis=1)
    level = first_cycle.mean(axis=1)
    trend = (second_cycle.mean(axis=1) - level) / first_cycle.shape[1]
    seasons = first_cycle.T - level
    # For a non-seasonal model, extrapolate the initial level back from the first two points.
    return (level - trend if first_cycle.shape[1] == 1 else level), trend, seasons


def _argmin_with_tolerance(sse: np.ndarray) -> np.ndarray:
    min_sse = np.fmin.reduce(sse, axis=1, keepdims=True)
    return np.argmax(sse <= min_sse * (1 + TIE_TOLERANCE), axis=1)


def _fits_to_arrow(
    fits: np.ndarray, fit_offsets: np.ndarray, season_length: int
) -> pa.Array:
    points, *field_arrays = fits[:, :-season_length].T
    season_offsets = np.arange(len(fits) + 1) * season_length
    seasons = pa.ListArray.from_arrays(season_offsets, fits[:, -season_length:].ravel())
    structs = pa.StructArray.from_arrays(
        [points.astype(np.int32), *field_arrays, seasons],
        ["points", *_FIT_FIELDS, "seasons"],
    )
    return pa.ListArray.from_arrays(fit_offsets, structs)
