"""Exponential smoothing with fixed parameters, implemented as folds over array columns.

Holt's linear trend (Holt 1957) in error-correction form is, for each value y in order:

    error = y - level - trend
    level += trend + alpha * error
    trend += alpha * beta * error
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, size, struct, try_divide

from tillcast.functions.columns import column_function

# The demand model's smoothing constants for level and trend.
DEMAND_ALPHA, DEMAND_BETA = 0.8, 0.2

# The weight of the latest observation when smoothing intermittent demand.
INTERMITTENT_ALPHA = 0.1


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _first_difference(values: Column) -> Column:
    return get(values, 1) - get(values, 0)


@column_function
def holt_fits(
    values: Column, alpha: float = DEMAND_ALPHA, beta: float = DEMAND_BETA
) -> Column:
    """Fit Holt's model to a numeric array with two initialization methods in a single pass.

    The result has the fields `simple`, initialized from the line through the first two values, and
    `estimated`, initialized to minimize the sum of squared errors. Each is a struct of
    start_level, start_trend, final_level, final_trend and sse, all null for fewer than two values.

    The errors are linear in the initial state. Alongside the simple fit, the fold therefore tracks
    each prediction's sensitivity to the initial level (`a`) and trend (`b`), and regresses the
    errors on both. The coefficients are the offsets from the simple initial state to the optimum.
    """
    values = values.cast("array<double>")
    start_trend = _first_difference(values)
    start_level = get(values, 0) - start_trend
    # Storing the next prediction instead of the level keeps the update expressions small.
    trend_gain = alpha * beta
    prediction_gain = alpha + alpha * beta

    def update_state(state: Column, value: Column) -> Column:
        error = value - state.prediction
        a = state.a
        b = state.b
        return _named_struct(
            prediction=state.prediction + state.trend + error * prediction_gain,
            trend=state.trend + error * trend_gain,
            a=state.a_trend + a * (1 - prediction_gain),
            a_trend=state.a_trend - a * trend_gain,
            b=state.b_trend + b * (1 - prediction_gain),
            b_trend=state.b_trend - b * trend_gain,
            sse=state.sse + error * error,
            aa=state.aa + a * a,
            ab=state.ab + a * b,
            bb=state.bb + b * b,
            a_error=state.a_error + a * error,
            b_error=state.b_error + b * error,
        )

    def finalize_fits(state: Column) -> Column:
        determinant = state.aa * state.bb - state.ab * state.ab
        level_offset = try_divide(
            state.a_error * state.bb - state.b_error * state.ab, determinant
        )
        trend_offset = try_divide(
            state.b_error * state.aa - state.a_error * state.ab, determinant
        )
        prediction = state.prediction + level_offset * state.a + trend_offset * state.b
        trend = (
            state.trend + level_offset * state.a_trend + trend_offset * state.b_trend
        )
        return _named_struct(
            simple=_named_struct(
                start_level=start_level,
                start_trend=start_trend,
                final_level=state.prediction - state.trend,
                final_trend=state.trend,
                sse=state.sse,
            ),
            estimated=_named_struct(
                start_level=start_level + level_offset,
                start_trend=start_trend + trend_offset,
                final_level=prediction - trend,
                final_trend=trend,
                sse=state.sse
                - level_offset * state.a_error
                - trend_offset * state.b_error,
            ),
        )

    zero, one = lit(0.0), lit(1.0)
    initial_state = _named_struct(
        prediction=get(values, 0),
        trend=start_trend,
        a=one,
        a_trend=zero,
        b=one,
        b_trend=one,
        **dict.fromkeys(("sse", "aa", "ab", "bb", "a_error", "b_error"), zero),
    )
    return aggregate(values, initial_state, update_state, finalize_fits)


@column_function
def holt_error_sums(
    values: Column, alpha: float = DEMAND_ALPHA, beta: float = DEMAND_BETA
) -> Column:
    """Sum Holt's one-step-ahead errors from the third value on, initializing from the first two.

    Predictions have no look-ahead. The fields `plain`, `absolute` and `squared` sum the model's
    signed, absolute and squared errors; `naive` sums the absolute errors of a last-value forecast.
    """

    def update_state(state: Column, value: Column) -> Column:
        error = value - state.level - state.trend
        return _named_struct(
            level=state.level + state.trend + error * alpha,
            trend=state.trend + error * (alpha * beta),
            previous=value,
            plain=state.plain + error,
            absolute=state.absolute + F.abs(error),
            squared=state.squared + error * error,
            naive=state.naive + F.abs(value - state.previous),
        )

    initial_state = _named_struct(
        level=get(values, 1),
        trend=_first_difference(values),
        previous=get(values, 1),
        **dict.fromkeys(("plain", "absolute", "squared", "naive"), lit(0.0)),
    )
    return aggregate(F.slice(values, 3, size(values)), initial_state, update_state)


@column_function
def croston_fit(demands: Column, alpha: float = INTERMITTENT_ALPHA) -> Column:
    """Smooth demand sizes and inter-demand intervals separately (Croston 1972).

    `demands` is an ordered array of at least two (period, value) structs. The result has the
    final smoothed `size` and interval (`wait`), and the `period` of the last demand.
    """

    def update_state(state: Column, demand: Column) -> Column:
        interval = demand.period - state.period
        return _named_struct(
            size=state.size + (demand.value - state.size) * alpha,
            wait=state.wait + (interval - state.wait) * alpha,
            period=demand.period,
        )

    first = get(demands, 0)
    second = get(demands, 1)
    initial_state = _named_struct(
        size=second.value.cast("double"),
        wait=(second.period - first.period).cast("double"),
        period=second.period,
    )
    return aggregate(F.slice(demands, 3, size(demands)), initial_state, update_state)
