"""Chain and branch revenue forecasts with additive trend and seasonality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from tillcast.forecasting import history
from tillcast.forecasting.free_fit import optimize_holt_winters
from tillcast.forecasting.grid_search import (
    SEASONAL_GRID,
    SmoothingParams,
    best_fit,
    forecast_from,
    rolling_fits,
)
from tillcast.forecasting.history import SCOPE_KEYS
from tillcast.functions.periods import DAY, MONTH
from tillcast.operators.series import build_observed_series

MONTHS_PER_YEAR = 12
DAYS_PER_WEEK = 7

# Minimum series length for the yearly model, since initialization needs two seasonal cycles.
FEWEST_POINTS = 2 * MONTHS_PER_YEAR


def fit_seasonal_models(
    series: DataFrame,
    season_length: int,
    grid: Sequence[SmoothingParams] = SEASONAL_GRID,
) -> DataFrame:
    """Add the best `fit` to each series, dropping those shorter than two seasonal cycles."""
    fit = best_fit(col("values"), season_length, grid)
    return _filter_by_min_points(series, 2 * season_length).withColumn("fit", fit)


def seasonal_forecasts(
    series: DataFrame,
    season_length: int,
    steps: int,
    grid: Sequence[SmoothingParams] = SEASONAL_GRID,
) -> DataFrame:
    """Return one row per series and `horizon` from 1 to `steps`, with `period` and `forecast`."""
    horizon = col("horizon")
    return (
        fit_seasonal_models(series, season_length, grid)
        .withColumn("horizon", explode(_horizon_sequence(steps)))
        .withColumn("period", col("last_period") + horizon)
        .withColumn("forecast", forecast_from(col("fit"), horizon))
    )


def chain_forecast(daily_revenue: DataFrame, steps: int = MONTHS_PER_YEAR) -> DataFrame:
    """Build the `forecast_sales` table from the chain's daily revenue totals.

    Each observation, and so each forecast step, is a day with sales. For compatibility with the
    table's consumers, steps are still labelled as month ends, starting with the month of the last
    sale. Use `monthly_forecast` to forecast calendar months.
    """
    forecasts = seasonal_forecasts(
        build_observed_series(daily_revenue, []), MONTHS_PER_YEAR, steps
    )
    month = MONTH.number(DAY.start(col("last_period"))) + col("horizon") - 1
    return forecasts.select(
        MONTH.end(month).alias("forecast_month"),
        col("forecast").alias("forecast_sales_next_month"),
    )


def fit_branch_models(sales: DataFrame) -> DataFrame:
    """Fit the `chain_forecast` model per branch and return its parameters and final state."""
    totals = history.aggregate_revenue(
        history.filter_valid_sales(sales, "branch"), ["branch"], DAY
    )
    fit_fields = (
        "alpha",
        "beta",
        "gamma",
        "sse",
        "final_level",
        "final_trend",
        "seasons",
    )
    return fit_seasonal_models(
        build_observed_series(totals, ["branch"]), MONTHS_PER_YEAR
    ).select(
        "branch",
        "fit.points",
        DAY.start(col("last_period")).alias("last_date"),
        *[f"fit.{name}" for name in fit_fields],
    )


def branch_daily_forecast(sales: DataFrame, days: int = 28) -> DataFrame:
    """Forecast daily revenue per branch after the table's last date, with weekly seasonality."""
    return seasonal_forecasts(
        history.daily_branch_revenue(sales), DAYS_PER_WEEK, days
    ).select(
        "branch",
        "horizon",
        DAY.start(col("period")).alias("forecast_date"),
        col("forecast").alias("forecast_revenue"),
    )


def monthly_forecast(sales: DataFrame, months: int = MONTHS_PER_YEAR) -> DataFrame:
    """Forecast chain and branch revenue for the months after the last complete month."""
    return seasonal_forecasts(
        history.monthly_revenue(sales), MONTHS_PER_YEAR, months
    ).select(
        *SCOPE_KEYS,
        "horizon",
        MONTH.end(col("period")).alias("forecast_month"),
        col("forecast").alias("forecast_revenue"),
    )


def fit_optimized_monthly_models(
    sales: DataFrame, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Fit monthly models by optimizing parameters and initial state instead of using the grid."""
    fit = col("fit")
    fit_fields = (
        "alpha",
        "beta",
        "gamma",
        "start_level",
        "start_trend",
        "start_seasons",
        "sse",
    )
    return (
        _filter_by_min_points(history.monthly_revenue(sales), FEWEST_POINTS)
        .withColumn("fit", optimize_holt_winters(col("values"), MONTHS_PER_YEAR))
        .select(
            *SCOPE_KEYS,
            "points",
            *[f"fit.{name}" for name in fit_fields],
            transform(
                _horizon_sequence(months), lambda step: forecast_from(fit, step)
            ).alias("forecasts"),
        )
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Scale the branch forecasts from `monthly_forecast` to sum to each month's chain forecast.

    Negative forecasts get zero weight. If no branch forecast is positive, the total is split evenly.
    """
    month_window = Window.partitionBy("forecast_month")
    is_branch = col("scope") == "branch"
    forecast = col("forecast_revenue")
    weight = when(is_branch, greatest(forecast, lit(0.0)))
    share = coalesce(
        try_divide(weight, F.sum(weight).over(month_window)),
        try_divide(lit(1.0), count(weight).over(month_window)),
    )
    chain_revenue = F.max(when(~is_branch, forecast)).over(month_window)
    return (
        forecasts.withColumns({"chain_revenue": chain_revenue, "share": share})
        .filter(is_branch)
        .select(
            "branch",
            "forecast_month",
            forecast.alias("base_revenue"),
            "chain_revenue",
            (col("chain_revenue") * col("share")).alias("reconciled_revenue"),
        )
    )


def compare_with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare `monthly_forecast` output with later `sales`. Incomplete months have null actuals."""
    totals = history.aggregate_revenue(
        history.filter_valid_sales(sales), ["branch"], MONTH
    )
    totals, last_month = history.filter_complete_periods(totals, MONTH)
    actuals = history.aggregate_by_scope(totals).toDF(
        "actual_scope", "actual_branch", "period", "value"
    )
    month = MONTH.number("forecast_month")
    join_condition = col("branch").eqNullSafe(col("actual_branch")) & (
        month == col("period")
    )
    return (
        forecasts.join(actuals, join_condition, "left")
        .select(
            *SCOPE_KEYS,
            "forecast_month",
            "forecast_revenue",
            when(month <= last_month, coalesce("value", lit(0.0))).alias(
                "actual_revenue"
            ),
        )
        .withColumn("forecast_error", col("forecast_revenue") - col("actual_revenue"))
        .withColumn("error_ratio", try_divide("forecast_error", "actual_revenue"))
    )


def monthly_backtest(sales: DataFrame, months: int = MONTHS_PER_YEAR) -> DataFrame:
    """Run a rolling-origin backtest of the monthly model and return error metrics by horizon.

    `naive_mae` is the error of the seasonal naive forecast: the same month of the previous year.
    """
    fit = col("fit")
    horizon = col("horizon")
    values = col("values")
    target_idx = fit.points + horizon - 1
    error = get(values, target_idx) - forecast_from(fit, horizon)
    naive_error = get(values, target_idx) - get(values, target_idx - MONTHS_PER_YEAR)
    return (
        _filter_by_min_points(history.monthly_revenue(sales), FEWEST_POINTS + 1)
        .withColumn("fit", explode_outer(rolling_fits(values, MONTHS_PER_YEAR)))
        .withColumn("horizon", explode(_horizon_sequence(months)))
        .filter(target_idx < col("points"))
        .groupBy(*SCOPE_KEYS, horizon)
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(error).alias("bias"),
            avg(F.abs(naive_error)).alias("naive_mae"),
        )
    )


def _filter_by_min_points(series: DataFrame, min_points: int) -> DataFrame:
    return series.filter(col("points") >= min_points)


def _horizon_sequence(steps: int) -> Column:
    return sequence(lit(1), lit(steps), lit(1))
