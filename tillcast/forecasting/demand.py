"""Demand forecasts per product, and per branch and product line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    element_at,
    greatest,
    lit,
    posexplode,
    sqrt,
    when,
)

from tillcast.forecasting import history
from tillcast.forecasting.grid_search import TREND_GRID, best_fit
from tillcast.forecasting.history import BRANCH_LINE_KEYS
from tillcast.functions.amounts import finite
from tillcast.functions.periods import DAY, MONTH, WEEK
from tillcast.functions.smoothing import (
    DEMAND_ALPHA,
    DEMAND_BETA,
    croston_fit,
    holt_error_sums,
    holt_fits,
)
from tillcast.operators.series import collect_observations

OK = "ok"
TOO_SHORT = "too_short"
NON_FINITE = "non_finite"

# Fitting a trend requires at least two points.
MIN_POINTS = 2

# 95% of a normal distribution lies within this many standard deviations of its mean.
Z_95 = 1.96


def fit_trend_models(
    series_df: DataFrame, fewest_points: int = MIN_POINTS
) -> DataFrame:
    """Drop series that are too short and add a Holt `fit` with an estimated initial state."""
    fits = holt_fits("values")
    return series_df.filter(col("points") >= fewest_points).withColumn(
        "fit", fits.estimated
    )


def _forecast_ahead(steps: Column | int = 1) -> Column:
    return col("fit.final_level") + col("fit.final_trend") * steps


def product_forecasts(daily_series_df: DataFrame) -> DataFrame:
    """Return the `forecast_inventory` columns and a `status` for each product's daily series.

    The forecast is for the day after the product's last observation. It is labelled a month ahead
    because the table's consumers expect that; use `monthly_forecast` for a true monthly forecast.
    A product that cannot be forecast has the reason in `status` and does not affect the others.
    """
    status = (
        when(col("points") < MIN_POINTS, TOO_SHORT)
        .when(finite("forecast_inventory").isNull(), NON_FINITE)
        .otherwise(OK)
    )
    return (
        fit_trend_models(daily_series_df, fewest_points=1)
        .withColumn("forecast_inventory", _forecast_ahead())
        .select(
            "product_name",
            add_months(DAY.start(col("last_period")), 1).alias("forecast_month"),
            "forecast_inventory",
            status.alias("status"),
        )
    )


def fit_product_models(inventory_df: DataFrame) -> DataFrame:
    """Fit each product's daily model with both 'estimated' and 'simple' initialization."""
    return (
        history.daily_demand(inventory_df)
        .filter(col("points") >= MIN_POINTS)
        .withColumn("fits", holt_fits("values"))
        .select("product_name", "points", "fits.*")
        .unpivot(
            ["product_name", "points"], ["estimated", "simple"], "start_kind", "fit"
        )
        .select("product_name", "start_kind", "points", "fit.*")
    )


def forecast_intervals(
    inventory_df: DataFrame, horizon_days: int = 30, z_score: float = Z_95
) -> DataFrame:
    """Return each product's daily forecast with prediction intervals.

    An error shifts the forecast j days later by alpha * (1 + beta * j), so the variance grows with
    the sum of these squared coefficients (Hyndman, Koehler, Ord and Snyder 2008, chapter 6).
    """
    horizon = col("index") + 1
    squared_coeffs = [
        (DEMAND_ALPHA * (1 + DEMAND_BETA * j)) ** 2 for j in range(1, horizon_days)
    ]
    variance_factors = lit(
        [1.0 + sum(squared_coeffs[:index]) for index in range(horizon_days)]
    )
    variance = greatest("fit.sse", lit(0.0)) / (col("points") - 2)
    margin = sqrt(variance * col("growth")) * z_score
    return (
        fit_trend_models(history.daily_demand(inventory_df), fewest_points=3)
        .select("*", posexplode(variance_factors).alias("index", "growth"))
        .select(
            "product_name",
            horizon.alias("horizon"),
            DAY.start(col("last_period") + horizon).alias("forecast_date"),
            _forecast_ahead(horizon).alias("forecast_units"),
            (_forecast_ahead(horizon) - margin).alias("lower_units"),
            (_forecast_ahead(horizon) + margin).alias("upper_units"),
        )
    )


def daily_backtest(inventory_df: DataFrame) -> DataFrame:
    """Backtest each product's next-day forecasts against a naive previous-day baseline."""
    forecast_count = col("points") - 2
    return (
        history.daily_demand(inventory_df)
        .filter(forecast_count > 0)
        .withColumn("errors", holt_error_sums("values"))
        .select(
            "product_name",
            forecast_count.cast("bigint").alias("forecasts"),
            (col("errors.absolute") / forecast_count).alias("mae"),
            sqrt(col("errors.squared") / forecast_count).alias("rmse"),
            (col("errors.plain") / forecast_count).alias("bias"),
            (col("errors.naive") / forecast_count).alias("naive_mae"),
        )
    )


def tune_smoothing_params(inventory_df: DataFrame) -> DataFrame:
    """Grid-search each product's smoothing parameters, with the defaults' SSE for comparison."""
    values = col("values")
    default_fit = best_fit(values, 1, [(DEMAND_ALPHA, DEMAND_BETA, 0.0)])
    return (
        history.daily_demand(inventory_df)
        # The smoothing parameters do not affect predictions until the fourth day.
        .filter(col("points") >= 4)
        .withColumn("fit", best_fit(values, 1, TREND_GRID))
        .select(
            "product_name",
            "points",
            "fit.alpha",
            "fit.beta",
            "fit.sse",
            default_fit.sse.alias("default_sse"),
            _forecast_ahead().alias("forecast_units"),
        )
    )


def monthly_forecast(inventory_df: DataFrame) -> DataFrame:
    """Forecast each product's units for the month after the last complete month."""
    return fit_trend_models(history.monthly_demand(inventory_df)).select(
        "product_name",
        col("points").alias("history_months"),
        element_at("values", -1).alias("last_units"),
        MONTH.end(col("last_period") + 1).alias("forecast_month"),
        _forecast_ahead().alias("forecast_units"),
    )


def branch_weekly_forecast(products_df: DataFrame) -> DataFrame:
    """Forecast units per branch and product line for the week after the last complete week."""
    return fit_trend_models(history.weekly_demand(products_df)).select(
        *BRANCH_LINE_KEYS,
        col("points").alias("history_weeks"),
        WEEK.start(col("last_period") + 1).alias("week_start"),
        _forecast_ahead().alias("forecast_units"),
    )


def intermittent_forecast(products_df: DataFrame) -> DataFrame:
    """Forecast mean daily units per branch and line using Croston's intermittent demand method."""
    return (
        collect_observations(history.demand_days(products_df), BRANCH_LINE_KEYS)
        .filter(col("observed_count") >= 2)
        .withColumn("fit", croston_fit("observed"))
        .select(
            *BRANCH_LINE_KEYS,
            col("observed_count").cast("bigint").alias("demand_days"),
            DAY.start(col("last_period")).alias("last_date"),
            col("fit.size").alias("smoothed_size"),
            col("fit.wait").alias("smoothed_wait"),
            (col("fit.size") / col("fit.wait")).alias("daily_units"),
        )
    )
