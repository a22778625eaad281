"""Queries for forecasting, model fitting and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.forecasting import (
    demand,
    diagnostics,
    pooled,
    replenishment,
    revenue,
    stock_planning,
)
from tillcast.operators.cleaning import clean
from tillcast.operators.loading import plan_load, get_rows_to_insert
from tillcast.plans import forecasts, incremental
from tillcast.plans.loading import load_batch
from tillcast.queries import inputs


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast chain-wide revenue for the next twelve trading days, labelled as months."""
    return forecasts.forecast_sales(inputs.read_stored_table(spark, data_dir, "sales"))


def inventory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day units per product, labelled one month ahead."""
    return forecasts.forecast_inventory(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def incremental_inventory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, incrementally update the product forecasts and compare before and after."""
    store = inputs.create_scratch_store(spark, data_dir)
    incremental.update_inventory_forecast(store)
    previous_df = store.read("forecast_inventory")
    with load_batch(
        inputs.read_feed_batch(spark, data_dir), store, ["sales", "inventory"]
    ):
        incremental.update_inventory_forecast(store)
    return incremental.compare_inventory_forecasts(store, previous_df)


def forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each time series can be forecast and, if not, why."""
    sales_df = inputs.read_stored_table(spark, data_dir, "sales")
    return diagnostics.check_forecast_readiness(
        sales_df, inputs.read_stored_table(spark, data_dir, "inventory")
    )


def daily_product_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per product on a gap-filled daily calendar."""
    return diagnostics.build_product_calendar(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its ordered demand time series."""
    return diagnostics.build_product_histories(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's monthly demand into trend, yearly seasonality and residual."""
    return diagnostics.decompose_seasonality(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a twelve-month revenue forecast for the chain and each branch."""
    forecast_df = revenue.monthly_forecast(
        inputs.read_stored_table(spark, data_dir, "sales")
    )
    return inputs.materialize_as_table("monthly_sales_forecast", forecast_df)


def branch_daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per branch for the next four weeks."""
    return revenue.branch_daily_forecast(
        inputs.read_stored_table(spark, data_dir, "sales")
    )


def reconciled_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly branch forecasts by scaling them to sum to the chain-wide forecast."""
    return revenue.reconcile(
        revenue.monthly_forecast(inputs.read_stored_table(spark, data_dir, "sales"))
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly forecasts from stored sales with actuals that include the feed's new rows."""
    sales_df = inputs.read_stored_table(spark, data_dir, "sales")
    plan_df = plan_load(
        clean(inputs.read_feed_batch(spark, data_dir)), {"sales": sales_df}
    )
    actuals_df = sales_df.unionByName(get_rows_to_insert(plan_df, "sales"))
    return revenue.compare_with_actuals(revenue.monthly_forecast(sales_df), actuals_df)


def sales_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly model, refitting at each past month, and return errors by horizon."""
    return revenue.monthly_backtest(inputs.read_stored_table(spark, data_dir, "sales"))


def holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Holt-Winters seasonal sales model per branch and materialize the result."""
    models_df = revenue.fit_branch_models(
        inputs.read_stored_table(spark, data_dir, "sales")
    )
    return inputs.materialize_as_table("branch_sales_models", models_df)


def holt_winters_optimized_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the monthly models, optimizing both the smoothing parameters and the initial state."""
    return revenue.fit_optimized_monthly_models(
        inputs.read_stored_table(spark, data_dir, "sales")
    )


def holt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Holt linear-trend demand model per product and materialize the result."""
    models_df = demand.fit_product_models(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )
    return inputs.materialize_as_table("product_demand_models", models_df)


def holt_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the demand model's smoothing parameters per product."""
    return demand.tune_smoothing_params(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def inventory_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand per product for the next 30 days, with 95% prediction intervals."""
    return demand.forecast_intervals(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def inventory_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand model on each product's history and return one-day-ahead errors."""
    return demand.daily_backtest(inputs.read_stored_table(spark, data_dir, "inventory"))


def monthly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total units per product for the next calendar month."""
    return demand.monthly_forecast(
        inputs.read_stored_table(spark, data_dir, "inventory")
    )


def branch_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units per branch and product line."""
    return demand.branch_weekly_forecast(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand per branch and product line from demand sizes and intervals."""
    return demand.intermittent_forecast(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def pooled_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test one weekly demand model for all branches and product lines on an eight-week holdout."""
    return pooled.predict_holdout(inputs.read_stored_table(spark, data_dir, "products"))


def stock_cover_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly stock level that would have met demand in 95% of past weeks."""
    return replenishment.compute_stock_targets(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def dormant_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product lines that a branch has stopped selling and that risk becoming dead stock."""
    return replenishment.find_dormant_lines(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products each branch should reorder, based on stock on hand and forecast demand."""
    return stock_planning.find_restock_alerts(inputs.positions(spark, data_dir))


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, demand and reorder point per branch and product line, regardless of alerts."""
    return inputs.positions(spark, data_dir)


def overstock_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots in excess of one quarter's demand, with their age and tied-up capital."""
    return stock_planning.find_overstock(
        inputs.read_lots(spark, data_dir), inputs.positions(spark, data_dir)
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan surplus stock transfers between branches in the same city and materialize the result."""
    products_df = inputs.read_stored_table(spark, data_dir, "products")
    transfers_df = stock_planning.plan_transfers(
        products_df, inputs.positions(spark, data_dir)
    )
    return inputs.materialize_as_table("stock_transfers", transfers_df)
