"""Views, CSV exports and the nightly job. Exports are written to scratch space and read back."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.publishing import union_forecasts
from tillcast.plans import exports, forecasts, nightly
from tillcast.queries import inputs
from tillcast.sources.scratch import scratch_path


def _export_folder(spark: SparkSession) -> str:
    return scratch_path(spark, "exports")


def table_view(spark: SparkSession, data_dir: str, table: str = "sales") -> DataFrame:
    """Format a stored table for display, with ISO dates and labelled columns."""
    return exports.view_table(inputs.create_scratch_store(spark, data_dir), table)


def export_table_csv(
    spark: SparkSession, data_dir: str, table: str = "products"
) -> DataFrame:
    """Export a stored table to CSV."""
    return exports.export_table(
        inputs.create_scratch_store(spark, data_dir), table, _export_folder(spark)
    )


def export_stacked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the union of products, sales and inventory to a single CSV."""
    return exports.export_snapshot(
        inputs.create_scratch_store(spark, data_dir), _export_folder(spark)
    )


def export_sales_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales forecast table and export its two-column view to CSV."""
    store = inputs.create_scratch_store(spark, data_dir)
    forecasts.refresh_sales(store)
    return exports.export_forecast_view(store, "forecast_sales", _export_folder(spark))


def export_inventory_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the inventory forecast table and export its two-column view to CSV."""
    store = inputs.create_scratch_store(spark, data_dir)
    forecasts.refresh_inventory(store)
    return exports.export_forecast_view(
        store, "forecast_inventory", _export_folder(spark)
    )


def refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite both forecast tables and export them side by side."""
    store = inputs.create_scratch_store(spark, data_dir)
    forecasts.refresh(store)
    return exports.export_forecast_sheet(store, _export_folder(spark))


def forecast_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new sales and inventory forecasts to separate CSVs without modifying any table."""
    store = inputs.create_scratch_store(spark, data_dir)
    return union_forecasts(
        *exports.export_fresh_forecasts(store, _export_folder(spark))
    )


def load_forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on the feed and return the union of both stored forecast tables."""
    store = inputs.create_scratch_store(spark, data_dir)
    nightly.run(inputs.read_feed_batch(spark, data_dir), store, _export_folder(spark))
    return union_forecasts(
        store.read("forecast_sales"), store.read("forecast_inventory")
    )
