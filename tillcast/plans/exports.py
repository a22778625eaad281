"""Views and CSV exports of the store. Each export returns its rows as read back from the CSV."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillcast.errors import UnusableInputError
from tillcast.operators import publishing
from tillcast.plans import forecasts
from tillcast.plans.concurrency import run_concurrently
from tillcast.schemas import INVOICE_TABLES
from tillcast.sources import filesystem
from tillcast.sources.csv_files import read_export, write_export
from tillcast.sources.store import Store


def export(df: DataFrame, output_dir: str, file_name: str) -> DataFrame:
    """Write `df` to `output_dir/file_name`, overwriting any existing export of that name."""
    path = filesystem.join(output_dir, file_name)
    write_export(df, path)
    return read_export(df.sparkSession, path, df.schema)


def view_table(store: Store, name: str) -> DataFrame:
    """Format a published table for display; `publishing.labels_of` returns its column labels."""
    return publishing.display_records(store.read(name))


def export_table(store: Store, name: str, output_dir: str) -> DataFrame:
    """Export a published table as `<name>_data.csv`."""
    return export(store.read(name), output_dir, f"{name}_data.csv")


def export_forecast_view(store: Store, name: str, output_dir: str) -> DataFrame:
    """Export the two-column view of `forecast_sales` or `forecast_inventory`."""
    return export(
        publishing.forecast_view(name, store.read(name)), output_dir, f"{name}.csv"
    )


def export_snapshot(store: Store, output_dir: str) -> DataFrame:
    """Export the union of the three invoice tables as `store_snapshot.csv`."""
    snapshot_df = publishing.union_tables(
        {name: store.read(name) for name in INVOICE_TABLES}
    )
    return export(snapshot_df, output_dir, "store_snapshot.csv")


def export_forecast_sheet(store: Store, output_dir: str) -> DataFrame:
    """Export both stored forecasts side by side as `forecasts.csv`."""
    sales_df = store.read("forecast_sales")
    inventory_df = store.read("forecast_inventory")
    with ExitStack() as stack:
        sheet_df = publishing.join_forecasts_by_position(
            sales_df, inventory_df, stack.enter_context
        )
        return export(sheet_df, output_dir, "forecasts.csv")


def export_fresh_forecasts(store: Store, output_dir: str) -> list[DataFrame]:
    """Recompute the forecasts and export them as `sales_forecast.csv` and `inventory_forecast.csv`.

    No stored table is modified.
    """
    sales_df = store.read("sales")
    inventory_df = store.read("inventory")
    if sales_df.isEmpty():
        raise UnusableInputError("The sales table is empty.")
    return run_concurrently(
        store.spark,
        lambda: export(
            forecasts.forecast_sales(sales_df), output_dir, "sales_forecast.csv"
        ),
        lambda: export(
            forecasts.forecast_inventory(inventory_df),
            output_dir,
            "inventory_forecast.csv",
        ),
    )
