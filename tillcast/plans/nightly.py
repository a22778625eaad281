"""The nightly job: load a batch, refresh both forecasts and write all exports."""

from pyspark.sql import DataFrame

from tillcast.plans import exports, forecasts
from tillcast.plans.cleaning import clean_batch
from tillcast.plans.concurrency import run_concurrently
from tillcast.plans.loading import plan_load
from tillcast.sources.deliveries import read_invoice_csv
from tillcast.sources.store import Store


def run(source: DataFrame | str, store: Store, export_dir: str) -> dict[str, int]:
    """Run the job on a raw DataFrame or a CSV path and return the inserted row count per table.

    Writes `invalid_dates.csv`, `forecasts.csv` and `store_snapshot.csv` to `export_dir`.
    Forecasts and exports are refreshed even without new rows, so a rerun completes an interrupted
    job. Malformed records are quarantined in the derived table `refused_records`.
    """
    if isinstance(source, str):
        source = read_invoice_csv(store.spark, source, store.derived("refused_records"))
    with clean_batch(source) as batch, plan_load(batch, store) as plan:
        run_concurrently(
            store.spark,
            lambda: plan.apply(store),
            lambda: exports.export(
                batch.invalid_dates, export_dir, "invalid_dates.csv"
            ),
        )

    def publish_forecasts() -> None:
        forecasts.refresh(store)
        exports.export_forecast_sheet(store, export_dir)

    run_concurrently(
        store.spark,
        publish_forecasts,
        lambda: exports.export_snapshot(store, export_dir),
    )
    return plan.added
