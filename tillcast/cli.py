"""Command-line interface with one subcommand per job and all paths passed as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import UnusableInputError
from tillcast.forecasting.stock_planning import compute_stock_positions
from tillcast.operators.cleaning import get_rejected_rows
from tillcast.operators.publishing import FORECAST_VIEWS, labels_of
from tillcast.plans import exports, forecasts, imports, loading, maintenance, nightly
from tillcast.plans.cleaning import clean_batch
from tillcast.queries import inputs
from tillcast.queries.catalog import QUERIES
from tillcast.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from tillcast.session import build_session
from tillcast.sources import filesystem
from tillcast.sources.database import Database
from tillcast.sources.deliveries import read_invoice_csv
from tillcast.sources.store import Store, Table
from tillcast.sources.uploads import read_upload_folder
from tillcast.streaming import dashboards, ingest, monitoring, stock_alerts
from tillcast.streaming.runtime import StreamRun, await_all, read_parquet_stream

log = logging.getLogger(__name__)

# Each subcommand's options are looked up here by its function's parameter names.
OPTIONS = {
    "source": {"required": True, "help": "file, folder or pattern to read"},
    "store": {"required": True, "help": "folder of the store"},
    "output": {"required": True, "help": "folder to write to"},
    "table": {"required": True, "choices": list(TABLE_SCHEMAS)},
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which streams keep their progress",
    },
    "every": {"help": "keep running with this trigger interval, such as '5 minutes'"},
    "in_parts": {
        "action": "store_true",
        "help": "take each folder's files as one delivery",
    },
    "page": {"type": int, "default": 1, "help": "page to show, from 1"},
    "page_rows": {"type": int, "default": 50, "help": "rows on a page"},
}


def _read_source_csv(spark: SparkSession, source: str, store: str) -> DataFrame:
    return read_invoice_csv(
        spark, source, Store(spark, store).derived("refused_records")
    )


def _get_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise UnusableInputError(
            "Set spark.tillcast.jdbc.url to the database's address."
        )
    return database


def _create_stream_run(
    checkpoint: str, stream_name: str, every: str | None
) -> StreamRun:
    checkpoint_dir = filesystem.join(checkpoint, stream_name)
    return (
        StreamRun(checkpoint_dir, {"processingTime": every})
        if every
        else StreamRun(checkpoint_dir)
    )


def run(spark: SparkSession, source: str, store: str, output: str) -> None:
    """Load CSV files as one batch, refresh both forecasts and export everything."""
    nightly.run(source, Store(spark, store), output)


def clean(spark: SparkSession, source: str, output: str) -> None:
    """Clean CSV files as one batch into the new Parquet folders `cleaned` and `rejected`."""
    raw_df = read_invoice_csv(
        spark, source, Table(spark, filesystem.join(output, "refused_records"))
    )
    with clean_batch(raw_df) as batch:
        batch.rows.write.parquet(filesystem.join(output, "cleaned"))
    get_rejected_rows(raw_df).write.parquet(filesystem.join(output, "rejected"))


def load(spark: SparkSession, source: str, store: str) -> None:
    """Load CSV files as one batch."""
    loading.load_batch(
        _read_source_csv(spark, source, store), Store(spark, store)
    ).discard()


def backfill(spark: SparkSession, source: str, store: str) -> None:
    """Audit CSV files and load them as if processed sequentially in filename order."""
    raw_df = _read_source_csv(spark, source, store)
    loading.record_audit(raw_df, Store(spark, store))
    loading.load_files(raw_df, Store(spark, store)).discard()


def load_uploads(spark: SparkSession, source: str, store: str) -> None:
    """Load CSV files whose headers differ, quarantining the unusable ones."""
    target_store = Store(spark, store)
    with loading.load_uploads(
        read_upload_folder(spark, source), target_store
    ) as receipts:
        target_store.derived("upload_receipts").append(receipts.rows)


def publish_database(spark: SparkSession, store: str) -> None:
    """Overwrite the five tables in the database configured by spark.tillcast.jdbc.*."""
    database = _get_database(spark)
    for table in TABLE_SCHEMAS:
        database.replace(table, Store(spark, store).read(table))


def load_database(spark: SparkSession, source: str) -> None:
    """Load CSV files as one batch into the configured database and refresh both forecasts there."""
    database = _get_database(spark)
    log.info(
        "Rows added: %s.",
        loading.load_database(read_invoice_csv(spark, source), database),
    )
    forecasts.refresh_database(database)


def import_csv(spark: SparkSession, source: str, store: str, table: str) -> None:
    """Overwrite a table from its CSV export, unless any date fails to parse."""
    log.info(
        "Rows imported: %d.",
        imports.import_download(Store(spark, store), table, source),
    )


def import_table(spark: SparkSession, source: str, store: str, table: str) -> None:
    """Initialize a table from existing Parquet data with matching columns."""
    target_table = Store(spark, store).table(table)
    if target_table.version():
        raise UnusableInputError(f"The store already has a {table} table.")
    target_table.append(spark.read.parquet(source))


def upsert(spark: SparkSession, source: str, store: str) -> None:
    """Upsert corrected invoices into sales; the file that sorts last takes precedence."""
    maintenance.upsert_sales(
        _read_source_csv(spark, source, store), Store(spark, store)
    ).discard()


def repair(spark: SparkSession, store: str) -> None:
    """Backfill missing sales and inventory data from the products table."""
    maintenance.repair(Store(spark, store)).discard()


def compact(spark: SparkSession, store: str) -> None:
    """Compact the three invoice tables and drop exact duplicates from products."""
    maintenance.compact(Store(spark, store))
    for table in ("sales", "inventory"):
        maintenance.compact_table(Store(spark, store), table)


def refresh(spark: SparkSession, store: str, output: str) -> None:
    """Overwrite both forecast tables and export them side by side."""
    forecasts.refresh(Store(spark, store))
    exports.export_forecast_sheet(Store(spark, store), output)


def forecast(spark: SparkSession, store: str, output: str) -> None:
    """Write new sales and inventory forecasts to CSV without modifying any table."""
    exports.export_fresh_forecasts(Store(spark, store), output)


def export(spark: SparkSession, store: str, table: str, output: str) -> None:
    """Export a table as CSV; for a forecast table, also export its two-column view."""
    exports.export_table(Store(spark, store), table, output)
    if table in FORECAST_VIEWS:
        exports.export_forecast_view(Store(spark, store), table, output)


def view(
    spark: SparkSession, store: str, table: str, page: int, page_rows: int
) -> None:
    """Print one page of a table, sorted by all columns, with display labels as headers."""
    if min(page, page_rows) < 1:
        raise UnusableInputError("Pages and their rows count from 1.")
    table_df = exports.view_table(Store(spark, store), table)
    page_df = (
        table_df.orderBy(*table_df.columns)
        .offset((page - 1) * page_rows)
        .limit(page_rows)
    )
    page_df.toDF(*labels_of(table_df)).show(page_rows, truncate=False)


def query(spark: SparkSession, name: str, source: str, output: str) -> None:
    """Run a named query on a store or data folder and write the result to a new Parquet folder."""
    QUERIES[name](spark, source).write.parquet(output)


def stream_ingest(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    every: str | None,
    in_parts: bool,
) -> None:
    """Load CSV files as they arrive, keeping both forecasts current."""
    stream_df = ingest.read_csv_stream(spark, source, in_parts=in_parts)
    config = _create_stream_run(checkpoint, "ingest", every)
    await_all(
        ingest.start_ingest(
            stream_df, Store(spark, store), config, refresh_forecasts=True
        )
    )


def stream_stock(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    every: str | None,
    in_parts: bool,
) -> None:
    """Load CSV files as they arrive, decrementing stock balances and raising alerts."""
    stream_df = ingest.read_csv_stream(spark, source, in_parts=in_parts)
    target_store = Store(spark, store)
    config = _create_stream_run(checkpoint, "stock", every)
    lots_df = inputs.read_lots(spark, store)
    offers_df = inputs.read_offers(spark, store)
    opening_stock_df = compute_stock_positions(
        target_store.read("products"), lots_df, offers_df
    )
    await_all(
        stock_alerts.start_stock_alerts(
            stream_df, opening_stock_df, target_store, config
        )
    )


def stream_dashboards(
    spark: SparkSession, store: str, checkpoint: str, every: str | None
) -> None:
    """Incrementally update the dashboard tables from rows appended to the store."""
    target_store = Store(spark, store)

    def build_sink_args(name: str) -> tuple:
        return target_store.derived(name), _create_stream_run(checkpoint, name, every)

    sales_df, inventory_df = (
        target_store.table(name).stream_appends() for name in ("sales", "inventory")
    )
    await_all(
        dashboards.start_daily_sales(sales_df, *build_sink_args("daily_sales")),
        dashboards.start_rolling_sales(sales_df, *build_sink_args("rolling_sales")),
        dashboards.start_stock_levels(
            inventory_df, sales_df, *build_sink_args("stock_levels")
        ),
    )


def stream_monitor(
    spark: SparkSession, source: str, store: str, checkpoint: str, every: str | None
) -> None:
    """Monitor a folder of raw Parquet feed files: error counts, daily close and late invoices."""
    feed_df = read_parquet_stream(spark, source, FEED_SCHEMA)
    get_table = Store(spark, store).derived
    monitor_config, closing_config = (
        _create_stream_run(checkpoint, name, every) for name in ("monitor", "closing")
    )
    await_all(
        monitoring.start_feed_monitor(
            feed_df, get_table("feed_monitor"), monitor_config
        ),
        monitoring.start_day_closing(
            feed_df, get_table("day_totals"), get_table("late_invoices"), closing_config
        ),
    )


COMMANDS = (
    run,
    clean,
    load,
    backfill,
    load_uploads,
    publish_database,
    load_database,
    import_csv,
    import_table,
    upsert,
    repair,
    compact,
    refresh,
    forecast,
    export,
    view,
    query,
    stream_ingest,
    stream_stock,
    stream_dashboards,
    stream_monitor,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail invoice jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument("--" + name.replace("_", "-"), **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        command(build_session(f"tillcast {command.__name__}"), **args)
    except UnusableInputError as error:
        log.error("%s", error)
        return 1
    return 0
