"""Streaming ingestion of invoice files.

Invoices are deduplicated against the store, so these streams are stateless, accept arbitrarily
late rows and are idempotent when a batch is replayed.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lpad,
    regexp_replace,
    row_number,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.plans import incremental
from tillcast.plans.concurrency import run_concurrently
from tillcast.plans.loading import load_files
from tillcast.schemas import INVOICE_TABLES, REQUIRED_HEADERS
from tillcast.sources import deliveries
from tillcast.sources.csv_records import read_file_lines, split_files
from tillcast.sources.store import Store
from tillcast.streaming.runtime import StreamRun, batch_limit_options


def read_csv_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    *,
    in_parts: bool = False,
) -> DataFrame:
    """Stream the lines of CSV files arriving under `input_dir`, for use with `start_ingest`.

    Files must be complete when moved in. They are loaded in modification time order, both within
    and across batches, so those times should be increasing. Columns are mapped by each file's
    header. Malformed records, and all records of a file missing a required header, are quarantined
    in the derived table `refused_records` without failing the stream.

    With `in_parts`, a delivery is a directory of part files, each with a header, ordered by name.
    """
    if in_parts and files_per_batch:
        raise ValueError("A limit on files per batch could cut a delivery in two.")
    reader = spark.readStream.options(
        recursiveFileLookup=True, **batch_limit_options(files_per_batch)
    )
    parent_dir = regexp_replace("file_path", "/[^/]*+$", "")
    delivery = parent_dir if in_parts else col("file_path")
    return read_file_lines(reader, input_dir).withColumn("delivery", delivery)


@contextmanager
def raw_arrivals(batch: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Parse a `read_csv_stream` batch into raw rows. Already parsed batches pass through as is."""
    if "row_id" in batch.columns:
        yield batch
        return
    with split_files(batch, REQUIRED_HEADERS) as parsed:
        deliveries.quarantine_malformed_records(
            parsed, store.derived("refused_records")
        )
        delivery_window = Window.partitionBy("delivery")
        arrival_ms = unix_millis(F.min("modified_at").over(delivery_window)).cast(
            "string"
        )
        file_id = concat_ws(" ", lpad(arrival_ms, 14, "0"), "delivery")
        part_no = row_number().over(delivery_window.orderBy("file_path"))
        yield deliveries.parse_raw_rows(parsed, parsed.files.rows, file_id, part_no)


def start_ingest(
    stream_df: DataFrame,
    store: Store,
    config: StreamRun,
    *,
    tables: Sequence[str] = INVOICE_TABLES,
    refresh_forecasts: bool = False,
) -> StreamingQuery:
    """Load a stream of complete files into the store, optionally refreshing the forecasts."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.listed_once():
            with raw_arrivals(batch, store) as raw_df:
                load_files(raw_df, store, tables).discard()
            if refresh_forecasts:
                run_concurrently(
                    store.spark,
                    lambda: incremental.update_sales_forecast(store),
                    lambda: incremental.update_inventory_forecast(store),
                )
                store.forget_old_replacements()

    return config.start(stream_df, process_batch)
