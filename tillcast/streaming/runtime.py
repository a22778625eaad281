"""Shared helpers for starting streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.session import overridden
from tillcast.sources import filesystem
from tillcast.sources.scratch import stage
from tillcast.sources.store import Table

# Per-invoice state does not fit on the heap. RocksDB keeps it on disk, and changelog
# checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and `DataStreamWriter.trigger` arguments for a streaming query.

    A query restarted with the same checkpoint and tables resumes where it stopped.
    """

    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        *,
        state_on_disk: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with each micro-batch and its batch ID."""
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**self.trigger)
        with overridden(
            stream_df.sparkSession, _ROCKSDB_STATE_CONFIG if state_on_disk else {}
        ):
            return writer.foreachBatch(batch_handler).start(
                checkpointLocation=self.checkpoint
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under a directory or glob pattern."""
    return (
        spark.readStream.schema(schema)
        .options(**batch_limit_options(files_per_batch))
        .parquet(path)
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return reader options that cap the files per micro-batch, if a limit is given."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def publish(table: Table, result: DataFrame, number: int) -> None:
    """Overwrite the table with the full result as of batch `number`, and prune old versions."""
    table.replace(result, progress=number)
    table.forget_old_replacements()


def is_next_batch(table: Table, number: int) -> bool:
    """Return True if batch `number` is the next to commit, or False if it is a replay."""
    last_batch_id = table.progress()
    if number not in (last_batch_id, 0 if last_batch_id is None else last_batch_id + 1):
        raise RuntimeError(
            f"The checkpoint does not belong to the table at {table.path}."
        )
    return number != last_batch_id


def make_merge_handler(
    table: Table, merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a handler that overwrites the table with `merge_fn(batch, existing rows or None)`.

    Spark may replay the last batch after a restart. The table records its last batch ID, so a
    replayed batch is evaluated, as the state store requires, but is not merged a second time.
    """

    def process_batch(batch_df: DataFrame, number: int) -> None:
        if is_next_batch(table, number):
            publish(table, merge_fn(batch_df, table.read() if number else None), number)
        else:
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def with_new_group_flags(
    spark: SparkSession,
    config: StreamRun,
    batch_handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap `batch_handler` to add an `is_new` flag to each updated group.

    Requires ascending `row_id`s and the columns `first_row_id` and `last_row_id`. A group is new
    if its first row ID exceeds the high-water mark of all earlier batches, which is stored in the
    checkpoint directory.
    """
    offsets_table = Table(spark, filesystem.join(config.checkpoint, "last_rows"))

    def flag_new_groups(groups_df: DataFrame, number: int) -> None:
        with stage(groups_df, "groups", last=F.max("last_row_id")) as staged:
            prev_max_id, max_id = (
                offsets_table.read().first()
                if offsets_table.version()
                else (None, None)
            )
            if is_next_batch(offsets_table, number):
                row_ids = [
                    row_id
                    for row_id in (max_id, staged.metrics["last"])
                    if row_id is not None
                ]
                prev_max_id, max_id = max_id, max(row_ids, default=None)
                offset_cols = [
                    lit(row_id).cast("long") for row_id in (prev_max_id, max_id)
                ]
                publish(
                    offsets_table,
                    spark.range(0, 1, 1, 1).select(offset_cols).toDF("before", "after"),
                    number,
                )
            is_new = (
                lit(True) if prev_max_id is None else col("first_row_id") > prev_max_id
            )
            batch_handler(staged.rows.withColumn("is_new", is_new), number)

    return flag_new_groups
