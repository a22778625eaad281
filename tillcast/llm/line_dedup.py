"""Incremental line-level deduplication across documents.

Hashes of previously seen lines are stored in LSM-style runs: Parquet directories bucketed and
sorted by hash. Each new batch sorts its hashes, does a sort-merge anti join against each run and
writes the remainder as a level-0 run. Once a level has `fan_in` runs, they are compacted into one
run at the next level. Runs are co-partitioned with the batch, so only its own hashes are shuffled.

Texts are split on line feeds; a null or empty text is one empty line. A line's *key* is the line
trimmed of ASCII whitespace, with A-Z lowercased. Lines with short keys are never dropped.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.expressions import ascii_lower, let, text_or_empty
from tillcast.sources import filesystem
from tillcast.sources.scratch import scratch_path

_WHITESPACE = " \t\n\v\f\r"

# Use 128 bits, since 64-bit hashes would start to collide at a few billion distinct lines.
_HASH_COLUMNS = ["high", "low"]

# Level-0 runs also store each line's document and position; compaction keeps only the hashes.
_RUN_SCHEMA = (
    "high long, low long, holder struct<doc_id: long, text: long>, position int"
)


class IndexRun(NamedTuple):
    """Metadata for a committed run, including the first and last batch ids it covers."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


@dataclass(frozen=True)
class LineIndex:
    """An index of line hashes, stored as runs in one directory. Supports one writer at a time.

    A run only becomes visible once committed, so an interrupted job can safely be restarted. The
    bucket count is fixed to the value of `spark.sql.shuffle.partitions` at the first batch.
    """

    spark: SparkSession
    folder: str
    min_length: int = 10
    fan_in: int = 3

    def add_batch(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch and return it without lines seen in an earlier batch or a lower `doc_id`.

        `text` is replaced, `n_lines` (before deduplication) and `n_dropped` are added or replaced,
        and other columns are preserved. The first document containing a line keeps all its own
        occurrences. Rows with the same id count as one document, and null ids sort last. Batch ids
        must increase; re-adding a batch is idempotent and returns the same result.
        """
        run = next(
            (run for run in self._all_runs() if run[:3] == (batch_id, batch_id, 0)),
            None,
        )
        if run is None:
            self.compact()
            existing_runs = self.runs()
            if existing_runs and existing_runs[-1].last > batch_id:
                raise ValueError(
                    f"Batch {batch_id} comes after batch {existing_runs[-1].last}."
                )
            new_lines = self._first_lines(documents)
            for existing_run in existing_runs:
                new_lines = new_lines.join(
                    self._read(existing_run).select(_HASH_COLUMNS).hint("merge"),
                    _HASH_COLUMNS,
                    "left_anti",
                )
            run = self._write(new_lines, batch_id, batch_id, level=0)
        return self._rewritten(documents, self._read(run))

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first, excluding those superseded by compaction."""
        active_runs = []
        for run in sorted(self._all_runs(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def superseded_paths(self) -> list[str]:
        """Return the directories superseded by compaction, for a retention job to delete."""
        return sorted(
            {run.path for run in self._all_runs()} - {run.path for run in self.runs()}
        )

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        while len(latest_runs := self.runs()[-self.fan_in :]) >= max(2, self.fan_in):
            if latest_runs[0].level != latest_runs[-1].level:
                return
            merged = reduce(
                DataFrame.union,
                (self._read(run).select(_HASH_COLUMNS) for run in latest_runs),
            )
            self._write(
                merged.distinct(),
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
            )

    def _first_lines(self, documents: DataFrame) -> DataFrame:
        """Return each key's lines from its lowest `doc_id`. Others are pruned map-side first."""
        lines = documents.select(
            "doc_id",
            _document_key().alias("holder"),
            split(text_or_empty(), "\n").alias("lines"),
        ).select(
            "doc_id", "holder", posexplode_outer("lines").alias("position", "line")
        )
        key = ascii_lower(_strip_whitespace(col("line")))
        doc_rank = rank().over(
            Window.partitionBy(*_HASH_COLUMNS).orderBy(asc_nulls_last("doc_id"))
        )
        return (
            lines.filter(~self._is_short(col("line")))
            .withColumn("key", key)
            .withColumns({"high": xxhash64("key"), "low": xxhash64(lit(1), "key")})
            .select(*_HASH_COLUMNS, "holder", "position", doc_rank.alias("place"))
            .filter("place = 1")
            .drop("place")
        )

    def _rewritten(self, documents: DataFrame, new_lines: DataFrame) -> DataFrame:
        new_line_positions = new_lines.groupBy("holder").agg(
            collect_set("position").alias("owned")
        )

        def drop_duplicate_lines(lines: Column) -> Column:
            short_positions = array_compact(
                transform(lines, lambda x, i: when(self._is_short(x), i))
            )
            retained_positions = sort_array(
                concat(coalesce("owned", array()), short_positions)
            )
            return let(
                retained_positions,
                lambda positions: struct(
                    array_join(transform(positions, lambda i: lines[i]), "\n").alias(
                        "text"
                    ),
                    size(lines).cast("long").alias("n_lines"),
                    (size(lines) - size(positions)).cast("long").alias("n_dropped"),
                ),
            )

        documents = documents.drop("n_lines", "n_dropped").withColumn(
            "text", text_or_empty()
        )
        return (
            documents.select(struct("*").alias("row"), _document_key().alias("holder"))
            .join(new_line_positions, "holder", "left")
            .select(
                "row", let(split("row.text", "\n"), drop_duplicate_lines).alias("edit")
            )
            .select(col("row").withField("text", col("edit.text")).alias("row"), "edit")
            .select("row.*", "edit.n_lines", "edit.n_dropped")
        )

    def _is_short(self, line: Column) -> Column:
        return (
            length(left(_strip_whitespace(line), lit(self.min_length)))
            < self.min_length
        )

    def _all_runs(self) -> list[IndexRun]:
        markers = filesystem.glob(
            self.spark, filesystem.join(self.folder, "*-*-*-*-*/_SUCCESS")
        )
        paths = [marker.rpartition("/")[0] for marker in markers]
        return [
            IndexRun(*map(int, path.rpartition("/")[2].split("-")[:4]), path)
            for path in paths
        ]

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> IndexRun:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = next((run.buckets for run in self._all_runs()), num_partitions)
        name = f"{first_batch:010d}-{last_batch:010d}-{level}-{num_buckets}-{uuid.uuid4().hex[:8]}"
        path = filesystem.resolve_path(self.spark, filesystem.join(self.folder, name))[
            1
        ].toString()
        with self._table_name() as table:
            writer = df.write.bucketBy(num_buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.saveAsTable(table, format="parquet", path=path)
        return IndexRun(first_batch, last_batch, level, num_buckets, path)

    def _read(self, run: IndexRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Files survive the drop."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(
    documents: DataFrame, num_batches: int = 4, min_length: int = 10
) -> DataFrame:
    """Keep each line only in the lowest `doc_id` that contains it; see `LineIndex.add_batch`.

    The corpus is added to a new index in `doc_id` ranges. `num_batches` does not affect the result.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, scratch_path(spark, "line-runs"), min_length)
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = sorted(
        set(documents.agg(percentile_approx("doc_id", quantiles)).first()[0] or ())
    )
    doc_id, results = col("doc_id"), []
    for boundary in boundaries[1:]:
        results.append(
            index.add_batch(documents.filter(doc_id < boundary), len(results))
        )
        documents = documents.filter((doc_id >= boundary) | doc_id.isNull())
    return reduce(DataFrame.union, [*results, index.add_batch(documents, len(results))])


def _document_key() -> Column:
    """Build a join key that identifies a row even if its id is null or shared by other texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text"),
    )


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE))
