"""Split a corpus into shards of nearly equal byte size using a histogram sort.

See Kale and Krishnan, "A comparison based parallel sorting algorithm" (1993). Every document has a
pseudo-random key. Exact byte and row counts below a set of probe keys are aggregated over all
partitions, and the probes are refined until one is close enough to each target boundary. This step
reads only keys and sizes. The documents are then shuffled once.

Each shard is subdivided into range partitions of bounded size, each sorted by one task, so the work
is spread across the cluster even when there are few shards.
"""

import math
from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillcast.llm.expressions import long_array, unique_column_name, text_or_empty
from tillcast.sources.scratch import stage

# Per-record overhead in a shard, in addition to the text.
RECORD_BYTES = 16

_TEXT_BITS, _ID_BITS = 38, 24

# At this limit, partitions grow in size rather than in number, which bounds the histogram size.
_MAX_RANGES = 1 << 14
_BITS_PER_PASS = 5


class Splitter(NamedTuple):
    """The start key of a range partition and the exact number of rows with smaller keys."""

    key: int
    rows_below: int


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.002,
    piece_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the `size`, `shard` and `slot` columns, preserving all other columns.

    The size is the text's UTF-8 byte length (0 for null) plus `RECORD_BYTES`. Each boundary is off
    its target by at most `tolerance` of a shard, or half the document that straddles it. Slots are
    consecutive from 0. Row order is pseudo-random, determined by the seed and independent of the
    input partitioning. Identical texts are adjacent and are split across shards only when needed
    for balance. Rows with the same ID and text, including nulls, always share a shard. Shards may
    be empty if documents are few or very large.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col = unique_column_name(documents, "key")
    partition_col = unique_column_name(documents, "piece")
    size = octet_length(text_or_empty()).cast("long") + RECORD_BYTES
    rows = documents.withColumns({"size": size, key_col: _shuffle_key(seed)})

    sizes = rows.select(col(key_col).alias("key"), "size")
    with stage(sizes, "shard-keys", bytes=F.sum("size")) as staged:
        total_bytes = staged.metrics["bytes"] or 0
        partitions_per_shard = max(
            1,
            min(
                math.ceil(total_bytes / num_shards / piece_bytes),
                _MAX_RANGES // num_shards,
            ),
        )
        splitters = find_splitters(
            staged.rows, total_bytes, num_shards * partitions_per_shard, tolerance
        )

    slot_offsets = long_array(
        splitter.rows_below - splitters[index - index % partitions_per_shard].rows_below
        for index, splitter in enumerate(splitters)
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(key_col, "doc_id")
    )
    return (
        rows.withColumn(partition_col, _range_index(col(key_col), splitters))
        .repartitionById(len(splitters), partition_col)
        .withColumn("shard", (col(partition_col) / partitions_per_shard).cast("int"))
        .withColumn("slot", slot_offsets[col(partition_col)] + row_number - 1)
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes: DataFrame, total_bytes: int, num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find each partition's start, given rows of `key` and `size` that sum to `total_bytes`.

    A histogram bin holds all keys with the same prefix. Each pass subdivides the bins that still
    contain an unresolved boundary. A boundary is placed at the nearer edge of its bin if that edge
    is within tolerance or the bin has a single distinct key.
    """
    targets = [total_bytes * index / num_partitions for index in range(num_partitions)]
    splitters = {0: Splitter(0, 0)}
    bin_offsets = {0: (0, 0)} if total_bytes else {}
    shift = _TEXT_BITS + _ID_BITS
    bits = num_partitions.bit_length() + 3
    while bin_offsets:
        in_unresolved_bin = expr(
            f"shiftright(key, {shift}) IN ({', '.join(map(str, bin_offsets))})"
        )
        bits = min(bits, shift)
        shift -= bits
        histogram = (
            sizes.filter(in_unresolved_bin)
            .groupBy(shiftright("key", shift))
            .agg(F.sum("size"), count("*"), F.min("key") == F.max("key"))
        )
        unresolved_bins = {}
        for prefix, size, row_count, has_single_key in sorted(histogram.collect()):
            start, rows_below = bin_offsets[prefix >> bits]
            bin_offsets[prefix >> bits] = (end := start + size), rows_below + row_count
            edges = {
                start: Splitter(prefix << shift, rows_below),
                end: Splitter((prefix + 1) << shift, rows_below + row_count),
            }
            for index in range(bisect_left(targets, start), bisect_left(targets, end)):
                error, edge = min(
                    (abs(offset - targets[index]), edge)
                    for offset, edge in edges.items()
                )
                if has_single_key or error <= tolerance * total_bytes / num_partitions:
                    splitters[index] = edge
                else:
                    unresolved_bins[prefix] = start, rows_below
        bin_offsets = unresolved_bins
        bits = _BITS_PER_PASS
    return [splitters.get(index, splitters[0]) for index in range(num_partitions)]


def _shuffle_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text_or_empty()), 64 - _TEXT_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _range_index(key: Column, splitters: list[Splitter]) -> Column:
    """Binary search for the index of the last partition that starts at or before the key."""
    start_keys = long_array(splitter.key for splitter in splitters)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get(start_keys, index + step) <= key, index + step
        ).otherwise(index),
    )
