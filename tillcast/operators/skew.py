"""Aggregations and joins that handle data skew from hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Join keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 200_000

_MAX_SALT_BUCKETS = 4096

# Top-k sketches for estimating key counts, sized to detect any key with 0.2% of the rows.
_SKETCHES = 64
_COUNTERS_PER_SKETCH = 48
_HOT_KEYS_PER_SKETCH = 16


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key.

    Spark plans this as a window group limit before and after the shuffle: each map task emits only
    its first row per key, so no task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_running_sum(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    stretch: Column,
    order: str,
    value: str,
) -> DataFrame:
    """Add the `running_sum` of `value` per key, and left join the per-key columns of `facts`.

    The struct `stretch` splits each key into segments; rows are ordered by it and then by `order`.
    Only segment totals are windowed per key, so a hot key's rows can use one task per segment.
    """
    rows = rows.withColumn("_stretch", stretch)
    segment_keys = [*keys, "_stretch"]
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    offsets_df = (
        rows.groupBy(*segment_keys)
        .agg(F.sum(value).alias("_total"))
        .withColumn("_start", F.sum("_total").over(key_window) - col("_total"))
        .join(facts, list(keys), "left")
    )
    local_sum = F.sum(value).over(Window.partitionBy(*segment_keys).orderBy(order))
    summed_df = rows.join(offsets_df, segment_keys).withColumn(
        "running_sum", col("_start") + local_sum
    )
    return summed_df.drop("_stretch", "_total", "_start")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key, salting hot keys to reduce skew.

    The join is null-safe. `how` is 'inner', 'left', 'left_semi' or 'left_anti'. A hot key's rows
    are salted by input partition id and its lookup row is replicated to every salt bucket; other
    keys join as usual. Hot key detection affects only partitioning, never the result. It scans
    `rows`, unless `counted_in` names a lookup column that holds each key's row count.
    """
    if counted_in:
        hot_keys_df = lookup.filter(col(counted_in) > hot_key_rows).orderBy(
            desc(counted_in)
        )
        hot_keys_df = hot_keys_df.limit(_SKETCHES * _HOT_KEYS_PER_SKETCH).select(
            xxhash64(key), counted_in
        )
        hot_key_counts = dict(hot_keys_df.collect())
    else:
        hot_key_counts = _estimate_hot_keys(rows, key, hot_key_rows)
    lookup = lookup.withColumnRenamed(key, "_key")
    condition = col(key).eqNullSafe(col("_key"))
    if not hot_key_counts:
        return rows.join(lookup, condition, how).drop("_key")

    num_buckets = min(
        _MAX_SALT_BUCKETS, 2 * math.ceil(max(hot_key_counts.values()) / hot_key_rows)
    )

    def get_bucket_count(column: str) -> Column:
        return when(xxhash64(column).isin(*hot_key_counts), num_buckets).otherwise(1)

    rows = rows.withColumn("_lane", spark_partition_id() % get_bucket_count(key))
    lookup = lookup.withColumn(
        "_copy", explode(sequence(lit(0), get_bucket_count("_key") - 1))
    )
    joined_df = rows.join(lookup, condition & (col("_lane") == col("_copy")), how)
    return joined_df.drop("_key", "_lane", "_copy")


def _estimate_hot_keys(rows: DataFrame, key: str, hot_key_rows: int) -> dict[int, int]:
    """Return estimated row counts of the hottest keys, by key hash. AQE handles milder skew."""
    top_k = expr(f"approx_top_k(hash, {_HOT_KEYS_PER_SKETCH}, {_COUNTERS_PER_SKETCH})")
    hot_keys_df = (
        rows.select(xxhash64(key).alias("hash"))
        .groupBy(pmod("hash", lit(_SKETCHES)))
        .agg(top_k.alias("frequent"))
        .select(inline("frequent"))
        .filter(col("count") > hot_key_rows)
    )
    return dict(hot_keys_df.collect())
