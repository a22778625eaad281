"""Materialized lookup tables that choose a join strategy based on their measured size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
)

from tillcast.operators.membership import BloomFilter
from tillcast.operators.skew import salted_join
from tillcast.sources.scratch import StagedResult, stage

# Broadcast threshold; larger tables use a shuffle join. Affects only the plan, never the result.
MOST_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class LookupTable(StagedResult):
    """A table materialized in scratch space, with row count and size metrics."""

    def __len__(self) -> int:
        return self.metrics["entries"]

    def attach(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join `df` to this table with null-safe equality, handling key skew in `df`.

        A small table is broadcast. Otherwise only the rows that pass `screen` are shuffled, with
        their hot keys salted.
        """
        if (self.metrics["bytes"] or 0) <= MOST_BROADCAST_BYTES:
            lookup = broadcast(self.rows.withColumnRenamed(key, "_key"))
            return df.join(lookup, col(key).eqNullSafe(col("_key")), how).drop("_key")
        flagged = self.screen(df, key)
        joined = salted_join(flagged.filter("may_match"), self.rows, key, how)
        if how in ("left", "left_anti"):
            joined = joined.unionByName(
                flagged.filter("NOT may_match"), allowMissingColumns=True
            )
        return joined.drop("may_match")

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Add a `may_match` flag using a Bloom filter, with no shuffle and no false negatives.

        The flag is always true if the filter itself is too large to broadcast.
        """
        bloom_filter = BloomFilter.build(self.rows, key, len(self))
        if bloom_filter.fits_broadcast:
            return bloom_filter.probe(df, key, "may_match")
        return df.withColumn("may_match", lit(True))


def materialize_lookup(df: DataFrame, label: str, **metrics: Column) -> LookupTable:
    """Write `df` to scratch space, recording its row count, estimated size and extra `metrics`."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + _BYTES_PER_ENTRY
    staged = stage(df, label, entries=count("*"), bytes=F.sum(row_bytes), **metrics)
    return LookupTable(staged.rows, staged.metrics, staged.path)
