"""Row bitmaps for filtering wide rows while shuffling only their keys.

Shuffling full invoices to compare ids moves several times more data than the ids alone. Instead,
rows are staged with a unique position, and only keys and positions are shuffled. The result takes
one bit per row, which is small enough to join back to the staged rows without shuffling them.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from tillcast.sources.scratch import ScratchResource, StagedResult, stage

POSITION = "_position"

# Broadcast bitmaps of up to this many blocks (about 50 MB per bitmap).
MOST_BROADCAST_BLOCKS = 500_000

_WORDS_PER_BLOCK = 8
_BLOCK = f"{POSITION} div {64 * _WORDS_PER_BLOCK}"
_WORD = f"int({POSITION} div 64 % {_WORDS_PER_BLOCK})"
_BIT = f"int({POSITION} % 64)"


def with_positions(df: DataFrame) -> DataFrame:
    """Add a unique `POSITION` to each row. Stage the result, as recomputing it may change them."""
    return df.withColumn(POSITION, monotonically_increasing_id())


@dataclass(frozen=True)
class RowBitmaps(ScratchResource):
    """Named bitmaps of row positions, staged as one row per block of consecutive positions."""

    blocks: StagedResult

    @classmethod
    def of(cls, df: DataFrame, **conditions: Column) -> Self:
        """Build and stage one bitmap per named condition, setting the bits of matching rows."""
        flagged_df = df.select(
            POSITION, *[cond.alias(name) for name, cond in conditions.items()]
        )
        blocks_df = flagged_df.groupBy(expr(_BLOCK).alias("_block")).agg(
            *map(_aggregate_bitmap, conditions)
        )
        counts = {
            name: expr(
                f"zeroifnull(sum(aggregate({name}, 0, (n, word) -> n + bit_count(word))))"
            )
            for name in conditions
        }
        return cls(stage(blocks_df, "marks", _blocks=F.count("*"), **counts))

    def count(self, name: str) -> int:
        """Return the number of rows flagged in the named bitmap."""
        return self.blocks.metrics[name]

    def attach(self, df: DataFrame, *names: str) -> DataFrame:
        """Add a boolean column for each named bitmap. `df` must have the `POSITION` column."""
        blocks_df = self.blocks.rows.select("_block", *names)
        if self.blocks.metrics["_blocks"] <= MOST_BROADCAST_BLOCKS:
            blocks_df = broadcast(blocks_df)
        flags = {name: expr(f"getbit({name}[{_WORD}], {_BIT}) <=> 1") for name in names}
        joined_df = df.join(blocks_df, expr(f"{_BLOCK} = _block"), "left")
        return joined_df.withColumns(flags).drop("_block")

    def select(self, df: DataFrame, name: str) -> DataFrame:
        """Filter `df` to the rows flagged in the named bitmap."""
        return self.attach(df, name).filter(name).drop(name)

    def discard(self) -> None:
        """Release the staged bitmaps."""
        self.blocks.discard()


def _aggregate_bitmap(mark: str) -> Column:
    words = [
        f"bit_or(if({mark} AND {_WORD} = {word}, shiftleft(1L, {_BIT}), 0L))"
        for word in range(_WORDS_PER_BLOCK)
    ]
    return expr(f"array({', '.join(words)})").alias(mark)
