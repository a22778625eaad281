"""Mix the sources of a corpus to target weights by upsampling and downsampling documents.

A document's size is its word count, split on ASCII whitespace. Sizes are summed per source, the
budget is allocated by weight, and a source's sampling rate is its target divided by its size. Only
per-source totals are shuffled, never the documents.

The fractional part of a rate is applied with one Bernoulli draw per document. In a source with few
documents or skewed sizes, the sample can miss the target widely, so each source tries several seeds
and keeps the one with the smallest error. See Fuller, "Some design properties of a rejective
sampling procedure" (2009): a document's inclusion probability stays close to the fractional rate
unless the document makes up a large share of its source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    count,
    explode_outer,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.expressions import text_or_empty
from tillcast.llm.lookups import LookupTable, materialize_lookup
from tillcast.operators.publishing import add_row_numbers
from tillcast.sources.scratch import stage

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightingFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightingFunction:
    """Return a function that assigns weights by source name, defaulting to 0."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(*weights: float) -> WeightingFunction:
    """Return a function that weights sources round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # Source cardinality can be high (e.g. web hosts), so number by range, not in a single task.
        numbered = add_row_numbers(sources, asc_nulls_last("source"))
        index = ((col("row_no") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[index]
        ).drop("row_no")

    return add_weights


def compute_sampling_rates(
    documents: DataFrame,
    weight_fn: WeightingFunction,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(64),
) -> LookupTable:
    """Return `source`, `source_size`, `target`, `rate` and `seed` for each source, including null.

    A total of `budget` times the corpus size is allocated by weight. Each target is capped at
    `max_repeats` times its source size, and the excess is redistributed among any uncapped sources.
    A source with no words or zero weight has rate 0. Ties between `seeds` go to the smallest.
    With a single seed, each document's draw is independent of all other documents.
    """
    document_sizes = documents.select(
        "source", _word_count().alias("size"), _document_hash().alias("identity")
    )
    with (
        stage(document_sizes, "document-sizes") as sizes,
        _solve_rates(sizes.rows, weight_fn, budget, max_repeats) as rates,
    ):
        seed_errors = [
            struct(
                F.abs(F.sum(col("size") * _copy_count(seed)) - col("target")).alias(
                    "miss"
                ),
                seed.alias("seed"),
            )
            for seed in (lit(value).cast("long") for value in seeds)
        ]
        by_source = rates.attach(sizes.rows, "source").groupBy(*rates.rows.columns)
        seeded_rates = by_source.agg(array_min(array(*seed_errors)).seed.alias("seed"))
        return materialize_lookup(seeded_rates, "source-seeds")


def mix(documents: DataFrame, rates: LookupTable) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    The draw is a null-safe hash of the seed, ID and text, so it is deterministic across reruns and
    task retries, and duplicate rows get the same number of copies. All columns are preserved.
    """
    return (
        _explode_copies(documents, rates)
        .filter(col("copy").isNotNull())
        .select("row.*")
    )


def audit_mix(documents: DataFrame, rates: LookupTable) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target` and `taken` (words sampled by `mix`).

    A null text has size 0. Duplicate rows are reported once, with their sampled words summed.
    """
    copies = _explode_copies(documents, rates)
    return copies.groupBy("row.doc_id", "size", "source_size", "target").agg(
        (count("copy") * col("size")).alias("taken")
    )


def _solve_rates(
    sizes: DataFrame, weight_fn: WeightingFunction, budget: float, max_repeats: float
) -> LookupTable:
    """Solve for rates by water-filling until uncapped sources absorb the remaining budget."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    size = col("source_size")
    weight = col("weight")
    with stage(weight_fn(totals), "source-sizes", total=F.sum(size)) as sources:
        word_budget = budget * (sources.metrics["total"] or 0)
        words_per_weight = 0.0
        while True:
            is_capped = words_per_weight * weight >= max_repeats * size
            capped_size, uncapped_weight = sources.rows.agg(
                F.sum(when(is_capped, size)), F.sum(when(~is_capped, weight))
            ).first()
            remaining_budget = word_budget - max_repeats * (capped_size or 0)
            if (
                not uncapped_weight
                or remaining_budget / uncapped_weight <= words_per_weight
            ):
                break
            words_per_weight = remaining_budget / uncapped_weight

        target = least(words_per_weight * weight, max_repeats * size)
        rate = when(size > 0, least(words_per_weight * weight / size, lit(max_repeats)))
        rates = sources.rows.withColumns(
            {"target": target, "rate": rate.otherwise(0.0)}
        )
        return materialize_lookup(rates.drop("weight"), "source-rates")


def _explode_copies(documents: DataFrame, rates: LookupTable) -> DataFrame:
    """Emit each `row` once per `copy`, or once with a null `copy` if it is not sampled."""
    row = struct("*").alias("row")
    rows = documents.select(
        row, "source", _word_count().alias("size"), _document_hash().alias("identity")
    )
    num_copies = _copy_count(col("seed"))
    copy_numbers = when(num_copies > 0, sequence(lit(1), num_copies))
    return rates.attach(rows, "source", "left").withColumn(
        "copy", explode_outer(copy_numbers)
    )


def _copy_count(seed: Column) -> Column:
    draw = shiftrightunsigned(xxhash64("identity", seed), 11) / 2.0**53
    return (floor("rate") + (draw < col("rate") % 1).cast("int")).cast("int")


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
