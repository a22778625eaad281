"""Pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the data directory, which
contains the `labels` and `benchmark` tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import decontamination, mixing, near_dedup, sharding, toxicity
from tillcast.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, table, training_labels
from tillcast.sources.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated rows keep their id."""
    return mixing.mix(
        docs,
        mixing.compute_sampling_rates(docs, mixing.cycled_weights(*SOURCE_WEIGHTS)),
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` to every row, including repeated rows."""
    return sharding.assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so
    losing an executor never recomputes an earlier stage. It is deleted once the next stage completes.
    """
    docs = table(spark, sf_dir, "documents")
    previous_output = None
    for name, transform in STAGES:
        staged_output = stage(transform(spark, docs, sf_dir), f"corpus-{name}")
        if previous_output is not None:
            previous_output.discard()
        docs = staged_output.rows
        previous_output = staged_output
    return docs
