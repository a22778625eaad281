"""Report queries that run the corpus operators on a data directory with production settings.

The directory holds `documents`, `labels`, `embeddings` and `benchmark`, each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillcast.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    search,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from tillcast.sources import filesystem

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
NEIGHBOURS, QUERY_EVERY, QUANTIZATION = 5, 50, 256


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a `doc_id` is in the 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.train(documents, training_labels(spark, data_dir))
    scores = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vector = search.quantize("embedding", QUANTIZATION)
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines already seen in earlier documents and hash the remaining text."""
    deduplicated = line_dedup.dedup_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix the same size as the corpus."""
    documents = table(spark, data_dir, "documents")
    rates = mixing.compute_sampling_rates(
        documents, mixing.cycled_weights(*SOURCE_WEIGHTS)
    )
    return mixing.audit_mix(documents, rates)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return secret_scan.scan_for_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), TOKENIZER)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_dedup.cluster_near_duplicates(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    checksum = coalesce(crc32("text"), lit(0)).alias("text_crc32")
    documents = table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return sharding.assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )
