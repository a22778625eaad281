"""Test the report queries on a dataset against SQL or plain-Python reference implementations."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_near_dedup import brute_force_clusters
from tests.llm.test_token_counts import make_reference_counter
from tests.support.compare import assert_same_rows
from tillcast.llm import queries, statements


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in corpus.rows("documents")}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["embeddings", "lines", "benchmark"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{corpus.path}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, corpus.path), expected)


def test_toxicity_model_beats_all_negative_baseline_on_held_out_labels(
    spark, corpus, texts
):
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, corpus.path).collect()
    }
    held_out = {doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts}
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == held_out

    held_out_labels = [
        label for label in corpus.rows("labels") if held_out[label["doc_id"]]
    ]
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]].predicted) for label in held_out_labels
    )
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    )


def test_source_mix_matches_reference_targets(spark, corpus, texts):
    sources = {row["doc_id"]: row["source"] for row in corpus.rows("documents")}
    doc_sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    rows = queries.source_mix(spark, corpus.path).collect()
    targets = compute_expected_targets(source_sizes)

    assert {row.doc_id: row["size"] for row in rows} == doc_sizes
    assert all(
        row.target == pytest.approx(targets[sources[row.doc_id]]) for row in rows
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        source_sizes.total(), rel=0.1
    )
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[sources[row.doc_id]] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_secret_digests_match_reference_regexes(spark, corpus, texts):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    rows = queries.secret_findings(spark, corpus.path).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        span_labels = [label for *_, label in sorted(spans)]
        assert row.base_sha256 == sha256(",".join(span_labels).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        )
        assert set(span_labels) <= set(row.spans.split(","))


def test_token_counts_match_reference_tokenizer(spark, corpus, texts):
    reference_counter = make_reference_counter(queries.TOKENIZER)
    counts = {doc_id: reference_counter(text) for doc_id, text in texts.items()}
    expected = [
        (n, len(texts[n].encode()), num_tokens, num_tokens > 1024)
        for n, num_tokens in counts.items()
    ]
    assert sorted(queries.document_tokens(spark, corpus.path).collect()) == sorted(
        expected
    )


def test_near_duplicate_clusters_match_brute_force(spark, corpus, texts):
    assert dict(
        queries.near_duplicate_classes(spark, corpus.path).collect()
    ) == brute_force_clusters(texts)


def test_shard_sizes_are_within_one_document_of_mean(spark, corpus, texts):
    rows = queries.balanced_shards(spark, corpus.path).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row["size"]
    checksums = {doc_id: crc32(text.encode()) for doc_id, text in texts.items()}

    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    max_doc_size = max(row["size"] for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max_doc_size
        for shard in range(40)
    )
