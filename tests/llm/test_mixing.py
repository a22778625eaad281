"""Test source mixing against targets computed in plain Python."""

import math
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_efficient_jvm_plan,
    create_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import mixing
from tillcast.session import overridden

WEIGHTS = mixing.cycled_weights(1, 2, 3)


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [name for name in targets if targets[name] > 3 * sizes[name]]
        if not sources_over_cap:
            return capped_targets | targets
        for name in sources_over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {
        "hot": 50_000,
        "Z": 1,
        "a": 900,
        "é": 2500,
        "😀": 40,
        "￿": 3000,
        "": 0,
        None: 700,
    }
    sizes |= {f"host{n}": 10 * n * n for n in range(30)}
    rows = [(n, "w w\v" * size, name) for n, (name, size) in enumerate(sizes.items())]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rates = mixing.compute_sampling_rates(
            create_documents_df(spark, rows), WEIGHTS
        ).rows.collect()

    assert {row.source: row.source_size for row in rates} == sizes
    assert {row.source: row.target for row in rates} == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert max(row.rate for row in rates) == 3


def test_samples_documents_at_source_rate(spark, any_lookup_size):
    sources = ["hot"] * 6 + ["cold", "mild", "mild", None]
    docs_df = create_documents_df(
        spark, [(n, "word " * (1 + n % 7), sources[n % 10]) for n in range(10_000)]
    )
    rates = mixing.compute_sampling_rates(docs_df, WEIGHTS)
    mixed_df = mixing.mix(docs_df, rates)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())

    for rate_row in rates.rows.collect():
        doc_ids = [n for n in range(10_000) if sources[n % 10] == rate_row.source]
        assert {copy_counts[n] for n in doc_ids} == {
            math.floor(rate_row.rate),
            math.ceil(rate_row.rate),
        }
        assert sum(copy_counts[n] * (1 + n % 7) for n in doc_ids) == pytest.approx(
            rate_row.target, rel=0.05
        )
    sampled_sizes = dict(
        mixing.audit_mix(docs_df.repartition(3), rates)
        .select("doc_id", "taken")
        .collect()
    )
    assert sampled_sizes == {n: copy_counts[n] * (1 + n % 7) for n in range(10_000)}
    assert_efficient_jvm_plan(mixed_df)


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    sizes = {n: 1 + (n // 60) ** 2 for n in range(1800)}
    docs_df = create_documents_df(
        spark, [(n, "w " * size, f"host{n % 60}") for n, size in sizes.items()]
    )
    rates = mixing.compute_sampling_rates(docs_df, mixing.cycled_weights(1), budget=0.4)
    sampled_ids = [
        row.doc_id for row in mixing.mix(docs_df, rates).select("doc_id").collect()
    ]

    for rate_row in rates.rows.collect():
        sampled_size = sum(
            sizes[n] for n in sampled_ids if f"host{n % 60}" == rate_row.source
        )
        assert sampled_size == pytest.approx(rate_row.target, rel=0.05)
    length_bucket_counts = Counter(n // 600 for n in sampled_ids)
    assert [count / 600 for count in length_bucket_counts.values()] == pytest.approx(
        [0.4] * 3, abs=0.06
    )


def test_single_seed_sampling_is_independent_of_other_documents(spark):
    docs_df = create_documents_df(spark, [(n, "some words", "web") for n in range(400)])

    def sample_rows(df, seed):
        rates = mixing.compute_sampling_rates(df, WEIGHTS, budget=0.5, seeds=[seed])
        return to_sorted_tuples(mixing.mix(df, rates).filter("doc_id < 200"))

    assert (
        sample_rows(docs_df, 7)
        == sample_rows(docs_df.filter("doc_id < 200"), 7)
        != sample_rows(docs_df, 8)
    )


def test_upsampling_edge_case_rows_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (5, "unwanted", "other")])
    )
    rates = mixing.compute_sampling_rates(
        docs_df, mixing.named_weights({None: 1}), budget=9, max_repeats=2
    )
    assert to_sorted_tuples(mixing.mix(docs_df, rates)) == to_sorted_tuples(
        docs_df.filter("source IS NULL").collect() * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", "b")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = create_documents_df(spark, rows)
    rates = mixing.compute_sampling_rates(docs_df, WEIGHTS)
    assert mixing.mix(docs_df, rates).isEmpty()
    assert to_sorted_tuples(mixing.audit_mix(docs_df, rates)) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]
