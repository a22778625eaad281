"""Test top-k vector search against brute-force scoring of all pairs."""

import math
import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_df_from_tuples,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import search


def vectors(spark, rows: list[tuple], element_type: str = "long"):
    return create_df_from_tuples(
        spark, f"vec_id long, vector array<{element_type}>", rows
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, metric: str
) -> list[tuple]:
    def score(left: list, right: list) -> float:
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            -((x - y) ** 2) if metric == "euclidean" else x * y for x, y in pairs
        )

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return to_sorted_tuples(results)


@pytest.mark.parametrize("metric", search.METRICS)
@pytest.mark.parametrize("block_values", [500, 1 << 21])
def test_matches_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, metric, block_values
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.choice([9, 40]))])
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)] + [
        (-1, []),
        (-2, [0, 0]),
        rows[5],
    ]
    queries = [row for row in rows if row[0] % 7 in (0, 6)]

    candidates_df = with_conflicting_columns(vectors(spark, rows))
    queries_df = vectors(spark, queries + queries[:2])
    result_df = search.top_k(
        queries_df, candidates_df, 5, metric, block_values=block_values
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(queries, rows, 5, metric)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2**30, n]) for n in range(1, 60)]
    result_df = search.top_k(vectors(spark, rows[:1]), vectors(spark, rows), 2)
    assert to_sorted_tuples(result_df) == [
        (1, 1, 59, 2**60 + 59),
        (1, 2, 58, 2**60 + 58),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [0.25, 2.0])]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows, "double")
    assert to_sorted_tuples(search.top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 1.25),
        (2, 1, 1, 1.25),
    ]

    quantized_df = vectors_df.withColumn("vector", search.quantize("vector", 2))
    assert to_sorted_tuples(search.top_k(quantized_df, quantized_df, 5)) == [
        (1, 1, 2, 4),
        (2, 1, 1, 4),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_df = vectors(spark, [(1, [1])])
    for inputs in (
        (empty_df, single_df),
        (single_df, empty_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ):
        assert search.top_k(*inputs, 3).isEmpty()


def test_finer_resolutions_prune_more_pairs():
    values = np.random.default_rng(0).integers(-99, 100, (500, 64))
    table = pa.table({"vec_id": range(500), "vector": values.tolist()})
    score_thresholds = np.sort(values @ values.T)[:, -6]

    def count_candidate_pairs(*lengths: int) -> int:
        block = search._build_block(table, 64, lengths)
        return len(
            search._prune_candidate_pairs(
                block, block, np.arange(500), score_thresholds, "inner_product"
            )[0]
        )

    assert (
        6 * 500
        <= count_candidate_pairs(32, 8, 2)
        < 0.8 * count_candidate_pairs(32, 8)
        <= 0.8 * count_candidate_pairs(32)
    )
