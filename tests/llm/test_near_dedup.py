"""Test signatures, connected components and near-duplicate clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    create_df_from_tuples,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import darts, near_dedup
from tillcast.llm.components import connected_components


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))


def weighted_jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def compute_expected_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict) -> dict:
    shingle_counts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(shingle_counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if weighted_jaccard_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    return compute_expected_components(list(texts), edges)


def apply_random_edits(words: list[str], num_edits: int, seed: object) -> list[str]:
    edit_indices = random.Random(str(seed)).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def compute_text_signatures(*texts: str, length: int):
    return darts.compute_signatures(darts.hash_shingles(pa.array(texts), 5), length)


@pytest.mark.parametrize(
    "left, right",
    [
        (
            generate_text(1, 300),
            " ".join(apply_random_edits(generate_words(1, 300), 8, 0)),
        ),
        (generate_text(2, 40_000), generate_text(2, 20_000)),
        ("a b c d e " * 30, "a b c d e " * 10),
        (generate_text(3, 6), generate_text(3, 5)),
        (generate_text(4, 50), generate_text(5, 50)),
    ],
    ids=["edited", "halved", "reweighted", "short", "unrelated"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_text_signatures(left, right, length=4000)
    expected = weighted_jaccard_similarity(shingles(left), shingles(right))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_text(1, 7), generate_text(2, 5000), "one"]
    batch_signatures = compute_text_signatures(*texts, length=125)
    assert all(
        (row == compute_text_signatures(text, length=125)).all()
        for text, row in zip(texts, batch_signatures)
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(200, 300)]
        + [(-7, -7)]
    )
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(110)]
    result = connected_components(
        create_df_from_tuples(spark, "a long, b long", edges), links_per_task
    )

    nodes_by_component = defaultdict(list)
    for node, component in result.rows.collect():
        nodes_by_component[component].append(node)
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
    actual = {
        node: min(nodes) for nodes in nodes_by_component.values() for node in nodes
    }
    assert actual == compute_expected_components(sum(edges, ()), edges)


def test_clusters_match_brute_force(spark, any_lookup_size):
    base = generate_words("base", 120)
    prefix = generate_words("passage", 100)
    sliding_words = generate_words("drift", 600)
    texts = [base] * 50 + [apply_random_edits(base, 1 + n % 5, n) for n in range(80)]
    texts += [prefix + generate_words(n, 3 + n % 40) for n in range(120)]
    texts += [sliding_words[start : start + 100] for start in range(0, 400, 8)]
    # The original is omitted, so these variants are all near the threshold with no central document.
    texts += [
        apply_random_edits(generate_words("lost", 100), 2, f"x{n}") for n in range(60)
    ]
    texts += [
        generate_words("edge", 40 + 4),
        generate_words("edge", 50 + 4),
        generate_words("edge", 31 + 4),
    ]
    texts += [
        generate_words("long", 50_000),
        apply_random_edits(generate_words("long", 50_000), 300, 0),
        ["ONE"],
        ["one"],
    ]
    doc_ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    texts_by_id = {doc_id: " ".join(words) for doc_id, words in zip(doc_ids, texts)}

    clusters_df = near_dedup.cluster_near_duplicates(
        create_documents_df(spark, list(texts_by_id.items()))
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(texts_by_id)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text(1, 100)
    rows = [
        *EDGE_CASE_ROWS,
        (7, text),
        (7, text + " more"),
        (8, text.upper()),
        (8, "another text"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected_clusters = [
        (None, None),
        (900, 900),
        (901, 900),
        (902, 900),
        (903, 903),
        (903, 903),
    ]
    expected_clusters += [(None, 900), (7, 7), (7, 7), (8, 7), (8, 8)]
    assert to_sorted_tuples(
        near_dedup.cluster_near_duplicates(docs_df)
    ) == to_sorted_tuples(expected_clusters)

    deduplicated = to_sorted_tuples(near_dedup.drop_near_duplicates(docs_df))
    assert [row[0] for row in deduplicated] == [7, 8, 900, 903, None] and set(
        deduplicated
    ) < set(to_sorted_tuples(docs_df))


def test_empty_corpus_has_no_clusters(spark):
    assert near_dedup.cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
