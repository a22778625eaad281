"""Test winnowing-based decontamination against a brute-force sliding-window lookup."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_efficient_jvm_plan,
    create_documents_df,
    generate_words,
    create_df_from_tuples,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.decontamination import drop_contaminated, find_contamination


def create_benchmark_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_df_from_tuples(spark, "item_id long, text string", rows)
    )


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return to_sorted_tuples(result)


def collect_contamination_results(contamination_df) -> list[tuple]:
    rows = contamination_df.collect()
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.spans, row.spans[1:])
    )
    return to_sorted_tuples(
        [
            (*row[:2], [n for span in row.spans for n in range(*span)], row.item_ids)
            for row in rows
        ]
    )


@pytest.mark.parametrize("gram_words", [3, 6])
def test_finds_all_matching_windows_in_repetitive_text(
    spark, any_lookup_size, gram_words
):
    rng = random.Random(gram_words)

    def generate_repetitive_text(length: int) -> str:
        return "".join(
            rng.choice(["a ", "A, ", "é\n", "é_", "É-"]) for _ in range(length)
        )

    items = [
        (n, generate_repetitive_text(length))
        for n, length in enumerate([5, 8, 9, 10, 11, 40, 40, 200])
    ]
    items += [
        (3, "a " * 12),
        (None, "an item without an id"),
        (20, None),
        (21, "?!"),
        (22, "Solo"),
    ]
    rows = [
        (n, generate_repetitive_text(rng.randrange(80))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(1, "a " * 500), (2, "SOLO!"), (None, "An item, without an id.")]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        10,
        gram_words,
    )

    assert collect_contamination_results(result_df) == brute_force_contamination(
        rows, items
    )
    assert_efficient_jvm_plan(result_df)


def test_drops_long_text_with_ten_word_overlap_but_not_nine(spark):
    item_words = generate_words("item", 30)
    long_text = generate_text("long", 100_000)
    rows = [(n, " ".join([long_text, *item_words[7 : 7 + n]])) for n in (9, 10)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS)
    )

    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        docs_df.filter("NOT doc_id <=> 10")
    )


def test_empty_inputs_have_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert to_sorted_tuples(result_df) == [(1, 2, [], [])]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "item")])
    ).isEmpty()
