"""Test token counts against the reference tokenizer libraries."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm import token_counts
from tillcast.llm.token_counts import count_tokens, frequent_pieces

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def generate_edge_case_texts() -> list[str]:
    """Generate synthetic texts covering pre-tokenizer special cases and Unicode planes 0 to 3."""
    rng = random.Random(3)
    parts = [
        *" \n\t\r\x1c\x85\xa0\xad \0'!a1é²😀中",
        "  ",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    code_points = [
        code_point
        for code_point in range(0x80, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        f"the{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    ]
    return [*texts, generate_text(1, 50_000), "x" * 5000]


def make_reference_counter(tokenizer_name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    if tokenizer_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name, tiers",
    [
        (BYTE_LEVEL_TOKENIZER, {}),
        (BYTE_LEVEL_TOKENIZER, {"table_entries": 3, "cache_entries": 2}),
        ("word_bpe_49k.json", {}),
        ("piece_bpe_32k.model", {}),
    ],
)
def test_counts_match_reference_tokenizer_regardless_of_cache_sizes(spark, name, tiers):
    rows = [*enumerate(generate_edge_case_texts()), *EDGE_CASE_ROWS]
    reference_counter = make_reference_counter(name)
    counts_df = count_tokens(create_documents_df(spark, rows), name, **tiers)

    expected = [
        (n, len((text or "").encode()), reference_counter(text or ""))
        for n, text in rows
    ]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == to_sorted_tuples(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_splitting_respects_pre_token_boundaries(spark):
    texts = ["".join(parts) for parts in product(" \n\x1c\xa0 's1.é—", repeat=4)]
    texts += [
        f"a{chr(first)}{chr(second)}s"
        for first, second in product(range(128), repeat=2)
    ]
    counts_df = count_tokens(
        create_documents_df(spark, list(enumerate(texts))), BYTE_LEVEL_TOKENIZER
    )
    expected = dict(enumerate(map(make_reference_counter(BYTE_LEVEL_TOKENIZER), texts)))
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected


def test_frequent_pieces_aggregates_all_documents_across_merge_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    texts = [f" every {n}" + " third" * (n % 3 == 0) for n in range(9000)] + [
        " last" * 500
    ]
    with frequent_pieces(
        create_documents_df(spark, list(enumerate(texts))).repartition(8), 3
    ) as top_pieces:
        piece_counts = Counter(f" {word}" for text in texts for word in text.split())
        assert dict(top_pieces.rows.collect()) == dict(piece_counts.most_common(3))


@pytest.mark.parametrize("text, tokens", [(None, 0), ("", 0), ("a", 1)])
def test_counts_null_empty_and_single_character_text(spark, text, tokens):
    assert (
        count_tokens(create_documents_df(spark, [(1, text)]), BYTE_LEVEL_TOKENIZER)
        .first()
        .n_tokens
        == tokens
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(
        count_tokens(docs_df, BYTE_LEVEL_TOKENIZER).drop("n_bytes", "n_tokens")
    ) == to_sorted_tuples(docs_df)
    assert count_tokens(create_documents_df(spark, []), BYTE_LEVEL_TOKENIZER).isEmpty()
