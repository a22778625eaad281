"""Test toxicity scoring on synthetic text with injected mild insults."""

import random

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
from tillcast.llm import toxicity

INSULTS = ["dimwit", "halfwit", "blockhead", "nincompoop"]


def generate_toxic_text(seed: object, num_words: int = 60) -> str:
    words = generate_words(seed, num_words)
    rng = random.Random(str(seed))
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
    return " ".join(words)


def labels(spark, rows: list[tuple]):
    return create_df_from_tuples(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    doc_rows = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    label_rows += [
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
        (901, 0),
        (903, 0),
        (12345, 1),
    ]
    return with_conflicting_columns(
        create_documents_df(spark, doc_rows + EDGE_CASE_ROWS)
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples) -> toxicity.ToxicityModel:
    return toxicity.train(*examples)


def test_classifies_unseen_texts(spark, model):
    rows = [
        (n, generate_text(n, 80) if n % 2 else generate_toxic_text(n, 80))
        for n in range(1000, 1200)
    ]
    scores = create_documents_df(spark, rows).select("doc_id", model.score()).collect()

    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        sum(
            (score >= toxicity.TOXICITY_THRESHOLD) == (n % 2 == 0)
            for n, score in scores
        )
        >= 196
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 100_000)
    docs_df = create_documents_df(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} {generate_toxic_text(1)} {generate_toxic_text(2)}"),
        ],
    )
    assert [row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()] == [1]


def test_preserves_edge_case_rows_and_all_columns(spark, model):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert to_sorted_tuples(toxicity.drop_toxic(docs_df, model)) == to_sorted_tuples(
        docs_df
    )
    assert (
        to_sorted_tuples(docs_df.filter("doc_id < 903").select(model.score()))
        == [(0.0,)] * 3
    )


def test_model_is_independent_of_training_data_partitioning(examples, model):
    assert toxicity.train(*[df.repartition(5) for df in examples]) == model


def test_insults_appear_only_in_toxic_dictionary(model):
    for insult in map(str.encode, INSULTS):
        assert (
            insult in model.dictionaries.toxic
            and insult not in model.dictionaries.ordinary
        )


def test_model_trained_on_empty_data_drops_nothing(spark):
    empty_model = toxicity.train(create_documents_df(spark, []), labels(spark, []))
    assert (
        toxicity.drop_toxic(
            create_documents_df(spark, [(1, generate_toxic_text(1))]), empty_model
        ).count()
        == 1
    )
    assert toxicity.drop_toxic(create_documents_df(spark, []), empty_model).isEmpty()
