"""Test shard balance, slot assignment, determinism and output files."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_efficient_jvm_plan,
    create_documents_df,
    get_executed_plan,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.sharding import assign_shards, write_shards


def group_by_shard(df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in df.collect():
        assert row["size"] == len((row.text or "").encode()) + 16
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed corpus in which a third of the rows have the same text."""
    rng = random.Random(2)
    texts = [
        f"{n}" + "é" * rng.randrange(200) if n % 3 else "copy " * 40
        for n in range(6000)
    ]
    return create_documents_df(spark, list(enumerate(texts)))


@pytest.mark.parametrize("piece_bytes", [30_000, 1 << 30])
def test_shards_are_balanced_with_skewed_input(skewed, piece_bytes):
    shards = group_by_shard(assign_shards(skewed, 7, piece_bytes=piece_bytes))
    sizes = [sum(row["size"] for row in shards[shard_id]) for shard_id in range(7)]

    assert sum(map(len, shards.values())) == 6000
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.004)


def test_assignment_depends_on_seed_but_not_input_partitioning(skewed):
    baseline = to_sorted_tuples(assign_shards(skewed, 5))
    assert to_sorted_tuples(assign_shards(skewed.repartition(11), 5)) == baseline
    assert to_sorted_tuples(assign_shards(skewed, 5, seed=1)) != baseline


def test_shuffles_once_and_writes_in_slot_order(spark, skewed, tmp_path):
    sharded_df = assign_shards(skewed, 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert_efficient_jvm_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "out"))
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out"))[sharded_df.columns]
    ) == to_sorted_tuples(sharded_df)
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "out" / "shard=1")).collect()
    ]
    assert slots == list(range(len(slots)))


def test_assigns_slots_to_edge_case_rows_and_oversized_document(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "long " * 200_000)])
    )
    sharded_df = assign_shards(docs_df.withColumn("slot", docs_df.doc_id), 40)

    assert set(group_by_shard(sharded_df)) <= set(range(40))
    assert to_sorted_tuples(
        sharded_df.drop("size", "shard", "slot")
    ) == to_sorted_tuples(docs_df)


def test_empty_corpus_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 4).isEmpty()
