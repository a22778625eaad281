"""Tests for load and maintenance jobs: reruns, interruptions and multi-batch backlogs."""

from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    counts,
    create_feed_df,
    create_sales_df,
)
from tillcast.plans import incremental, maintenance
from tillcast.queries import inputs
from tillcast.schemas import INVOICE_TABLES, TABLE_SCHEMAS
from tillcast.sources.store import Store, Table


def assert_same_tables(store: Store, other_store: Store) -> None:
    for table_name in INVOICE_TABLES:
        assert_same_rows(store.read(table_name), other_store.read(table_name))


def fail_writes_to(monkeypatch: pytest.MonkeyPatch, table_name: str) -> None:
    original_append = Table.append

    def append_or_fail(table: Table, df) -> None:
        if table.path.endswith(table_name):
            raise OSError("made-up disk failure")
        original_append(table, df)

    monkeypatch.setattr(Table, "append", append_or_fail)


def test_compaction_preserves_schema_and_is_idempotent(spark, awkward):
    store = inputs.create_scratch_store(spark, awkward.path)
    expected_df = store.read("products").distinct()
    for _run in range(2):
        maintenance.compact(store)
        assert_same_rows(store.read("products"), expected_df)
    parquet_df = spark.read.parquet(*store.read("products").inputFiles())
    assert parquet_df.schema == TABLE_SCHEMAS["products"]


def test_compact_table_merges_directories_and_preserves_duplicates(spark, store):
    for _load in range(3):
        store.table("sales").append(create_sales_df(spark, [1.0]))
    maintenance.compact_table(store, "sales")
    assert (len(store.table("sales").paths()), store.read("sales").count()) == (1, 3)


def test_summary_rewrites_only_changed_month_partitions(spark, store):
    summary_table = store.derived("daily_branch_sales")
    store.table("sales").append(create_sales_df(spark, [1.0, 2.0, 3.0], every=31))
    incremental.update_daily_sales(store)
    paths_before = set(summary_table.paths())
    store.table("sales").append(create_sales_df(spark, [None, 20.0], every=31))
    df = incremental.update_daily_sales(store).select(
        "revenue", incremental.merge_outcome()
    )

    assert sorted(df.collect()) == [(1.0, "kept"), (3.0, "kept"), (22.0, "updated")]
    assert (len(paths_before), len(paths_before & set(summary_table.paths()))) == (3, 2)


def test_summary_merges_missed_loads_and_rebuilds_after_source_overwrite(spark, store):
    def update_and_collect() -> list[tuple]:
        df = incremental.update_daily_sales(store).orderBy("sale_date")
        return df.select("revenue", incremental.merge_outcome()).collect()

    sales_table = store.table("sales")
    sales_table.append(create_sales_df(spark, [1.0, 2.0]))
    update_and_collect()
    sales_table.append(create_sales_df(spark, [10.0]))
    sales_table.append(create_sales_df(spark, [None, None, 30.0]))
    assert update_and_collect() == [
        (11.0, "updated"),
        (2.0, "kept"),
        (30.0, "inserted"),
    ]
    sales_table.replace(create_sales_df(spark, [5.0]))
    assert update_and_collect() == [(5.0, "inserted")]
