"""Tests for store tables, scratch space and the database connector."""

import math
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from tests.support.rows import (
    create_feed_df,
    list_paths_recursively,
    create_sales_df,
    table,
)
from tillcast.errors import UnknownTableError
from tillcast.schemas import TABLE_SCHEMAS
from tillcast.sources.database import Database
from tillcast.sources.scratch import scratch_path, stage
from tillcast.sources.store import Store


def collect_sorted_totals(df) -> list[float]:
    return sorted(row.total_sale for row in df.collect())


def test_missing_table_reads_as_empty_with_its_schema(store):
    assert store.read("sales").schema == TABLE_SCHEMAS["sales"]
    assert store.read("sales").isEmpty()


@pytest.mark.parametrize(
    "name", ["Sales", "../sales", "derived", "sales; DROP TABLE sales"]
)
def test_rejects_unknown_table_names(store, name):
    with pytest.raises(UnknownTableError):
        store.read(name)


def test_appends_accumulate_and_replace_supersedes_them(spark, store):
    sales = store.table("sales")
    sales.append(create_sales_df(spark, [1.0]))
    sales.append(create_sales_df(spark, [2.0]))
    snapshot_df = sales.read()
    assert collect_sorted_totals(sales.appended_since(1)) == [2.0]

    sales.replace(snapshot_df.filter("total_sale > 1"), progress=7)
    assert (collect_sorted_totals(sales.read()), sales.version(), sales.progress()) == (
        [2.0],
        3,
        7,
    )
    assert collect_sorted_totals(snapshot_df) == [1.0, 2.0]
    assert sales.appended_since(1) is None
    assert len(sales.superseded_paths()) == 2


def test_cleanup_deletes_only_old_versions_written_by_same_instance(spark, store):
    Store(spark, store.root).derived("totals").replace(spark.range(1))
    for row_count in range(12):
        store.derived("totals").replace(spark.range(row_count, numPartitions=1))
        store.forget_old_replacements()

    versions = sorted(
        int(path.name[:10]) for path in Path(store.derived("totals").path).glob("0*")
    )
    assert versions == [1, *range(4, 14)]
    assert store.derived("totals").read().count() == 11


def test_seed_data_is_read_but_never_modified(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    create_sales_df(spark, [1.0]).write.parquet(seed_path)
    paths_before = list_paths_recursively(seed_path)
    sales = Store(spark, str(tmp_path / "a store"), {"sales": [seed_path]}).table(
        "sales"
    )

    sales.append(create_sales_df(spark, [2.0]))
    assert collect_sorted_totals(sales.read()) == [1.0, 2.0]
    sales.replace(create_sales_df(spark, [3.0]))
    assert collect_sorted_totals(sales.read()) == [3.0]
    assert list_paths_recursively(seed_path) == paths_before


def test_failed_or_partially_committed_write_leaves_table_unchanged(spark, store):
    sales = store.table("sales")
    sales.append(create_sales_df(spark, [1.0, 2.0]))
    with pytest.raises(Exception, match="made-up failure"):
        sales.replace(sales.read().withColumn("city", raise_error("made-up failure")))
    uncommitted_path = Path(sales.path) / "0000000002-replace-0-00000000"
    create_sales_df(spark, [9.0]).write.parquet(str(uncommitted_path))
    (uncommitted_path / "_SUCCESS").unlink()

    assert collect_sorted_totals(sales.read()) == [1.0, 2.0]
    sales.append(create_sales_df(spark, [3.0]))
    assert collect_sorted_totals(sales.read()) == [1.0, 2.0, 3.0]


def test_staged_rows_persist_in_checkpoint_dir_until_discarded(spark):
    with stage(spark.range(5), "numbers", total=F.sum("id")) as staged:
        assert staged.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert (staged.metrics, staged.rows.count()) == ({"total": 10}, 5)
    assert not Path(staged.path).exists()


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")
    with pytest.raises(RuntimeError, match="JDBC address"):
        Database.embedded(mock_spark)
