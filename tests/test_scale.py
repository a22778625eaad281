"""Tests for query plan properties that affect performance on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support.compare import assert_same_rows
from tillcast.operators import cleaning, loading, membership, upload_checks
from tillcast.operators.membership import BloomFilter
from tillcast.operators.skew import salted_join
from tillcast.queries import inputs
from tillcast.queries.catalog import QUERIES
from tillcast.session import overridden

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_join_inputs(spark, hot_key: str) -> tuple[DataFrame, DataFrame]:
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    skewed_df = spark.range(9000, numPartitions=32).selectExpr("id", key_expr)
    return skewed_df, spark.range(0, 9000, 2).selectExpr(
        "nullif(id, 2) AS key", "-id AS found"
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, hot_key):
    skewed_df, lookup_df = create_skewed_join_inputs(spark, hot_key)
    expected_df = skewed_df.join(
        lookup_df, skewed_df.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", how, hot_key_rows=200), expected_df
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df, lookup_df = create_skewed_join_inputs(spark, "NULL")
    with overridden(spark, LARGE_SCALE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, "key", "left", hot_key_rows=200)
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("found"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 9000 / 4


def test_cleaning_partially_deduplicates_before_shuffle(spark, awkward):
    plan = get_executed_plan(cleaning.clean(inputs.read_feed(spark, awkward.path)))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "Python" not in after_shuffle


def test_upload_is_parsed_once_even_when_filtered(spark, awkward):
    parsed_df = upload_checks.parse_uploads(inputs.read_uploads(spark, awkward.path))
    plan = get_executed_plan(upload_checks.find_unreadable_files(parsed_df))
    assert (
        plan.count("regexp_extract_all(csv_text")
        == plan.count("regexp_extract(csv_text")
        == 1
    )


def test_reading_csv_scan_does_not_reparse_uploads(spark, awkward):
    assert "csv_text" not in get_executed_plan(QUERIES["csv_scan"](spark, awkward.path))


def test_validation_parses_each_upload_once(spark, awkward):
    plan = get_executed_plan(
        upload_checks.verdicts(inputs.read_uploads(spark, awkward.path))
    )
    assert plan.count("FileScan") == plan.count("regexp_extract_all(csv_text") == 1


def test_salted_join_detects_hot_keys_from_lookup_counts_without_scanning_input(spark):
    skewed_df, _ = create_skewed_join_inputs(spark, "0")
    failing_df = skewed_df.filter("raise_error('made-up failure') IS NULL")
    joined_df = salted_join(
        failing_df, skewed_df.groupBy("key").count(), "key", "left", 200, "count"
    )
    assert "_lane" in get_executed_plan(joined_df)


def test_product_series_uses_configured_shuffle_partitions(spark, awkward):
    with overridden(spark, {"spark.sql.shuffle.partitions": "777"}):
        plan = get_executed_plan(QUERIES["product_series"](spark, awkward.path))
    assert ", 777), REPARTITION_BY_NUM" in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id % 2 = 0 AS inside", "concat('K-', id) AS key"
    )
    bloom_filter = BloomFilter.build(keys_df.filter("inside"), "key", 100_000)
    hit_counts = (
        bloom_filter.probe(keys_df, "key", "hit")
        .filter("hit")
        .groupBy("inside")
        .count()
        .collect()
    )
    assert dict(hit_counts)[True] == 100_000 and dict(hit_counts)[False] < 200


def test_batch_too_large_to_broadcast_loads_same_rows(spark, awkward, monkeypatch):
    cleaned_df = cleaning.clean(inputs.read_feed(spark, awkward.path))
    stored_tables = {"sales": inputs.read_stored_table(spark, awkward.path, "sales")}
    bloom_filter = BloomFilter.build(cleaned_df, "invoice_id", 1000)
    with overridden(spark, LARGE_SCALE_CONF):
        broadcast_df = loading.plan_load(
            cleaned_df, stored_tables, batch_ids=bloom_filter
        )
        monkeypatch.setattr(membership, "MOST_BROADCAST_BLOCKS", 1)
        shuffle_df = loading.plan_load(
            cleaned_df, stored_tables, batch_ids=bloom_filter
        )

        assert "Broadcast" in get_executed_plan(broadcast_df)
        assert "Broadcast" not in get_executed_plan(shuffle_df) + get_executed_plan(
            bloom_filter.probe(cleaned_df, "invoice_id", "hit")
        )
        assert_same_rows(broadcast_df, shuffle_df)


@pytest.mark.parametrize(
    "name, shuffles, columns",
    [
        ("amount_audit", 0, 8),
        ("daily_sales", 1, 2),
        ("approx_best_sellers", 1, 2),
        ("moving_average_sales", 2, 3),
        ("year_to_date_sales", 2, 3),
        ("branch_ranking", 2, 4),
        ("inventory_forecast_intervals", 2, 3),
        ("intermittent_demand_forecast", 2, 4),
    ],
)
def test_reports_scan_once_prune_columns_and_avoid_python_udfs(
    spark, awkward, name, shuffles, columns
):
    plan = get_executed_plan(QUERIES[name](spark, awkward.path))
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert (plan.count("Exchange"), len(scanned_columns.split(","))) == (
        shuffles,
        columns,
    )
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)
