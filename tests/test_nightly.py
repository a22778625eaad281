"""Tests for the nightly job's shuffle and staging behavior."""

from tests.support.rows import create_feed_df
from tests.support.writes import filter_shuffle_plans, written_plans
from tillcast.plans import nightly
from tillcast.plans.cleaning import clean_batch


def test_full_invoice_rows_are_staged_once_and_never_shuffled(spark, tmp_path, store):
    with written_plans() as plans:
        inserted_counts = nightly.run(
            create_feed_df(spark, {"invoice_id": "a"}), store, str(tmp_path / "exports")
        )

    assert inserted_counts == {"products": 1, "sales": 1, "inventory": 1}
    staging_plan, table_write_plan = [plan for plan in plans if "gross_income" in plan]
    assert not filter_shuffle_plans([staging_plan, table_write_plan])


def test_staged_batch_uses_zstd_compression(spark):
    with clean_batch(create_feed_df(spark, {"invoice_id": "a"})) as batch:
        [path, *_] = batch.typed.rows.inputFiles()
    assert path.endswith(".zstd.parquet")
