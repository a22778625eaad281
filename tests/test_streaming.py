"""Tests that streaming results match batch results across restarts and replayed batches."""

import os
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    SAMPLE_CSV,
    CSV_HEADER,
    START_DATE,
    counts,
    make_csv_line,
    create_feed_df,
    create_inventory_df,
    create_sales_df,
    write_file,
)
from tillcast.reports.sales import daily_revenue
from tillcast.schemas import FEED_SCHEMA
from tillcast.sources.store import Table
from tillcast.streaming import dashboards, ingest, monitoring, stock_alerts
from tillcast.streaming.runtime import (
    StreamRun,
    await_all,
    make_merge_handler,
    read_parquet_stream,
)


class CrashingStreamRun(StreamRun):
    """Fails after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream_df, on_batch, *args, **kwargs):
        def write_then_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return super().start(stream_df, write_then_crash, *args, **kwargs)


@pytest.fixture
def catch_up(tmp_path) -> Callable:
    """Run a stream over all available input; with `replay`, crash it once and restart it."""

    def run_stream(start_stream: Callable, replay: bool = False) -> None:
        checkpoint = str(tmp_path / "checkpoint")
        if replay:
            with pytest.raises(Exception, match="made-up crash"):
                await_all(start_stream(CrashingStreamRun(checkpoint)))
        await_all(start_stream(StreamRun(checkpoint)))

    return run_stream


def read_append_stream(store, table_name: str):
    return store.table(table_name).stream_appends()


def test_multipart_delivery_is_cleaned_as_one_file(spark, tmp_path, store, catch_up):
    parts = {
        "1/a.csv": make_csv_line("I-1", "soon"),
        "1/b.csv": make_csv_line("I-1", "1/5/2019", quantity=2)
        + make_csv_line("I-2", "1/5/2019"),
        "2/a.csv": make_csv_line("I-1", "1/5/2019", quantity=3),
    }
    for file_name, lines in parts.items():
        write_file(tmp_path / "in" / file_name, CSV_HEADER + lines)
    stream_df = ingest.read_csv_stream(spark, str(tmp_path / "in"), in_parts=True)
    catch_up(lambda config: ingest.start_ingest(stream_df, store, config))

    sales_df = store.read("sales").select("invoice_id", "quantity_sold")
    assert sorted(sales_df.collect()) == [("I-1", 3), ("I-2", 1)]


def test_quarantines_only_records_with_bad_headers_or_extra_fields(
    spark, tmp_path, store, catch_up
):
    extra_field_line = make_csv_line("I-2", "1/5/2019").replace("Food", "Food,fresh")
    write_file(tmp_path / "in" / "1.csv", SAMPLE_CSV.replace("Date", "Day"))
    swapped_header = CSV_HEADER.replace("Branch,City", "City,Branch")
    write_file(
        tmp_path / "in" / "2.csv",
        swapped_header + make_csv_line("I-1", "1/5/2019") + extra_field_line,
    )
    stream_df = ingest.read_csv_stream(spark, str(tmp_path / "in"))
    catch_up(lambda config: ingest.start_ingest(stream_df, store, config), replay=True)

    assert store.read("sales").select("invoice_id", "city").collect() == [("I-1", "A")]
    reasons = Counter(
        row.reason for row in store.derived("refused_records").read().collect()
    )
    assert reasons == {"missing_columns": 13, "too_many_fields": 1}


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_deduplication_keeps_first_arrival_for_any_batch_size(
    spark, tmp_path, store, catch_up, files_per_batch
):
    for number in (9, 10):
        text = CSV_HEADER + make_csv_line("I-1", "1/5/2019", quantity=number)
        os.utime(write_file(tmp_path / "in" / f"{number}.csv", text), (number, number))
    stream_df = ingest.read_csv_stream(spark, str(tmp_path / "in"), files_per_batch)
    catch_up(lambda config: ingest.start_ingest(stream_df, store, config))
    assert [row.quantity_sold for row in store.read("sales").collect()] == [9]


def test_batch_lists_each_table_once_and_logs_short_series(
    spark, tmp_path, store, catch_up, monkeypatch, caplog
):
    call_counts = Counter()
    list_writes = Table._list_writes

    def list_writes_spy(table: Table) -> list:
        call_counts[table.path] += 1
        return list_writes(table)

    monkeypatch.setattr(Table, "_list_writes", list_writes_spy)
    write_file(
        tmp_path / "in" / "1.csv",
        CSV_HEADER + make_csv_line("I-1", "1/5/2019").replace("10.5", ""),
    )
    stream_df = ingest.read_csv_stream(spark, str(tmp_path / "in"))
    catch_up(
        lambda config: ingest.start_ingest(
            stream_df, store, config, refresh_forecasts=True
        )
    )

    assert set(call_counts.values()) == {1}
    assert "Sales cover 0 days" in caplog.text and "Skipped 1 products" in caplog.text


def test_each_stock_alert_is_raised_once_across_restarts(
    spark, tmp_path, store, catch_up
):
    schema = "branch string, product_line string, on_hand long, reorder_point long"
    opening_stock_df = spark.createDataFrame([("A", "Food", 10, 6)], schema)

    def start_stream(config):
        stream_df = ingest.read_csv_stream(spark, str(tmp_path / "in"))
        return stock_alerts.start_stock_alerts(
            stream_df, opening_stock_df, store, config
        )

    sales_by_file = {
        "1.csv": {"a": 4, "b": 1},
        "2.csv": {"a": 4, "c": 2, "d": 3, "e": 9},
    }
    for file_name, sales in sales_by_file.items():
        lines = [
            make_csv_line(invoice_id, "1/5/2019", units)
            for invoice_id, units in sales.items()
        ]
        write_file(tmp_path / "in" / file_name, CSV_HEADER + "".join(lines))
        catch_up(start_stream, replay=True)

    alerts_df = (
        store.derived("stock_alerts").read().select("level", "invoice_id", "balance")
    )
    assert sorted(alerts_df.collect()) == [("low", "b", 5), ("stockout", "d", 0)]
    assert store.derived("stock_balances").read().first().balance == -9


def test_running_sum_is_computed_only_for_branch_lines_with_alerts(
    spark, tmp_path, store, catch_up, monkeypatch
):
    processed_lines = []
    with_running_sum = stock_alerts.with_running_sum

    def running_sum_spy(df, *args):
        processed_lines.extend(row.product_line for row in df.collect())
        return with_running_sum(df, *args)

    monkeypatch.setattr(stock_alerts, "with_running_sum", running_sum_spy)
    schema = "branch string, product_line string, on_hand long, reorder_point long"
    opening_stock_df = spark.createDataFrame([("A", "Food", 10, 6)], schema)
    sales_df = create_feed_df(
        spark, {"invoice_id": "a"}, {"invoice_id": "b", "product_line": "Toys"}
    )
    sales_df.write.parquet(str(tmp_path / "in"))
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), FEED_SCHEMA)
    catch_up(
        lambda config: stock_alerts.start_stock_alerts(
            stream_df, opening_stock_df, store, config
        )
    )

    alerts_df = (
        store.derived("stock_alerts").read().select("level", "invoice_id", "balance")
    )
    assert sorted(alerts_df.collect()) == [("low", "b", -1), ("stockout", "b", -1)]
    assert processed_lines == ["Toys"]


def test_daily_sales_track_appends_and_restate_earlier_days(spark, store, catch_up):
    def start_stream(config):
        return dashboards.start_daily_sales(
            read_append_stream(store, "sales"), store.derived("daily"), config
        )

    for totals, replay in (([1.0, 2.0, None], False), ([10.0], True)):
        store.table("sales").append(create_sales_df(spark, totals))
        catch_up(start_stream, replay)
        assert_same_rows(
            store.derived("daily").read(), daily_revenue(store.read("sales"))
        )


def test_each_sale_falls_in_seven_rolling_windows(spark, store, catch_up):
    windows_table = store.derived("windows")
    for totals in ([1.0], [None, 10.0]):
        store.table("sales").append(create_sales_df(spark, totals))
        catch_up(
            lambda config: dashboards.start_rolling_sales(
                read_append_stream(store, "sales"), windows_table, config
            )
        )

    rows = windows_table.read().orderBy("first_day").collect()
    assert [row.revenue for row in rows] == [1.0, *[11.0] * 6, 10.0]
    assert (rows[0].last_day, sum(row.row_count for row in rows)) == (START_DATE, 21)


def test_stream_join_buffers_inventory_until_sale_arrives_and_matches_once(
    spark, store, catch_up
):
    levels_table = store.derived("levels")

    def start_stream(config):
        streams = read_append_stream(store, "inventory"), read_append_stream(
            store, "sales"
        )
        return dashboards.start_stock_levels(*streams, levels_table, config)

    store.table("inventory").append(create_inventory_df(spark, tea=[1, 20]))
    store.table("sales").append(create_sales_df(spark, [1.0]))
    catch_up(start_stream)
    assert levels_table.read().collect() == [("A", "tea", 1, 1, START_DATE)]

    store.table("inventory").append(create_inventory_df(spark, tea=[300]))
    store.table("sales").append(create_sales_df(spark, [1.0, 1.0]))
    catch_up(start_stream, replay=True)
    assert levels_table.read().collect() == [("A", "tea", 321, 3, date(2019, 1, 8))]


def test_feed_monitor_detects_duplicate_ids_across_restarts(
    spark, tmp_path, store, catch_up
):
    input_dir = str(tmp_path / "in")
    monitor_table = store.derived("monitor")

    def start_stream(config):
        stream_df = read_parquet_stream(spark, input_dir, FEED_SCHEMA)
        return monitoring.start_feed_monitor(stream_df, monitor_table, config)

    rows = [
        {"invoice_id": "a", "quantity": "-1"},
        {},
        {"invoice_id": "a"},
        {"invoice_id": "b"},
        {},
    ]
    for predicate, replay in (("row_id < 2", False), ("row_id >= 2", True)):
        create_feed_df(spark, *rows).filter(predicate).write.parquet(
            input_dir, mode="append"
        )
        catch_up(start_stream, replay)
    assert monitor_table.read().collect() == [(date(2019, 1, 8), "A", 5, 2, 1, 0, 1, 1)]


def test_late_invoices_for_closed_day_are_recorded_separately(
    spark, tmp_path, store, catch_up
):
    input_dir = str(tmp_path / "in")
    days_table = store.derived("days")
    late_table = store.derived("late")

    def start_stream(config):
        stream_df = read_parquet_stream(spark, input_dir, FEED_SCHEMA)
        return monitoring.start_day_closing(stream_df, days_table, late_table, config)

    just_in_time = datetime(2019, 2, 6, 23, 59)
    too_late = datetime(2019, 2, 7)
    arrivals = [("a", just_in_time), ("a", too_late), (None, too_late)]
    feed_df = create_feed_df(
        spark,
        *[{"invoice_id": invoice_id, "received_at": ts} for invoice_id, ts in arrivals],
    )

    feed_df.filter("row_id = 0").write.parquet(input_dir)
    catch_up(start_stream)
    assert monitoring.closing_figures(days_table).collect() == [
        (START_DATE, 1, 2.1, 0, 0.0, False)
    ]

    feed_df.filter("row_id > 0").write.parquet(input_dir, mode="append")
    catch_up(start_stream, replay=True)
    assert monitoring.closing_figures(days_table).collect() == [
        (START_DATE, 1, 2.1, 1, 2.1, True)
    ]
    assert [row.invoice_id for row in late_table.read().collect()] == ["Unknown"]


def test_merge_rejects_new_checkpoint_for_existing_table(spark, store):
    totals_table = store.derived("totals")
    totals_table.replace(spark.range(1), progress=5)
    with pytest.raises(RuntimeError, match="does not belong"):
        make_merge_handler(totals_table, lambda batch_df, existing_df: batch_df)(
            spark.range(1), 0
        )
