"""End-to-end CLI tests, from CSV ingestion to exports."""

from tests.support.compare import assert_same_rows, records
from tests.support.rows import (
    SAMPLE_CSV,
    CSV_HEADER,
    counts,
    make_csv_line,
    create_feed_df,
    create_df,
    table,
    write_file,
)
from tillcast.cli import main
from tillcast.queries import sql
from tillcast.schemas import LOTS_SCHEMA, OFFERS_SCHEMA, TABLE_SCHEMAS
from tillcast.session import overridden
from tillcast.sources.database import Database

MARCH_CSV = CSV_HEADER + "".join(
    make_csv_line(f"M-{day}", f"3/{day}/2019", day % 5) for day in range(1, 31)
)


def run_cli(command: str, **options: object) -> int:
    return main([command, *[f"--{name}={value}" for name, value in options.items()]])


def test_run_writes_all_outputs_even_without_new_rows(spark, tmp_path, store):
    source = tmp_path / "in"
    write_file(source / "1.csv", SAMPLE_CSV)
    write_file(source / "2.csv", MARCH_CSV)

    def read_export(output_dir: str, name: str) -> list[dict]:
        return records(spark.read.csv(str(tmp_path / output_dir / name), header=True))

    for output_dir in ("first", "again"):
        assert (
            run_cli(
                "run", source=source, store=store.root, output=tmp_path / output_dir
            )
            == 0
        )
        assert counts(store) == [35, 35, 35]
    for name, expected_count in {
        "invalid_dates": 2,
        "forecasts": 12,
        "store_snapshot": 105,
    }.items():
        assert len(read_export("first", f"{name}.csv")) == expected_count
        assert_same_rows(
            read_export("again", f"{name}.csv"), read_export("first", f"{name}.csv")
        )


def test_unusable_input_exits_with_error_message(spark, tmp_path, store, caplog):
    assert (
        run_cli(
            "load", source=write_file(tmp_path / "in.csv", CSV_HEADER), store=store.root
        )
        == 1
    )
    assert "The batch has no rows." in caplog.text


def test_cleaning_accounts_for_every_row(spark, tmp_path):
    run_cli(
        "clean", source=write_file(tmp_path / "in.csv", SAMPLE_CSV), output=tmp_path
    )
    row_counts = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("cleaned", "rejected")
    ]
    assert row_counts == [5, 8]


def test_load_upsert_and_publish_workflow(spark, tmp_path, store, capsys):
    common_options = {"store": store.root}
    output_dir = tmp_path / "out"
    correction_csv = CSV_HEADER + make_csv_line("I-01", "1/5/2019", quantity=77)
    run_cli(
        "backfill", source=write_file(tmp_path / "a.csv", SAMPLE_CSV), **common_options
    )
    run_cli(
        "load-uploads",
        source=write_file(tmp_path / "b.csv", MARCH_CSV),
        **common_options,
    )
    run_cli(
        "upsert",
        source=write_file(tmp_path / "c.csv", correction_csv),
        **common_options,
    )
    run_cli("repair", **common_options)
    run_cli("compact", **common_options)
    assert counts(store) == [35, 35, 35]
    assert store.read("sales").filter("invoice_id = 'I-01'").first().quantity_sold == 77

    run_cli("forecast", output=output_dir, **common_options)
    run_cli("refresh", output=output_dir, **common_options)
    run_cli("export", table="forecast_sales", output=output_dir, **common_options)
    export_path = output_dir / "forecast_sales_data.csv"
    assert (
        run_cli(
            "import-csv", table="forecast_sales", source=export_path, **common_options
        )
        == 0
    )
    run_cli("view", table="forecast_inventory", **common_options)
    assert "Product_name" in capsys.readouterr().out
    assert sorted(path.stem for path in output_dir.iterdir()) == [
        "forecast_sales",
        "forecast_sales_data",
        "forecasts",
        "inventory_forecast",
        "sales_forecast",
    ]


def test_streams_process_available_data_and_terminate(spark, tmp_path, store):
    common_options = {"store": store.root, "checkpoint": tmp_path / "checkpoints"}
    write_file(tmp_path / "in" / "1.csv", SAMPLE_CSV)
    create_feed_df(spark, {"invoice_id": "a"}).write.parquet(str(tmp_path / "feed"))

    run_cli("stream-ingest", source=tmp_path / "in", **common_options)
    run_cli("stream-dashboards", **common_options)
    run_cli("stream-monitor", source=tmp_path / "feed", **common_options)
    expected_counts = {
        "daily_sales": 3,
        "stock_levels": 3,
        "feed_monitor": 1,
        "day_totals": 1,
    }
    assert {
        name: store.derived(name).read().count() for name in expected_counts
    } == expected_counts


def test_streamed_invoices_decrement_stock(spark, tmp_path, store):
    write_file(tmp_path / "in" / "1.csv", MARCH_CSV)
    lot = {"branch": "A", "product_line": "Food", "units": 6}
    create_df(spark, LOTS_SCHEMA, [lot]).write.parquet(
        f"{store.root}/stock_on_hand.parquet"
    )
    create_df(spark, OFFERS_SCHEMA, []).write.parquet(
        f"{store.root}/supplier_lead_times.parquet"
    )

    run_cli(
        "stream-stock",
        source=tmp_path / "in",
        store=store.root,
        checkpoint=tmp_path / "progress",
    )
    alerts_df = (
        store.derived("stock_alerts").read().select("level", "invoice_id", "balance")
    )
    # A product line with no sales history has a reorder point of 0, so "stockout" fires before "low".
    assert sorted(alerts_df.collect()) == [("low", "M-4", -4), ("stockout", "M-3", 0)]


def test_database_commands_read_jdbc_url_from_session_config(spark, tmp_path, store):
    source = write_file(tmp_path / "in.csv", SAMPLE_CSV)
    database = Database.embedded(spark)
    assert run_cli("load-database", source=source) == 1
    with overridden(spark, {"spark.tillcast.jdbc.url": database.url}):
        assert run_cli("publish-database", store=store.root) == 0
        assert [run_cli("load-database", source=source) for _run in range(2)] == [0, 0]
    assert [database.read(name).count() for name in TABLE_SCHEMAS] == [5, 5, 5, 0, 2]


def test_view_paginates_all_rows_without_truncating_values(spark, store, capsys):
    invoice_ids = [
        f"invoice {i:02d} of a made-up kind with a long name" for i in range(25)
    ]
    store.table("sales").append(
        table(
            spark, "sales", [{"invoice_id": invoice_id} for invoice_id in invoice_ids]
        )
    )
    for page, expected in enumerate([invoice_ids[:22], invoice_ids[22:], []], start=1):
        run_cli("view", store=store.root, table="sales", page=page, **{"page-rows": 22})
        stdout = capsys.readouterr().out
        assert [
            invoice_id for invoice_id in invoice_ids if invoice_id in stdout
        ] == expected
