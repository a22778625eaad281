"""Tests for reading invoice CSVs and importing exports, using deliberately malformed synthetic files."""

import csv
import io
import random
from datetime import date

import pytest

from tests.support import plain_forecasts
from tests.support.compare import assert_same_rows
from tests.support.rows import CSV_HEADER, make_csv_line, table, write_file
from tests.test_exports import EDGE_CASE_TEXTS
from tillcast.errors import InvalidDatesError, UnusableInputError
from tillcast.operators.publishing import union_forecasts
from tillcast.plans import exports, nightly
from tillcast.plans.cleaning import clean_batch
from tillcast.plans.imports import import_download
from tillcast.queries import cleaning, inputs
from tillcast.schemas import HEADERS, RAW_COLUMNS
from tillcast.session import overridden
from tillcast.sources.csv_records import read_file_lines, split_files
from tillcast.sources.deliveries import read_invoice_csv


def to_csv_text(records: list[list], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_records_across_block_boundaries(spark, tmp_path, ending):
    rng = random.Random(ending)
    field_values = [*EDGE_CASE_TEXTS[:-1], "\n" * 700, '",\n' * 300, "x\r\ny"]
    records = [[f"r{n}", *rng.choices(field_values, k=3)] for n in range(400)] + [
        field_values[-4:]
    ]
    text = "\ufeff\n" + to_csv_text(
        [["a", "b\nb", "c", "d"], *records], lineterminator=ending
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        parsed = split_files(
            read_file_lines(spark.read, write_file(tmp_path / "in.csv", text)), ["a"]
        )

    assert [
        row.fields for row in parsed.records().orderBy("line_no").collect()
    ] == records
    assert len(parsed.files.rows.first().blocks) > 30


def test_malformed_records_are_skipped_and_quarantined_once(
    spark, tmp_path, store, caplog
):
    valid_line = make_csv_line("I-1", "1/5/2019").replace("North", "No\rrth")
    extra_field_line = "I-2,A,North,Member,Male,Food,2,1,0.1,2.1,1/5/2019,10:00,Cash,card,2,4.76,0.1,9\n"
    path = write_file(
        tmp_path / "in.csv",
        CSV_HEADER + valid_line + extra_field_line + 'I-3,"A\n' + valid_line,
    )
    for _run in range(2):
        df = read_invoice_csv(spark, path, store.derived("refused"))

    assert df.select("row_id", "invoice_id", "city").collect() == [
        (2, "I-1", "No\rrth")
    ]
    rejected_rows = (
        store.derived("refused").read().select("line_no", "reason").collect()
    )
    assert sorted(rejected_rows) == [
        (3, "too_many_fields"),
        (4, "unclosed_quote"),
        (5, "unclosed_quote"),
    ]
    assert "3 records cannot be loaded" in caplog.text


def test_extra_headers_do_not_collide_with_known_columns(spark, tmp_path):
    text = (
        CSV_HEADER[:-1]
        + ",tax,Total,TOTAL,row_id\n"
        + make_csv_line("I-1", "1/5/2019")[:-1]
        + ",1,2,3,4"
    )
    row = read_invoice_csv(spark, write_file(tmp_path / "in.csv", text)).first()
    assert (row.tax, row.total) == ("", "10.5")
    assert row.extra_fields == ["tax=1", "Total=2", "TOTAL=3", "row_id=4"]


def test_csv_and_table_feeds_produce_same_results(spark, tmp_path, data):
    feed_rows = sorted(data.rows("invoice_feed"), key=lambda row: row["row_id"])
    records = [[row[name] for name in RAW_COLUMNS] for row in feed_rows]
    path = write_file(tmp_path / "feed.csv", to_csv_text([HEADERS, *records]))

    cleaned_df = clean_batch(read_invoice_csv(spark, path)).rows
    expected_df = cleaning.clean_sales(spark, data.path).drop("row_id")
    assert_same_rows(cleaned_df.select(expected_df.columns), expected_df)

    store = inputs.create_scratch_store(spark, data.path)
    nightly.run(path, store, str(tmp_path / "exports"))
    forecasts_df = union_forecasts(
        store.read("forecast_sales"), store.read("forecast_inventory")
    )
    assert_same_rows(forecasts_df, plain_forecasts.load_forecast_export(data))


def test_importing_export_restores_table(spark, tmp_path, store):
    rows = [{"invoice_id": text, "customer_type": text} for text in EDGE_CASE_TEXTS]
    sales_df = table(
        spark,
        "sales",
        [*rows, {"sale_date": date(1678, 1, 1), "total_sale": 1e-30}, {}],
    )
    exports.export(sales_df, str(tmp_path), "sales.csv")

    assert import_download(store, "sales", str(tmp_path / "sales.csv")) == len(rows) + 2
    assert_same_rows(store.read("sales"), sales_df)


def test_invalid_date_or_malformed_record_fails_entire_import(spark, tmp_path, store):
    def import_csv(filename: str, text: str) -> int:
        return import_download(
            store, "forecast_sales", write_file(tmp_path / filename, text)
        )

    valid_csv = (
        "forecast_sales_next_month,forecast_month\n1.5,1/31/2024\n$2,2024-02-29\n3,NA\n"
    )
    assert import_csv("sound.csv", valid_csv) == 3
    with pytest.raises(InvalidDatesError, match="1 of 4 dates .* '2024-02-30'"):
        import_csv("broken.csv", valid_csv + "4,2024-02-30\n")
    with pytest.raises(UnusableInputError, match="malformed"):
        import_csv("long.csv", valid_csv + "4,2024-03-31,extra\n")

    expected = [(date(2024, 1, 31), 1.5), (date(2024, 2, 29), None), (None, 3.0)]
    assert set(store.read("forecast_sales").collect()) == set(expected)
