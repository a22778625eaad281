"""Tests for cleaning batches and uploads, using deliberately invalid synthetic files."""

import csv
import io

import pytest

from tests.support.rows import (
    SAMPLE_CSV,
    CSV_HEADER,
    make_csv_line,
    create_feed_df,
    create_df,
    write_file,
)
from tillcast.errors import UnusableInputError
from tillcast.operators import upload_checks
from tillcast.plans import cleaning
from tillcast.schemas import RAW_COLUMNS, REQUIRED_HEADERS, UPLOADS_SCHEMA
from tillcast.session import overridden
from tillcast.sources.deliveries import read_invoice_csv
from tillcast.sources.uploads import RECORDS_PER_BLOCK, read_upload_folder

EXPECTED_CLEAN_ROWS = [
    ("I-01", 2),
    ("I-02", 1),
    ("I-08", 0),
    ("I-09", 2),
    ("Unknown", 4),
]


def clean_csv_text(spark, tmp_path, text: str) -> cleaning.CleanedBatch:
    return cleaning.clean_batch(
        read_invoice_csv(spark, write_file(tmp_path / "in.csv", text))
    )


def collect_quantities(df) -> list[tuple]:
    return sorted(df.select("invoice_id", "quantity").collect())


def test_cleans_batch_and_reports_invalid_dates(spark, tmp_path, caplog):
    batch = clean_csv_text(spark, tmp_path, SAMPLE_CSV)

    assert collect_quantities(batch.rows) == EXPECTED_CLEAN_ROWS
    assert (batch.row_count, batch.invalid_date_count) == (5, 2)
    invalid_rows = batch.invalid_dates.select("invoice_id", "date_text").collect()
    assert sorted(invalid_rows) == [("I-03", "2/30/2019"), ("I-04", "2019-01-05")]
    assert "2 rows have invalid dates" in caplog.text


def test_maps_columns_by_header_and_preserves_extra_columns(spark, tmp_path):
    buffer = io.StringIO()
    for i, record in enumerate(csv.reader(io.StringIO(SAMPLE_CSV))):
        csv.writer(buffer).writerow([*reversed(record[:-1]), "7" if i else "Till no."])
    df = clean_csv_text(spark, tmp_path, "\ufeff" + buffer.getvalue()).rows

    assert collect_quantities(df) == EXPECTED_CLEAN_ROWS
    assert {(*row.extra_fields, row.rating) for row in df.collect()} == {
        ("Till no.=7", None)
    }
    assert df.filter("gross_income IS NULL").isEmpty()


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("", "has no rows"),
        (CSV_HEADER, "has no rows"),
        (
            CSV_HEADER + make_csv_line("I-1", "1/5/2019", quantity=-1),
            "no row that survives",
        ),
        *[
            (SAMPLE_CSV.replace(header, "Other", 1), header)
            for header in REQUIRED_HEADERS
        ],
    ],
    ids=["empty", "header only", "no survivor", *REQUIRED_HEADERS],
)
def test_unusable_batch_raises_error(spark, tmp_path, text, complaint):
    with pytest.raises(UnusableInputError, match=complaint):
        clean_csv_text(spark, tmp_path, text)


def test_dry_run_applies_same_validation(spark):
    with pytest.raises(UnusableInputError, match="no row that survives"):
        cleaning.clean_without_writing(create_feed_df(spark, {"date_text": "soon"}))


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write_file(tmp_path / "a.csv", CSV_HEADER + make_csv_line("I-1", "1/5/2019"))
    swapped_header = CSV_HEADER.replace("Branch,City", "City,Branch")
    write_file(tmp_path / "b.csv", swapped_header + make_csv_line("I-2", "1/5/2019"))
    df = cleaning.clean_batch(read_invoice_csv(spark, str(tmp_path))).rows
    assert sorted(df.select("invoice_id", "branch").collect()) == [
        ("I-1", "A"),
        ("I-2", "North"),
    ]


@pytest.mark.parametrize("line", ["Home, garden", "Home\ngarden"])
def test_deduplication_keeps_first_row_across_files_and_splits(spark, tmp_path, line):
    for filename, indices in {"a.csv": range(300), "b.csv": range(300, 900)}.items():
        records = [make_csv_line(f"I-{i % 350:03d}", "1/5/2019", i) for i in indices]
        write_file(
            tmp_path / filename,
            CSV_HEADER + "".join(records).replace("Food", f'"{line}"'),
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = cleaning.clean_batch(read_invoice_csv(spark, str(tmp_path))).rows

    assert collect_quantities(df) == [(f"I-{i:03d}", i) for i in range(350)]
    assert df.select("product_line").distinct().collect() == [(line,)]
    assert dict(df.dtypes)["row_id"] == "bigint"


def test_quarantines_all_rejected_rows_with_raw_columns(spark, tmp_path, store):
    raw_df = read_invoice_csv(spark, write_file(tmp_path / "in.csv", SAMPLE_CSV))
    rejected_df = cleaning.quarantine_rejects(raw_df, store.derived("rejects"))

    assert set(RAW_COLUMNS) <= set(rejected_df.columns)
    assert [
        (row.invoice_id, row.reason) for row in rejected_df.orderBy("row_id").collect()
    ] == [
        ("I-01", "repeated"),
        ("I-03", "invalid_date"),
        ("I-03", "repeated"),
        ("I-04", "invalid_date"),
        ("NA", "repeated"),
        ("I-05", "invalid_price"),
        ("I-06", "invalid_quantity"),
        ("I-07", "invalid_price"),
    ]


def test_quarantines_invalid_uploads_without_blocking_valid_files(
    spark, tmp_path, store
):
    files = {
        "till one é.csv": "\ufeff" + SAMPLE_CSV,
        "empty": "",
        "malformed": SAMPLE_CSV + "," * 17,
        "missing_columns": SAMPLE_CSV.replace("Date", "Day"),
        "no_valid_dates": CSV_HEADER + make_csv_line("I-1", "soon"),
        "no_valid_rows": CSV_HEADER
        + make_csv_line("I-1", "soon")
        + make_csv_line("I-1", "1/5/2019"),
    }
    for name, text in files.items():
        write_file(tmp_path / "in" / name, text)
    write_file(tmp_path / "in" / "_x.csv", SAMPLE_CSV)
    uploads = read_upload_folder(spark, str(tmp_path / "in"))
    hidden_entry = ("_x.csv", "hidden")

    def collect_reasons(table) -> list[tuple]:
        rows = table.read().collect()
        return sorted((row.upload_id.rpartition("/")[2], row.reason) for row in rows)

    quarantine_table = store.derived("quarantine")
    unreadable_table = store.derived("unreadable")
    for _run in range(2):
        assert (
            collect_quantities(cleaning.clean_uploads(uploads, quarantine_table).rows)
            == EXPECTED_CLEAN_ROWS
        )
        assert collect_reasons(quarantine_table) == [
            hidden_entry,
            *[(name, name) for name in list(files)[1:]],
        ]
    assert cleaning.scan_uploads(uploads, unreadable_table).count() == 13 + 13 + 1 + 2
    assert collect_reasons(unreadable_table) == [
        hidden_entry,
        ("empty", "empty"),
        ("malformed", "malformed"),
    ]


def test_large_upload_records_are_numbered_across_blocks(spark):
    num_records = 2 * RECORDS_PER_BLOCK + 1
    text = CSV_HEADER + "".join(
        make_csv_line("I-1", "1/5/2019", i + 1) for i in range(num_records)
    )
    df = upload_checks.parse_uploads(
        create_df(spark, UPLOADS_SCHEMA, [{"upload_id": 1, "csv_text": text}])
    )

    assert df.filter("record_no = quantity").count() == df.count() == num_records
