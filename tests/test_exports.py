"""Tests for views and CSV exports, using Python's csv module to check interoperability."""

import csv
import math
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import list_paths_recursively, create_sales_df, table
from tillcast.errors import UnknownTableError, UnusableInputError
from tillcast.operators.publishing import labels_of, add_row_numbers
from tillcast.plans import exports
from tillcast.schemas import TABLE_SCHEMAS
from tillcast.session import overridden

# Synthetic values: all 1-3 character sequences of characters that CSV writers and readers mishandle.
EDGE_CASE_TEXTS = [
    "".join(chars) for n in (1, 2, 3) for chars in product('a ,"\n\r\\#\t\0', repeat=n)
]
EDGE_CASE_TEXTS += ["NA", "null", "\ufeff", "😀", "x" * 100_000]


def read_csv_parts(directory: Path) -> list[list[list[str]]]:
    parts = []
    for path in directory.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts


def test_export_round_trips_edge_case_strings(spark, tmp_path, store):
    rows = [
        {"invoice_id": text, "city": text, "customer_type": text}
        for text in EDGE_CASE_TEXTS
    ]
    store.table("sales").append(table(spark, "sales", rows))

    assert_same_rows(
        exports.export_table(store, "sales", str(tmp_path)), store.read("sales")
    )
    parts = read_csv_parts(tmp_path / "sales_data.csv")
    assert all(part[0] == TABLE_SCHEMAS["sales"].names for part in parts)
    records = sorted(record for part in parts for record in part[1:])
    assert records == sorted(
        [text, "", "", "", "", "", text, text] for text in EDGE_CASE_TEXTS
    )


def test_export_overwrites_previous_output_and_round_trips_numbers_and_dates(
    spark, tmp_path
):
    totals = [math.nan, math.inf, -math.inf, 5e-324, 1.7e308, 0.1 + 0.2]
    rows = [{"total_sale": total, "sale_date": date(1678, 1, 1)} for total in totals]
    sales_df = table(spark, "sales", [*rows, {"quantity_sold": -(2**63)}, {}])

    exports.export(create_sales_df(spark, [1.0]), str(tmp_path), "out.csv")
    assert_same_rows(exports.export(sales_df, str(tmp_path), "out.csv"), sales_df)


def test_failed_export_preserves_previous_output(spark, tmp_path):
    sales_df = create_sales_df(spark, [1.0])
    previous_export_df = exports.export(sales_df, str(tmp_path), "out.csv")
    failing_df = sales_df.selectExpr("string(raise_error('made-up failure')) AS city")
    with pytest.raises(Exception, match="made-up failure"):
        exports.export(failing_df, str(tmp_path), "out.csv")
    assert_same_rows(previous_export_df, sales_df)


def test_views_use_display_labels_and_export_rejects_unknown_tables(tmp_path, store):
    assert labels_of(exports.view_table(store, "sales"))[:2] == [
        "Invoice_id",
        "Sale_date",
    ]
    view_df = exports.export_forecast_view(store, "forecast_inventory", str(tmp_path))
    assert labels_of(view_df) == ["Forecast Month", "Predicted Inventory"]
    with pytest.raises(UnknownTableError):
        exports.export_table(store, "customers", str(tmp_path))


def test_forecast_export_requires_sales_and_does_not_modify_store(
    spark, tmp_path, store
):
    with pytest.raises(UnusableInputError, match="empty"):
        exports.export_fresh_forecasts(store, str(tmp_path))
    store.table("sales").append(create_sales_df(spark, [1.0] * 24))
    paths_before = list_paths_recursively(store.root)

    exported_dfs = exports.export_fresh_forecasts(store, str(tmp_path))
    assert [df.count() for df in exported_dfs] == [12, 0]
    assert list_paths_recursively(store.root) == paths_before


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id * 37 % 1000 + 1 AS place")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, "place")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("row_no = place").count() == 1000
