"""Ingest invoice CSV files, mapping columns to invoice fields using each file's own header."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tillcast.errors import UnusableInputError
from tillcast.functions import csv_text
from tillcast.operators.publishing import add_row_numbers
from tillcast.schemas import REQUIRED_HEADERS
from tillcast.sources import filesystem
from tillcast.sources.csv_records import CsvFiles, read_file_lines, split_files
from tillcast.sources.scratch import stage
from tillcast.sources.store import Table

log = logging.getLogger(__name__)

MISSING_COLUMNS = "missing_columns"

# `row_id` is the zero-based file index times this, plus the record's starting line number.
LINES_PER_FILE = 10**11


def read_invoice_csv(
    spark: SparkSession, path: str, quarantine: Table | None = None
) -> DataFrame:
    """Read a CSV file, directory or glob pattern as a raw batch.

    Headers may differ between files, but the read fails if any file is missing a required header.
    Values are kept as strings, exactly as written. Those under unknown or duplicate headers are
    collected in `extra_fields`. `row_id` orders rows by `file_id` (the path), then by position.

    Records that have more fields than the header or follow an unclosed quote are dropped and
    reported, and are written to the `quarantine` table if one is given.
    """
    for hidden_path in filesystem.hidden_files(spark, path):
        log.warning(
            "Spark does not read files named like %s; rename it to load it.",
            hidden_path,
        )
    csv_files = split_files(read_file_lines(spark.read, path), REQUIRED_HEADERS)
    if invalid_file := csv_files.files.metrics["lacking"]:
        csv_files.discard()
        raise UnusableInputError(
            f"{invalid_file[0]} lacks the required columns {list(invalid_file[1])}."
        )
    quarantine_malformed_records(csv_files, quarantine)
    numbered_files = add_row_numbers(csv_files.files.rows, "file_path")
    return parse_raw_rows(csv_files, numbered_files, col("file_path"), col("row_no"))


def parse_raw_rows(
    csv_files: CsvFiles, manifest: DataFrame, file_id: Column, file_no: Column
) -> DataFrame:
    """Parse the well-formed records of the files in `manifest` into raw rows.

    `file_id` and `file_no` are evaluated against `manifest`.
    """
    mapped_files = manifest.filter("size(lacking) = 0").withColumns(
        {"file_id": file_id, "file_no": file_no, **csv_text.build_header_mapping()}
    )
    row_id = (col("file_no") - 1) * LINES_PER_FILE + col("line_no")
    valid_records = csv_files.records(mapped_files).filter("fault IS NULL")
    return valid_records.select(
        row_id.alias("row_id"), "file_id", *csv_text.map_fields_to_columns()
    )


def quarantine_malformed_records(csv_files: CsvFiles, quarantine: Table | None) -> None:
    """Warn about records that `parse_raw_rows` drops and save each once with its `reason`."""
    reason = when(size("lacking") > 0, MISSING_COLUMNS).otherwise(col("fault"))
    records = csv_files.records().select(
        "file_path", "line_no", reason.alias("reason"), "record"
    )
    rejected = stage(
        records.dropna(subset="reason"), "refused-records", count=F.count("*")
    )
    if count := rejected.metrics["count"]:
        log.warning(
            "%d records cannot be loaded; see %s.", count, (quarantine or rejected).path
        )
        if quarantine is None:
            return
        new_records = (
            rejected.rows.exceptAll(quarantine.read())
            if quarantine.version()
            else rejected.rows
        )
        if not new_records.isEmpty():
            quarantine.append(new_records)
    rejected.discard()
