"""Cleaning jobs that apply the `operators.cleaning` rules once, with validation and reporting."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tillcast.errors import UnusableInputError
from tillcast.operators import cleaning, upload_checks
from tillcast.operators.marks import POSITION, RowBitmaps, with_positions
from tillcast.sources.scratch import ScratchResource, StagedResult, stage
from tillcast.sources.store import Table

log = logging.getLogger(__name__)

_SURVIVOR, _BAD_DATE = "_survivor", "_bad_date"


@dataclass(frozen=True)
class CleanedBatch(ScratchResource):
    """A staged batch after cleaning.

    `typed` holds all parsed rows, and `verdicts` holds validation bitmaps for the first row per id.
    `file_key`, if set, is the column that identifies separately cleaned files.
    """

    typed: StagedResult
    verdicts: RowBitmaps
    file_key: str | None

    @property
    def rows(self) -> DataFrame:
        """The cleaned invoices."""
        return self.positioned_rows.drop(POSITION)

    @property
    def positioned_rows(self) -> DataFrame:
        """The cleaned invoices, with the `POSITION` column used by row bitmaps."""
        return cleaning.select_valid_invoices(
            self.verdicts.select(self.typed.rows, _SURVIVOR)
        )

    @property
    def row_count(self) -> int:
        """The number of cleaned invoices."""
        return self.verdicts.count(_SURVIVOR)

    @property
    def invalid_dates(self) -> DataFrame:
        """The rows rejected for an invalid date, with the raw date string."""
        return cleaning.invalid_dates(self.verdicts.select(self.typed.rows, _BAD_DATE))

    @property
    def invalid_date_count(self) -> int:
        """The number of rows rejected for an invalid date."""
        return self.verdicts.count(_BAD_DATE)

    def rows_per_file(self) -> DataFrame:
        """Return the `clean_rows` count per file, including 0 for files with no valid rows."""
        flagged_df = self.verdicts.attach(self.typed.rows, _SURVIVOR)
        return flagged_df.groupBy(self.file_key).agg(
            count_if(_SURVIVOR).alias("clean_rows")
        )

    def discard(self) -> None:
        """Release the staged rows and their bitmaps."""
        self.typed.discard()
        self.verdicts.discard()


def clean_batch(raw_df: DataFrame) -> CleanedBatch:
    """Clean raw rows as one batch, raising if it is empty, lacks a column or has no valid rows."""
    batch = _clean(raw_df, None)
    if batch.row_count == 0:
        batch.discard()
        raise _unusable_batch_error(raw_df)
    return batch


def clean_files(raw_df: DataFrame, file_key: str = "file_id") -> CleanedBatch:
    """Clean each file independently. A file with no valid rows does not raise an error."""
    return _clean(raw_df, file_key)


def clean_without_writing(raw_df: DataFrame) -> DataFrame:
    """Dry-run `clean_batch`: apply the same checks and return the same rows without staging."""
    cleaned_df = cleaning.clean(raw_df)
    # Deduplication always keeps the first row, so if it is valid, skip the full emptiness check.
    first_row_df = cleaning.conform_schema(raw_df).orderBy("row_id").limit(1)
    if (
        first_row_df.filter(cleaning.raw_rejection_reason().isNull()).isEmpty()
        and cleaned_df.isEmpty()
    ):
        raise _unusable_batch_error(raw_df)
    return cleaned_df


def _clean(raw_df: DataFrame, file_key: str | None) -> CleanedBatch:
    parsed_df = with_positions(
        cleaning.parse_and_validate(cleaning.conform_schema(raw_df))
    )
    staged = stage(parsed_df, "typed", codec="zstd")
    conditions = {
        _SURVIVOR: isnull("fault"),
        _BAD_DATE: col("fault") == cleaning.INVALID_DATE,
    }
    bitmaps = RowBitmaps.of(
        cleaning.deduplicate_invoices(staged.rows, file_key), **conditions
    )
    batch = CleanedBatch(staged, bitmaps, file_key)
    if batch.invalid_date_count:
        [example] = batch.invalid_dates.agg(F.max("date_text")).first()
        log.warning(
            "%d rows have invalid dates, like %r.", batch.invalid_date_count, example
        )
    return batch


def _unusable_batch_error(raw_df: DataFrame) -> UnusableInputError:
    reason = "has no rows" if raw_df.isEmpty() else "has no row that survives cleaning"
    return UnusableInputError(f"The batch {reason}.")


def quarantine_rejects(raw_df: DataFrame, quarantine: Table) -> DataFrame:
    """Overwrite `quarantine` with the rejected rows (raw fields and reason), and return them."""
    quarantine.replace(cleaning.get_rejected_rows(raw_df))
    return quarantine.read()


def report_files(files_df: DataFrame, key: str, report_table: Table) -> None:
    """Append rejected files to a report table, skipping those already reported."""
    if report_table.version():
        files_df = files_df.join(report_table.read().select(key), key, "left_anti")
    with stage(files_df, "problem-files", count=count("*")) as staged:
        if staged.metrics["count"]:
            report_table.append(staged.rows)
            log.warning(
                "%d files gave no rows; see %s.",
                staged.metrics["count"],
                report_table.path,
            )


def scan_uploads(uploads_df: DataFrame, report_table: Table) -> DataFrame:
    """Parse uploads into typed records without cleaning them, and report unreadable files."""
    parsed_df = stage(upload_checks.parse_uploads(uploads_df), "scanned-uploads").rows
    report_files(
        upload_checks.find_unreadable_files(parsed_df), "upload_id", report_table
    )
    return parsed_df.dropna(subset="record_no").drop("fault")


def clean_uploads(uploads_df: DataFrame, quarantine: Table) -> CleanedBatch:
    """Clean each upload independently, and quarantine those without valid rows with a reason."""
    batch = clean_files(upload_checks.to_raw_batch(uploads_df), "upload_id")
    accepted_df = batch.rows.select("upload_id").distinct()
    with stage(
        uploads_df.join(accepted_df, "upload_id", "left_anti"), "refused"
    ) as rejected:
        reasons_df = upload_checks.verdicts(rejected.rows).selectExpr(
            "upload_id", "verdict AS reason"
        )
        report_files(
            rejected.rows.join(reasons_df, "upload_id"), "upload_id", quarantine
        )
    return batch
