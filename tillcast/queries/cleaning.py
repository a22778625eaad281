"""Queries that clean the invoice feed and uploads."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import cleaning
from tillcast.queries import inputs
from tillcast.schemas import CLEAN_COLUMNS


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as a single batch, writing rows with invalid dates to a scratch table."""
    batch = cleaning.clean_batch(inputs.read_feed_batch(spark, data_dir))
    inputs.create_scratch_table(spark, "invalid_dates").replace(batch.invalid_dates)
    return batch.rows


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows dropped during cleaning and return them with a rejection reason."""
    quarantine = inputs.create_scratch_table(spark, "rejected_rows")
    return cleaning.quarantine_rejects(
        inputs.read_feed(spark, data_dir), quarantine
    ).select(
        "row_id",
        "file_id",
        "reason",
        "first_row_id",
        "invoice_id",
        "date_text",
        "unit_price",
        "quantity",
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads into one typed DataFrame without cleaning, and report unreadable files."""
    error_table = inputs.create_scratch_table(spark, "unreadable_uploads")
    return cleaning.scan_uploads(inputs.read_uploads(spark, data_dir), error_table)


def clean_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each upload separately. Uploads that yield no rows are quarantined with a reason."""
    quarantine = inputs.create_scratch_table(spark, "quarantined_uploads")
    batch = cleaning.clean_uploads(inputs.read_uploads(spark, data_dir), quarantine)
    return batch.rows.selectExpr(
        "upload_id", "row_id AS record_no", *CLEAN_COLUMNS, "extra_fields"
    )
