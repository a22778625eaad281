"""Data quality reports for the feed, the uploads and the store."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import feed_checks, store_checks, upload_checks
from tillcast.queries import inputs
from tillcast.schemas import INVOICE_TABLES


def repeated_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate invoice IDs in the feed and whether their records conflict."""
    return feed_checks.summarize_duplicate_invoices(inputs.read_feed(spark, data_dir))


def date_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, recoverable, missing and unparseable dates per feed file."""
    return feed_checks.summarize_date_quality(inputs.read_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, unparseable and distinct values, length and range."""
    return feed_checks.profile_columns(inputs.read_feed(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned invoices from each feed file."""
    return feed_checks.preview(inputs.read_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice arrival lag per branch and month."""
    return feed_checks.summarize_arrival_lags(inputs.read_feed(spark, data_dir))


def invalid_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices rejected for invalid dates, showing which dates are recoverable."""
    return feed_checks.find_recoverable_dates(inputs.read_feed_batch(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files whose records exactly duplicate those of an earlier file."""
    return feed_checks.find_duplicate_files(inputs.read_feed(spark, data_dir))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-load validation result for each upload."""
    return upload_checks.verdicts(inputs.read_uploads(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the uploads' header layouts and how each maps to the standard column names."""
    return upload_checks.summarize_header_layouts(inputs.read_uploads(spark, data_dir))


def amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoices with an inconsistent cost, tax or total."""
    return store_checks.find_amount_mismatches(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that do not reconcile across products, sales and inventory."""
    tables = {
        name: inputs.read_stored_table(spark, data_dir, name) for name in INVOICE_TABLES
    }
    return store_checks.find_table_mismatches(tables)


def unrealistic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices and quantities that are outliers within their product line."""
    return store_checks.find_outliers(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of branches, cities and product lines to their canonical names."""
    return store_checks.find_name_variants(
        inputs.read_stored_table(spark, data_dir, "products")
    )
