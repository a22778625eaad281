"""Data quality reports for reviewing the raw feed before it is loaded.

The feed is a raw batch with an additional `file_id` column and `received_at` timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnull,
    length,
    lit,
    to_date,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tillcast.functions.amounts import unit_sum
from tillcast.functions.parsing import (
    lenient_date,
    read_date,
    read_number,
    read_quantity,
    read_text,
)
from tillcast.operators import cleaning
from tillcast.operators.skew import salted_join
from tillcast.schemas import DATE, INVOICE_FIELDS, NUMBER, RAW_COLUMNS, TEXT, WHOLE


def summarize_date_quality(feed: DataFrame) -> DataFrame:
    """Count the dates per file that are valid, recoverable as ISO dates, missing or malformed."""
    occurrences = col("copies")
    is_valid = read_date("date_text").isNotNull()
    is_missing = read_text("date_text").isNull()
    # Date strings have low cardinality within a file, so aggregate before parsing.
    dates = (
        feed.groupBy("file_id", "date_text")
        .agg(count("*").alias("copies"))
        .withColumns({"date": lenient_date("date_text"), "valid": is_valid})
    )
    return (
        dates.groupBy("file_id")
        .agg(
            F.sum(occurrences).alias("row_count"),
            unit_sum(when(dates.valid, occurrences)).alias("valid_dates"),
            unit_sum(when(dates.date.isNotNull() & ~dates.valid, occurrences)).alias(
                "iso_dates"
            ),
            unit_sum(when(is_missing, occurrences)).alias("missing_dates"),
            unit_sum(when(dates.date.isNull() & ~is_missing, occurrences)).alias(
                "broken_dates"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumns(
            {"strict_ok": col("broken_dates") == 0, "usable": col("valid_dates") > 0}
        )
    )


def find_recoverable_dates(raw_df: DataFrame) -> DataFrame:
    """Return the rows rejected for an invalid date, with a leniently parsed `recovered_date`."""
    rejected_df = cleaning.invalid_dates(cleaning.deduplicate_and_validate(raw_df))
    return rejected_df.withColumn("recovered_date", lenient_date("date_text"))


def find_duplicate_files(feed: DataFrame) -> DataFrame:
    """Find files with the same records, in any order, as an earlier file (`first_file_id`).

    Files are compared by row count and the sum of their 64-bit row hashes. Both use partial
    aggregation, so no file is sorted or shuffled into a single task.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [column for name in RAW_COLUMNS for column in (isnull(name), name)]
    first_file_id = F.min("file_id").over(
        Window.partitionBy("row_count", "fingerprint")
    )
    return (
        cleaning.conform_schema(feed)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(xxhash64(*hash_inputs).cast("decimal(28, 0)")).alias("fingerprint"),
        )
        .select("file_id", first_file_id.alias("first_file_id"), "row_count")
        .filter("file_id > first_file_id")
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each invoice field.

    Reports missing, unparseable and distinct value counts, maximum length and numeric range.
    """
    text, occurrences = col("text"), col("copies")

    def has_type(data_type: DataType) -> Column:
        return col("column_name").isin(
            [f.raw_name for f in INVOICE_FIELDS if f.kind == data_type]
        )

    # Parse each distinct string once. Zero-count placeholders list every field for an empty feed.
    placeholders = feed.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RAW_COLUMNS))).alias("column_name"), lit(0).alias("copies")
    )
    value_counts = (
        cleaning.conform_schema(feed)
        .unpivot([], list(RAW_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("copies"))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("text", read_text("text"))
        .withColumn(
            "value",
            when(has_type(NUMBER), read_number("text")).when(
                has_type(WHOLE), read_quantity("text")
            ),
        )
    )
    is_parseable = (
        has_type(TEXT)
        | col("value").isNotNull()
        | (has_type(DATE) & read_date("text").isNotNull())
    )
    return value_counts.groupBy("column_name").agg(
        unit_sum(when(text.isNull(), occurrences)).alias("missing_count"),
        unit_sum(when(text.isNotNull() & ~is_parseable, occurrences)).alias(
            "unreadable_count"
        ),
        count(text).alias("distinct_count"),
        F.max(length(text)).cast("bigint").alias("max_length"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def summarize_duplicate_invoices(feed: DataFrame) -> DataFrame:
    """Summarize how the rows of each duplicate invoice id differ.

    `loses_valid_row` flags ids where deduplication keeps an invalid first row over a valid one.
    """
    value_columns = [read_text(name) for name in RAW_COLUMNS if name != "invoice_id"]
    normalized_df = cleaning.normalize_invoice_id(cleaning.conform_schema(feed))
    duplicate_ids = cleaning.find_duplicate_ids(feed)
    duplicates = salted_join(
        normalized_df, duplicate_ids, "invoice_id", "left_semi", counted_in="id_rows"
    ).select(
        "invoice_id",
        "file_id",
        "row_id",
        array(*value_columns).alias("contents"),
        when(cleaning.raw_rejection_reason().isNull(), col("row_id")).alias(
            "usable_row_id"
        ),
    )
    loses_valid_row = col("first_usable_row_id") > col("first_row_id")
    return (
        duplicates.groupBy("invoice_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("file_id").alias("file_count"),
            count_distinct("contents").alias("versions"),
            F.min("row_id").alias("first_row_id"),
            F.min("usable_row_id").alias("first_usable_row_id"),
        )
        .withColumn("loses_valid_row", coalesce(loses_valid_row, lit(False)))
    )


def preview(feed: DataFrame, rows_per_file: int = 5) -> DataFrame:
    """Return the first `rows_per_file` cleaned invoices of each file for manual inspection."""
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("row_id"))
    return (
        cleaning.clean(feed, "file_id")
        .select(
            "file_id", row_number.alias("row_no"), "row_id", "invoice_id", "sale_date"
        )
        .filter(col("row_no") <= rows_per_file)
    )


def summarize_arrival_lags(feed: DataFrame) -> DataFrame:
    """Summarize the arrival lag of cleaned invoices in days, per branch and sale month.

    Exact percentiles come from a lag histogram, to avoid shuffling a branch's invoices to one task.
    """
    keys = ["branch", "month_start"]
    lag, invoice_count = col("lag"), col("count")
    histogram = (
        cleaning.clean(feed)
        .groupBy(
            "branch",
            trunc("sale_date", "month").alias("month_start"),
            datediff(to_date("received_at"), "sale_date").alias("lag"),
        )
        .count()
    )
    running_window = Window.partitionBy(*keys).orderBy(lag)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum(invoice_count).over(running_window) / F.sum(
        invoice_count
    ).over(full_window)
    return (
        histogram.withColumn("covered", cumulative_share)
        .groupBy(*keys)
        .agg(
            F.sum(invoice_count).alias("invoices"),
            (F.sum(lag * invoice_count) / F.sum(invoice_count)).alias("mean_lag_days"),
            F.min(when(col("covered") >= 0.5, lag)).alias("median_lag_days"),
            F.min(when(col("covered") >= 0.95, lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
            unit_sum(when(lag < 0, invoice_count)).alias("future_dated"),
        )
    )
