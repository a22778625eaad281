"""Parse, validate and profile each uploaded file independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    transform,
    when,
)

from tillcast.functions import csv_text
from tillcast.functions.parsing import read_date
from tillcast.operators import cleaning
from tillcast.schemas import CLEAN_COLUMNS, HEADERS
from tillcast.sources.uploads import parse_raw_records, split_uploads


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse well-formed files into typed, uncleaned records, each with its file's `fault`.

    A file that yields no records produces one row with a null `record_no`.
    """
    files_df = split_uploads(uploads_df)
    files_df = files_df.withColumn(
        "records", when(col("long_records") == 0, col("records"))
    )
    return cleaning.typed(parse_raw_records(files_df, "fault").drop("extra_fields"))


def find_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return files with no records from `parse_uploads`, as 'hidden', 'empty' or 'malformed'."""
    return parsed_df.filter("record_no IS NULL").select(
        "upload_id", col("fault").alias("reason")
    )


def to_raw_batch(uploads_df: DataFrame) -> DataFrame:
    """Return the raw records of structurally valid files, with the record number as `row_id`."""
    records_df = parse_raw_records(split_uploads(uploads_df).filter("fault IS NULL"))
    return records_df.withColumnRenamed("record_no", "row_id")


def verdicts(uploads_df: DataFrame) -> DataFrame:
    """Return one validation result per upload: whether it can be loaded and, if not, why.

    `verdict` is the first match among 'hidden', 'empty', 'malformed', 'missing_columns',
    'no_valid_dates', 'no_valid_rows' and 'ok'.
    """
    stat_cols = ["record_count", "short_records", "long_records", "missing_columns"]
    files_df = split_uploads(uploads_df).withColumn(
        "records", expr("if(fault IS NULL, records, NULL)")
    )
    content_status = (
        when(~col("dated"), "no_valid_dates")
        .when(col("clean_rows") == 0, "no_valid_rows")
        .otherwise("ok")
    )
    status = coalesce("fault", content_status).alias("verdict")
    return (
        cleaning.normalize_invoice_id(parse_raw_records(files_df, "fault", *stat_cols))
        .groupBy("upload_id", "fault", *stat_cols, "invoice_id")
        .agg(
            min_by(cleaning.raw_rejection_reason().isNull(), "record_no").alias(
                "survives"
            ),
            bool_or(read_date("date_text").isNotNull()).alias("dated"),
        )
        .groupBy("upload_id", "fault", *stat_cols)
        .agg(count_if("survives").alias("clean_rows"), bool_or("dated").alias("dated"))
        .select("upload_id", status, *stat_cols, "clean_rows")
    )


def summarize_header_layouts(uploads_df: DataFrame) -> DataFrame:
    """Return one row per distinct header layout, with its mapping to the standard column names."""

    def get_standard_name(header: Column, index: Column) -> Column:
        field_index = array_position("positions", index).cast("int") - 1
        return coalesce(get(lit(list(CLEAN_COLUMNS)), field_index), header)

    unknown_headers = transform(
        csv_text.unknown_positions("headers"), lambda i: get("headers", i)
    )
    return (
        uploads_df.select("upload_id", csv_text.headers_of("csv_text").alias("headers"))
        .groupBy("headers")
        .agg(
            F.min("upload_id").alias("first_upload_id"),
            F.max("upload_id").alias("last_upload_id"),
            count("*").alias("file_count"),
        )
        .filter("size(headers) > 0")
        .withColumn("positions", csv_text.field_positions("headers"))
        .select(
            "first_upload_id",
            "last_upload_id",
            "file_count",
            "headers",
            transform("headers", get_standard_name).alias("standard_names"),
            unknown_headers.alias("unknown_headers"),
            csv_text.absent_headers("headers", tuple(sorted(HEADERS))).alias(
                "absent_headers"
            ),
        )
    )
