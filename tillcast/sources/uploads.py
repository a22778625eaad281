"""Parse uploads: complete CSV files from individual branches, each with its own header.

Spark's CSV reader applies one header to all files and cannot count a record's fields, so uploads
are read as text, one row per file, and split into records and fields with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from tillcast.functions import csv_text
from tillcast.functions.columns import with_pushdown_barrier
from tillcast.schemas import REQUIRED_HEADERS
from tillcast.sources import filesystem

# Records are repartitioned in blocks of this size so that large files are parsed in parallel.
RECORDS_PER_BLOCK = 2000


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV uploads. Each file's path is its `upload_id` and sort key.

    Spark cannot read files whose names start with an underscore or a dot; their text is null.
    """
    files_df = spark.read.text(path, wholetext=True)
    text_df = files_df.selectExpr(
        "_metadata.file_path AS upload_id", "value AS csv_text"
    )
    # The scan skips zero-byte files, but their senders still need a validation result.
    paths_df = filesystem.input_files(files_df).toDF("upload_id")
    empty_df = paths_df.join(text_df, "upload_id", "left_anti").withColumn(
        "csv_text", lit("")
    )
    hidden_rows = [(name, None) for name in filesystem.hidden_files(spark, path)]
    hidden_df = spark.createDataFrame(hidden_rows, "upload_id string, csv_text string")
    return text_df.unionByName(empty_df).unionByName(hidden_df)


def split_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return one row per upload with its headers, records and structural validation results.

    `fault` is 'hidden' (the text is null), 'empty', 'malformed' (a record has more fields than the
    header), 'missing_columns' or null.
    """
    parsed_csv = struct(
        csv_text.headers_of("csv_text").alias("headers"),
        csv_text.records_of("csv_text").alias("records"),
    )
    rejection_reason = expr("""CASE WHEN records IS NULL THEN 'hidden'
                WHEN record_count = 0 THEN 'empty'
                WHEN long_records > 0 THEN 'malformed'
                WHEN size(missing_columns) > 0 THEN 'missing_columns' END""")
    validation_cols = {
        "record_count": expr("bigint(size(records))"),
        "short_records": expr(
            "bigint(size(filter(widths, width -> width < size(headers))))"
        ),
        "long_records": expr(
            "bigint(size(filter(widths, width -> width > size(headers))))"
        ),
        "missing_columns": csv_text.absent_headers("headers", REQUIRED_HEADERS),
    }
    return (
        uploads_df.select("upload_id", with_pushdown_barrier(parsed_csv).alias("parts"))
        .select("upload_id", "parts.*")
        .withColumn("widths", with_pushdown_barrier(csv_text.field_counts("records")))
        .withColumns(validation_cols)
        .withColumn("fault", rejection_reason)
    )


def parse_raw_records(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of `split_uploads` into one raw row per record.

    Columns are mapped by header name. `record_no` is 1-based, and `extra_fields` lists
    'header=value' for each value whose header is not an invoice field. If `passthrough_cols` are
    given, a file without records still produces one row, with a null `record_no`.
    """
    return (
        _split_record_blocks(
            files_df if passthrough_cols else files_df.filter("record_count > 0"),
            passthrough_cols,
        )
        .withColumns(csv_text.build_header_mapping())
        .selectExpr("*", "posexplode_outer(block) AS (index, record)")
        .withColumn("fields", csv_text.fields_of("record"))
        .select(
            "upload_id",
            *passthrough_cols,
            expr(f"block_no * {RECORDS_PER_BLOCK}L + index + 1 AS record_no"),
            *csv_text.map_fields_to_columns(),
        )
    )


def _split_record_blocks(
    files_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    starts = sequence(lit(1), greatest(size("records"), lit(1)), lit(RECORDS_PER_BLOCK))
    blocks = transform(
        starts, lambda start: F.slice("records", start, RECORDS_PER_BLOCK)
    )
    indexed_blocks = posexplode(blocks).alias("block_no", "block")
    return files_df.select(
        "upload_id", "headers", *passthrough_cols, indexed_blocks
    ).repartition("upload_id", "block_no")
