"""Read and write exports: directories of CSV files with headers, for use by other tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources import filesystem

# RFC 4180: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str) -> None:
    """Write `df` as a directory of CSV files with headers, replacing any previous export.

    The previous export is replaced only after the write completes. It is moved to the sibling
    `_superseded` directory for a retention job to clean up.
    """
    spark, (parent_dir, _, name) = df.sparkSession, path.rpartition("/")
    unique_name = f"{name}-{uuid.uuid4().hex[:8]}"
    staging_path = filesystem.join(parent_dir or ".", f"_{unique_name}")
    df.write.options(**DIALECT).csv(staging_path, lineSep="\n", emptyValue="")
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    if fs.exists(hadoop_path):
        filesystem.move(
            spark, path, filesystem.join(parent_dir or ".", "_superseded", unique_name)
        )
    filesystem.move(spark, staging_path, path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export. All values round-trip unchanged, except that empty strings become null."""
    return spark.read.options(**DIALECT).csv(
        path, schema=schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
