"""Cleaning rules for raw invoices.

A raw batch has the invoice fields as strings (`schemas.RAW_COLUMNS`) and a `row_id` that defines
row order. Other columns pass through. The rules apply in this order:

1. Deduplicate by invoice id, keeping the first row; all missing ids count as one id.
2. Drop rows without a valid date.
3. Drop rows whose price or quantity is unparseable or negative.
4. Fill missing ids with 'Unknown'.

Because deduplication runs first, a valid later row is dropped even if the first row is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillcast.errors import UnusableInputError
from tillcast.functions.columns import with_pushdown_barrier
from tillcast.functions.parsing import (
    read_date,
    read_field,
    read_number,
    read_quantity,
    read_text,
)
from tillcast.operators.skew import first_per_key, salted_join
from tillcast.schemas import (
    INVOICE_FIELDS,
    RAW_COLUMNS,
    RAW_NAME_OF_HEADER,
    REQUIRED_HEADERS,
    UNKNOWN_ID,
)
from tillcast.sources.scratch import stage

REPEATED = "repeated"
INVALID_DATE = "invalid_date"
INVALID_PRICE = "invalid_price"
INVALID_QUANTITY = "invalid_quantity"


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Raise if a required column is missing, and add missing optional columns as nulls."""
    existing_columns = set(raw_df.columns)
    missing_headers = [
        header
        for header in REQUIRED_HEADERS
        if RAW_NAME_OF_HEADER[header] not in existing_columns
    ]
    if missing_headers:
        raise UnusableInputError(
            f"The batch lacks the required columns {missing_headers}."
        )
    null_columns = {
        name: lit(None).cast("string")
        for name in RAW_COLUMNS
        if name not in existing_columns
    }
    return raw_df.withColumns(null_columns) if null_columns else raw_df


def typed(raw_df: DataFrame) -> DataFrame:
    """Parse the invoice fields into their target types without dropping any rows."""
    extra_columns = raw_df.drop(*RAW_COLUMNS).columns
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in extra_columns]
    return raw_df.select(
        *quoted_columns, *[read_field(field) for field in INVOICE_FIELDS]
    )


def normalize_invoice_id(raw_df: DataFrame) -> DataFrame:
    """Normalize missing invoice ids to null so that they group together."""
    return raw_df.withColumn("invoice_id", read_text("invoice_id"))


def is_invalid_amount(amount: Column) -> Column:
    """Check whether a parsed price or quantity is null or negative."""
    return coalesce(amount < 0, lit(True))


def rejection_reason(sale_date: Column, unit_price: Column, quantity: Column) -> Column:
    """Return the first validation rule that the parsed values fail, or null for a valid row."""
    return (
        when(sale_date.isNull(), INVALID_DATE)
        .when(is_invalid_amount(unit_price), INVALID_PRICE)
        .when(is_invalid_amount(quantity), INVALID_QUANTITY)
    )


def raw_rejection_reason() -> Column:
    """Return the `rejection_reason` for a row whose fields are still raw strings."""
    return rejection_reason(
        read_date("date_text"),
        read_number("unit_price"),
        read_quantity("quantity"),
    )


def deduplicate_and_validate(
    raw_df: DataFrame, file_key: str | None = None
) -> DataFrame:
    """Keep and parse the first row per invoice id, adding its `fault` and `raw_date` string.

    If given, the `file_key` column identifies files, and each file is cleaned independently.
    """
    return parse_and_validate(
        deduplicate_invoices(normalize_invoice_id(conform_schema(raw_df)), file_key)
    )


def deduplicate_invoices(df: DataFrame, file_key: str | None = None) -> DataFrame:
    """Keep the first row per invoice id, or per id and file. Missing ids must already be null."""
    keys = ["invoice_id", file_key] if file_key else ["invoice_id"]
    return first_per_key(df, keys, ["row_id"])


def parse_and_validate(raw_df: DataFrame) -> DataFrame:
    """Parse every row, adding its rejection reason (`fault`) and unparsed date (`raw_date`)."""
    parsed_df = typed(raw_df.withColumn("raw_date", col("date_text")))
    reason = rejection_reason(
        parsed_df.sale_date, parsed_df.unit_price, parsed_df.quantity
    )
    return parsed_df.withColumn("fault", with_pushdown_barrier(reason))


def select_valid_invoices(validated_df: DataFrame) -> DataFrame:
    """Return the invoices that passed validation, filling missing ids with `UNKNOWN_ID`."""
    valid_df = validated_df.filter(col("fault").isNull()).drop("fault", "raw_date")
    return valid_df.withColumn("invoice_id", coalesce("invoice_id", lit(UNKNOWN_ID)))


def invalid_dates(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed date validation, with their original date strings."""
    return validated_df.filter(col("fault") == INVALID_DATE).select(
        "row_id", "invoice_id", col("raw_date").alias("date_text")
    )


def clean(raw_df: DataFrame, file_key: str | None = None) -> DataFrame:
    """Apply all cleaning rules lazily. `plans.cleaning` adds the checks and reports."""
    return select_valid_invoices(deduplicate_and_validate(raw_df, file_key))


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Stage and return the duplicate ids with their `first_row_id` and row count (`id_rows`).

    Missing ids are null.
    """
    id_counts = normalize_invoice_id(raw_df).groupBy("invoice_id")
    id_counts = id_counts.agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("id_rows")
    )
    return stage(id_counts.filter("id_rows > 1"), "repeated-ids").rows


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every row that cleaning drops, with its raw values and rejection `reason`.

    Duplicates also include the `first_row_id` of their invoice.
    """
    keyed_df = conform_schema(raw_df).withColumn("read_id", read_text("invoice_id"))
    duplicate_ids = find_duplicate_ids(raw_df).withColumnRenamed(
        "invoice_id", "read_id"
    )
    is_duplicate = col("row_id") > col("first_row_id")
    return (
        salted_join(keyed_df, duplicate_ids, "read_id", "left", counted_in="id_rows")
        .withColumn(
            "reason", when(is_duplicate, REPEATED).otherwise(raw_rejection_reason())
        )
        .filter(col("reason").isNotNull())
        .withColumn("first_row_id", when(is_duplicate, col("first_row_id")))
        .drop("read_id", "id_rows")
    )
