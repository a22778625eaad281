"""Table maintenance: remove exact duplicates and upsert corrected invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, first, struct, when

from tillcast.operators.loading import project_to_table
from tillcast.operators.skew import first_per_key, salted_join
from tillcast.schemas import UNKNOWN_ID


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def get_latest_versions(
    cleaned_df: DataFrame, sales_df: DataFrame, file_key: str
) -> DataFrame:
    """Return each invoice from its latest file in the `sales` schema, excluding `UNKNOWN_ID`.

    `outcome` is the effect of upserting the row: 'inserted', 'updated' or 'unchanged'.
    """
    identified_df = cleaned_df.filter(col("invoice_id") != UNKNOWN_ID)
    latest_df = project_to_table(
        "sales", first_per_key(identified_df, ["invoice_id"], [desc(file_key)])
    )
    payload = struct(*sales_df.drop("invoice_id").columns)
    existing_df = sales_df.groupBy("invoice_id").agg(
        count("*").alias("stored_rows"), first(payload).alias("stored")
    )
    outcome = (
        when(col("stored_rows").isNull(), "inserted")
        .when((col("stored_rows") == 1) & (col("stored") == payload), "unchanged")
        .otherwise("updated")
    )
    return latest_df.join(existing_df, "invoice_id", "left").select(
        *latest_df.columns, outcome.alias("outcome")
    )


def upsert_versions(sales_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Upsert `versions_df` into `sales_df`, replacing all rows with a matching invoice id."""
    unmatched_df = salted_join(
        sales_df, versions_df.select("invoice_id"), "invoice_id", "left_anti"
    )
    return unmatched_df.unionByName(versions_df.drop("outcome"))


def with_outcomes(merged_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add the upsert `outcome` to each merged row, using 'kept' for ids not in `versions_df`."""
    outcomes_df = versions_df.select("invoice_id", "outcome")
    return salted_join(merged_df, outcomes_df, "invoice_id", "left").fillna(
        {"outcome": "kept"}
    )
