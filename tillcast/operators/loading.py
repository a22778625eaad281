"""Plan the rows that an incremental load of cleaned invoices inserts into the store.

An invoice is new if `sales` has no row with its id and date. New invoices are inserted into
`products` unless it has their id and date, and into `sales` and `inventory` unless the table has
their id. Key conflicts resolve to the earliest row, and existing rows are never updated.

Under these rules, loading files sequentially keeps the earliest valid row per key in (file, row)
order. An entire backlog can therefore be planned in a single pass instead of one load per file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tillcast.functions.amounts import finite
from tillcast.functions.parsing import read_date, read_number, read_quantity, read_text
from tillcast.operators import cleaning
from tillcast.operators.membership import BloomFilter
from tillcast.operators.skew import first_per_key
from tillcast.schemas import (
    INVOICE_FIELDS,
    REQUIRED_HEADERS,
    SOURCE_FIELDS,
    TABLE_SCHEMAS,
    UNKNOWN_ID,
)

_UNION_COLUMNS = (
    "invoice_id",
    "sale_date",
    "quantity",
    "total",
    "branch",
    "product_line",
)


def prune_raw_columns(tables: Sequence[str], raw_df: DataFrame) -> DataFrame:
    """Drop the raw columns that neither cleaning nor the target tables require."""
    used_fields = {
        SOURCE_FIELDS.get(name, name) for t in tables for name in TABLE_SCHEMAS[t].names
    }
    unused_fields = [
        f
        for f in INVOICE_FIELDS
        if f.name not in used_fields and f.header not in REQUIRED_HEADERS
    ]
    return raw_df.drop(*[field.raw_name for field in unused_fields])


def project_to_table(table: str, invoices_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project cleaned invoices to the schema of `products`, `sales` or `inventory`."""
    columns = [
        f"{SOURCE_FIELDS.get(name, name)} AS {name}"
        for name in TABLE_SCHEMAS[table].names
    ]
    return invoices_df.selectExpr(*extra_cols, *columns)


def union_invoice_tables(
    tables: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union invoice tables into a common schema, tagging each row with its `target` table.

    Columns use the cleaned field names and are null where a table lacks the field.
    """

    def align_schema(table: str, df: DataFrame) -> DataFrame:
        # If a table stores a field in two columns, use the first.
        names = reversed(TABLE_SCHEMAS[table].names)
        column_by_field = {SOURCE_FIELDS.get(name, name): name for name in names}
        fields = [
            f"{column_by_field.get(name, 'NULL')} AS {name}" for name in _UNION_COLUMNS
        ]
        return df.selectExpr(*extra_cols, f"'{table}' AS target", *fields)

    return reduce(
        DataFrame.unionByName, [align_schema(table, df) for table, df in tables.items()]
    )


def get_existing_keys(
    tables: Mapping[str, DataFrame], id_filter: BloomFilter | None = None
) -> DataFrame:
    """Return one row per stored invoice id, with `in_<table>` and distinct `<table>_dates`.

    If `id_filter` is small enough to broadcast, it is applied before the shuffle, so that shuffle
    volume scales with the batch rather than with the store.
    """
    keys_df = union_invoice_tables(tables).select("target", "invoice_id", "sale_date")
    if id_filter is not None and id_filter.fits_broadcast:
        keys_df = id_filter.probe(keys_df, "invoice_id", "wanted").filter("wanted")
    agg_exprs = []
    for table in tables:
        in_table = col("target") == table
        agg_exprs.append(bool_or(in_table).alias(f"in_{table}"))
        agg_exprs.append(
            collect_set(when(in_table, col("sale_date"))).alias(f"{table}_dates")
        )
    return keys_df.groupBy("invoice_id").agg(*agg_exprs)


def _has_id(table: str) -> Column:
    return coalesce(col(f"in_{table}"), lit(False))


def _has_id_and_date(table: str) -> Column:
    return coalesce(array_contains(f"{table}_dates", col("sale_date")), lit(False))


def plan_load(
    cleaned_df: DataFrame,
    tables: Mapping[str, DataFrame],
    file_key: str | None = None,
    batch_ids: BloomFilter | None = None,
) -> DataFrame:
    """Return the cleaned rows to insert, with a boolean `to_<table>` flag for each table.

    `tables` must include `sales`. `file_key` names the column that orders separately cleaned files.
    """
    order = [file_key, "row_id"] if file_key else ["row_id"]
    if file_key:
        # An id may recur in every file, so deduplicate to at most one row per id and date.
        cleaned_df = first_per_key(cleaned_df, ["invoice_id", "sale_date"], order)
    existing_keys_df = get_existing_keys(tables, batch_ids)
    new_df = cleaned_df.join(existing_keys_df, "invoice_id", "left").filter(
        ~_has_id_and_date("sales")
    )

    date_window = Window.partitionBy("invoice_id").orderBy("sale_date", *order)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_for_date = ~lag("sale_date").over(date_window).eqNullSafe(col("sale_date"))
    is_first_for_id = struct(*order) == F.min(struct(*order)).over(full_window)

    def should_insert(table: str) -> Column:
        if table == "products":
            return is_first_for_date & ~_has_id_and_date(table)
        return is_first_for_id & ~_has_id(table)

    return _flag_inserts(
        new_df, {table: should_insert(table) for table in tables}, existing_keys_df
    )


def plan_repair(products_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `products` row per id missing from any of `tables`, flagged as in `plan_load`."""
    priority_cols = ["sale_date", "quantity", finite("total"), "branch", "product_line"]
    tie_breakers = ["city", "payment", "customer_type"]
    order = [asc_nulls_last(column) for column in priority_cols + tie_breakers]
    existing_keys_df = get_existing_keys(tables)
    candidates_df = first_per_key(products_df, ["invoice_id"], order).join(
        existing_keys_df, "invoice_id", "left"
    )
    return _flag_inserts(
        candidates_df, {table: ~_has_id(table) for table in tables}, existing_keys_df
    )


def _flag_inserts(
    df: DataFrame, conditions: Mapping[str, Column], existing_keys_df: DataFrame
) -> DataFrame:
    flags = {f"to_{table}": flag for table, flag in conditions.items()}
    lookup_cols = existing_keys_df.drop("invoice_id").columns
    return df.withColumns(flags).filter(" OR ".join(flags)).drop(*lookup_cols)


def get_rows_to_insert(plan_df: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Return the rows that a load plan inserts into `table`, projected to its schema."""
    return project_to_table(table, plan_df.filter(f"to_{table}"), *extra_cols)


def build_id_filter(raw_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter covering every invoice id that cleaning the raw rows can produce."""
    ids_df = raw_df.select(
        coalesce(read_text("invoice_id"), lit(UNKNOWN_ID)).alias("invoice_id")
    )
    return BloomFilter.build(ids_df, "invoice_id", raw_df.count())


def mark_existing(
    cleaned_df: DataFrame, sales_df: DataFrame, id_filter: BloomFilter | None = None
) -> DataFrame:
    """Mark each cleaned invoice 'both' if `sales` has its id and date, else 'left_only'."""
    return cleaned_df.join(
        get_existing_keys({"sales": sales_df}, id_filter), "invoice_id", "left"
    ).select(
        "row_id",
        "invoice_id",
        "sale_date",
        when(_has_id_and_date("sales"), "both").otherwise("left_only").alias("marker"),
        _has_id("sales").alias("known_id"),
        array_min("sales_dates").alias("stored_date"),
    )


def audit_files(feed_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Count each file's rows by load outcome, as if the files were loaded sequentially."""
    price = read_number("unit_price")
    quantity = read_quantity("quantity")
    has_invalid_value = cleaning.is_invalid_amount(price) | cleaning.is_invalid_amount(
        quantity
    )
    parsed_df = cleaning.normalize_invoice_id(cleaning.conform_schema(feed_df)).select(
        "file_id",
        "invoice_id",
        "row_id",
        read_date("date_text").alias("sale_date"),
        has_invalid_value.alias("bad_value"),
    )
    deduplicated_df = (
        parsed_df.groupBy("file_id", "invoice_id")
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("row_id"),
            min_by("sale_date", "row_id").alias("sale_date"),
            min_by("bad_value", "row_id").alias("bad_value"),
        )
        .withColumn("invoice_id", coalesce("invoice_id", lit(UNKNOWN_ID)))
    )
    # An id now has at most two rows per file, so the file count bounds the window partition size.
    preceding_window = (
        Window.partitionBy("invoice_id")
        .orderBy("file_id", "row_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_row_date = when(~col("bad_value"), col("sale_date"))
    inserted_date = first(valid_row_date, ignorenulls=True).over(preceding_window)
    outcome = (
        when(col("sale_date").isNull(), "invalid_date")
        .when(col("bad_value"), "invalid_value")
        .when(_has_id_and_date("sales"), "already_present")
        .when(_has_id("sales"), "known_id")
        .when(inserted_date.isNull(), "inserted")
        .when(inserted_date == col("sale_date"), "already_present")
        .otherwise("known_id")
    )
    outcome_names = (
        "invalid_date",
        "invalid_value",
        "already_present",
        "known_id",
        "inserted",
    )
    status = (
        when(col("known_id") + col("inserted") > 0, "loaded")
        .when(col("already_present") > 0, "nothing_new")
        .otherwise("rejected")
    )
    return (
        deduplicated_df.join(
            get_existing_keys({"sales": sales_df}), "invoice_id", "left"
        )
        .withColumn("fate", outcome)
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("rows_read"),
            F.sum(col("copies") - 1).alias("repeated"),
            *[count_if(col("fate") == name).alias(name) for name in outcome_names],
        )
        .withColumn("status", status)
    )
