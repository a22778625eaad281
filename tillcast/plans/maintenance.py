"""Store maintenance jobs: backfills, compaction, upserts and the invoice ID Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillcast.operators import cleaning, loading, maintenance
from tillcast.operators.membership import BloomFilter
from tillcast.plans.loading import LoadPlan
from tillcast.sources.scratch import StagedResult, stage
from tillcast.sources.store import Store


def repair(store: Store) -> LoadPlan:
    """Backfill `sales` and `inventory` with the invoices they are missing from `products`."""
    targets = {name: store.read(name) for name in ("sales", "inventory")}
    flagged_df = loading.plan_repair(store.read("products"), targets)
    return LoadPlan.of(flagged_df, list(targets)).apply(store)


def compact(store: Store, table_name: str = "products") -> DataFrame:
    """Rewrite a table with exact duplicates removed.

    Returns the deduplicated rows with a `copies` count, which is computed only if it is read.
    """
    table = store.table(table_name)
    deduplicated_df = maintenance.deduplicate_with_counts(table.read())
    table.replace(deduplicated_df.drop("copies"))
    return deduplicated_df


def compact_table(store: Store, table_name: str) -> None:
    """Compact an invoice table's appended data into a single directory, keeping all rows."""
    table = store.table(table_name)
    if len(table.paths()) > 1:
        table.replace(table.read().hint("rebalance"))


def upsert_sales(feed_df: DataFrame, store: Store) -> StagedResult:
    """Upsert each invoice's latest version into `sales`, skipping the write if nothing changed.

    Returns the staged latest versions, each with its `outcome`.
    """
    table = store.table("sales")
    existing_df = table.read()
    latest_df = maintenance.get_latest_versions(
        cleaning.clean(feed_df, "file_id"), existing_df, "file_id"
    )
    staged = stage(
        latest_df, "versions", changes=count_if(col("outcome") != "unchanged")
    )
    if staged.metrics["changes"]:
        table.replace(maintenance.upsert_versions(existing_df, staged.rows))
    return staged


def get_sales_id_filter(store: Store) -> BloomFilter:
    """Return the persisted Bloom filter of IDs in `sales`, rebuilding it if the table changed."""
    sales_table = store.table("sales")
    filter_table = store.derived("known_invoice_ids")
    version = sales_table.version()
    if filter_table.progress() != version:
        sales_df = sales_table.read()
        bloom = BloomFilter.build(sales_df, "invoice_id", sales_df.count())
        filter_table.replace(
            bloom.blocks.withColumn("block_count", lit(bloom.block_count)), version
        )
    blocks_df = filter_table.read()
    first_row = blocks_df.select("block_count").first()
    return BloomFilter(
        blocks_df.drop("block_count"), first_row.block_count if first_row else 1
    )


def screen_ids(raw_df: DataFrame, store: Store) -> DataFrame:
    """Return each incoming ID with its `row_count`; a false `maybe_known` means definitely new."""
    incoming_ids_df = (
        cleaning.normalize_invoice_id(raw_df)
        .filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(count("*").alias("row_count"))
    )
    return get_sales_id_filter(store).probe(
        incoming_ids_df, "invoice_id", "maybe_known"
    )
