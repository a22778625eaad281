"""Read input tables from a data directory and create scratch stores and tables for queries."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.forecasting.stock_planning import compute_stock_positions
from tillcast.operators.loading import union_invoice_tables
from tillcast.schemas import INVOICE_TABLES, TABLE_SCHEMAS
from tillcast.sources import filesystem
from tillcast.sources.scratch import scratch_path
from tillcast.sources.store import Store, Table


def _parquet_path(data_dir: str, table_name: str) -> str:
    return filesystem.join(data_dir, f"{table_name}.parquet")


def _stored_paths(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    return Store(spark, data_dir).table(table_name).paths() or [
        _parquet_path(data_dir, f"stored_{table_name}")
    ]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the central invoice feed."""
    return spark.read.parquet(_parquet_path(data_dir, "invoice_feed"))


def read_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a single batch, dropping the ingestion metadata columns."""
    return read_feed(spark, data_dir).drop("file_id", "received_at")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files uploaded by branches, one file per row."""
    return spark.read.parquet(_parquet_path(data_dir, "invoice_uploads"))


def read_stored_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the previously loaded `products`, `sales` or `inventory` table."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        *_stored_paths(spark, data_dir, table_name)
    )


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock on hand, one row per delivered lot."""
    return spark.read.parquet(_parquet_path(data_dir, "stock_on_hand"))


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lead times per supplier, product line and branch."""
    return spark.read.parquet(_parquet_path(data_dir, "supplier_lead_times"))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock and reorder point per branch and product line as of the stored sales."""
    products_df = read_stored_table(spark, data_dir, "products")
    return compute_stock_positions(
        products_df, read_lots(spark, data_dir), read_offers(spark, data_dir)
    )


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with the data directory's stored tables."""
    seed_paths = {name: _stored_paths(spark, data_dir, name) for name in INVOICE_TABLES}
    return Store(spark, scratch_path(spark, "store"), seed_paths)


def added_rows(store: Store) -> DataFrame:
    """Read the rows appended to a scratch store's invoice tables since it was seeded."""
    return union_invoice_tables(
        {name: store.table(name).appended_since(0) for name in INVOICE_TABLES}
    )


def create_scratch_table(spark: SparkSession, table_name: str) -> Table:
    """Create a table in scratch space."""
    return Table(spark, scratch_path(spark, table_name))


def materialize_as_table(table_name: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back."""
    table = create_scratch_table(df.sparkSession, table_name)
    table.replace(df)
    return table.read()
