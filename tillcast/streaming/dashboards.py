"""Dashboard tables maintained from the `sales` and `inventory` streams.

These streams have no watermark, so an invoice updates its sale date however late it arrives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_add, date_sub, explode
from pyspark.sql.streaming import StreamingQuery

from tillcast.forecasting.history import filter_valid_inventory
from tillcast.functions.amounts import money_sum, unit_sum
from tillcast.plans.incremental import merge_by_month
from tillcast.reports.sales import daily_revenue
from tillcast.sources.store import Table
from tillcast.streaming.runtime import (
    StreamRun,
    make_merge_handler,
    is_next_batch,
    publish,
)

# About a million rows at Spark's default Arrow batch size.
_MAX_BATCHES_PER_MERGE = 100


def start_daily_sales(
    sales_df: DataFrame, table: Table, config: StreamRun
) -> StreamingQuery:
    """Maintain revenue and row counts per sale date, with one state entry per calendar day."""
    return config.start(daily_revenue(sales_df), partial(publish, table), "complete")


def start_rolling_sales(
    sales_df: DataFrame, table: Table, config: StreamRun, window_days: int = 7
) -> StreamingQuery:
    """Maintain revenue and units per branch over sliding windows of `window_days` days.

    The table is the only state. Each batch is aggregated by branch and day before being exploded
    into windows, and only the month partitions in which those windows start are rewritten.
    """

    def aggregate_sales(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("branch", *keys).agg(
            money_sum("revenue").alias("revenue"),
            unit_sum("units").alias("units"),
            F.sum("row_count").alias("row_count"),
        )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return aggregate_sales(df, "first_day", "last_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_next_batch(table, batch_id):
            starts = array(
                *[date_sub("sale_date", offset) for offset in range(window_days)]
            )
            windowed_df = (
                aggregate_sales(batch_df, "sale_date")
                .withColumn("first_day", explode(starts))
                .withColumn("last_day", date_add("first_day", window_days - 1))
                .drop("sale_date")
            )
            merge_by_month(
                table,
                windowed_df,
                aggregate_by_window,
                "first_day",
                batch_id,
                afresh=batch_id == 0,
            )
            table.forget_old_replacements()

    valid_df = sales_df.filter(
        "branch IS NOT NULL AND sale_date IS NOT NULL"
    ).selectExpr(
        "branch",
        "sale_date",
        "total_sale AS revenue",
        "quantity_sold AS units",
        "1L AS row_count",
    )
    return config.start(valid_df, process_batch)


def start_stock_levels(
    inventory_df: DataFrame, sales_df: DataFrame, table: Table, config: StreamRun
) -> StreamingQuery:
    """Maintain units moved per branch and product, joining the streams on invoice ID and date.

    Either side may arrive first and is buffered in the join state. An inventory row is counted
    once per distinct branch with a sale for the same invoice ID and date.
    """
    movements_df = filter_valid_inventory(inventory_df).selectExpr(
        "invoice_id",
        "restock_date AS last_date",
        "product_name",
        "stock_quantity",
        "1L AS row_count",
    )
    branches_df = sales_df.selectExpr(
        "invoice_id", "sale_date AS last_date", "branch"
    ).dropna()
    joined_df = _preaggregate_partitions(
        movements_df, "stock_quantity", "row_count"
    ).join(
        _preaggregate_partitions(branches_df).dropDuplicates(),
        ["invoice_id", "last_date"],
    )

    def merge_totals(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        combined_df = (
            batch_df if existing_df is None else batch_df.unionByName(existing_df)
        )
        return combined_df.groupBy("branch", "product_name").agg(
            unit_sum("stock_quantity").alias("stock_quantity"),
            F.sum("row_count").alias("row_count"),
            F.max("last_date").alias("last_date"),
        )

    return config.start(
        joined_df.drop("invoice_id"),
        make_merge_handler(table, merge_totals),
        state_on_disk=True,
    )


def _preaggregate_partitions(stream_df: DataFrame, *sum_cols: str) -> DataFrame:
    """Sum the trailing `sum_cols` within each partition, grouping by all other columns.

    Streaming joins and deduplication do no partial aggregation, and cannot follow an aggregation
    without a watermark. This map-side combine stops hot keys from overloading one state partition.
    """
    columns = stream_df.columns
    keys = [name for name in columns if name not in sum_cols]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_MERGE)):
            groups = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            aggregated = groups.aggregate([(name, "sum") for name in sum_cols])
            yield from aggregated.rename_columns(columns).to_batches()

    return stream_df.mapInArrow(aggregate_batches, stream_df.schema)
