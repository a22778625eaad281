"""Format tables for display and export."""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tillcast.functions.display import display_label, format_iso8601
from tillcast.sources.scratch import RegisterCleanup, keep, stage

# For each forecast table, the view's columns: stored name, published name and display label.
FORECAST_VIEWS = {
    "forecast_sales": (
        ("forecast_month", "forecast_month", "Forecast Month"),
        (
            "forecast_sales_next_month",
            "forecast_sales_next_month",
            "Forecast Sales (Next Month)",
        ),
    ),
    "forecast_inventory": (
        ("forecast_month", "forecast_month", "Forecast Month"),
        ("forecast_inventory", "predicted_inventory", "Predicted Inventory"),
    ),
}

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def display_records(
    df: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Format dates as ISO 8601 strings and add a display label to each column's metadata."""
    labels = labels or {}
    return df.select(
        *[
            format_iso8601(df[column.name], column.dataType).alias(
                column.name,
                metadata={"label": labels.get(column.name, display_label(column.name))},
            )
            for column in df.schema
        ]
    )


def labels_of(view_df: DataFrame) -> list[str]:
    """Return the display labels of a view, in column order."""
    return [column.metadata["label"] for column in view_df.schema]


def forecast_view(table: str, forecast_df: DataFrame) -> DataFrame:
    """Return the published two-column view of a forecast table."""
    columns = FORECAST_VIEWS[table]
    view_df = forecast_df.select(
        *[col(source).alias(alias) for source, alias, _ in columns]
    )
    return display_records(view_df, {alias: label for _, alias, label in columns})


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, tagging each row with its `source_table`."""
    tagged_dfs = [
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def union_forecasts(sales_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Union the sales and inventory forecasts in long format, tagged with `forecast_kind`."""
    return sales_df.selectExpr(
        "'sales' AS forecast_kind",
        "CAST(NULL AS string) AS product_name",
        "forecast_month",
        "forecast_sales_next_month AS forecast_value",
    ).unionByName(
        inventory_df.selectExpr(
            "'inventory' AS forecast_kind",
            "product_name",
            "forecast_month",
            "forecast_inventory AS forecast_value",
        )
    )


def join_forecasts_by_position(
    sales_df: DataFrame,
    inventory_df: DataFrame,
    register_cleanup: RegisterCleanup = keep,
) -> DataFrame:
    """Full outer join the forecasts on row number, sorting sales by month and inventory by product.

    Rows are paired by position only and are otherwise unrelated. The shorter side is null-padded.
    """
    # The sales forecast has only one row per horizon step, so it can be numbered in a single task.
    steps_df = sales_df.agg(
        sort_array(collect_list(struct(*sales_df.columns))).alias("steps")
    )
    left_df = steps_df.select(posexplode("steps").alias("index", "step")).selectExpr(
        "index + 1L AS row_no",
        "CAST(step.forecast_month AS string) AS sales_forecast_month",
        "step.forecast_sales_next_month",
    )
    right_df = add_row_numbers(
        inventory_df, "product_name", register_cleanup
    ).selectExpr(
        "row_no",
        "product_name",
        "CAST(forecast_month AS string) AS inventory_forecast_month",
        "forecast_inventory",
    )
    return left_df.join(right_df, "row_no", "full")


def add_row_numbers(
    df: DataFrame, order: Column | str, register_cleanup: RegisterCleanup = keep
) -> DataFrame:
    """Add a 1-based `row_no` in the given order, without shuffling to a single partition.

    Each range partition is numbered locally and offset by the row count of preceding partitions.
    The sorted rows are staged, because sorting again could produce different partition boundaries.
    """
    indexed_df = df.orderBy(order).select(
        "*",
        spark_partition_id().alias("_range"),
        (monotonically_increasing_id() % _ROWS_PER_PARTITION).alias("_index"),
    )
    staged_df = register_cleanup(stage(indexed_df, "ranges")).rows
    sizes = dict(staged_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_no = get(lit(list(offsets)), col("_range")) + col("_index")
    return staged_df.withColumn("row_no", row_no).drop("_range", "_index")
