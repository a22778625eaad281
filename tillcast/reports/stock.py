"""Stock movement by location. Inventory has no branch column, so it is looked up by invoice id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillcast.forecasting.history import filter_valid_sales
from tillcast.functions.amounts import money_sum, round_money, unit_sum
from tillcast.functions.periods import GRAINS, get_grain
from tillcast.operators.skew import first_per_key, salted_join


def inventory_with_location(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Enrich each dated inventory row with the `city` and `branch` of its invoice's earliest sale.

    The join never duplicates rows. `is_matched` is null when the invoice is missing from `sales`.
    """
    order_by = [asc_nulls_last(name) for name in ("sale_date", "city", "branch")]
    locations = first_per_key(sales, ["invoice_id"], order_by).select(
        "invoice_id", "city", "branch", lit(True).alias("is_matched")
    )
    return salted_join(
        inventory.filter("restock_date IS NOT NULL"), locations, "invoice_id", "left"
    )


def stock_movement(
    inventory: DataFrame, sales: DataFrame, grain: str = "month"
) -> DataFrame:
    """Sum units moved per product, location and period. This is a flow, not stock on hand."""
    period_grain = get_grain(grain)
    period_start = period_grain.start(period_grain.number("restock_date")).alias(
        f"{grain}_start"
    )
    return (
        inventory_with_location(inventory, sales)
        .groupBy("product_name", "city", "branch", period_start)
        .agg(
            unit_sum("stock_quantity").alias("stock_quantity"),
            count("*").alias("row_count"),
            count_if(isnull("is_matched")).alias("unmatched_rows"),
        )
    )


def sales_vs_stock_movement(
    inventory: DataFrame, sales: DataFrame, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Return revenue, units moved, their changes and distinct products per location and period.

    For each grain, a location has a row for every period from its first to its last. Invoices are
    pre-aggregated by day once, and only the daily totals are exploded across the grains.
    """
    grains_by_name = {name: get_grain(name) for name in grains}
    if not grains_by_name:
        raise ValueError("Name at least one grain.")
    movements = inventory_with_location(inventory, sales).selectExpr(
        "city", "branch", "restock_date AS sale_date", "product_name", "stock_quantity"
    )
    valid_sales = filter_valid_sales(sales).select(
        "city", "branch", "sale_date", "total_sale"
    )
    daily_totals = (
        movements.unionByName(valid_sales, allowMissingColumns=True)
        .groupBy("city", "branch", "sale_date", "product_name")
        .agg(
            money_sum("total_sale").alias("revenue"),
            unit_sum("stock_quantity").alias("units"),
        )
    )

    period_structs = [
        struct(lit(name).alias("grain"), grain.number("sale_date").alias("observed"))
        for name, grain in grains_by_name.items()
    ]
    keys = ["grain", "city", "branch"]
    period = col("period")
    fill_end = lead("observed").over(Window.partitionBy(*keys).orderBy("observed")) - 1
    filled_metrics = {
        name: when(period == col("observed"), col(name)).otherwise(0)
        for name in ("revenue", "units", "products")
    }
    start_cases = [
        when(col("grain") == name, grain.start(period))
        for name, grain in grains_by_name.items()
    ]
    period_window = Window.partitionBy(*keys).orderBy(period)
    return (
        daily_totals.select("*", inline(array(*period_structs)))
        .groupBy(*keys, "observed")
        .agg(
            round_money(money_sum("revenue")).alias("revenue"),
            F.sum("units").alias("units"),
            count_distinct("product_name").alias("products"),
        )
        .withColumn("until", coalesce(fill_end, "observed"))
        .withColumn("period", explode(sequence("observed", "until")))
        .withColumns(filled_metrics)
        .select(
            *keys,
            coalesce(*start_cases).alias("period_start"),
            "revenue",
            (col("revenue") - lag("revenue").over(period_window)).alias(
                "revenue_change"
            ),
            col("units").alias("stock_quantity"),
            (col("units") - lag("units").over(period_window)).alias("stock_change"),
            "products",
        )
    )
