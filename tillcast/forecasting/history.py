"""Historical time series used to fit the forecast models.

Series that extend through the table's last complete period need its latest date. That date is
collected as an observed metric while staging the totals, so the invoices are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from tillcast.functions.amounts import finite, money_sum, unit_sum
from tillcast.functions.periods import DAY, MONTH, WEEK, Grain
from tillcast.operators.series import build_calendar_series, aggregate_by_period
from tillcast.sources.scratch import stage

SCOPE_KEYS = ("scope", "branch")
BRANCH_LINE_KEYS = ("branch", "product_line")


def filter_valid_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Return sales with a date, a finite total and non-null `keys`."""
    return sales.dropna(subset=["sale_date", *keys]).filter(
        finite("total_sale").isNotNull()
    )


def filter_valid_inventory(inventory: DataFrame) -> DataFrame:
    """Return inventory rows with a non-null product name and restock date."""
    return inventory.filter("product_name IS NOT NULL AND restock_date IS NOT NULL")


def aggregate_revenue(sales: DataFrame, keys: Sequence[str], grain: Grain) -> DataFrame:
    """Sum revenue per key and period. Expects the output of `filter_valid_sales`."""
    return aggregate_by_period(sales, keys, "sale_date", grain, money_sum("total_sale"))


def daily_units(inventory: DataFrame, data_type: str = "bigint") -> DataFrame:
    """Sum units per product and day. Use 'double' as the `data_type` to avoid overflow."""
    units = unit_sum(col("stock_quantity").cast(data_type))
    return aggregate_by_period(
        filter_valid_inventory(inventory), ["product_name"], "restock_date", DAY, units
    )


def daily_demand(inventory: DataFrame, fill_value: int | None = 0) -> DataFrame:
    """Build each product's daily demand series from its first date to its last."""
    return build_calendar_series(
        daily_units(inventory, "double"), ["product_name"], gap=fill_value
    )


def monthly_demand(inventory: DataFrame) -> DataFrame:
    """Build each product's monthly demand from its first month through the last complete one."""
    valid_df = filter_valid_inventory(inventory)
    units = unit_sum("stock_quantity")
    return _build_complete_period_series(
        valid_df, ["product_name"], "restock_date", MONTH, units
    )


def weekly_demand(products: DataFrame) -> DataFrame:
    """Build weekly demand series per branch and product line through the last complete week."""
    valid_df = products.dropna(subset=list(BRANCH_LINE_KEYS))
    return _build_complete_period_series(
        valid_df, BRANCH_LINE_KEYS, "sale_date", WEEK, unit_sum("quantity")
    )


def demand_days(products: DataFrame) -> DataFrame:
    """Sum units per branch, product line and day, keeping only positive totals."""
    valid_df = products.dropna(subset=list(BRANCH_LINE_KEYS))
    units = F.sum(col("quantity").cast("double"))
    return aggregate_by_period(
        valid_df, BRANCH_LINE_KEYS, "sale_date", DAY, units
    ).filter("value > 0")


def daily_branch_revenue(sales: DataFrame) -> DataFrame:
    """Build each branch's daily revenue series from its first sale through the table's last."""
    valid_df = filter_valid_sales(sales, "branch")
    return _build_complete_period_series(
        valid_df, ["branch"], "sale_date", DAY, money_sum("total_sale")
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Build monthly chain and branch revenue series through the last complete month."""
    totals, last_period = filter_complete_periods(
        aggregate_revenue(filter_valid_sales(sales), ["branch"], MONTH), MONTH
    )
    return build_calendar_series(
        aggregate_by_scope(totals), SCOPE_KEYS, through=last_period
    )


def aggregate_by_scope(branch_totals: DataFrame) -> DataFrame:
    """Sum revenue at 'chain' and 'branch' scope. Chain totals include sales with a null branch."""
    scopes = array_compact(array(lit("chain"), when(isnotnull("branch"), "branch")))
    return (
        branch_totals.withColumn("scope", explode(scopes))
        .withColumn("branch", when(col("scope") == "branch", col("branch")))
        .groupBy(*SCOPE_KEYS, "period")
        .agg(money_sum("value").alias("value"))
    )


def _build_complete_period_series(
    df: DataFrame, keys: Sequence[str], date_col: str, grain: Grain, agg_expr: Column
) -> DataFrame:
    totals, last_period = filter_complete_periods(
        aggregate_by_period(df, keys, date_col, grain, agg_expr), grain
    )
    return build_calendar_series(totals, keys, through=last_period)


def filter_complete_periods(totals: DataFrame, grain: Grain) -> tuple[DataFrame, int]:
    """Return the totals for periods that end by the latest date, and the last such period."""
    staged = stage(totals, "totals", last=grain.last_complete(F.max("last_date")))
    last_period = staged.metrics["last"] or 0
    return staged.rows.filter(col("period") <= last_period), last_period
