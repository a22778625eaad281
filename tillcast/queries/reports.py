"""Queries for the dashboard reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.periods import GRAINS
from tillcast.queries import inputs
from tillcast.reports import estimates, products, sales, stock


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sale date."""
    return sales.daily_revenue(inputs.read_stored_table(spark, data_dir, "sales"))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per location with the month-over-month change."""
    return sales.trend(inputs.read_stored_table(spark, data_dir, "sales"))


def year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's year-to-date revenue with the prior year."""
    return sales.year_to_date(inputs.read_stored_table(spark, data_dir, "sales"))


def moving_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per branch with 7-day and 28-day moving averages."""
    return sales.moving_averages(inputs.read_stored_table(spark, data_dir, "sales"))


def sales_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a branch's revenue deviates sharply from its recent baseline."""
    return sales.trend_alerts(inputs.read_stored_table(spark, data_dir, "sales"))


def branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches for each month, within their city and across the chain."""
    return sales.branch_ranks(inputs.read_stored_table(spark, data_dir, "sales"))


def missing_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a branch reported no sales."""
    return sales.sales_gaps(inputs.read_stored_table(spark, data_dir, "sales"))


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize revenue, units and invoice counts by location, product line and period."""
    drilldown_df = products.drilldown(
        inputs.read_stored_table(spark, data_dir, "products")
    )
    return inputs.materialize_as_table("sales_drilldown", drilldown_df)


def customer_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over customer type, gender and payment method."""
    return products.customer_cube(inputs.read_stored_table(spark, data_dir, "products"))


def product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, units, income, price, rating and reach per product line."""
    return products.line_insights(inputs.read_stored_table(spark, data_dir, "products"))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by branch, weekday and hour."""
    return products.hourly_profile(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product lines by revenue per branch and quarter."""
    return products.top_lines(inputs.read_stored_table(spark, data_dir, "products"))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC classification of each branch's product lines by cumulative revenue."""
    return products.revenue_classes(
        inputs.read_stored_table(spark, data_dir, "products")
    )


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock movement per product, location and month."""
    inventory_df = inputs.read_stored_table(spark, data_dir, "inventory")
    return stock.stock_movement(
        inventory_df, inputs.read_stored_table(spark, data_dir, "sales")
    )


def sales_stock_by_period(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Materialize revenue and stock movement per location and period."""
    inventory_df, sales_df = (
        inputs.read_stored_table(spark, data_dir, name)
        for name in ("inventory", "sales")
    )
    report_df = stock.sales_vs_stock_movement(inventory_df, sales_df, grains)
    return inputs.materialize_as_table("sales_stock_by_period", report_df)


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct invoice count in the raw feed per branch and arrival month."""
    return estimates.estimate_distinct_invoices(inputs.read_feed(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of invoice totals per branch and chain-wide."""
    return estimates.estimate_total_quantiles(
        inputs.read_stored_table(spark, data_dir, "sales")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent product lines per city, with approximate invoice counts."""
    return estimates.estimate_best_sellers(
        inputs.read_stored_table(spark, data_dir, "products")
    )
