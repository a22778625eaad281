"""Incrementally update summary tables and forecasts from newly appended rows.

Each summary is committed together with the source version it covers, so updates are idempotent
and the next update catches up on a missed one. Summaries are partitioned by month, and an update
reads and rewrites only the partitions that received new rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, when

from tillcast.forecasting import history, revenue
from tillcast.functions.amounts import money_sum, unit_sum
from tillcast.functions.periods import DAY, MONTH
from tillcast.operators.series import build_calendar_series
from tillcast.plans import forecasts
from tillcast.sources.scratch import stage
from tillcast.sources.store import Store, Table


def merge_by_month(
    table: Table,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    date_col: str,
    source_version: int,
    *,
    afresh: bool,
) -> None:
    """Merge `df` into an aggregate table, or rebuild the table from `df` if `afresh` is set.

    `aggregate` sums rows per key and must give the same result on partially aggregated input.
    """
    month = MONTH.number(date_col)
    if afresh or not table.is_monthly():
        full_df = df if afresh else df.unionByName(table.read())
        table.replace_months(
            aggregate(full_df), month, source_version, keep_others=False
        )
        return
    with stage(aggregate(df), "changes", months=collect_set(month)) as changes:
        existing_df = table.read_months(changes.metrics["months"], changes.rows.schema)
        merged_df = aggregate(changes.rows.unionByName(existing_df))
        table.replace_months(merged_df, month, source_version, keep_others=True)


def update_daily_sales(store: Store) -> DataFrame:
    """Update and return `daily_branch_sales`: invoices and revenue per branch and sale date."""
    return _as_of_latest_merge(
        _refresh_revenue_summary(store, "daily_branch_sales", ["branch"])
    )


def _refresh_revenue_summary(
    store: Store, table_name: str, keys: Sequence[str]
) -> Table:
    return _refresh_summary(
        store.derived(table_name),
        store.table("sales"),
        lambda df: history.filter_valid_sales(df).withColumnRenamed(
            "total_sale", "revenue"
        ),
        keys=[*keys, "sale_date"],
        amount="revenue",
        total=money_sum,
    )


def update_daily_demand(store: Store) -> Table:
    """Update and return `daily_demand`: invoices and units per product and day."""
    units = col("stock_quantity").cast("double")
    return _refresh_summary(
        store.derived("daily_demand"),
        store.table("inventory"),
        lambda df: history.filter_valid_inventory(df).withColumn("units", units),
        keys=["product_name", "restock_date"],
        amount="units",
        total=unit_sum,
    )


def _refresh_summary(
    summary: Table,
    source: Table,
    prepare_facts: Callable[[DataFrame], DataFrame],
    *,
    keys: Sequence[str],
    amount: str,
    total: Callable[[str], Column],
) -> Table:
    """Merge appended source rows into the summary, or rebuild it if the source was overwritten.

    The last of the `keys` must be the date column. Each group also records the source version that
    last changed it (`changed_in`) and the number of invoices that merge added (`added_invoices`).
    """
    version = source.version()
    processed_version = summary.progress()
    if processed_version == version:
        return summary
    appended_df = (
        None if processed_version is None else source.appended_since(processed_version)
    )
    facts_df = prepare_facts(
        source.read() if appended_df is None else appended_df
    ).selectExpr(
        *keys,
        "1L AS invoices",
        amount,
        "1L AS added_invoices",
        f"{version}L AS changed_in",
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("invoices").alias("invoices"),
            total(amount).alias(amount),
            F.sum(_invoices_added_in(version)).alias("added_invoices"),
            F.max("changed_in").alias("changed_in"),
        )

    merge_by_month(
        summary, facts_df, aggregate, keys[-1], version, afresh=appended_df is None
    )
    return summary


def _invoices_added_in(version: int) -> Column:
    return when(col("changed_in") == version, col("added_invoices")).otherwise(0)


def _as_of_latest_merge(summary: Table) -> DataFrame:
    """Read a summary, setting `added_invoices` to 0 for groups unchanged by the latest merge."""
    return summary.read().withColumn(
        "added_invoices", _invoices_added_in(summary.progress())
    )


def merge_outcome() -> Column:
    """Label each summary group as 'kept', 'inserted' or 'updated' by the latest merge."""
    added = col("added_invoices")
    outcome = when(added == 0, "kept").when(added == col("invoices"), "inserted")
    return outcome.otherwise("updated")


def update_sales_forecast(store: Store) -> None:
    """Refit `forecast_sales` from chain-wide daily totals instead of individual invoices.

    Empty or insufficient history is reported and results in an empty forecast.
    """
    summary = _refresh_revenue_summary(store, "daily_chain_sales", [])
    version = summary.progress()
    forecast = store.table("forecast_sales")
    if forecast.progress() != version:
        daily_df = (
            summary.read()
            .select(DAY.number("sale_date"), "revenue")
            .toDF("period", "value")
        )
        forecasts.report_short_history(daily_df.count())
        forecast.replace(revenue.chain_forecast(daily_df), progress=version)


def update_inventory_forecast(store: Store) -> None:
    """Update `forecast_inventory`, refitting only the products whose demand changed.

    Changed products that cannot be forecast are reported and skipped.
    """
    summary = update_daily_demand(store)
    forecast = store.table("forecast_inventory")
    version = summary.progress()
    processed_version = forecast.progress()
    if processed_version == version:
        return
    daily_df = summary.read()
    has_changed = F.max("changed_in") > (
        -1 if processed_version is None else processed_version
    )
    products_df = daily_df.groupBy("product_name").agg(has_changed.alias("changed"))
    totals_df = daily_df.join(
        products_df.filter("changed"), "product_name", "left_semi"
    ).select(
        "product_name",
        DAY.number("restock_date").alias("period"),
        col("units").alias("value"),
    )
    series_df = build_calendar_series(totals_df, ["product_name"])
    unchanged_df = forecast.read().join(
        products_df.filter("NOT changed"), "product_name", "left_semi"
    )
    with forecasts.product_forecasts(series_df, store) as refitted_df:
        forecast.replace(unchanged_df.unionByName(refitted_df), progress=version)


def compare_inventory_forecasts(store: Store, previous_df: DataFrame) -> DataFrame:
    """Compare `forecast_inventory` with `previous_df` and classify each product's change.

    A row is late-arriving if it is dated on or before the product's last date prior to the merge.
    """
    existed_before = col("invoices") > col("added_invoices")
    previous_max_date = F.max(when(existed_before, col("restock_date")))
    is_late = col("restock_date") <= previous_max_date.over(
        Window.partitionBy("product_name")
    )
    added_counts_df = (
        _as_of_latest_merge(store.derived("daily_demand"))
        .withColumn("late_invoices", when(is_late, col("added_invoices")))
        .groupBy("product_name")
        .agg(
            F.sum("added_invoices").alias("added_rows"),
            unit_sum("late_invoices").alias("late_rows"),
        )
    )
    baseline_df = previous_df.selectExpr(
        "product_name", "forecast_inventory AS previous_forecast"
    )
    outcome = (
        when(isnull("previous_forecast"), "new")
        .when(col("added_rows") == 0, "kept")
        .when(col("late_rows") > 0, "restated")
        .otherwise("advanced")
    )
    return (
        store.read("forecast_inventory")
        .join(baseline_df, "product_name", "left")
        .join(added_counts_df, "product_name")
        .withColumn("outcome", outcome)
    )
