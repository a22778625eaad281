"""Streaming monitors for the raw feed, which must arrive in ascending `row_id` order.

Both streams must detect duplicate invoice IDs with no time limit. They track each ID's first row
in a streaming aggregation, which combines duplicates before the shuffle and updates state only
for the IDs in the current batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.amounts import money_sum
from tillcast.operators import cleaning
from tillcast.schemas import UNKNOWN_ID
from tillcast.sources.store import Table
from tillcast.streaming.runtime import (
    StreamRun,
    make_merge_handler,
    with_new_group_flags,
)

_COUNT_COLUMNS = ("row_count", "missing_ids", "invalid_dates", "invalid_values")


def _validate_arrivals(feed_df: DataFrame) -> DataFrame:
    df = cleaning.typed(cleaning.conform_schema(feed_df))
    bad_value = cleaning.is_invalid_amount(df.unit_price) | cleaning.is_invalid_amount(
        df.quantity
    )
    df = df.withColumns(
        {"received_date": to_date("received_at"), "bad_value": bad_value}
    )
    return df.withColumn("usable", isnotnull("sale_date") & ~col("bad_value"))


def start_feed_monitor(
    feed_df: DataFrame, table: Table, config: StreamRun
) -> StreamingQuery:
    """Maintain row counts and data quality metrics per arrival date and branch.

    A single aggregation uses two grouping sets: running counts per date and branch, and the first
    row per invoice ID. Any later row with the same non-null ID is a duplicate.
    """
    df = _validate_arrivals(feed_df).withColumn(
        "cell", struct("received_date", "branch")
    )
    groups = (
        df.withColumn("origin", struct("received_date", "branch", "usable"))
        .groupingSets([["cell"], ["invoice_id"]], "cell", "invoice_id")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("invoice_id")).alias("missing_ids"),
            count_if(isnull("sale_date")).alias("invalid_dates"),
            count_if("bad_value").alias("invalid_values"),
            min_by("origin", "row_id").alias("first"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    batch_handler = with_new_group_flags(
        feed_df.sparkSession, config, make_merge_handler(table, _merge_monitor_counts)
    )
    return config.start(groups, batch_handler, "update", state_on_disk=True)


def _merge_monitor_counts(groups: DataFrame, so_far: DataFrame | None) -> DataFrame:
    is_total = isnotnull("cell")
    is_first = isnotnull("invoice_id") & col("is_new")
    counts_df = groups.select(
        "first.received_date",
        "first.branch",
        *[when(is_total, col(name)).alias(name) for name in _COUNT_COLUMNS],
        is_first.cast("bigint").alias("first_rows"),
        (is_first & col("first.usable")).cast("bigint").alias("sound_rows"),
    )
    non_null_id_count = col("row_count") - col("missing_ids")
    if so_far is not None:
        existing_df = so_far.withColumn(
            "first_rows", non_null_id_count - col("repeats")
        )
        counts_df = counts_df.unionByName(existing_df.drop("repeats"))
    # Counts are cumulative, so the max is the latest; each first row is flagged once, so sum those.
    totals_df = counts_df.groupBy("received_date", "branch").agg(
        *[F.max(name).alias(name) for name in _COUNT_COLUMNS],
        F.sum("first_rows").alias("first_rows"),
        F.sum("sound_rows").alias("sound_rows"),
    )
    return totals_df.select(
        "received_date",
        "branch",
        "row_count",
        "missing_ids",
        (non_null_id_count - col("first_rows")).alias("repeats"),
        "invalid_dates",
        "invalid_values",
        "sound_rows",
    )


def start_day_closing(
    feed_df: DataFrame,
    daily_totals: Table,
    late_invoices: Table,
    config: StreamRun,
    grace_days: int = 30,
) -> StreamingQuery:
    """Maintain totals per sale date, finalizing them `grace_days` after that date.

    Valid invoices that arrive later are counted separately and appended to `late_invoices`.
    Lateness depends on each row's arrival date rather than a watermark, so it is independent of
    batch boundaries. Use `closing_figures` to read the `daily_totals` table.
    """
    first_row_cols = ("sale_date", "received_date", "total", "usable")
    invoices_df = (
        _validate_arrivals(feed_df)
        .groupBy("invoice_id")
        .agg(
            F.min("row_id").alias("first_row_id"),
            *[min_by(name, "row_id").alias(name) for name in first_row_cols],
            F.max("received_date").alias("latest_arrival"),
            F.max("row_id").alias("last_row_id"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_eligible = col("is_new") & col("usable")
        closes_on = date_add("sale_date", grace_days)
        is_late = is_eligible & (col("received_date") > closes_on)
        flagged_df = batch_df.withColumns(
            {
                # Ineligible rows still advance the latest arrival, so keep them under a null date.
                "sale_date": when(is_eligible, col("sale_date")),
                "closes_on": when(is_eligible, closes_on),
                "on_time": is_eligible & ~is_late,
                "late": is_late,
            }
        )
        make_merge_handler(daily_totals, _merge_daily_totals)(flagged_df, batch_id)
        if late_invoices.progress() != batch_id:
            late_df = flagged_df.filter("late").fillna({"invoice_id": UNKNOWN_ID})
            output_cols = (
                "first_row_id",
                "invoice_id",
                "sale_date",
                "received_date",
                "total",
            )
            late_invoices.append(late_df.select(*output_cols), progress=batch_id)

    batch_handler = with_new_group_flags(feed_df.sparkSession, config, process_batch)
    return config.start(invoices_df, batch_handler, "update", state_on_disk=True)


def _merge_daily_totals(arrivals: DataFrame, so_far: DataFrame | None) -> DataFrame:
    df = arrivals.selectExpr(
        "sale_date",
        "closes_on",
        "bigint(on_time) AS invoices",
        "if(on_time, total, NULL) AS revenue",
        "bigint(late) AS late_invoices",
        "if(late, total, NULL) AS late_revenue",
        "latest_arrival",
    )
    if so_far is not None:
        df = df.unionByName(so_far)
    return df.groupBy("sale_date", "closes_on").agg(
        F.sum("invoices").alias("invoices"),
        money_sum("revenue").alias("revenue"),
        F.sum("late_invoices").alias("late_invoices"),
        money_sum("late_revenue").alias("late_revenue"),
        F.max("latest_arrival").alias("latest_arrival"),
    )


def closing_figures(daily_totals: Table) -> DataFrame:
    """Return totals per sale date, marked `closed` once any row arrives after its grace period."""
    totals_df = daily_totals.read()
    latest_arrival = totals_df.agg(F.max("latest_arrival")).scalar()
    return (
        totals_df.filter("sale_date IS NOT NULL")
        .withColumn("closed", latest_arrival > col("closes_on"))
        .drop("closes_on", "latest_arrival")
    )
