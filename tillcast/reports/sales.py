"""Revenue reports by period and location, built from the `sales` table.

Window functions run over totals per location and period, never over invoices, so a high-volume
branch does not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    rank,
    size,
    sort_array,
    stddev_samp,
    trunc,
    try_divide,
    try_element_at,
    when,
    year,
)

from tillcast.forecasting.history import filter_valid_sales, aggregate_revenue
from tillcast.functions.amounts import money_sum, round_money
from tillcast.functions.periods import DAY, MONTH, Grain, get_grain
from tillcast.operators.series import build_calendar_series, explode_series


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue and row count for each date with sales. `sales` may be a stream."""
    return (
        filter_valid_sales(sales)
        .groupBy("sale_date")
        .agg(money_sum("total_sale").alias("total_sale"), count("*").alias("row_count"))
    )


def _gap_filled_revenue(
    sales: DataFrame, keys: Sequence[str], grain: Grain, rounded: bool
) -> DataFrame:
    """Return `revenue` per key from its first period to its last, filling gaps with 0."""
    totals = aggregate_revenue(sales, keys, grain)
    if rounded:
        totals = totals.withColumn("value", round_money("value"))
    return explode_series(build_calendar_series(totals, keys), keys).withColumnRenamed(
        "value", "revenue"
    )


def trend(
    sales: DataFrame, keys: Sequence[str] = ("city", "branch"), grain: str = "month"
) -> DataFrame:
    """Return revenue and its period-over-period change per location and `<grain>_start`."""
    period_grain = get_grain(grain)
    previous_revenue = lag("revenue").over(Window.partitionBy(*keys).orderBy("period"))
    return (
        _gap_filled_revenue(filter_valid_sales(sales), keys, period_grain, rounded=True)
        .select(
            *keys,
            period_grain.start(col("period")).alias(f"{grain}_start"),
            "revenue",
            previous_revenue.alias("previous_revenue"),
        )
        .withColumn("revenue_change", col("revenue") - col("previous_revenue"))
        .withColumn("change_ratio", try_divide("revenue_change", "previous_revenue"))
    )


def year_to_date(sales: DataFrame) -> DataFrame:
    """Compare each branch's year-to-date revenue with the same months of the prior year."""
    ytd_window = Window.partitionBy("branch", year("month_start")).orderBy(
        "month_start"
    )
    branch_window = Window.partitionBy("branch").orderBy("month_start")
    return (
        _gap_filled_revenue(
            filter_valid_sales(sales, "branch"), ["branch"], MONTH, rounded=False
        )
        .select("branch", MONTH.start(col("period")).alias("month_start"), "revenue")
        .withColumn("year_to_date", round_money(F.sum("revenue").over(ytd_window)))
        .withColumn("revenue", round_money("revenue"))
        .withColumn("prior_year_to_date", lag("year_to_date", 12).over(branch_window))
        .withColumn(
            "prior_year_ratio", try_divide("year_to_date", "prior_year_to_date")
        )
    )


def moving_averages(
    sales: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily revenue per branch with trailing averages over `window_sizes` calendar days."""
    branch_window = Window.partitionBy("branch").orderBy("period")

    def moving_avg(days: int) -> Column:
        average = F.sum("revenue").over(branch_window.rowsBetween(1 - days, 0)) / days
        return when(col("position") >= days - 1, average).alias(f"mean_{days}_days")

    return _gap_filled_revenue(
        filter_valid_sales(sales, "branch"), ["branch"], DAY, rounded=False
    ).select(
        "branch",
        DAY.start(col("period")).alias("sale_date"),
        "revenue",
        *map(moving_avg, window_sizes),
    )


def trend_alerts(
    sales: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Return days whose absolute revenue z-score exceeds `threshold`.

    Each day is scored against the branch's preceding `baseline_days` days.
    """
    baseline_window = (
        Window.partitionBy("branch").orderBy("period").rowsBetween(-baseline_days, -1)
    )
    z_score = try_divide(col("revenue") - col("baseline_mean"), "baseline_stddev")
    return (
        _gap_filled_revenue(
            filter_valid_sales(sales, "branch"), ["branch"], DAY, rounded=True
        )
        .withColumns(
            {
                "baseline_mean": avg("revenue").over(baseline_window),
                # A constant baseline gives exactly 0 here, so the score is null.
                "baseline_stddev": stddev_samp("revenue").over(baseline_window),
            }
        )
        .withColumn("score", z_score)
        .filter(
            (col("position") >= baseline_days)
            & (F.round(F.abs("score"), 6) > threshold)
        )
        .select(
            "branch",
            DAY.start(col("period")).alias("sale_date"),
            "revenue",
            "baseline_mean",
            "baseline_stddev",
            "score",
            when(col("score") > 0, "high").otherwise("low").alias("direction"),
        )
    )


def branch_ranks(sales: DataFrame) -> DataFrame:
    """Rank branches by monthly revenue within their city and across the chain."""
    chain_window = Window.partitionBy("month_start").orderBy(desc("revenue"))
    city_window = Window.partitionBy("month_start", "city").orderBy(desc("revenue"))
    full_city_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    city_revenue = round_money(F.sum("revenue").over(full_city_window))
    return (
        filter_valid_sales(sales, "city", "branch")
        .groupBy(trunc("sale_date", "month").alias("month_start"), "city", "branch")
        .agg(round_money(money_sum("total_sale")).alias("revenue"))
        .withColumn("chain_rank", rank().over(chain_window))
        .select(
            "month_start",
            "city",
            "branch",
            "revenue",
            rank().over(city_window).alias("city_rank"),
            "chain_rank",
            try_divide("revenue", city_revenue).alias("city_share"),
        )
    )


def sales_gaps(sales: DataFrame) -> DataFrame:
    """Find each branch's date ranges without sales, from its first sale to the table's last.

    The chain's trading days are indexed, so the number within a gap is a difference of indexes
    and the missing dates never have to be generated.
    """
    branch_dates = sales.select("branch", "sale_date").dropna().distinct()
    calendar = branch_dates.agg(
        sort_array(collect_set("sale_date")).alias("days")
    ).select(
        posexplode("days").alias("day_no", "sale_date"),
        size("days").alias("day_count"),
        try_element_at("days", lit(-1)).alias("last_day"),
    )
    window = Window.partitionBy("branch").orderBy("sale_date")
    next_sale = lead("sale_date").over(window)
    next_day_no = lead("day_no").over(window)
    gap_end = coalesce(date_sub(next_sale, 1), "last_day")
    return (
        branch_dates.join(calendar, "sale_date")
        .select(
            "branch",
            date_add("sale_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "sale_date").alias("gap_days"),
            (coalesce(next_day_no, "day_count") - col("day_no") - 1).alias(
                "chain_open_days"
            ),
            next_sale.isNull().alias("ongoing"),
        )
        .filter(col("gap_days") > 0)
    )
