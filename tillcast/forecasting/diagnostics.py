"""Time series diagnostics to run before model fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    transform,
    when,
)

from tillcast.forecasting import demand, history, revenue
from tillcast.forecasting.demand import NON_FINITE, OK, TOO_SHORT
from tillcast.functions.periods import DAY, MONTH
from tillcast.operators.series import (
    build_calendar_series,
    collect_observations,
    explode_series,
)


def build_product_calendar(inventory_df: DataFrame) -> DataFrame:
    """Return each product's daily units over its full date range, with null for missing days."""
    series_df = build_calendar_series(
        history.daily_units(inventory_df), ["product_name"], gap=None
    )
    return explode_series(series_df, ["product_name"]).select(
        "product_name",
        DAY.start(col("period")).alias("restock_date"),
        col("value").alias("stock_quantity"),
    )


def build_product_histories(inventory_df: DataFrame) -> DataFrame:
    """Return one row per product with its ordered dates and units and an `enough_history` flag."""
    calendar_days = col("last_period") - col("first_period") + 1
    return collect_observations(
        history.daily_units(inventory_df), ["product_name"]
    ).select(
        "product_name",
        DAY.start(col("first_period")).alias("first_date"),
        DAY.start(col("last_period")).alias("last_date"),
        col("observed_count").alias("observed_days"),
        calendar_days.alias("calendar_days"),
        (calendar_days >= demand.MIN_POINTS).alias("enough_history"),
        transform("observed", lambda obs: DAY.start(obs.period)).alias("dates"),
        col("observed.value").alias("units"),
    )


def check_forecast_readiness(sales_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Report whether the sales series and each product's series can be forecast and, if not, why.

    `status` assumes missing days are zero-filled; `status_unfilled` assumes they are left null.
    """
    sales_stats_df = (
        history.filter_valid_sales(sales_df)
        .agg(
            count_distinct("sale_date").alias("days"),
            F.max("sale_date").alias("last_date"),
        )
        .selectExpr("'sales' AS forecast_kind", "days", "days AS points", "last_date")
        .withColumn("needed", lit(revenue.FEWEST_POINTS))
    )
    product_stats_df = (
        history.filter_valid_inventory(inventory_df)
        .groupBy("product_name")
        .agg(
            count_distinct("restock_date").alias("days"),
            (datediff(F.max("restock_date"), F.min("restock_date")) + 1).alias(
                "points"
            ),
            F.max("restock_date").alias("last_date"),
        )
        .withColumns(
            {"forecast_kind": lit("inventory"), "needed": lit(demand.MIN_POINTS)}
        )
    )
    length_status = when(col("points") < col("needed"), TOO_SHORT)
    unfilled_status = length_status.when(col("days") < col("points"), NON_FINITE)
    return sales_stats_df.unionByName(
        product_stats_df, allowMissingColumns=True
    ).select(
        "forecast_kind",
        "product_name",
        col("days").alias("observed_days"),
        "points",
        "last_date",
        length_status.otherwise(OK).alias("status"),
        unfilled_status.otherwise(OK).alias("status_unfilled"),
    )


def decompose_seasonality(inventory_df: DataFrame) -> DataFrame:
    """Run classical additive decomposition on monthly units of products with 2+ years of data."""
    season_length = revenue.MONTHS_PER_YEAR
    product_window = Window.partitionBy("product_name")
    ordered_window = product_window.orderBy("period")
    month_window = Window.partitionBy("product_name", col("position") % season_length)

    # Two twelve-month sums, offset by one month, give a centred 2x12 moving average.
    left_sum = F.sum("value").over(ordered_window.rowsBetween(-6, 5))
    right_sum = F.sum("value").over(ordered_window.rowsBetween(-5, 6))
    trend = when(
        col("position").between(6, col("points") - 7),
        (left_sum + right_sum) / (2 * season_length),
    )
    mean_effect = avg(when(col("position") < season_length, col("effect"))).over(
        product_window
    )

    series_df = history.monthly_demand(inventory_df).filter(
        col("points") >= 2 * season_length
    )
    return (
        explode_series(series_df, ["product_name", "points"])
        .withColumn("trend", trend)
        .withColumn("effect", avg(col("value") - col("trend")).over(month_window))
        .withColumn("season", col("effect") - mean_effect)
        .select(
            "product_name",
            MONTH.start(col("period")).alias("month_start"),
            col("value").alias("units"),
            "trend",
            "season",
            (col("value") - col("trend") - col("season")).alias("remainder"),
        )
    )
