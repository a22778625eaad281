"""Sales reports by product line, location, time and customer, built from the `products` table."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    grouping_id,
    isnull,
    lit,
    row_number,
    trunc,
    try_divide,
    weekday,
    when,
)

from tillcast.functions.amounts import finite, money_sum, round_money, ticks, unit_sum
from tillcast.functions.parsing import read_hour
from tillcast.operators.skew import salted_join
from tillcast.sources.scratch import stage

# A product line gets the first class whose threshold exceeds the cumulative revenue share of the
# lines ranked above it.
REVENUE_CLASS_SHARES = {"A": 0.80, "B": 0.95}


def drilldown(products: DataFrame) -> DataFrame:
    """Roll up revenue, units and exact distinct invoices by location, product line and period.

    A distinct count over 18 grouping sets would shuffle every invoice 18 times. An id with a
    single row counts exactly once in each of its groups, so those rows are pre-aggregated at the
    finest grain. Only the few duplicate ids are carried into the distinct count for the subtotals.
    """
    duplicates = stage(
        products.groupBy("invoice_id").count().filter("count > 1"), "repeated-ids"
    ).rows
    duplicates = duplicates.withColumn("is_repeated", lit(True))
    pre_aggregated = (
        salted_join(products, duplicates, "invoice_id", "left", counted_in="count")
        .groupBy(
            "city",
            "branch",
            "product_line",
            trunc("sale_date", "month").alias("month"),
            when(col("is_repeated"), col("invoice_id")).alias("repeated_id"),
        )
        .agg(
            money_sum("total").alias("revenue"),
            unit_sum("quantity").alias("units"),
            count_if(isnull("is_repeated")).alias("single_ids"),
        )
        .withColumn("year", trunc("month", "year"))
    )
    locations = [[], ["city"], ["city", "branch"]]
    lines = [[], ["product_line"]]
    periods = [[], ["year"], ["month"]]
    grouping_sets = [
        loc + line + period for loc, line, period in product(locations, lines, periods)
    ]

    def grouping_level(**labels: str) -> Column:
        cases = [when(grouping(column) == 0, label) for column, label in labels.items()]
        return coalesce(*cases, lit("all"))

    return (
        pre_aggregated.groupingSets(
            grouping_sets, "city", "branch", "product_line", "year", "month"
        )
        .agg(
            grouping_level(branch="branch", city="city").alias("location_level"),
            grouping_level(product_line="line").alias("product_level"),
            grouping_level(month="month", year="year").alias("period_level"),
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            (F.sum("single_ids") + count_distinct("repeated_id")).alias("invoices"),
        )
        .select(
            "location_level",
            "product_level",
            "period_level",
            "city",
            "branch",
            "product_line",
            coalesce("month", "year").alias("period_start"),
            "revenue",
            "units",
            "invoices",
        )
    )


def customer_cube(products: DataFrame) -> DataFrame:
    """Aggregate sales over every combination of customer type, gender and payment.

    `rolled_up` is the grouping id: bits 4, 2 and 1 mark which of the three are aggregated away.
    """
    keys = ("customer_type", "gender", "payment")
    # Pre-aggregate at the finest grain so the cube does not expand every invoice eight times.
    pre_aggregated = products.groupBy(*keys).agg(
        count("*").alias("row_count"),
        money_sum("total").alias("revenue"),
        count(finite("total")).alias("totals"),
        F.sum(finite("rating")).alias("rating_sum"),
        count(finite("rating")).alias("ratings"),
    )
    return (
        pre_aggregated.cube(*keys)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("row_count").alias("row_count"),
            money_sum("revenue").alias("revenue"),
            try_divide(money_sum("revenue"), F.sum("totals")).alias("mean_total"),
            try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("mean_rating"),
        )
        .select("rolled_up", *keys, "row_count", "revenue", "mean_total", "mean_rating")
    )


def line_insights(products: DataFrame) -> DataFrame:
    """Summarize revenue, units, gross income, price, rating and sales coverage per product line."""
    return products.groupBy("product_line").agg(
        money_sum("total").alias("revenue"),
        unit_sum("quantity").alias("units"),
        money_sum("gross_income").alias("gross_income"),
        avg(finite("unit_price")).alias("mean_unit_price"),
        avg(finite("rating")).alias("mean_rating"),
        count_distinct("invoice_id").alias("invoices"),
        count_distinct("branch").alias("branches"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def hourly_profile(products: DataFrame) -> DataFrame:
    """Aggregate sales by branch, weekday (1 is Monday) and hour (null for unparseable times)."""
    branch_row_count = F.sum("row_count").over(Window.partitionBy("branch"))
    return (
        products.groupBy(
            "branch",
            (weekday("sale_date") + 1).alias("weekday_no"),
            read_hour("sale_time").alias("sale_hour"),
        )
        .agg(count("*").alias("row_count"), money_sum("total").alias("revenue"))
        .withColumn("row_share", col("row_count") / branch_row_count)
    )


def top_lines(products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` product lines by revenue for each branch and quarter."""
    rank_window = Window.partitionBy("branch", "quarter_start").orderBy(
        desc("revenue"), "product_line"
    )
    return (
        products.dropna(subset=["branch", "product_line"])
        .groupBy(
            "branch",
            trunc("sale_date", "quarter").alias("quarter_start"),
            "product_line",
        )
        .agg(
            round_money(money_sum("total")).alias("revenue"),
            unit_sum("quantity").alias("units"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("branch", "quarter_start", "place", "product_line", "revenue", "units")
    )


def revenue_classes(products: DataFrame) -> DataFrame:
    """Assign ABC classes by cumulative share to each branch's lines with positive revenue."""
    rank_window = Window.partitionBy("branch").orderBy(desc("revenue"), "product_line")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    branch_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Integer ticks sum exactly, so floating-point error cannot push a share over a class boundary.
    revenue_ticks = ticks("revenue")
    running = F.sum(revenue_ticks).over(running_window)
    total = F.sum(revenue_ticks).over(branch_window)
    class_cases = [
        when((running - revenue_ticks) / total < threshold, name)
        for name, threshold in REVENUE_CLASS_SHARES.items()
    ]
    return (
        products.dropna(subset=["branch", "product_line"])
        .groupBy("branch", "product_line")
        .agg(round_money(money_sum("total")).alias("revenue"))
        .filter(col("revenue") > 0)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "cumulative_share": running / total,
                "revenue_class": coalesce(*class_cases, lit("C")),
            }
        )
    )
