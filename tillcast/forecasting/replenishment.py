"""Stock targets and dormancy detection per branch and product line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    element_at,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from tillcast.forecasting import history
from tillcast.forecasting.history import BRANCH_LINE_KEYS
from tillcast.functions.periods import DAY


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def compute_stock_targets(products: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute stock targets at a `percentile` of weekly demand, with their historical shortfalls."""
    num_weeks = col("points")
    target = col("target_units")
    target_rank = ceil(num_weeks * percentile / 100).cast("int")
    above_target = F.filter("ascending", lambda units: units > target)
    return (
        history.weekly_demand(products)
        .withColumn("ascending", sort_array("values"))
        .withColumn("target_units", element_at("ascending", target_rank))
        .select(
            *BRANCH_LINE_KEYS,
            num_weeks.alias("history_weeks"),
            (_array_sum(col("ascending")) / num_weeks).alias("mean_units"),
            element_at("ascending", -1).alias("peak_units"),
            target,
            size(above_target).alias("short_weeks"),
            _array_sum(transform(above_target, lambda units: units - target)).alias(
                "short_units"
            ),
        )
    )


def no_sales_probability(
    days_since_sale: Column, span_days: Column, num_intervals: Column
) -> Column:
    """Return the probability of going at least `days_since_sale` days without a sale.

    Sales are modelled as a Poisson process whose rate is estimated from `num_intervals`
    inter-arrival times over `span_days`. Uncertainty in that estimate makes long gaps more likely
    than they would be under a known rate. Returns null if there are no intervals.
    """
    return F.pow(1 + try_divide(days_since_sale, span_days), -num_intervals)


def find_dormant_lines(
    products: DataFrame, significance_level: float = 0.005, min_demand_days: int = 5
) -> DataFrame:
    """Find product lines a branch has stopped selling, where further deliveries would be overstock.

    A line with sales on at least `min_demand_days` is dormant if the gap between its last sale and
    the branch's last sale has a `no_sales_probability` below `significance_level`.
    """
    num_intervals = col("demand_days") - 1
    probability = no_sales_probability(
        col("silent_days"), num_intervals * col("mean_wait"), num_intervals
    )
    branch_last_day = F.max("last_day").over(Window.partitionBy("branch"))
    return (
        history.demand_days(products)
        .groupBy(*BRANCH_LINE_KEYS)
        .agg(
            count("*").alias("demand_days"),
            F.max("period").alias("last_day"),
            try_divide(F.max("period") - F.min("period"), count("*") - 1).alias(
                "mean_wait"
            ),
        )
        .select(
            *BRANCH_LINE_KEYS,
            "demand_days",
            DAY.start(col("last_day")).alias("last_date"),
            "mean_wait",
            (branch_last_day - col("last_day")).alias("silent_days"),
        )
        .filter(col("demand_days") >= min_demand_days)
        .filter(probability < significance_level)
    )
