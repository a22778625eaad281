"""Compare stock on hand with forecast demand to plan orders, transfers and write-offs.

`lots` has one row per delivered lot with its `lot_id`, `branch`, `product_line`, `received_date`,
remaining `units` and `unit_cost`. `offers` holds supplier lead times (`lead_days`) by
`product_line` and `branch`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    expr,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tillcast.forecasting.history import BRANCH_LINE_KEYS
from tillcast.forecasting.replenishment import no_sales_probability
from tillcast.functions.amounts import finite, unit_sum
from tillcast.functions.periods import DAY
from tillcast.operators.series import aggregate_by_period
from tillcast.operators.skew import first_per_key, with_running_sum
from tillcast.sources.scratch import stage

# Half-life of the exponential decay applied to daily sales when estimating the demand rate.
HALF_LIFE_DAYS = 21

RECENT_DAYS = 91
DEFAULT_LEAD_DAYS = 14

# One-sided z-score for a 95% service level.
SERVICE_LEVEL_Z = 1.645

# A product line is dormant once the probability of its current sales gap falls below this value.
DORMANCY_THRESHOLD = 0.05

# A new product line's sales are averaged over at least this many days.
_MIN_HISTORY_DAYS = 7


def compute_stock_positions(
    products: DataFrame, lots: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute stock and demand for every branch and product line with sales or stock.

    All values are `as_of` the latest sale. `on_hand` sums the lots with remaining units, and
    `lead_days` is the shortest offered lead time. `daily_units` is the exponentially smoothed
    demand, which needs only one sale. `reorder_point` covers lead-time demand (`forecast_units`)
    plus safety stock (`safety_units`) for a 95% service level.

    `status` is 'unsold' if the line has never sold, 'stopped' if it has no sale within
    `RECENT_DAYS` or its sales gap is improbably long given its past intervals, and 'selling'
    otherwise. Only selling lines have non-zero demand.
    """
    totals = aggregate_by_period(
        products, BRANCH_LINE_KEYS, "sale_date", DAY, unit_sum("quantity")
    )
    staged = stage(totals, "shelf-days", last=F.max("period"))
    as_of_day = lit(staged.metrics["last"]).cast("int")

    age = as_of_day - col("period")
    units = greatest("value", lit(0)).cast("double")
    sale_age = when(units > 0, age)
    sales = (
        staged.rows.dropna()
        .groupBy(*BRANCH_LINE_KEYS)
        .agg(
            F.sum(when(age < RECENT_DAYS, col("value"))).alias("recent_units"),
            F.sum(units * _decay_weight(age)).alias("smoothed"),
            F.sum(units * units * _decay_weight(age)).alias("smoothed_squares"),
            count(sale_age).alias("sale_days"),
            F.min(sale_age).alias("silent_days"),
            F.max(sale_age).alias("first_age"),
        )
    )
    stock = (
        _filter_in_stock_lots(lots)
        .groupBy(*BRANCH_LINE_KEYS)
        .agg(F.sum("units").alias("on_hand"))
    )
    min_lead_days = F.min("lead_days").alias("lead_days")
    lead_times = (
        offers.filter("lead_days > 0").groupBy(*BRANCH_LINE_KEYS).agg(min_lead_days)
    )

    days_since_sale = col("silent_days")
    lead_days = col("lead_days")
    rate = col("daily_units")
    probability = no_sales_probability(
        days_since_sale, col("first_age") - days_since_sale, col("sale_days") - 1
    )
    status = (
        when(days_since_sale.isNull(), "unsold")
        .when(
            (days_since_sale >= RECENT_DAYS) | (probability < DORMANCY_THRESHOLD),
            "stopped",
        )
        .otherwise("selling")
    )
    history_days = greatest(col("first_age") + 1, lit(_MIN_HISTORY_DAYS))

    def weighted_daily_mean(sum_col: str) -> Column:
        mean = (
            col(sum_col)
            * (1 - _decay_weight(lit(1)))
            / (1 - _decay_weight(history_days))
        )
        return when(col("status") == "selling", mean).otherwise(0.0)

    variance = greatest(weighted_daily_mean("smoothed_squares") - rate * rate, lit(0.0))
    return (
        sales.join(stock, list(BRANCH_LINE_KEYS), "full")
        .join(lead_times, list(BRANCH_LINE_KEYS), "left")
        .fillna({"on_hand": 0, "recent_units": 0, "lead_days": DEFAULT_LEAD_DAYS})
        .withColumn("status", status)
        .withColumn("daily_units", weighted_daily_mean("smoothed"))
        .select(
            *BRANCH_LINE_KEYS,
            DAY.start(as_of_day).alias("as_of"),
            "status",
            "on_hand",
            "recent_units",
            rate,
            lead_days,
            (rate * lead_days).alias("forecast_units"),
            (SERVICE_LEVEL_Z * sqrt(F.round(variance, 9) * lead_days)).alias(
                "safety_units"
            ),
        )
        .withColumn(
            "reorder_point", expr("ceil(round(forecast_units + safety_units, 6))")
        )
    )


def find_restock_alerts(positions: DataFrame) -> DataFrame:
    """Return stock positions below their reorder point, with the `order_units` needed to reach it.

    `urgency` is 'stockout' if the stock is not expected to last until a delivery, otherwise 'low'.
    """
    on_hand = col("on_hand")
    return (
        positions.filter(on_hand < col("reorder_point"))
        .drop("status")
        .withColumns(
            {
                "days_of_cover": on_hand / col("daily_units"),
                "order_units": col("reorder_point") - on_hand,
                "urgency": when(on_hand < col("forecast_units"), "stockout").otherwise(
                    "low"
                ),
            }
        )
    )


def find_overstock(lots: DataFrame, positions: DataFrame) -> DataFrame:
    """Return lots that hold excess stock, with the excess units and their value at cost.

    The `allowance` per branch and product line is the greater of a quarter's sales and the reorder
    point. Lots are allocated to it in FIFO order, with undated lots first. `status` is 'dead' if
    there are no recent sales, otherwise 'slow'.
    """
    allowance = greatest("recent_units", "reorder_point").alias("allowance")
    allowances = positions.select(*BRANCH_LINE_KEYS, "as_of", "recent_units", allowance)
    cumulative_lots = with_running_sum(
        _filter_in_stock_lots(lots),
        allowances,
        BRANCH_LINE_KEYS,
        struct("received_date"),
        "lot_id",
        "units",
    )
    excess = least("units", col("running_sum") - col("allowance"))
    return cumulative_lots.filter(excess > 0).select(
        "lot_id",
        *BRANCH_LINE_KEYS,
        "recent_units",
        "allowance",
        excess.alias("excess_units"),
        (excess * finite("unit_cost")).alias("excess_value"),
        date_diff("as_of", "received_date").alias("age_days"),
        when(col("recent_units") > 0, "slow").otherwise("dead").alias("status"),
    )


def plan_transfers(products: DataFrame, positions: DataFrame) -> DataFrame:
    """Plan transfers from branches above their reorder point to same-city branches below theirs.

    Each branch is assigned the most frequent city on its invoices. Per city and product line,
    surpluses and deficits are each sorted largest first and matched by cumulative units. Only the
    running-sum boundaries are scanned, which avoids a cross join of sources and destinations.
    """
    city_counts = (
        products.dropna(subset=["branch", "city"]).groupBy("branch", "city").count()
    )
    branch_cities = first_per_key(
        city_counts, ["branch"], [desc("count"), "city"]
    ).drop("count")
    surplus = col("on_hand") - col("reorder_point")
    partition_keys = ["city", "product_line"]
    allocation_window = Window.partitionBy(*partition_keys, "gives").orderBy(
        F.abs(surplus).desc(), "branch"
    )
    branch_boundary = struct("end", "branch")
    boundaries = (
        positions.filter(surplus != 0)
        .join(branch_cities, "branch")
        .withColumn("gives", surplus > 0)
        .repartition(*partition_keys)
        .withColumn("end", F.sum(F.abs(surplus)).over(allocation_window))
        .groupBy(*partition_keys, "end")
        .agg(
            F.min(when(col("gives"), branch_boundary)).alias("giver"),
            F.min(when(~col("gives"), branch_boundary)).alias("taker"),
        )
    )
    desc_window = Window.partitionBy(*partition_keys).orderBy(desc("end"))
    total_surplus = F.max("giver.end").over(desc_window)
    return (
        boundaries.withColumns(
            {side: F.min(side).over(desc_window) for side in ("giver", "taker")}
        )
        .select(
            "product_line",
            col("giver.branch").alias("from_branch"),
            col("taker.branch").alias("to_branch"),
            "city",
            (col("end") - lead("end", 1, 0).over(desc_window)).alias("units"),
            greatest(col("taker.end") - total_surplus, lit(0)).alias("still_needed"),
        )
        .dropna(subset=["from_branch", "to_branch"])
    )


def _filter_in_stock_lots(lots: DataFrame) -> DataFrame:
    return lots.dropna(subset=list(BRANCH_LINE_KEYS)).filter("units > 0")


def _decay_weight(days: Column) -> Column:
    return F.pow(0.5, days / HALF_LIFE_DAYS)
