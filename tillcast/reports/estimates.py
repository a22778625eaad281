"""Approximate aggregations using mergeable sketches, which bound the shuffle size per group."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
)

from tillcast.functions.amounts import finite
from tillcast.functions.parsing import read_text

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# This many top-k counters keep a product line's count error below 0.2% of its city's row count.
TRACKED_LINES = 1500


def estimate_distinct_invoices(feed_df: DataFrame) -> DataFrame:
    """Estimate distinct invoice IDs in the raw feed by branch and arrival month, with subtotals."""
    branch_col, month_col = "branch", "month_start"
    # Merge the finest-grain sketches for subtotals instead of processing the IDs four times.
    sketches_df = (
        feed_df.filter(read_text("invoice_id").isNotNull())
        .groupBy(
            read_text(branch_col).alias(branch_col),
            trunc(to_date("received_at"), "month").alias(month_col),
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("invoice_id", HLL_PRECISION).alias("ids"),
        )
    )
    scopes = lit(["branch_month", "branch", "month", "all"])
    return (
        sketches_df.cube(branch_col, month_col)
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_invoices"),
        )
        .select("scope", branch_col, month_col, "row_count", "approx_invoices")
    )


def estimate_total_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate quantiles of invoice totals per branch and chain-wide."""
    quantiles = percentile_approx(
        "total_sale", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales_df.filter(finite("total_sale").isNotNull())
        .rollup("branch")
        .agg(
            when(grouping("branch") == 0, "branch").otherwise("chain").alias("scope"),
            count("*").alias("row_count"),
            F.min("total_sale").alias("min_total"),
            F.max("total_sale").alias("max_total"),
            quantiles.alias("estimates"),
        )
        .select(
            "scope",
            "branch",
            "row_count",
            "min_total",
            "max_total",
            *[
                col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def estimate_best_sellers(
    products_df: DataFrame, min_share: float = 0.0175
) -> DataFrame:
    """Find product lines estimated to appear on at least `min_share` of a city's invoices.

    The default threshold includes every line with a share of 2% or more and none below 1.5%.
    """
    k = 2 * math.ceil(1 / min_share)
    top_lines = expr(f"approx_top_k(product_line, {k}, {max(k, TRACKED_LINES)})")
    return (
        products_df.dropna(subset=["city", "product_line"])
        .groupBy("city")
        .agg(count("*").alias("city_rows"), top_lines.alias("lines"))
        .select(
            "city", "city_rows", inline("lines").alias("product_line", "approx_rows")
        )
        .filter(col("approx_rows") >= col("city_rows") * min_share)
        .select("city", "product_line", "city_rows", "approx_rows")
    )
