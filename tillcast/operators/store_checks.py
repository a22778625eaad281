"""Data quality checks on stored tables, for issues that cleaning does not catch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collate,
    count,
    count_if,
    desc,
    exp,
    first,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    trim,
    var_pop,
    when,
)

from tillcast.functions.amounts import finite, round_money
from tillcast.operators.skew import salted_join

TAX_RATE = 0.05

# Amounts within one cent of each other are considered equal.
AMOUNT_TOLERANCE = 0.01

# Smooth each product line's variance with a prior (pseudo-count and log-scale standard deviation),
# so that a few identical values do not make every other value an outlier.
_PRIOR_ROWS, _PRIOR_SPREAD = 2, 0.7


def find_amount_mismatches(products_df: DataFrame) -> DataFrame:
    """Return invoices whose cost, tax or total is inconsistent with their other amounts."""
    price, cogs, tax, total = (
        finite(name) for name in ("unit_price", "cogs", "tax", "total")
    )

    def is_mismatch(actual: Column, expected: Column) -> Column:
        abs_diff = F.abs(actual - expected)
        # Check the raw difference first: rounding is slow and cannot push it over the tolerance.
        return (abs_diff > AMOUNT_TOLERANCE) & (
            round_money(abs_diff) > AMOUNT_TOLERANCE
        )

    return products_df.select(
        "invoice_id",
        "sale_date",
        "branch",
        "cogs",
        "tax",
        "total",
        is_mismatch(cogs, price * col("quantity")).alias("bad_cogs"),
        is_mismatch(tax, cogs * TAX_RATE).alias("bad_tax"),
        is_mismatch(total, cogs + tax).alias("bad_total"),
    ).filter("bad_cogs OR bad_tax OR bad_total")


def find_table_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids that are missing, duplicated or differ in date or quantity across the tables."""

    def align_schema(table: str, date_col: str, quantity_col: str) -> DataFrame:
        return tables[table].selectExpr(
            f"'{table}' AS source",
            "invoice_id",
            f"{date_col} AS date",
            f"{quantity_col} AS quantity",
        )

    def count_rows_in(table: str) -> Column:
        return count_if(col("source") == table)

    def is_inconsistent(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | ~F.min(name).eqNullSafe(F.max(name))

    return (
        align_schema("products", "sale_date", "quantity")
        .unionByName(align_schema("sales", "sale_date", "quantity_sold"))
        .unionByName(align_schema("inventory", "restock_date", "stock_quantity"))
        .groupBy("invoice_id")
        .agg(
            count_rows_in("products").alias("product_rows"),
            count_rows_in("sales").alias("sales_rows"),
            count_rows_in("inventory").alias("inventory_rows"),
            is_inconsistent("date").alias("dates_differ"),
            is_inconsistent("quantity").alias("quantities_differ"),
        )
        .filter(
            "product_rows != 1 OR sales_rows != 1 OR inventory_rows != 1"
            " OR dates_differ OR quantities_differ"
        )
    )


def find_outliers(products_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return prices and quantities over `threshold` standard deviations from the product line mean.

    Errors such as a misplaced decimal point are multiplicative, so scores use a log scale and
    `typical_value` is a geometric mean. Each value is scored against a leave-one-out mean and
    variance, which requires at least two other values. Non-positive values are ignored.
    """
    log_values = {name: F.log(finite(name)) for name in ("unit_price", "quantity")}
    stats_df = products_df.groupBy("product_line").agg(
        *[
            struct(
                count(log).alias("rows"),
                avg(log).alias("mean"),
                var_pop(log).alias("spread"),
            ).alias(f"usual_{name}")
            for name, log in log_values.items()
        ]
    )

    def score_field(name: str) -> Column:
        stats = col(f"usual_{name}")
        peer_count = when(stats.rows > 2, stats.rows - 1)
        residual = (log_values[name] - stats.mean) * stats.rows / peer_count
        sum_squares = greatest(
            stats.spread * stats.rows - residual * residual * peer_count / stats.rows,
            lit(0.0),
        )
        variance = (sum_squares + _PRIOR_ROWS * _PRIOR_SPREAD**2) / (
            peer_count - 1 + _PRIOR_ROWS
        )
        return struct(
            lit(name).alias("field"),
            col(name).cast("double").alias("stored_value"),
            exp(log_values[name] - residual).alias("typical_value"),
            (residual / sqrt(variance * stats.rows / peer_count)).alias("score"),
        )

    scores = map(score_field, log_values)
    return (
        salted_join(
            products_df.filter("product_line IS NOT NULL"),
            stats_df,
            "product_line",
            "inner",
        )
        .select(
            "invoice_id", "sale_date", "branch", "product_line", inline(array(*scores))
        )
        .filter(F.abs("score") > threshold)
    )


def find_name_variants(
    products_df: DataFrame, fields: Sequence[str] = ("branch", "city", "product_line")
) -> DataFrame:
    """Return names differing from their most common spelling only in case, padding or Unicode form.

    All jobs compare strings exactly, so each variant splits an aggregate or a series in two.
    """
    normalized_name = collate(trim("spelling"), "UNICODE_CI")
    frequency_window = Window.partitionBy("field", normalized_name).orderBy(
        desc("row_count"), "spelling"
    )
    return (
        products_df.unpivot([], list(fields), "field", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("field", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .withColumn("usual_rows", first("row_count").over(frequency_window))
        .filter("spelling != usual_spelling")
    )
