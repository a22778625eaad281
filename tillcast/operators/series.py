"""Build time series from dated rows.

Rows are first summed per key and period, with partial aggregation before the shuffle. Only those
totals are collected per key, so series length depends on the number of periods, not of input rows.
Each series is one row: its keys, `first_period`, `last_period`, the `values` array and its length,
`points`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tillcast.functions.periods import Grain


def aggregate_by_period(
    df: DataFrame, keys: Sequence[str], date_col: str, grain: Grain, agg_expr: Column
) -> DataFrame:
    """Return one row per key and `period`, with `agg_expr` as `value` and its `last_date`."""
    return df.groupBy(*keys, grain.number(date_col).alias("period")).agg(
        agg_expr.alias("value"), F.max(date_col).alias("last_date")
    )


def collect_observations(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's sorted (period, value) pairs as `observed`, with their count and range."""
    if keys:
        # Totals are small but series are compute-heavy, so size-based partitioning would idle cores.
        spark = totals_df.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        totals_df = totals_df.repartition(
            max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
        )
    return totals_df.groupBy(*keys).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count("*").cast("int").alias("observed_count"),
        sort_array(collect_list(struct("period", "value"))).alias("observed"),
    )


def build_observed_series(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a series per key from its observed periods only, without filling gaps."""
    return collect_observations(totals_df, keys).select(
        *keys,
        "first_period",
        "last_period",
        col("observed_count").alias("points"),
        col("observed.value").alias("values"),
    )


def build_calendar_series(
    totals_df: DataFrame,
    keys: Sequence[str],
    *,
    through: int | None = None,
    gap: int | None = 0
) -> DataFrame:
    """Build a dense series per key from its first period, filling missing periods with `gap`.

    A series ends at its last observed period or, if given, at the period `through`. The input must
    not contain periods after `through`.
    """
    series_df = collect_observations(totals_df, keys)
    if through is not None:
        series_df = series_df.withColumn("last_period", lit(through))
    fill_value = lit(gap).cast(totals_df.schema["value"].dataType)

    def fill_gap_after(point: Column, index: Column) -> Column:
        next_period = coalesce(
            get("observed", index + 1).period, col("last_period") + 1
        )
        return concat(
            array(point.value), array_repeat(fill_value, next_period - point.period - 1)
        )

    return series_df.select(
        *keys,
        "first_period",
        "last_period",
        (col("last_period") - col("first_period") + 1).alias("points"),
        flatten(transform("observed", fill_gap_after)).alias("values"),
    )


def explode_series(series_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode calendar series into `columns`, a 0-based `position`, the `period` and its `value`.

    The rows stay partitioned by key, so windows over them need no further shuffle.
    """
    return series_df.select(
        "*", posexplode_outer("values").alias("position", "value")
    ).select(
        *columns,
        "position",
        (col("first_period") + col("position")).alias("period"),
        "value",
    )
