"""Deduct incoming sales from stock on hand, raising one alert per product and alert level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, create_map, explode, floor, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillcast.forecasting.history import BRANCH_LINE_KEYS
from tillcast.operators.skew import first_per_key, with_running_sum
from tillcast.plans.cleaning import clean_files
from tillcast.plans.loading import plan_load
from tillcast.sources.scratch import stage
from tillcast.sources.store import Store
from tillcast.streaming.ingest import raw_arrivals
from tillcast.streaming.runtime import StreamRun, is_next_batch, publish

_ROWS_PER_BUCKET = 1 << 20


def start_stock_alerts(
    stream_df: DataFrame, positions: DataFrame, store: Store, config: StreamRun
) -> StreamingQuery:
    """Load a stream of complete files and maintain the derived `stock_balances` and `stock_alerts`.

    `positions` holds the initial `on_hand` and `reorder_point` per branch and product line; missing
    pairs default to 0. Each invoice added to `sales` reduces its pair's balance. The first to take
    it below the reorder point raises a 'low' alert, and the first to deplete it raises 'stockout'.

    Invoices are committed last, so a batch replayed after a restart finds the same new invoices.
    Each derived table records its last batch ID to avoid applying a batch twice.
    """
    balances_table = store.derived("stock_balances")
    alerts_table = store.derived("stock_alerts")
    opening_balances_df = positions.select(
        *BRANCH_LINE_KEYS,
        col("on_hand").alias("balance"),
        "reorder_point",
        lit(False).alias("sold"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            store.listed_once(),
            raw_arrivals(batch_df, store) as raw_df,
            clean_files(raw_df) as cleaned,
            plan_load(cleaned, store) as plan,
        ):
            if is_next_batch(balances_table, batch_id):
                balances_df = balances_table.read() if batch_id else opening_balances_df
                sold = plan.rows.filter("to_sales").dropna(
                    subset=list(BRANCH_LINE_KEYS)
                )
                if is_next_batch(alerts_table, batch_id):
                    with stage(
                        _find_alert_candidates(sold, balances_df), "alerting-pairs"
                    ) as candidates:
                        alerts_table.append(
                            _build_alerts(sold, candidates.rows), progress=batch_id
                        )
                publish(balances_table, _deduct_sales(sold, balances_df), batch_id)
            plan.apply(store)

    return config.start(stream_df, process_batch)


def _find_alert_candidates(sold: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Return balances for the keys that cross a threshold; only their sales need to be sorted."""
    totals_df = sold.groupBy(*BRANCH_LINE_KEYS).agg(
        F.sum("quantity").alias("running_sum")
    )
    breaches_df = _find_threshold_breaches(
        totals_df.join(balances_df, list(BRANCH_LINE_KEYS), "left")
    )
    return breaches_df.select(*balances_df.columns).distinct()


def _find_threshold_breaches(cumulative_df: DataFrame) -> DataFrame:
    """Return a row per alert `level` not yet raised that is breached by deducting `running_sum`."""
    thresholds = create_map(lit("low"), "reorder_point", lit("stockout"), lit(1))
    return (
        cumulative_df.fillna({"balance": 0, "reorder_point": 0, "sold": False})
        .select("*", explode(thresholds).alias("level", "least"))
        .filter("balance - running_sum < least AND NOT (sold AND balance < least)")
    )


def _build_alerts(sold: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Return the first breach per level for each key in `balances_df`. Balances never increase."""
    bucket = struct("file_id", floor(col("row_id") / _ROWS_PER_BUCKET))
    candidate_sales_df = sold.join(balances_df, list(BRANCH_LINE_KEYS), "left_semi")
    cumulative_df = with_running_sum(
        candidate_sales_df, balances_df, BRANCH_LINE_KEYS, bucket, "row_id", "quantity"
    )
    breaches_df = _find_threshold_breaches(cumulative_df).withColumn(
        "balance", col("balance") - col("running_sum")
    )
    return first_per_key(
        breaches_df, [*BRANCH_LINE_KEYS, "level"], ["file_id", "row_id"]
    ).select(
        *BRANCH_LINE_KEYS, "level", "row_id", "invoice_id", "balance", "reorder_point"
    )


def _deduct_sales(sold: DataFrame, balances_df: DataFrame) -> DataFrame:
    deltas_df = sold.selectExpr(
        *BRANCH_LINE_KEYS, "-quantity AS balance", "0L AS reorder_point", "true AS sold"
    )
    return (
        balances_df.unionByName(deltas_df)
        .groupBy(*BRANCH_LINE_KEYS)
        .agg(
            F.sum("balance").alias("balance"),
            F.max("reorder_point").alias("reorder_point"),
            bool_or("sold").alias("sold"),
        )
    )
