"""Pooled weekly demand model trained across all branches and product lines.

A single series is too sparse to determine a lookback window, but the pooled data is not. The model
adjusts a baseline, the trailing eight-week mean, by a linear combination of the series' rolling
means and the chain's mean baseline. The weights depend on the series' sales regularity, because
steady demand tracks recent weeks while intermittent demand reverts to its long-run mean. The
chain-level feature captures seasonality, which a sparse series cannot reveal.

The model is trained by ridge regression. Spark aggregates the sufficient statistics, and only
those few sums are collected to the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    zeroifnull,
)

from tillcast.forecasting import history
from tillcast.forecasting.history import BRANCH_LINE_KEYS
from tillcast.functions.periods import WEEK
from tillcast.operators.series import explode_series
from tillcast.sources.scratch import stage

BASELINE_WEEKS = 8
ROLLING_WINDOW_WEEKS = (1, 4, BASELINE_WEEKS, 26, 52)
FEATURES = (
    *[f"mean_{span}" for span in ROLLING_WINDOW_WEEKS],
    "mean_ever",
    "chain_level",
)

# Regularity class, indexed by the number of baseline weeks with sales (0 to 8).
REGULARITY_CLASSES = (0, 1, 1, 2, 2, 2, 3, 3, 4)

# Regularization strength: a class needs about this many training weeks to apply its full correction.
RIDGE_WEEKS = 50

_BASELINE_COLUMN = f"mean_{BASELINE_WEEKS}"


@dataclass(frozen=True)
class PooledModel:
    """Linear baseline correction with one weight vector over `FEATURES` per regularity class."""

    weights: list[list[float]]

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted_units` to the output of `build_weekly_features`."""
        weights = lit(self.weights)[col("regularity")]
        correction = sum(
            weights[index] * col(name) for index, name in enumerate(FEATURES)
        )
        predicted = greatest(col(_BASELINE_COLUMN) + correction, lit(0.0))
        return features_df.withColumn("predicted_units", predicted)


def build_weekly_features(series: DataFrame) -> DataFrame:
    """Build a feature row per series and week with a full baseline, using only prior weeks."""
    series_window = Window.partitionBy(*BRANCH_LINE_KEYS).orderBy("position")
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_sum(cumulative_col: str, span: int) -> Column:
        return col(cumulative_col) - zeroifnull(
            lag(cumulative_col, span).over(series_window)
        )

    rolling_means = {
        f"mean_{span}": rolling_sum("units_before", span) / least("position", lit(span))
        for span in ROLLING_WINDOW_WEEKS
    }
    regularity = lit(list(REGULARITY_CLASSES))[
        rolling_sum("selling_before", BASELINE_WEEKS)
    ]
    features_df = (
        explode_series(series, [*BRANCH_LINE_KEYS, "points"])
        .withColumns(
            {
                "units_before": F.sum("value").over(prior_window),
                "selling_before": count_if(col("value") > 0).over(prior_window),
            }
        )
        .filter("position > 0")
        .withColumns(
            {
                **rolling_means,
                "mean_ever": col("units_before") / col("position"),
                "regularity": regularity,
            }
        )
        .filter(col("position") >= BASELINE_WEEKS)
    )
    chain_levels = features_df.groupBy("period").agg(
        avg(_BASELINE_COLUMN).alias("chain_level")
    )
    # Safe to broadcast: one row per calendar week, regardless of the number of series.
    return features_df.join(
        broadcast(stage(chain_levels, "chain-levels").rows), "period"
    )


def train(features_df: DataFrame) -> PooledModel:
    """Fit the correction on `build_weekly_features` output. Empty classes keep the baseline."""
    terms = (*FEATURES, f"(value - {_BASELINE_COLUMN})")
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = array(*[expr(f"sum({terms[i]} * {terms[j]})") for i, j in pairs])
    weights = np.zeros((max(REGULARITY_CLASSES) + 1, len(FEATURES)))
    for regularity, row_count, moments in (
        features_df.groupBy("regularity").agg(count("*"), sums).collect()
    ):
        cross_products = np.zeros((len(terms), len(terms)))
        for (i, j), moment in zip(pairs, moments):
            cross_products[i, j] = cross_products[j, i] = moment
        gram = cross_products[:-1, :-1]
        target = cross_products[:-1, -1]
        ridge = np.diag(np.diag(gram)) * RIDGE_WEEKS / row_count
        weights[regularity] = np.linalg.lstsq(gram + ridge, target)[0]
    # Round off floating-point noise that depends on summation order.
    return PooledModel(weights.round(6).tolist())


def predict_holdout(products: DataFrame, test_weeks: int = 8) -> DataFrame:
    """Train on all but the latest `test_weeks`, and predict each holdout week one week ahead."""
    features_df = build_weekly_features(history.weekly_demand(products))
    test_start = col("points") - test_weeks
    model = train(features_df.filter(col("position") < test_start))
    test_df = features_df.filter(
        (col("position") >= test_start) & (test_start >= BASELINE_WEEKS)
    )
    return model.predict(test_df).select(
        *BRANCH_LINE_KEYS,
        WEEK.start(col("period")).alias("week_start"),
        col("value").alias("actual_units"),
        col(_BASELINE_COLUMN).alias("baseline_units"),
        "predicted_units",
    )
