"""Tests for forecasting models, using series with known expected results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.support import plain_forecasts as plain
from tests.support.compare import assert_same_rows
from tests.support.rows import START_DATE, create_sales_df, table
from tillcast.forecasting import pooled, revenue
from tillcast.forecasting.free_fit import optimize_holt_winters
from tillcast.forecasting.grid_search import best_fit

SAWTOOTH = [10.0 * step for step in range(1, 13)] * 3


def collect_by_product(df, column: str) -> dict:
    return dict(df.selectExpr("product_name", column).collect())


def test_ties_resolve_to_smallest_smoothing_parameters(spark):
    model = revenue.fit_branch_models(create_sales_df(spark, SAWTOOTH)).first()
    assert (model.alpha, model.beta, model.gamma, model.sse) == (0.05, 0, 0, 0)


def test_optimize_holt_winters_recovers_true_smoothing_parameters(spark):
    rng, values = random.Random(3), []
    level = 100.0
    trend = 1.0
    seasonals = SAWTOOTH[:12]
    for _ in range(600):
        seasonal = seasonals.pop(0)
        error = rng.gauss(0, 5)
        values.append(level + trend + seasonal + error)
        level = level + trend + 0.5 * error
        trend = trend + 0.5 * 0.1 * error
        seasonals.append(seasonal + 0.2 * error)
    df = spark.createDataFrame([(values,)], "values array<double>")
    optimized_fit, grid_fit = df.select(
        optimize_holt_winters(col("values"), 12), best_fit(col("values"), 12)
    ).first()

    assert (
        optimized_fit.alpha,
        optimized_fit.beta,
        optimized_fit.gamma,
    ) == pytest.approx((0.5, 0.1, 0.2), abs=0.07)
    assert optimized_fit.sse < grid_fit.sse


def test_reconcile_allocates_equally_when_no_branch_forecast_is_positive(spark):
    monthly_df = spark.createDataFrame(
        [
            ("chain", None, START_DATE, 10.0),
            ("branch", "A", START_DATE, -1.0),
            ("branch", "B", START_DATE, 0.0),
        ],
        "scope string, branch string, forecast_month date, forecast_revenue double",
    )
    assert [
        row.reconciled_revenue for row in revenue.reconcile(monthly_df).collect()
    ] == [5.0, 5.0]


def test_pooled_predictions_have_no_leakage_from_current_or_future_weeks(spark):
    rng = random.Random(5)
    sunday = START_DATE + timedelta(6)
    rows = [
        {
            "branch": "A",
            "product_line": f"line {line}",
            "sale_date": sunday + timedelta(weeks=week),
        }
        | {"quantity": rng.randrange(line + 2)}
        for line in range(10)
        for week in range(40)
    ]
    products_df = table(spark, "products", rows)
    cutoff = START_DATE + timedelta(weeks=35)
    perturbed_quantity = when(col("sale_date") >= cutoff, 500).otherwise(
        col("quantity")
    )

    def predict_through_cutoff(df):
        predictions_df = pooled.predict_holdout(df).drop("actual_units")
        return predictions_df.filter(col("week_start") <= cutoff)

    expected_df = predict_through_cutoff(products_df)
    assert expected_df.count() == 40
    assert_same_rows(
        predict_through_cutoff(products_df.withColumn("quantity", perturbed_quantity)),
        expected_df,
    )
