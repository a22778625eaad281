"""Tests for the error bounds and invariants of approximate queries and fitted models."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.support import plain_forecasts as plain
from tests.support.compare import assert_same_rows, records
from tests.support.plain_loading import text
from tillcast.queries import forecasts, reports
from tillcast.reports.estimates import estimate_best_sellers


def test_approx_best_sellers_are_complete_and_within_error_bounds(spark, data):
    pairs = [(row["city"], row["product_line"]) for row in data.rows("stored_products")]
    pair_counts = Counter(pair for pair in pairs if None not in pair)
    city_counts = Counter(city for city, _ in pair_counts.elements())
    rows = reports.approx_best_sellers(spark, data.path).collect()
    estimates = {(row.city, row.product_line): row for row in rows}

    assert len(estimates) == len(rows)
    assert {
        pair
        for pair, count in pair_counts.items()
        if count >= 0.02 * city_counts[pair[0]]
    } <= set(estimates)
    for pair, row in estimates.items():
        assert row.city_rows == city_counts[row.city]
        assert pair_counts[pair] >= 0.015 * row.city_rows
        assert abs(row.approx_rows - pair_counts[pair]) <= 0.005 * row.city_rows


def test_finds_best_sellers_when_cardinality_exceeds_sketch_size(spark):
    line_expr = "CASE WHEN id % 1000 < 20 THEN 'best' WHEN id % 1000 < 34 THEN 'good' ELSE hex(id) END"
    sales_df = spark.range(200_000).selectExpr(
        "'North' AS city", f"{line_expr} AS product_line"
    )
    [best_seller] = estimate_best_sellers(sales_df).collect()
    assert (
        best_seller.product_line == "best"
        and abs(best_seller.approx_rows - 4000) <= 0.002 * 200_000
    )


def test_distinct_invoices_are_within_five_percent(spark, data):
    groups = defaultdict(list)
    for row in data.rows("invoice_feed"):
        if text(row["invoice_id"]):
            branch = text(row["branch"])
            month = row["received_at"].date().replace(day=1)
            keys = [
                ("all", None, None),
                ("branch", branch, None),
                ("month", None, month),
            ]
            for key in [*keys, ("branch_month", branch, month)]:
                groups[key].append(row["invoice_id"])
    rows = reports.approx_distinct_invoices(spark, data.path).collect()

    assert Counter(row[:3] for row in rows) == Counter(list(groups))
    for row in rows:
        ids = groups[row[:3]]
        assert row.row_count == len(ids)
        assert abs(row.approx_invoices - len(set(ids))) <= max(2, 0.05 * len(set(ids)))


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = defaultdict(list)
    for row in data.rows("stored_sales"):
        if row["total_sale"] is not None and math.isfinite(row["total_sale"]):
            for key in (("chain", None), ("branch", row["branch"])):
                groups[key].append(row["total_sale"])
    rows = reports.approx_sale_quantiles(spark, data.path).collect()

    assert Counter(row[:2] for row in rows) == Counter(list(groups))
    for row in rows:
        totals = sorted(groups[row[:2]])
        estimates = list(row[5:])
        assert row[2:5] == (len(totals), totals[0], totals[-1])
        assert estimates == sorted(estimates) and set(estimates) <= set(totals)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9, 0.99), estimates):
            assert bisect_left(totals, estimate) <= (quantile + 0.005) * len(totals) + 1
            assert (
                bisect_right(totals, estimate) >= (quantile - 0.005) * len(totals) - 1
            )


def _min_sse_over_initial_states(values: list[float], params: tuple) -> float:
    zeros = [0.0] * len(values)
    basis_responses = [
        plain.smooth(zeros, params, *basis[:2], basis[2:]).errors
        for basis in np.eye(14)
    ]
    residuals = plain.smooth(values, params, 0, 0, [0.0] * 12).errors
    initial_state = np.linalg.lstsq(
        -np.array(basis_responses).T, residuals, rcond=1e-10
    )[0]
    return plain.smooth(values, params, *initial_state[:2], initial_state[2:]).sse


def _within_bounds(alpha: float, beta: float, gamma: float) -> bool:
    return 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha


def test_optimized_fit_matches_reference_and_is_locally_optimal(spark, data):
    series = {
        key: values for key, _, values in plain.get_monthly_revenue_series(data, 24)
    }
    rows = forecasts.holt_winters_optimized_fit(spark, data.path).collect()

    assert Counter(row[:2] for row in rows) == Counter(list(series))
    for row in rows:
        values, params = series[row[:2]], (row.alpha, row.beta, row.gamma)
        initial_state = (row.start_level, row.start_trend, row.start_seasons)
        reference_fit = plain.smooth(values, params, *initial_state)
        assert row.points == len(values) and _within_bounds(*params)
        assert row.sse == pytest.approx(reference_fit.sse, rel=1e-12, abs=1e-7)
        assert row.forecasts == pytest.approx(
            [reference_fit.ahead(h) for h in range(1, 13)], abs=1e-7
        )
        assert row.sse <= plain.fit_holt_winters(values).sse + 1e-7
        sse_lower_bound = row.sse * (1 - 1e-5) - 1e-7
        assert _min_sse_over_initial_states(values, params) >= sse_lower_bound
        for delta in np.vstack([np.eye(3), -np.eye(3)]) * 0.01:
            if _within_bounds(*(params + delta)):
                assert (
                    plain.smooth(values, tuple(params + delta), *initial_state).sse
                    >= sse_lower_bound
                )


def test_pooled_model_beats_baseline_on_holdout_weeks(spark, data):
    rows = records(forecasts.pooled_demand_model(spark, data.path))
    predicted = np.array([row.pop("predicted_units") for row in rows])
    expected = [
        {
            "branch": branch,
            "product_line": product_line,
            "week_start": last_week - timedelta(weeks=offset - 1),
            "actual_units": values[-offset],
            "baseline_units": fmean(values[-offset - 8 : -offset]),
        }
        for (
            branch,
            product_line,
        ), last_week, values in plain.get_weekly_branch_line_series(data, 16)
        for offset in range(1, 9)
    ]
    assert_same_rows(rows, expected)

    actual = np.array([row["actual_units"] for row in rows])
    baseline = np.array([row["baseline_units"] for row in rows])
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if (actual > 0).sum() >= 200:
        assert np.mean((actual - predicted) ** 2) < np.mean((actual - baseline) ** 2)
        assert predicted.sum() == pytest.approx(baseline.sum(), rel=0.16)
