"""Tests for stock planning, dormant lines and outliers, using synthetic data with known results."""

import random
from datetime import timedelta

import pytest

from tests.support.rows import (
    START_DATE,
    create_df,
    create_inventory_df,
    create_sales_df,
    table,
)
from tillcast.forecasting import replenishment, stock_planning
from tillcast.operators.store_checks import find_outliers
from tillcast.reports.sales import trend
from tillcast.reports.stock import stock_movement, sales_vs_stock_movement
from tillcast.schemas import LOTS_SCHEMA, OFFERS_SCHEMA


def create_product_sales_df(spark, **units: list):
    """Build product rows from each line's consecutive daily units, skipping days with 0."""
    rows = [
        {
            "branch": "A",
            "product_line": line,
            "sale_date": START_DATE + timedelta(day),
            "quantity": n,
        }
        for line, daily_units in units.items()
        for day, n in enumerate(daily_units)
        if n
    ]
    return table(spark, "products", rows)


def build_stock_positions(
    spark, products_df, lead_days: dict | None = None, **stock: int
):
    lots = [
        {"branch": "A", "product_line": line, "units": units}
        for line, units in stock.items()
    ]
    offers = [
        {"branch": "A", "product_line": line, "lead_days": days}
        for line, days in (lead_days or {}).items()
    ]
    return stock_planning.compute_stock_positions(
        products_df,
        create_df(spark, LOTS_SCHEMA, lots),
        create_df(spark, OFFERS_SCHEMA, offers),
    )


def spread_weekly_units(*units: int) -> list[int]:
    return [
        n
        for week_total in units
        for n in (0, 0, 0, week_total // 2, 0, 0, week_total // 2)
    ]


def test_restock_alerts_compare_stock_with_lead_time_demand(spark):
    products_df = create_product_sales_df(
        spark, **dict.fromkeys(["tea", "jam", "oil", "rye"], [2] * 60)
    )
    positions_df = build_stock_positions(
        spark, products_df, {"rye": 3}, tea=28, jam=7, rye=7
    )
    alerts = stock_planning.find_restock_alerts(positions_df).collect()

    actual = [
        (a.product_line, round(a.days_of_cover, 6), a.order_units, a.urgency)
        for a in alerts
    ]
    assert sorted(actual) == [
        ("jam", 3.5, 21, "stockout"),
        ("oil", 0.0, 28, "stockout"),
    ]


def test_alerts_on_surging_new_and_slow_products_but_not_stopped_ones(spark):
    products_df = create_product_sales_df(
        spark,
        steady=spread_weekly_units(*[10] * 30),
        surging=spread_weekly_units(*[10] * 27, 20, 40, 80),
        stopped=spread_weekly_units(*[10] * 27, 0, 0, 0),
        new=[0] * 209 + [3],
        slow=[1, *[0] * 59] * 3,
    )
    positions_df = build_stock_positions(
        spark, products_df, steady=40, surging=40, unsold=5
    )

    alerted = {
        row.product_line
        for row in stock_planning.find_restock_alerts(positions_df).collect()
    }
    assert alerted == {"surging", "new", "slow"}
    inactive_df = positions_df.filter("status != 'selling'").select(
        "product_line", "status"
    )
    assert sorted(inactive_df.collect()) == [
        ("stopped", "stopped"),
        ("unsold", "unsold"),
    ]


def test_detects_dormant_line_with_under_one_percent_false_positives(spark):
    rng = random.Random(11)
    rates = {f"slow {i}": rng.uniform(0.01, 0.04) for i in range(4000)}
    slow_lines = {
        name: [int(rng.random() < p) for _ in range(365)] for name, p in rates.items()
    }
    eligible_count = sum(sum(daily_units) >= 5 for daily_units in slow_lines.values())

    dormant = replenishment.find_dormant_lines(
        create_product_sales_df(spark, stopped=[1, 0] * 150, **slow_lines)
    ).collect()
    assert "stopped" in {row.product_line for row in dormant}
    assert eligible_count > 3000 and len(dormant) - 1 < eligible_count / 100


def test_finds_outliers_in_small_groups_and_ignores_normal_variation(spark):
    prices_by_line = {
        "five rows": [9.5, 10.0, 10.5, 11.0, 100.0],
        "no spread": [10.0] * 16 + [1_000_000.0],
        "one discount": [10.0] * 16 + [8.0],
        "wide": [2.0, 5.0, 12.0, 30.0, 70.0],
    }
    rows = [
        {"product_line": line, "unit_price": price, "quantity": 1}
        for line, prices in prices_by_line.items()
        for price in prices
    ]
    outliers_df = find_outliers(table(spark, "products", rows))[
        "product_line", "stored_value"
    ]
    assert sorted(outliers_df.collect()) == [
        ("five rows", 100.0),
        ("no spread", 1_000_000.0),
    ]


def test_trend_and_stock_reports_aggregate_by_grain_and_reject_unknown_grains(spark):
    sales_df = create_sales_df(spark, [1.0] * 9)
    inventory_df = create_inventory_df(spark, tea=[2] * 9)
    weeks = [START_DATE, START_DATE + timedelta(7)]

    revenue_df = trend(sales_df, grain="week")["week_start", "revenue"]
    assert sorted(revenue_df.collect()) == list(zip(weeks, [7.0, 2.0]))
    units_df = stock_movement(inventory_df, sales_df, "week")[
        "week_start", "stock_quantity"
    ]
    assert sorted(units_df.collect()) == list(zip(weeks, [14, 4]))
    with pytest.raises(ValueError, match="Unknown grain"):
        sales_vs_stock_movement(inventory_df, sales_df, ["week", "decade"])
