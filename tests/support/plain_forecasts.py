"""Plain Python reference forecasts, fitted one series and one parameter set at a time."""

import calendar
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from itertools import pairwise, product
from statistics import fmean
from typing import NamedTuple

import numpy as np

from tests.support.folders import DataFolder
from tests.support.plain_loading import ReferenceStore, build_store_from_batch
from tillcast.schemas import SOURCE_FIELDS, TABLE_SCHEMAS

Fact = tuple[object, date, float]
ONE_DAY = timedelta(1)
GRID = [
    (alpha, beta, gamma)
    for alpha, beta, gamma in product(
        (0.05, 0.1, 0.2, 0.4, 0.6, 0.8), (0.0, 0.01, 0.05, 0.2), (0.0, 0.05, 0.1, 0.3)
    )
    if beta <= alpha and alpha + gamma <= 1
]


class SmoothingFit(NamedTuple):
    constants: tuple[float, float, float]
    start: tuple[float, float]
    level: float
    trend: float
    seasons: list[float]
    errors: list[float]

    @property
    def sse(self) -> float:
        return float(sum(error * error for error in self.errors))

    def ahead(self, steps: int = 1) -> float:
        return (
            self.level
            + steps * self.trend
            + self.seasons[(steps - 1) % len(self.seasons)]
        )


def smooth(values, params, level, trend, seasons=(0.0,)) -> SmoothingFit:
    (alpha, beta, gamma), initial_state = params, (float(level), float(trend))
    (level, trend), seasons, errors = initial_state, list(seasons), []
    for value in values:
        seasonal = seasons.pop(0)
        error = value - level - trend - seasonal
        level += trend + alpha * error
        trend += alpha * beta * error
        seasons.append(seasonal + gamma * error)
        errors.append(error)
    return SmoothingFit(params, initial_state, level, trend, seasons, errors)


def least(fits: list[SmoothingFit]) -> SmoothingFit:
    min_sse = min(fit.sse for fit in fits)
    return next(fit for fit in fits if fit.sse <= min_sse * (1 + 1e-9))


def fit_holt_winters(values: list[float], length: int = 12) -> SmoothingFit:
    level = fmean(values[:length])
    trend = (fmean(values[length : 2 * length]) - level) / length
    seasons = [value - level for value in values[:length]]
    return least([smooth(values, params, level, trend, seasons) for params in GRID])


def fit_holt(values: list[float], params=(0.8, 0.2, 0.0)) -> SmoothingFit:
    zeros = [0.0] * len(values)
    basis_errors = [smooth(zeros, params, *basis).errors for basis in ((1, 0), (0, 1))]
    initial_state = np.linalg.lstsq(
        -np.array(basis_errors).T, smooth(values, params, 0, 0).errors
    )[0]
    return smooth(values, params, *initial_state)


def fit_holt_from_third_point(
    values: list[float], alpha: float = 0.8, beta: float = 0.2
) -> SmoothingFit:
    return smooth(values[2:], (alpha, beta, 0.0), values[1], values[1] - values[0])


def add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date, months_later: int = 0) -> date:
    return add_months(month_of(day), months_later + 1) - ONE_DAY


def day_of(day: date) -> date:
    return day


def week_of(day: date) -> date:
    return day - timedelta(day.weekday())


def month_of(day: date) -> date:
    return day.replace(day=1)


def totals(
    facts: Iterable[Fact], period: Callable = day_of
) -> dict[object, dict[date, float]]:
    groups = defaultdict(lambda: defaultdict(list))
    for key, day, amount in facts:
        groups[key][period(day)].append(amount)
    return {
        key: {day: sum(days[day]) for day in sorted(days)}
        for key, days in groups.items()
    }


def build_gap_filled_series(
    facts: list[Fact], period: Callable = day_of, *, shared_end: bool
) -> dict:
    """Aggregate facts into one series per key, filling missing periods with 0.

    With `shared_end`, every series ends at the last complete period across all keys.
    Otherwise, each ends at its own last observed period.
    """
    shared_stop = period(max(day for _, day, _ in facts) + ONE_DAY)
    series = {}
    for key, amounts in totals(facts, period).items():
        first, stop = min(amounts), (
            shared_stop if shared_end else max(amounts) + ONE_DAY
        )
        period_starts = sorted(
            {period(first + timedelta(n)) for n in range((stop - first).days)}
        )
        if period_starts:
            series[key] = {start: amounts.get(start, 0) for start in period_starts}
    return series


def get_revenue_facts(sales: list[dict]) -> list[Fact]:
    return [
        (row["branch"], row["sale_date"], row["total_sale"])
        for row in sales
        if row["sale_date"]
        and row["total_sale"] is not None
        and math.isfinite(row["total_sale"])
    ]


def get_branch_facts(data: DataFolder) -> list[Fact]:
    return [
        fact
        for fact in get_revenue_facts(data.rows("stored_sales"))
        if fact[0] is not None
    ]


def get_scoped_facts(sales: list[dict]) -> list[Fact]:
    facts = get_revenue_facts(sales)
    chain_facts = [(("chain", None), day, amount) for _, day, amount in facts]
    return chain_facts + [
        (("branch", b), day, amount) for b, day, amount in facts if b is not None
    ]


def get_unit_facts(inventory: list[dict]) -> list[Fact]:
    return [
        (row["product_name"], row["restock_date"], row["stock_quantity"] or 0)
        for row in inventory
        if row["product_name"] is not None and row["restock_date"]
    ]


def get_branch_line_facts(data: DataFolder) -> list[Fact]:
    rows = data.rows("stored_products")
    facts = [
        ((r["branch"], r["product_line"]), r["sale_date"], r["quantity"]) for r in rows
    ]
    return [fact for fact in facts if None not in fact[0]]


def filter_by_min_points(
    series: dict, points: int
) -> list[tuple[object, date, list[float]]]:
    """Return (key, last period, values) for each series with at least `points` observations."""
    return [
        (key, max(s), list(s.values())) for key, s in series.items() if len(s) >= points
    ]


def get_daily_product_series(inventory: list[dict], points: int) -> list:
    return filter_by_min_points(
        build_gap_filled_series(get_unit_facts(inventory), shared_end=False), points
    )


def get_monthly_revenue_series(data: DataFolder, points: int) -> list:
    facts = get_scoped_facts(data.rows("stored_sales"))
    return filter_by_min_points(
        build_gap_filled_series(facts, month_of, shared_end=True), points
    )


def get_weekly_branch_line_series(data: DataFolder, points: int) -> list:
    return filter_by_min_points(
        build_gap_filled_series(get_branch_line_facts(data), week_of, shared_end=True),
        points,
    )


def compute_error_metrics(errors: list[float], naive_errors: list[float]) -> dict:
    return {
        "forecasts": len(errors),
        "mae": fmean(map(abs, errors)),
        "rmse": math.sqrt(fmean(error**2 for error in errors)),
        "bias": fmean(errors),
        "naive_mae": fmean(map(abs, naive_errors)),
    }


def compute_sales_forecast(sales: list[dict]) -> list[dict]:
    daily_revenue = totals(
        (None, day, amount) for _, day, amount in get_revenue_facts(sales)
    )
    return [
        {
            "forecast_month": month_end(last_date, h - 1),
            "forecast_sales_next_month": fit.ahead(h),
        }
        for _, last_date, values in filter_by_min_points(daily_revenue, 24)
        for fit, h in product([fit_holt_winters(values)], range(1, 13))
    ]


def compute_inventory_forecast(inventory: list[dict]) -> list[dict]:
    return [
        {
            "product_name": name,
            "forecast_month": add_months(last_date, 1),
            "forecast_inventory": fit_holt(values).ahead(),
        }
        for name, last_date, values in get_daily_product_series(inventory, 2)
    ]


def get_added_sales(store: ReferenceStore) -> list[dict]:
    return [row | {"total_sale": row["total"]} for row in store.added["sales"]]


def get_added_inventory(store: ReferenceStore) -> list[dict]:
    column_map = {"product_name": "product_line", "restock_date": "sale_date"}
    column_map["stock_quantity"] = "quantity"
    return [
        {name: row[field] for name, field in column_map.items()}
        for row in store.added["inventory"]
    ]


def compute_combined_forecasts(data: DataFolder, store: ReferenceStore) -> list[dict]:
    columns = ("forecast_kind", "product_name", "forecast_month", "forecast_value")
    sales = compute_sales_forecast(data.rows("stored_sales") + get_added_sales(store))
    inventory = compute_inventory_forecast(
        data.rows("stored_inventory") + get_added_inventory(store)
    )
    rows = [("sales", None, *row.values()) for row in sales]
    rows += [("inventory", *row.values()) for row in inventory]
    return [dict(zip(columns, row)) for row in rows]


def sales_forecast(data: DataFolder) -> list[dict]:
    return compute_sales_forecast(data.rows("stored_sales"))


def inventory_forecast(data: DataFolder) -> list[dict]:
    return compute_inventory_forecast(data.rows("stored_inventory"))


def forecast_to_csv(data: DataFolder) -> list[dict]:
    rows = compute_combined_forecasts(data, ReferenceStore(data))
    return [row | {"product_name": row["product_name"] or None} for row in rows]


def load_forecast_export(data: DataFolder) -> list[dict]:
    return compute_combined_forecasts(data, build_store_from_batch(data))


def database_load_forecast(data: DataFolder) -> Iterable[dict]:
    def nullify_non_finite(value: object) -> object:
        return None if isinstance(value, float) and not math.isfinite(value) else value

    tables = {
        name: data.rows(f"stored_{name}")
        + [
            {c: row[SOURCE_FIELDS.get(c, c)] for c in TABLE_SCHEMAS[name].names}
            for row in added
        ]
        for name, added in build_store_from_batch(data).added.items()
    }
    tables["forecast_sales"] = compute_sales_forecast(tables["sales"])
    tables["forecast_inventory"] = compute_inventory_forecast(tables["inventory"])
    columns = [column for schema in TABLE_SCHEMAS.values() for column in schema.names]
    for name, rows in tables.items():
        for row in rows:
            yield {"source_table": name} | {
                column: nullify_non_finite(row.get(column)) for column in columns
            }


def export_sales_forecast_csv(data: DataFolder) -> list[dict]:
    return [
        row | {"forecast_month": str(row["forecast_month"])}
        for row in sales_forecast(data)
    ]


def export_inventory_forecast_csv(data: DataFolder) -> list[dict]:
    return [
        {
            "forecast_month": str(r["forecast_month"]),
            "predicted_inventory": r["forecast_inventory"],
        }
        for r in inventory_forecast(data)
    ]


def refresh_forecasts(data: DataFolder) -> Iterable[dict]:
    sales_rows = export_sales_forecast_csv(data)
    inventory_rows = sorted(
        inventory_forecast(data), key=lambda row: row["product_name"]
    )
    for index in range(max(len(sales_rows), len(inventory_rows))):
        sales, inventory = (
            rows[index] if index < len(rows) else {}
            for rows in (sales_rows, inventory_rows)
        )
        yield {
            "row_no": index + 1,
            "sales_forecast_month": sales.get("forecast_month"),
            "forecast_sales_next_month": sales.get("forecast_sales_next_month"),
            "product_name": inventory.get("product_name") or None,
            "inventory_forecast_month": (
                str(inventory["forecast_month"]) if inventory else None
            ),
            "forecast_inventory": inventory.get("forecast_inventory"),
        }


def incremental_inventory_forecast(data: DataFolder) -> Iterable[dict]:
    stored = data.rows("stored_inventory")
    added = get_added_inventory(build_store_from_batch(data))
    previous = {
        row["product_name"]: row["forecast_inventory"]
        for row in inventory_forecast(data)
    }
    stored_totals = totals(get_unit_facts(stored))
    added_counts = totals((name, day, 1) for name, day, _ in get_unit_facts(added))
    for row in compute_inventory_forecast(stored + added):
        name = row["product_name"]
        last_date, daily_counts = max(
            stored_totals.get(name, [date.min])
        ), added_counts.get(name, {})
        late_count = sum(
            count for day, count in daily_counts.items() if day <= last_date
        )
        outcome = "restated" if late_count else "advanced" if daily_counts else "kept"
        yield row | {
            "previous_forecast": previous.get(name),
            "added_rows": sum(daily_counts.values()),
            "late_rows": late_count,
            "outcome": outcome if name in previous else "new",
        }


def monthly_sales_forecast(data: DataFolder) -> Iterable[dict]:
    for (scope, branch), last_month, values in get_monthly_revenue_series(data, 24):
        fit = fit_holt_winters(values)
        for h in range(1, 13):
            forecast = {
                "forecast_month": month_end(last_month, h),
                "forecast_revenue": fit.ahead(h),
            }
            yield {"scope": scope, "branch": branch, "horizon": h, **forecast}


def branch_daily_sales_forecast(data: DataFolder) -> Iterable[dict]:
    for branch, last_date, values in filter_by_min_points(
        build_gap_filled_series(get_branch_facts(data), shared_end=True), 14
    ):
        fit = fit_holt_winters(values, 7)
        for h in range(1, 29):
            forecast = {
                "forecast_date": last_date + timedelta(h),
                "forecast_revenue": fit.ahead(h),
            }
            yield {"branch": branch, "horizon": h, **forecast}


def reconciled_sales_forecast(data: DataFolder) -> Iterable[dict]:
    forecasts_by_month = defaultdict(dict)
    for row in monthly_sales_forecast(data):
        forecasts_by_month[row["forecast_month"]][row["branch"]] = row[
            "forecast_revenue"
        ]
    for month, branch_forecasts in forecasts_by_month.items():
        chain_revenue = branch_forecasts.pop(None)
        total_weight = sum(
            max(base_revenue, 0) for base_revenue in branch_forecasts.values()
        )
        for branch, base_revenue in branch_forecasts.items():
            share = (
                max(base_revenue, 0) / total_weight
                if total_weight
                else 1 / len(branch_forecasts)
            )
            yield {
                "branch": branch,
                "forecast_month": month,
                "base_revenue": base_revenue,
                "chain_revenue": chain_revenue,
                "reconciled_revenue": chain_revenue * share,
            }


def forecast_vs_actual(data: DataFolder) -> Iterable[dict]:
    facts = get_scoped_facts(
        data.rows("stored_sales") + get_added_sales(build_store_from_batch(data))
    )
    actuals = totals(facts, month_end)
    last_date = max(day for _, day, _ in facts)
    for row in monthly_sales_forecast(data):
        del row["horizon"]
        actual = error = ratio = None
        if row["forecast_month"] <= last_date:
            actual = actuals[row["scope"], row["branch"]].get(
                row["forecast_month"], 0.0
            )
            error = row["forecast_revenue"] - actual
            ratio = error / actual if actual else None
        yield row | {
            "actual_revenue": actual,
            "forecast_error": error,
            "error_ratio": ratio,
        }


def sales_forecast_backtest(data: DataFolder) -> Iterable[dict]:
    for (scope, branch), _, values in get_monthly_revenue_series(data, 25):
        errors = defaultdict(list)
        naive_errors = defaultdict(list)
        for origin in range(24, len(values)):
            fit = fit_holt_winters(values[:origin])
            for h, actual in enumerate(values[origin : origin + 12], start=1):
                errors[h].append(actual - fit.ahead(h))
                naive_errors[h].append(actual - values[origin + h - 13])
        for h in errors:
            yield {
                "scope": scope,
                "branch": branch,
                "horizon": h,
                **compute_error_metrics(errors[h], naive_errors[h]),
            }


def holt_winters_fit(data: DataFolder) -> Iterable[dict]:
    for branch, last_date, values in filter_by_min_points(
        totals(get_branch_facts(data)), 24
    ):
        fit = fit_holt_winters(values)
        yield {
            "branch": branch,
            "points": len(values),
            "last_date": last_date,
            **dict(zip(("alpha", "beta", "gamma"), fit.constants)),
            "sse": fit.sse,
            "final_level": fit.level,
            "final_trend": fit.trend,
            "seasons": fit.seasons,
        }


def holt_fit(data: DataFolder) -> Iterable[dict]:
    for name, _, values in get_daily_product_series(data.rows("stored_inventory"), 2):
        initial_trend = values[1] - values[0]
        simple_fit = smooth(
            values, (0.8, 0.2, 0.0), values[0] - initial_trend, initial_trend
        )
        for init_method, fit in {
            "estimated": fit_holt(values),
            "simple": simple_fit,
        }.items():
            yield {
                "product_name": name,
                "start_kind": init_method,
                "points": len(values),
                **dict(zip(("start_level", "start_trend"), fit.start)),
                "final_level": fit.level,
                "final_trend": fit.trend,
                "sse": fit.sse,
            }


def holt_parameter_search(data: DataFolder) -> Iterable[dict]:
    grid = [n / 10 for n in range(1, 10)]
    for name, _, values in get_daily_product_series(data.rows("stored_inventory"), 4):
        best_fit = least(
            [
                fit_holt_from_third_point(values, *params)
                for params in product(grid, grid)
            ]
        )
        yield {
            "product_name": name,
            "points": len(values),
            **dict(zip(("alpha", "beta"), best_fit.constants)),
            "sse": best_fit.sse,
            "default_sse": fit_holt_from_third_point(values).sse,
            "forecast_units": best_fit.ahead(),
        }


def inventory_forecast_intervals(data: DataFolder) -> Iterable[dict]:
    for name, last_date, values in get_daily_product_series(
        data.rows("stored_inventory"), 3
    ):
        fit = fit_holt(values)
        variance = fit.sse / (len(values) - 2)
        for h in range(1, 31):
            variance_factor = 1 + sum((0.8 + 0.16 * j) ** 2 for j in range(1, h))
            margin = 1.96 * math.sqrt(variance * variance_factor)
            yield {
                "product_name": name,
                "horizon": h,
                "forecast_date": last_date + timedelta(h),
                "forecast_units": fit.ahead(h),
                "lower_units": fit.ahead(h) - margin,
                "upper_units": fit.ahead(h) + margin,
            }


def inventory_forecast_backtest(data: DataFolder) -> Iterable[dict]:
    for name, _, values in get_daily_product_series(data.rows("stored_inventory"), 3):
        naive_errors = [
            current - previous for previous, current in pairwise(values[1:])
        ]
        yield {
            "product_name": name,
            **compute_error_metrics(
                fit_holt_from_third_point(values).errors, naive_errors
            ),
        }


def monthly_demand_forecast(data: DataFolder) -> Iterable[dict]:
    monthly_series = build_gap_filled_series(
        get_unit_facts(data.rows("stored_inventory")), month_of, shared_end=True
    )
    for name, last_month, values in filter_by_min_points(monthly_series, 2):
        yield {
            "product_name": name,
            "history_months": len(values),
            "last_units": values[-1],
            "forecast_month": month_end(last_month, 1),
            "forecast_units": fit_holt(values).ahead(),
        }


def branch_demand_forecast(data: DataFolder) -> Iterable[dict]:
    for (branch, product_line), last_week, values in get_weekly_branch_line_series(
        data, 2
    ):
        yield {
            "branch": branch,
            "product_line": product_line,
            "history_weeks": len(values),
            "week_start": last_week + timedelta(7),
            "forecast_units": fit_holt(values).ahead(),
        }


def intermittent_demand_forecast(data: DataFolder) -> Iterable[dict]:
    for (branch, product_line), units_by_day in totals(
        get_branch_line_facts(data)
    ).items():
        demand_days = [day for day in units_by_day if units_by_day[day] > 0]
        if len(demand_days) < 2:
            continue
        size = float(units_by_day[demand_days[1]])
        interval = float((demand_days[1] - demand_days[0]).days)
        for previous_day, day in pairwise(demand_days[1:]):
            size += 0.1 * (units_by_day[day] - size)
            interval += 0.1 * ((day - previous_day).days - interval)
        yield {
            "branch": branch,
            "product_line": product_line,
            "demand_days": len(demand_days),
            "last_date": demand_days[-1],
            "smoothed_size": size,
            "smoothed_wait": interval,
            "daily_units": size / interval,
        }
