"""Compare rows regardless of order, with a tolerance for floating-point error."""

import math

from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        records(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(left) == list(right), f"columns {list(left)} != {list(right)}"
        assert _values_match(
            list(left.values()), list(right.values())
        ), f"\n{left}\n!=\n{right}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _row_sort_key(row: dict) -> tuple:
    """Return a sort key of non-float values, NaN flags, rounded floats, then unrounded floats."""
    exact_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row.values()
    ]
    floats = [value for value in row.values() if isinstance(value, float)]
    non_nan = [value for value in floats if not math.isnan(value)]
    return (
        exact_keys,
        list(map(math.isnan, floats)),
        [round(value, 5) for value in non_nan],
        non_nan,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return type(left) is type(right) and left == right
