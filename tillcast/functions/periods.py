"""Calendar periods as consecutive integer indexes, so gap filling works the same at every grain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    month,
    unix_date,
    year,
)

# The Unix epoch (day 0, 1970-01-01) was a Thursday.
_EPOCH_DAYS_SINCE_MONDAY = 3


@dataclass(frozen=True)
class Grain:
    """A time grain that maps dates to period indexes, and period indexes to start dates."""

    number: Callable[[Column | str], Column]
    start: Callable[[Column], Column]

    def end(self, period: Column) -> Column:
        """Return the last day of the period."""
        return date_sub(self.start(period + 1), 1)

    def last_complete(self, latest_date: Column) -> Column:
        """Return the index of the latest period that ends on or before `latest_date`."""
        return self.number(date_add(latest_date, 1)) - 1


DAY = Grain(number=unix_date, start=date_from_unix_date)

WEEK = Grain(
    number=lambda date: floor((unix_date(date) + _EPOCH_DAYS_SINCE_MONDAY) / 7).cast(
        "int"
    ),
    start=lambda week: date_from_unix_date(week * 7 - _EPOCH_DAYS_SINCE_MONDAY),
)


def _make_month_grain(months: int) -> Grain:
    def to_period_index(date: Column | str) -> Column:
        return floor(((year(date) - 1970) * 12 + month(date) - 1) / months).cast("int")

    return Grain(
        to_period_index, lambda n: add_months(date_from_unix_date(lit(0)), n * months)
    )


MONTH = _make_month_grain(1)
QUARTER = _make_month_grain(3)
YEAR = _make_month_grain(12)

GRAINS = {"day": DAY, "week": WEEK, "month": MONTH, "quarter": QUARTER, "year": YEAR}


def get_grain(name: str) -> Grain:
    """Look up a grain by name, raising ValueError if it is unknown."""
    if name not in GRAINS:
        raise ValueError(f"Unknown grain {name!r}; choose from {list(GRAINS)}.")
    return GRAINS[name]
