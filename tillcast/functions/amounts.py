"""Aggregation helpers for monetary amounts and unit counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from tillcast.functions.columns import column_function

# Point-of-sale systems report amounts to four decimal places; a tick is the smallest increment.
MONEY_DECIMALS = 4
TICKS_PER_UNIT = 10.0**MONEY_DECIMALS

# Above this amount, a double cannot represent every tick count exactly.
_LARGEST_EXACT_AMOUNT = 2.0**53 / TICKS_PER_UNIT


@column_function
def finite(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(F.abs(amount) < math.inf, amount)


@column_function
def ticks(amount: Column) -> Column:
    """Convert the amount to whole ten-thousandths, which doubles can sum without rounding error."""
    return rint(amount * TICKS_PER_UNIT)


@column_function
def money_sum(amount: Column) -> Column:
    """Sum the finite amounts in a group, returning 0 if there are none.

    Floating-point addition is order-dependent, so a plain sum would let ranks and ties change with
    the partitioning. Whole ticks and sub-tick remainders are therefore summed separately. This is
    exact for four-decimal amounts and preserves any finer precision. Unlike a decimal sum, it
    cannot overflow and uses only primitive arithmetic.
    """
    whole_ticks = when(F.abs(amount) < _LARGEST_EXACT_AMOUNT, ticks(amount)).otherwise(
        0.0
    )
    remainder = finite(amount) - whole_ticks / TICKS_PER_UNIT
    return coalesce(F.sum(whole_ticks) / TICKS_PER_UNIT + F.sum(remainder), lit(0.0))


def round_money(amount: Column | str) -> Column:
    """Round the amount to `MONEY_DECIMALS` decimal places."""
    return F.round(amount, MONEY_DECIMALS)


def unit_sum(units: Column | str) -> Column:
    """Sum the units in a group, returning 0 if all are null."""
    return coalesce(F.sum(units), lit(0))
