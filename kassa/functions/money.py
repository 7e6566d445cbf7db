"""Money helpers shared by the event metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_price(c: Column) -> Column:
    """The price when it is a number; null when it is null or NaN.

    Event aggregates skip missing and NaN prices alike; refunds (negative
    prices) count as they are.
    """
    return F.when(~F.isnan(c), c)


def dollar_label(c: Column) -> Column:
    """``$`` and the whole-dollar part, truncated toward zero (49.63 -> ``$49``,
    -3.7 -> ``$-3``).  Null stays null."""
    whole = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    return F.concat(F.lit("$"), whole.cast("string"))


# Amounts are summed in whole units of 1/10,000, as integers, so that the sum
# of ordinary prices never depends on the order in which partitions are combined.
# What rounding to units leaves over is summed beside it, so nothing is lost.
MONEY_UNITS = 10_000
# Units are added up as two halves, split at this bit. With amounts below the
# largest one, neither half can overflow in fewer than 8 * 10^12 rows.
_SPLIT_BIT = 20
_LARGEST_IN_UNITS = 8e8


def money_sum(c: Column) -> Column:
    """Sum of money amounts, as a double; null when there are no amounts.

    Amounts of 800 million and more, and infinite ones, have no part in whole
    units and are summed as they are.
    """
    units = F.when(F.abs(c) < _LARGEST_IN_UNITS, F.round(c * F.lit(MONEY_UNITS)).try_cast("long"))
    rest = c - F.coalesce(units / F.lit(float(MONEY_UNITS)), F.lit(0.0))
    high = F.sum(F.shiftright(units, _SPLIT_BIT)).cast("double") * F.lit(float(1 << _SPLIT_BIT))
    low = F.sum(units.bitwiseAND(F.lit((1 << _SPLIT_BIT) - 1))).cast("double")
    return F.coalesce((high + low) / F.lit(float(MONEY_UNITS)), F.lit(0.0)) + F.sum(rest)


def money_avg(c: Column) -> Column:
    """Mean of the non-null amounts: their sum over their count."""
    return F.try_divide(money_sum(c), F.count(c))
