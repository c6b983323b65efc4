"""Exact report arithmetic: rates and means rounded half up to two decimals.

Rounding a double is not exact (1.005 is stored below 1.005), so rates are
computed in integers from the exact ratio and only the final hundredths are
turned into a DOUBLE. Means of amounts are computed the same way from an exact
DECIMAL sum in micro-units. Halves round away from zero, as SQL ROUND does;
for the non-negative rates that is the same as rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _half_away_hundredths(scaled: Column, n: Column) -> Column:
    """round(scaled / n) with halves away from zero; scaled and n are exact integers, n > 0."""
    q = _int_div(F.abs(scaled) * 2 + n, n * 2)
    return F.when(scaled < 0, -q).otherwise(q)


def rate_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 decimals; null when whole is 0 or null."""
    k = _col(part).cast("decimal(38,0)")
    n = _col(whole).cast("decimal(38,0)")
    hundredths = _half_away_hundredths(k * 10000, n)
    return F.when(n > 0, hundredths.cast("double") / 100.0)


def amount_micros(amount: Column | str) -> Column:
    """An amount as an exact integer number of micro-units; null when it has more than 18 digits before the point."""
    dec = _col(amount).try_cast("decimal(24,6)")
    return (dec * MICROS).cast("decimal(38,0)")


def mean_2dp(micros_sum: Column | str, count: Column | str) -> Column:
    """Mean of amounts from their micro-unit sum and count, rounded half up to 2 decimals."""
    s = _col(micros_sum).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    hundredths = _half_away_hundredths(s, n * 10000)
    return F.when(n > 0, hundredths.cast("double") / 100.0)


def mean_amount(amount: Column | str, counted: Column) -> Column:
    """Aggregate: mean of the non-null amounts of the counted rows, rounded half up to 2 decimals.

    Every amount counts. A group with an amount too large for exact micro-units
    is averaged in doubles, whose precision ends long before the second decimal.
    """
    amount = F.when(counted, _col(amount))
    exact, n = amount_micros(amount), F.count(amount)
    return F.when(F.count(exact) == n, mean_2dp(F.sum(exact), n)).otherwise(F.round(F.avg(amount), 2))
