"""Exact money arithmetic and half-away-from-zero rounding as column expressions.

Money has two decimals, so sums are taken as decimals and means or rates are
rounded in scaled integers, ``(2|n| * 10^p + |d|) div (2|d|)``, which gives the
exact value rounded half away from zero.  Double arithmetic would drift on
values such as 2.675.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
WIDE = "decimal(38,0)"
TOO_LARGE = 1e26  # the smallest value that MONEY can't hold; the sum of many has ten more digits


def money(col: Column | str) -> Column:
    """A two-decimal money value as an exact decimal; null for infinite ones and those that are ``TOO_LARGE``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < TOO_LARGE, c).cast(MONEY)


def cents(col: Column | str) -> Column:
    """A money value in integral cents (exact)."""
    return (money(col) * 100).cast(WIDE)


def count_money(col: Column | str) -> Column:
    """Aggregate: how many money values ``sum_money`` adds up."""
    return F.count(money(col))


def sum_money(col: Column | str) -> Column:
    """Aggregate: exact sum of non-null money values as a decimal, null if none."""
    return F.sum(money(col))


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must be integral.  A null or zero denominator gives null.
    """
    scale = 10 ** places
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    a = F.abs(n) * F.lit(2 * scale).cast(WIDE) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(WIDE)
    q = ((a - F.pmod(a, b)) / b).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def rounded_money_mean(sum_cents: Column, count: Column, places: int = 2) -> Column:
    """Mean of money from its exact sum in cents and its count, rounded."""
    return rounded_ratio(sum_cents, count * F.lit(100), places)


def rounded_rate(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio(part * F.lit(100), whole, places)


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero at its decimal representation."""
    return F.round(col, places)


def percent_text(p: Column) -> Column:
    """``100 * p`` to 2 places in shortest form with one fraction digit at least, then '%'."""
    v = F.round(p * F.lit(100.0), 2)
    text = v.cast("string")
    return F.concat(F.when(F.instr(text, ".") > 0, text).otherwise(F.concat(text, F.lit(".0"))), F.lit("%"))
