"""Exact money and rate arithmetic as Column expressions.

Money is ``decimal(12,2)`` from scan to report.  Spark's ``round`` on decimals
rounds half away from zero, which is the rule of every report.  Ratios are
rounded with integer arithmetic, so a rate never passes through a double or a
six-place intermediate decimal and rounds the same way at any row count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"


def dec(value: str | Decimal) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def zero(col: Column | str) -> Column:
    """NULL money counts as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, dec("0.00"))


def r2(col: Column) -> Column:
    """Round half away from zero to cents, typed as money."""
    return F.round(col, 2).cast(MONEY_TYPE)


def money_sum(col: Column) -> Column:
    """Sum of money, rounded to cents; 0.00 over no rows."""
    return F.coalesce(F.round(F.sum(col), 2), dec("0.00")).cast(MONEY_TYPE)


def whole_quotient(num: Column, den: Column) -> Column:
    """floor(num / den) for integral ``num >= 0`` and ``den > 0``.

    The remainder is taken off first: a decimal quotient keeps few places and
    would otherwise be rounded up to the next whole number.
    """
    num, den = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return ((num - num % den) / den).cast("decimal(38,0)")


def _round_ratio(num_units: Column, den: Column) -> Column:
    """round(num_units / den) half away from zero, for integral inputs; NULL when den is 0 or NULL."""
    den_ok = F.when(den > 0, den)
    quotient = whole_quotient(F.abs(num_units) * 2 + den_ok, den_ok * 2)
    return F.when(num_units < 0, -quotient).otherwise(quotient)


def rate(count: Column, total: Column, places: int = 2) -> Column:
    """round(100 x count / total, places) half away from zero, exactly; NULL if total is 0."""
    units = count.cast("decimal(38,0)") * F.lit(10 ** (places + 2))
    q = _round_ratio(units, total.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(12,{places})")


def exact_mean(total: Column, n: Column, places: int, scale: int = 2) -> Column:
    """round(total / n, places) for a decimal ``total`` with ``scale`` places; NULL if n is 0.

    The sum is turned into integer units first, so no intermediate rounding
    can push a value across a half-unit boundary.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)") * F.lit(10 ** max(places - scale, 0))
    den = n.cast("decimal(38,0)") * F.lit(10 ** max(scale - places, 0))
    q = _round_ratio(units, den)
    return (q.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(12,{places})")


def avg_money(col: Column, places: int = 2) -> Column:
    """Aggregate: mean of a money column, rounded exactly; NULL over no non-NULL rows."""
    return exact_mean(F.sum(col), F.count(col), places)


def double_to_places(col: Column, places: int) -> Column:
    """Round a double statistic (percentile, standard deviation) half away from zero.

    It is fixed at ten places first, which absorbs the last-bit error of
    floating-point arithmetic, then rounded.
    """
    return F.round(col.cast("decimal(30,10)"), places).cast(f"decimal(12,{places})")


def fraction(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places) half away from zero for integral ``num`` and ``den``, exactly."""
    units = num.cast("decimal(38,0)") * F.lit(10**places)
    q = _round_ratio(units, den.cast("decimal(38,0)"))
    return (q.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(12,{places})")
