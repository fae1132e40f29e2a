"""Exact rounding of shares and ratios.

Shares are rounded half up in integer arithmetic, so a value such as 6.25 always
becomes 6.3, whatever floating-point error a division would introduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative integers (exact, any size up to 38 digits)."""
    a = a.cast(_EXACT)
    b = b.cast(_EXACT)
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column, den: Column, decimals: int = 1) -> Column:
    """num / den rounded half up to ``decimals`` places, as a double; null when den is 0."""
    scale = 10 ** decimals
    k = int_div(num.cast(_EXACT) * (2 * scale) + den, den.cast(_EXACT) * 2)
    return F.when(den > 0, k.cast("double") / F.lit(float(scale)))


def pct_half_up(part: Column, whole: Column, decimals: int = 1) -> Column:
    """100 * part / whole rounded half up to ``decimals`` places, as a double."""
    return ratio_half_up(part.cast(_EXACT) * 100, whole, decimals)
