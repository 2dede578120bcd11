"""Decimal rounding of doubles, half to even on the exact binary value.

A published mean is rounded the way an exactly rounding formatter rounds the
double: by its exact binary value, ties to even. So 0.0625 -> 0.062 (a true
tie), 2.6745 -> 2.675 and 0.0005 -> 0.001 (the doubles nearest those decimals
lie just above the tie). ``round``/``bround`` round the shortest decimal text
instead, and ``format_number`` misses some near-ties.

Method, all in double column arithmetic: p = x * 10^places; the product's
rounding error e is recovered exactly with Dekker's splitting (an error-free
product), so x * 10^places = p + e exactly. If p is not on a .5 boundary, p and
the exact product round to the same integer (``rint``). If p is on one, the sign
of e tells which side the exact value lies on; only e = 0 is a real tie, which
``rint`` sends to even. The integer is then divided by 10^places, giving the
double nearest the rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def _split(a: Column) -> tuple[Column, Column]:
    c = a * _SPLITTER
    hi = c - (c - a)
    return hi, a - hi


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double column to ``places`` decimals (0-15); null stays null."""
    if not 0 <= places <= 15:
        raise ValueError("places must be between 0 and 15")
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    scale = float(10 ** places)
    p = x * scale
    hi, lo = _split(x)
    shi, slo = float(scale), 0.0  # 10^places has at most 50 bits; split exactly below
    if places > 7:
        shi = float(int(scale) >> 26 << 26)
        slo = scale - shi
    err = ((hi * shi - p) + hi * slo + lo * shi) + lo * slo
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == 0.5
    n = (F.when(on_half & (err > 0), fl + 1.0)
         .when(on_half & (err < 0), fl)
         .otherwise(F.rint(p)))
    finite = ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(finite, n / scale).otherwise(x)
