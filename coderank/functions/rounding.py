"""Python-compatible rounding of doubles as a native column expression.

Scores are published rounded to 4 decimals the way Python's ``round(x, 4)`` does
it: the exact binary value of ``x`` is rounded to the nearest multiple of 1e-4,
ties to even, and the result is the double nearest to that decimal. Spark's
``round``/``bround`` round the shortest decimal form instead and disagree with
Python on about half of all near-halfway values.

Method: ``p = x * 10**d`` is split into its rounded product and the exact error
``e`` (Dekker's two-product, with Veltkamp's split of ``x``), so
``x * 10**d = p + e`` holds exactly. With ``n = floor(p)``, the sign of
``(p - (n + 0.5)) + e`` - computed without error - decides between ``n`` and
``n + 1``; zero is a true tie and goes to the even one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def python_round(value: Column, digits: int = 4) -> Column:
    if not 0 <= digits <= 8:
        raise ValueError("digits must lie in 0..8")
    scale = float(10 ** digits)
    x = value.cast("double")
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    # exact error of the product: x * scale = p + err (scale has at most 27 bits)
    err = (x_hi * F.lit(scale) - p) + x_lo * F.lit(scale)
    n = F.floor(p).cast("double")
    d = (p - (n + F.lit(0.5))) + err
    up = (d > 0) | ((d == 0) & (F.pmod(n, F.lit(2.0)) == 1.0))
    rounded = F.when(up, n + F.lit(1.0)).otherwise(n)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))
