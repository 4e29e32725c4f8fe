"""Rounding rules as native column expressions.

Three rules appear in the product and each is reproduced exactly:

- ``mean_half_away``: feature tables round an exact mean (an integer sum over
  a count) half away from zero.  It is computed with exact decimal integer
  arithmetic, so the result never depends on how a double happened to round.
- ``round_half_even_binary``: displayed floats round a double by its exact
  binary value with ties to even (so 0.2035, stored just below, gives 0.203).
  Spark's ``round``/``bround`` round the shortest decimal form instead, so the
  exact product ``x * 10^places`` is recovered with Dekker's error-free
  product and the tie is decided on it.
- ``round_half_up_js``: ``floor(x + 0.5)``, ties towards positive infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"
_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def mean_half_away(total: Column, count: Column, places: int, per: int = 1) -> Column:
    """``total / (count * per)`` rounded half away from zero to ``places``.

    ``total`` and ``count`` are integer columns; the result is a double, null
    when ``count`` is null or zero.
    """
    scale = 10 ** places
    magnitude = F.abs(total).cast(_EXACT)
    n = count.cast(_EXACT) * F.lit(per)
    numerator = magnitude * F.lit(2 * scale) + n
    denominator = n * F.lit(2)
    quotient = ((numerator - numerator % denominator) / denominator).cast("long")
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(scale)))


def round_half_even_binary(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals by its exact binary value, ties to even.

    NaN becomes null; null stays null.
    """
    x = F.nanvl(x, F.lit(None).cast("double"))
    scale = float(10 ** places)
    product = x * F.lit(scale)
    # Error-free product: product + error == x * scale exactly (Dekker).  The
    # scale is a small power of ten, so it needs no splitting of its own.
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    low = x - high
    error = (high * F.lit(scale) - product) + low * F.lit(scale)
    whole = F.floor(product).cast("double")
    excess = ((product - whole) - F.lit(0.5)) + error
    up = (excess > 0) | ((excess == 0) & (F.pmod(whole, F.lit(2.0)) == 1.0))
    rounded = F.when(up, whole + F.lit(1.0)).otherwise(whole)
    return rounded / F.lit(scale)


def round_half_up_js(x: Column) -> Column:
    """``floor(x + 0.5)`` as a long: halves go towards positive infinity."""
    return F.floor(x + F.lit(0.5)).cast("long")
