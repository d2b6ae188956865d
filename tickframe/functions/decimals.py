"""Exact decimal rounding of doubles, as Spark expressions.

A plain ``cast(double as decimal)`` rounds the double's shortest decimal
spelling, so 1.000005 (stored as 1.0000049999999999...) would become
1.00001.  Values here are rounded half away from zero at the wanted decimal
of the double's *exact* binary value.  The two differ only when the shortest
spelling ends exactly on a half (a 5 just after the last kept decimal); for
those rows an error-free product (Veltkamp split, as in Dekker's product)
tells on which side of the half the exact value lies.  Everything stays
inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, the Veltkamp split constant for doubles


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x) -> Column:
    x = _col(x)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def round_exact(x, precision: int, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` decimals of its exact value.

    Null for NaN, infinities and values that do not fit
    ``decimal(precision, scale)``.
    """
    x = _col(x)
    a = F.abs(x)
    spelled = a.try_cast("decimal(38,18)")
    target = f"decimal({precision},{scale})"
    half_den = 2 * 10 ** scale  # a half at the last decimal is an odd multiple of 1/half_den
    on_half = (spelled * F.lit(10 ** (scale + 1))) % F.lit(10) == F.lit(5)
    n = (spelled * F.lit(half_den)).cast("long").cast("double")
    p = a * F.lit(float(half_den))
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(float(half_den)) - p) + lo * F.lit(float(half_den))
    below = F.when(p < n, True).when(p > n, False).otherwise(err < 0)
    half = F.lit(5).cast("decimal(1,0)") / F.lit(10 ** (scale + 1)).cast(f"decimal({scale + 2},0)")
    down = (spelled - half).try_cast(target)
    rounded = F.when(on_half & below, down).otherwise(spelled.try_cast(target))
    signed = F.when(x < 0, -rounded).otherwise(rounded).try_cast(target)
    return F.when(is_finite(x), signed)


def rounded_steps(x, scale: int) -> Column:
    """``|x|`` in steps of the last decimal, rounded half up from the double's exact value, as a long.

    Null for NaN and from 10^15 steps on; ``scale`` is 10 at most.  The product ``p`` of the value and
    10^scale lacks ``err``, which is exact since the value's upper half has 24 bits.  That decides when ``p``
    lies on a half.  The expression is kept short: a row's code with several of these must stay small enough
    for the JVM to compile.
    """
    a, steps = F.abs(_col(x)), F.lit(float(10 ** scale))
    p = a * steps
    upper = a.cast("float").cast("double")
    err = (upper * steps - p) + (a - upper) * steps
    up = (p - F.floor(p) - F.lit(0.5)) + err >= F.lit(0.0)
    return F.when(p < F.lit(1e15), F.floor(p) + up.cast("long"))


def round_fast(x, precision: int, scale: int) -> Column:
    """``round_exact`` in double arithmetic, for up to 15 digits."""
    if precision > 15 or scale > 10:
        return round_exact(x, precision, scale)
    # A quotient with up to 15 digits is spelled with just these digits.
    return (F.signum(_col(x)) * rounded_steps(x, scale) / F.lit(float(10 ** scale))).try_cast(f"decimal({precision},{scale})")


def fits_price(x, precision: int = 15, scale: int = 5) -> Column:
    """Whether ``round_price`` gives a value."""
    return F.coalesce(rounded_steps(x, scale) < F.lit(10 ** precision), F.lit(False))


def round_price(x, precision: int = 15, scale: int = 5) -> Column:
    """A quote price as ``decimal(15,5)``, exactly rounded; null when unusable."""
    return round_fast(x, precision, scale)


def whole_volume(v) -> Column:
    """An integer volume as decimal(15,0); null when it does not fit."""
    return _col(v).try_cast("decimal(15,0)")
