"""Numeric column helpers: lenient parsing, rounding, degree days and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_double(col: Column | str) -> Column:
    """A JSON leaf read as text becomes a double when the text reads as a number.

    Numbers sent as text (``"1234.5"``) parse; ``"n/d"``, ``"NaN"``, ``"1.5d"``, booleans, NULL and
    absent leaves become NULL without failing the row or its array.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, half away from zero, on the scaled value.

    Computes ``round(x * 10^d) / 10^d`` so that a value such as 1.005 (stored just below
    1.005) rounds to 1.0, as plain IEEE arithmetic gives, rather than to 1.01.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def heating_degree_days(temp: Column | str, base: float = 18.0) -> Column:
    """max(base - t, 0); 0 when the temperature is NULL."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return F.coalesce(F.greatest(F.lit(base) - t, F.lit(0.0)), F.lit(0.0))


def cooling_degree_days(temp: Column | str, base: float = 18.0) -> Column:
    """max(t - base, 0); 0 when the temperature is NULL."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return F.coalesce(F.greatest(t - F.lit(base), F.lit(0.0)), F.lit(0.0))


def rounded_percent(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """round(100 * num / den, digits), half away from zero; NULL when either side is NULL or
    the denominator is 0. Noise beyond the ninth decimal is cleared first."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != F.lit(0.0), F.round(F.round(F.lit(100.0) * (n / d), 9), digits))
