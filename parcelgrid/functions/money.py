"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, scale: int = 2, precision: int = 16) -> Column:
    """``numerator / denominator`` rounded half-up once to ``scale`` places.

    Decimal division keeps at least 18 fractional digits here, far more than needed
    to decide a half-up rounding at 2 places for any realistic denominator, and the
    single rounding avoids the double rounding of a decimal ``avg``. A zero or null
    denominator gives null.
    """
    q = F.try_divide(numerator, denominator)
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def round_to(col: Column, precision: int, scale: int) -> Column:
    """Round half-up to ``scale`` places and fit ``decimal(precision, scale)``; null on overflow."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def fits(col: Column, precision: int, scale: int) -> Column:
    """True when the value rounded to ``scale`` places fits ``decimal(precision, scale)``."""
    return round_to(col, precision, scale).isNotNull() | col.isNull()
