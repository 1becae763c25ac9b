"""Exact decimal arithmetic for rounded measures.

Means and rates are rounded half away from zero from an exact numerator and
denominator, never from a double, so the result does not depend on float
noise, summation order or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_TYPE = "decimal(38,0)"


def exact_sum(col: Column | str) -> Column:
    """Sum of an integer column as ``decimal(38,0)``, so it cannot overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_SUM_TYPE))


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Computed as ``sign(n) * ((2|n| 10^p + d) div 2d) / 10^p`` with exact
    integral division and returned as ``decimal(38, places)``; null when the
    denominator is 0 or null.
    """
    n = numerator.cast(_SUM_TYPE)
    d = denominator.cast(_SUM_TYPE)
    scale = F.lit(Decimal(10) ** places).cast(_SUM_TYPE)
    magnitude = F.call_function("div", F.lit(2) * F.abs(n) * scale + d, F.lit(2) * d)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude).cast(_SUM_TYPE)
    value = (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(value).cast(f"decimal(38,{places})")


def decimal_text(value: Column, places: int) -> Column:
    """Plain decimal text with exactly ``places`` decimals; null prints as zero."""
    zero = F.lit(Decimal(0).scaleb(-places)).cast(f"decimal(38,{places})")
    return F.coalesce(value.cast(f"decimal(38,{places})"), zero).cast("string")
