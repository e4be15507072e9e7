"""Exact rounding of money and ratios.

Money is summed and rounded as decimals. Ratios of decimals are rounded exactly:
both sides are scaled to integers (8 decimals) and the half-up quotient is taken
with integer division, so no intermediate rounding can move a result across a
rounding boundary. Double statistics round as floor(x * 10^k + 0.5) / 10^k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCALE = 10 ** 8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: str | Column, digits: int) -> Column:
    """Decimal rounded half up to ``digits`` decimals, as decimal(38, digits)."""
    return F.round(_col(c), digits).cast(T.DecimalType(38, digits))


def money(c: str | Column, digits: int = 2) -> Column:
    """A money sum rounded half up (NULL stays NULL)."""
    return half_up(c, digits)


def _as_units(c: Column) -> Column:
    # Exact: decimal(28,8) * decimal(9,0) fits decimal(38,8) with no scale loss.
    scaled = c.cast(T.DecimalType(28, 8)) * F.lit(_SCALE).cast(T.DecimalType(9, 0))
    return scaled.cast(T.DecimalType(38, 0))


def ratio_half_up(num: str | Column, den: str | Column, digits: int,
                  multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half up to ``digits`` decimals.

    For non-negative ``num`` and positive ``den`` (counts or decimals with at
    most 8 decimals). NULL when ``den`` is 0 or NULL. Returns decimal(38, digits).
    """
    n = _as_units(_col(num))
    d = _as_units(_col(den))
    d = F.when(d != 0, d)
    factor = F.lit(2 * multiplier * 10 ** digits).cast(T.DecimalType(18, 0))
    a = (n * factor + d).cast(T.DecimalType(38, 0))
    b = (d * F.lit(2).cast(T.DecimalType(1, 0))).cast(T.DecimalType(38, 0))
    # Exact integer quotient: the remainder is subtracted before dividing.
    q = ((a - a % b) / b).cast(T.DecimalType(38, 0))
    return (q / F.lit(10 ** digits).cast(T.DecimalType(19, 0))).cast(T.DecimalType(38, digits))


def half_up_double(c: str | Column, digits: int) -> Column:
    """Double rounded as floor(x * 10^k + 0.5) / 10^k."""
    p = float(10 ** digits)
    return F.floor(_col(c) * F.lit(p) + F.lit(0.5)) / F.lit(p)
