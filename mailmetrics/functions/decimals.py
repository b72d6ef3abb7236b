"""Exact decimal ratios rounded half up (away from zero), free of double arithmetic.

Dividing through doubles turns 23/160 = 14.375 % into 14.37, and Spark decimal
division may round an intermediate result before the final rounding. These helpers
work on integral decimals with exact integer division, so every result is the
exact ratio rounded once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 0)


def to_units(col: Column, scale: int) -> Column:
    """An amount with at most ``scale`` decimal places as an exact integer of its smallest unit."""
    return (col.cast(T.DecimalType(36 - scale, scale)) * F.lit(10 ** scale)).cast(WIDE)


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` for integral operands, rounded half away from zero; ``den`` must not be 0."""
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    twice = (F.abs(n) * F.lit(2) + F.abs(d)).cast(WIDE)
    # A zero denominator yields NULL rather than an error, even if a guard is bypassed.
    mag = F.call_function("div", twice, F.nullif((F.abs(d) * F.lit(2)).cast(WIDE), F.lit(0).cast(WIDE)))
    return F.when((n < 0) != (d < 0), -mag).otherwise(mag)


def from_units(units: Column, scale: int, precision: int = 18) -> Column:
    """An exact integer count of 10^-scale units as DECIMAL(precision, scale)."""
    return (units.cast(T.DecimalType(28, 0)) * F.lit(Decimal(1).scaleb(-scale))).cast(
        T.DecimalType(precision, scale))


def percent_half_up(part: Column, whole: Column, scale: int, whole_scale: int = 0,
                    precision: int = 18) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` places, exactly.

    ``part`` is integral; ``whole`` has at most ``whole_scale`` decimal places and
    must be non-zero (callers guard it).
    """
    num = to_units(part, 0) * F.lit(100 * 10 ** (scale + whole_scale))
    return from_units(div_half_up(num, to_units(whole, whole_scale)), scale, precision)


def excess_cost(rate: Column, total: Column, threshold: Decimal = Decimal("0.5"),
                unit_cost: Decimal = Decimal("0.08"), rate_scale: int = 8) -> Column:
    """``(rate - threshold) / rate * unit_cost * total`` rounded half up to cents, exactly.

    ``rate`` is a percentage with ``rate_scale`` places; callers apply it only when
    ``rate > threshold`` (so it is positive).
    """
    r = to_units(rate, rate_scale)
    t = to_units(F.lit(threshold), rate_scale)
    c = to_units(F.lit(unit_cost), 4)
    num = (r - t) * c * to_units(total, 0)
    cents = div_half_up(num.cast(WIDE), (r * F.lit(100)).cast(WIDE))
    return from_units(cents, 2)
