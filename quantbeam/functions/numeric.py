"""Rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round a double half away from zero on its binary value.

    Computed as sign(x) * round(|x| * 10^n) / 10^n in doubles, so that large
    values keep their size; ``+ 0.0`` turns -0.0 into 0.0.
    """
    scale = float(10 ** places)
    x = col.cast("double")
    return F.signum(x) * F.round(F.abs(x) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL on a NULL operand or a zero denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def relative_change(new: Column, old: Column) -> Column:
    """(new - old) / old, subtracting exactly before dividing as doubles."""
    return F.try_divide((new - old).cast("double"), F.when(old != 0, old).cast("double"))
