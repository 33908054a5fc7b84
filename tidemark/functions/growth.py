"""Column expressions for changes between two values.

Values are ``decimal(20,6)``; changes are computed in decimal arithmetic and
rounded half away from zero (Spark's ``round`` on decimals) before the cast to
double, so a result such as 3.455 rounds the same way on every engine that does
exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(current: Column, prior: Column, scale: int | None = 2) -> Column:
    """``100 * (current - prior) / prior``; NULL when either side is NULL or prior is 0."""
    if scale is None:
        ratio = F.try_divide(((current - prior) * F.lit(100)).cast("double"), prior.cast("double"))
        return F.when(prior != 0, ratio)
    ratio = F.try_divide((current - prior) * F.lit(100), prior)
    return F.when(prior != 0, F.round(ratio, scale)).cast("double")


def abs_change(current: Column, prior: Column, scale: int | None = 2) -> Column:
    """``current - prior`` rounded; NULL when either side is NULL."""
    diff = current - prior
    return (F.round(diff, scale) if scale is not None else diff).cast("double")


def double_pct_change(current: Column, prior: Column, scale: int | None = 2) -> Column:
    """Percent change of double-valued columns (rates already normalised to double)."""
    ratio = F.try_divide((current - prior) * F.lit(100.0), prior)
    value = F.round(ratio, scale) if scale is not None else ratio
    return F.when(prior != 0, value)
