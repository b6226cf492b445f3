"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int, dtype: str | None = None) -> Column:
    """Round half away from zero (``F.round`` on decimals), optionally cast."""
    out = F.round(_col(c), scale)
    return out.cast(dtype) if dtype else out


def exact_avg(c, scale: int, dtype: str) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, rounded half
    away from zero. Dividing the exact decimal sum avoids the extra rounding
    that ``avg`` applies to decimals; NULL when there are no values."""
    return F.round(F.try_divide(F.sum(_col(c)), F.count(_col(c))), scale).cast(dtype)


def guarded_ratio(num, den, scale: int, dtype: str) -> Column:
    """num / den rounded half away from zero, 0 when den is 0 or NULL."""
    ratio = F.round(F.try_divide(_col(num), _col(den)), scale)
    return F.when(F.coalesce(_col(den), F.lit(0)) == 0, F.lit(0).cast(dtype)) \
        .otherwise(ratio.cast(dtype))
