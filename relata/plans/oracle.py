"""Fragments for writing exact oracle SQL in DuckDB's dialect.

DuckDB divides decimals in binary floating point, so an exact rounded ratio
is computed in integer units instead.
"""

from __future__ import annotations


def round_div(num: str, den: str, scale: int, num_scale: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, exact.

    ``num`` is a decimal with ``num_scale`` places, ``den`` a positive integer
    count; NULL when ``den`` is 0 or ``num`` is NULL.
    """
    unit = 10 ** num_scale
    step = f"0.{'0' * (scale - 1)}1" if scale > 0 else "1"
    return (
        f"(CASE WHEN ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(SIGN({num}) * ((CAST(ABS({num}) * {unit} AS HUGEINT) * {2 * 10 ** scale} "
        f"+ ({den}) * {unit}) // (2 * ({den}) * {unit})) AS DECIMAL(30,0)) "
        f"* CAST({step} AS DECIMAL({scale + 1},{scale})) END)")
