"""String helpers with SQL NULL semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first="first_name", last="last_name") -> Column:
    """first, one space, last, exactly as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))

