"""Join forms whose SQL meaning differs from the plain DataFrame call.

NULL keys never match in any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest frame, in rows, that a lookup join broadcasts: about 4 MB of
# narrow (code, value) rows, well inside the default broadcast limit.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows,
    else ``df`` as it is, left to a shuffle join. The check counts at most
    ``max_rows + 1`` rows, so it stays cheap whatever the frame's size."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share, each shared column
    once; with no shared column a natural join is a Cartesian product."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        return left.crossJoin(right)
    return left.join(right, shared, how)


def left_join_using_both_keys(left: DataFrame, right: DataFrame, keys: list[str],
                              left_prefix: str = "l_", right_prefix: str = "r_") -> DataFrame:
    """``LEFT JOIN … USING (keys)`` that still reads each side's own key:
    the right key is NULL on unmatched rows while the left key keeps its
    value."""
    l = left.select(*[F.col(c).alias(f"{left_prefix}{c}") if c in keys else F.col(c)
                      for c in left.columns])
    r = right.select(*[F.col(c).alias(f"{right_prefix}{c}") if c in keys else F.col(c)
                       for c in right.columns if c not in left.columns or c in keys])
    on = reduce(lambda a, b: a & b, [F.col(f"{left_prefix}{k}") == F.col(f"{right_prefix}{k}") for k in keys])
    return l.join(r, on, "left")


def orphans(left: DataFrame, right: DataFrame, key: str, left_label: str,
            right_label: str) -> DataFrame:
    """Unmatched rows of both sides in one result, tagged ``side`` with the
    given labels; the other side's columns are NULL. Two anti joins, so no
    full outer join has to be materialised."""
    l_only = left.join(right.select(key), key, "left_anti").withColumn("side", F.lit(left_label))
    r_only = right.join(left.select(key), key, "left_anti").withColumn("side", F.lit(right_label))
    return l_only.unionByName(r_only, allowMissingColumns=True)


def full_join_as_union(left: DataFrame, right: DataFrame, on, cols: list[str]) -> DataFrame:
    """A full join imitated as ``left join UNION right join``: unlike a real
    full join it collapses equal output rows."""
    return left.join(right, on, "left").select(*cols).union(
        left.join(right, on, "right").select(*cols)).distinct()
