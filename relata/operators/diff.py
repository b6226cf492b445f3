"""Keyed difference between two versions of a keyed result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.constraints import duplicate_key_rows


class KeyNotUniqueError(Exception):
    """A keyed refresh needs a key that is unique in both versions."""


def require_unique_key(df: DataFrame, key: list[str], label: str) -> None:
    dups = df.groupBy(*key).count().filter(F.col("count") > 1)
    nulls = df.filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key]))
    if not dups.isEmpty() or not nulls.isEmpty():
        raise KeyNotUniqueError(f"key {key} is not unique in the {label} result")


def keyed_diff(old: DataFrame, new: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Rows that were inserted, deleted or changed between ``old`` and
    ``new``, compared NULL-safely, with old_ and new_ value columns. Refuses
    when the key is not unique in either version."""
    require_unique_key(old, key, "old")
    require_unique_key(new, key, "new")
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in key],
                   *[F.col(v).alias(f"old_{v}") for v in values]).withColumn("_in_old", F.lit(True))
    n = new.select(*[F.col(k).alias(f"_n_{k}") for k in key],
                   *[F.col(v).alias(f"new_{v}") for v in values]).withColumn("_in_new", F.lit(True))
    on = reduce(lambda a, b: a & b, [F.col(f"_o_{k}") == F.col(f"_n_{k}") for k in key])
    j = o.join(n, on, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}")) for v in values])
    change = F.when(F.col("_in_old").isNull(), "inserted") \
              .when(F.col("_in_new").isNull(), "deleted").otherwise("changed")
    out = j.filter(F.col("_in_old").isNull() | F.col("_in_new").isNull() | ~same)
    cols = [F.coalesce(F.col(f"_n_{k}"), F.col(f"_o_{k}")).alias(k) for k in key]
    vals = []
    for v in values:
        vals += [F.col(f"old_{v}"), F.col(f"new_{v}")]
    return out.select(*cols, change.alias("change"), *vals)


__all__ = ["keyed_diff", "require_unique_key", "KeyNotUniqueError", "duplicate_key_rows"]
