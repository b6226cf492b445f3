"""Set-based table changes: UPDATE, DELETE and the ON DELETE actions.

Each change is a pure function from old table(s) to new table(s); nothing is
changed in place. Writing the result is left to :mod:`relata.operators.storage`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET c = e WHERE where``. Right-hand sides see the old row;
    a NULL predicate changes nothing."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for c, e in assignments.items()})


def sets(value: Column, when: Column | None = None) -> Column:
    """A change for :func:`update_by_key`: set a column to ``value``, which may
    be NULL; where ``when`` is not true the change leaves the column alone."""
    change = F.struct(value.alias("value"))
    return change if when is None else F.when(when, change)


def update_by_key(df: DataFrame, changes: DataFrame, key: str, cols: list[str], order: list[str]) -> DataFrame:
    """Apply a log of keyed changes as one bulk update.

    ``changes`` has the ``key``, the ``order`` columns and, for each of
    ``cols``, a change made by :func:`sets` (NULL: none). The log may come in
    any order and name a key often: for each column, the last change in
    ``order`` that sets it wins. Changes are reduced before the shuffle, so a
    key with very many changes costs one row a task. Changes of unknown keys
    have no effect."""
    place = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    last = changes.groupBy(F.col(key).alias("_key")).agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c)[F.lit("value")].alias("value")))).alias(f"_new_{c}")
        for c in cols])
    joined = df.join(last, F.col(key) == F.col("_key"), "left")
    return joined.withColumns({
        c: F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value").cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c in cols}).select(*df.columns)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE FROM df WHERE where``: rows with a NULL predicate stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def delete_cascade(parent: DataFrame, parent_key: str, doomed: Column,
                   child: DataFrame, fk: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """ON DELETE CASCADE: returns (new parent, new child, deleted parents,
    deleted children). Children naming unknown parents are untouched."""
    hit = F.coalesce(doomed, F.lit(False))
    gone = parent.filter(hit)
    keys = gone.select(F.col(parent_key).alias(fk))
    gone_children = child.join(keys, fk, "left_semi")
    return (parent.filter(~hit), child.join(keys, fk, "left_anti"), gone, gone_children)


def delete_set_null(child: DataFrame, fk: str, doomed_keys: DataFrame,
                    key: str) -> DataFrame:
    """ON DELETE SET NULL: children of deleted parents keep their row with the
    key cleared; a left join against the deleted keys flags them."""
    flags = doomed_keys.select(F.col(key).alias("_gone_key")).distinct() \
                       .withColumn("_gone", F.lit(True))
    joined = child.join(flags, child[fk] == flags["_gone_key"], "left")
    out = joined.withColumn(fk, F.when(F.col("_gone"), F.lit(None).cast(child.schema[fk].dataType))
                                  .otherwise(F.col(fk)))
    return out.select(*child.columns)
