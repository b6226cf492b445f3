"""Integrity constraints evaluated as Spark jobs.

Parquet tables enforce no CHECK, NOT NULL, UNIQUE or key constraint, so each
rule is a query returning its violating rows. Table-check semantics apply: a
rule whose test is NULL passes. Key rules never collect a group: duplicates
are found by a grouped count joined back to the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(id_col: str, cols: list[str]) -> list[str]:
    return list(dict.fromkeys([id_col, *cols]))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_rule_violations(df: DataFrame, table_name: str, rules: dict[str, Column],
                        id_col: str) -> DataFrame:
    """One row per (row, broken rule): ``table_name, rule, row_id``.

    All rules of a table are tested in one scan: each row carries the array of
    rule names whose test is false (NULL tests pass), which is exploded.
    """
    broken = F.array(*[F.when(~test, F.lit(name)) for name, test in rules.items()])
    return (df.select(F.col(id_col).alias("row_id"),
                      F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))
              .select(F.lit(table_name).alias("table_name"), "rule", "row_id"))


def not_null_violations(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """``row_id, column`` for each NULL in a required column (one scan)."""
    nulls = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.select(F.col(id_col).alias("row_id"),
                     F.explode(F.filter(nulls, lambda r: r.isNotNull())).alias("column"))


def duplicate_key_rows(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Rows whose non-NULL key equals another row's, with ``n_sharing``.

    A NULL in any key column exempts the row (UNIQUE semantics). The grouped
    count is partially aggregated before the shuffle; only keys seen more than
    once are joined back, so a hot key never gathers its rows in one task.
    """
    keyed = df.dropna(subset=cols)
    counts = (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_sharing"))
                   .filter(F.col("n_sharing") > 1))
    return keyed.select(*_cols(id_col, cols)).join(counts, cols, "inner")


def unique_violations(df: DataFrame, cols: list[str], id_col: str,
                      existing: DataFrame | None = None) -> DataFrame:
    """UNIQUE over new rows, and against already stored rows when given."""
    dup = duplicate_key_rows(df, cols, id_col).select(*_cols(id_col, cols))
    if existing is None:
        return dup
    clash = df.dropna(subset=cols).join(
        existing.select(*cols).dropna().distinct(), cols, "left_semi").select(*_cols(id_col, cols))
    return dup.unionByName(clash).distinct()


def with_first_holder(df: DataFrame, key: str, id_col: str, eligible: Column, out: str) -> DataFrame:
    """For rows that are entered one by one, by ascending ``id_col``: add as
    ``out`` the first ``eligible`` row with the same ``key``, which is the one
    to get it (NULL when there is none, and for a NULL key). Holders are found
    by a grouped minimum, so no key gathers its rows in one task."""
    holders = df.filter(eligible & F.col(key).isNotNull()).groupBy(F.col(key).alias("_held")).agg(F.min(id_col).alias(out))
    return df.join(holders, F.col(key) == F.col("_held"), "left").drop("_held")


def primary_key_violations(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Rows breaking a primary key: a NULL key part, or a repeated key."""
    null_part = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    nulls = df.filter(null_part).select(*_cols(id_col, cols))
    return nulls.unionByName(duplicate_key_rows(df, cols, id_col).select(*_cols(id_col, cols)))


def foreign_key_violations(child: DataFrame, child_table: str, fk_col: str,
                           parent: DataFrame, parent_key: str, id_col: str) -> DataFrame:
    """``child_table, child_column, row_id, missing_key`` for each non-NULL
    child key that matches no parent row; NULL keys pass.

    The distinct child keys (deduplicated map-side, so a key used by a third
    of the rows costs one row per task) are anti-joined with the parent's
    keys; only the rows holding a missing key are then fetched, by a join
    against that set, which is small whenever the data is mostly clean."""
    keys = parent.select(F.col(parent_key).alias("_pk"))
    missing = (child.select(F.col(fk_col).alias("missing_key")).filter(F.col("missing_key").isNotNull())
               .distinct().join(keys, F.col("missing_key") == F.col("_pk"), "left_anti"))
    rows = child.select(F.col(id_col).alias("row_id"), F.col(fk_col).alias("missing_key"))
    return (rows.join(missing, "missing_key")
                .select(F.lit(child_table).alias("child_table"),
                        F.lit(fk_col).alias("child_column"), "row_id", "missing_key"))


def in_list_violations(df: DataFrame, col: str, allowed: list, id_col: str) -> DataFrame:
    """Rows whose value is outside a fixed list; NULL passes (table check)."""
    return df.filter(~F.col(col).isin(*allowed)).select(id_col, col)


def union_violations(frames: list[DataFrame]) -> DataFrame:
    return _union_all(frames)


class ConstraintViolation(Exception):
    """Raised in strict mode when a table set breaks a declared constraint."""


def enforce(violations: DataFrame, mode: str = "report") -> DataFrame:
    """``report`` returns the violations; ``strict`` fails when any exists."""
    if mode == "strict":
        sample = violations.limit(5).collect()
        if sample:
            raise ConstraintViolation(f"constraint violations found, e.g. {sample}")
    elif mode != "report":
        raise ValueError(f"unknown mode {mode!r}")
    return violations
