"""Deletes over related tables, with each reference's declared action.

A delete starts from the rows of one table that meet a condition. References
to that table say what becomes of the rows that name a deleted one: they go
too (``cascade``), their reference is cleared (``set null``), or the row they
name is refused and stays (``restrict``). A cascade goes on to the tables that
refer to the rows it deletes. Each starting row is decided on its own, with
everything that would go with it: if any part is refused, all of it stays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.operators.changes import delete_set_null, delete_where

ACTIONS = ("cascade", "set null", "restrict")


@dataclass(frozen=True)
class Reference:
    """``table.column`` names rows of ``parent`` by their key."""

    table: str
    column: str
    parent: str
    on_delete: str = "restrict"

    def __post_init__(self):
        if self.on_delete not in ACTIONS:
            raise ValueError(f"unknown delete action {self.on_delete!r}")


@dataclass
class Deletion:
    """``tables``: the changed tables, by name. ``report``: for each starting
    row its key ``row_id``, the ``outcome`` ('deleted' or 'refused') and
    ``n_refs``, the rows deleted or cleared with it, or those that forbid it."""

    tables: dict[str, DataFrame]
    report: DataFrame


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def delete_rows(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                table: str, where: Column) -> Deletion:
    """Delete the rows of ``table`` that meet ``where``; a NULL condition
    deletes nothing. ``keys`` gives the unique key of each table that others
    refer to.

    References that name no row stay as they are, and a NULL names nothing.
    Equal child rows count separately. A row that restricts is not overlooked
    for going in the same delete. Cascades must not lead in a circle. Child
    rows are counted by key before any join, so a key that very many of them
    name costs one row.
    """
    roots = tables[table].filter(F.coalesce(where, F.lit(False))).select(F.col(keys[table]).alias("root"))
    pending = [(table, roots.select("root", F.col("root").alias("row")), (table,))]
    doomed: dict[str, list[DataFrame]] = {}
    touched: list[Reference] = []
    counts = {True: [], False: []}   # by whether the reference restricts
    while pending:
        parent, rows, path = pending.pop()
        doomed.setdefault(parent, []).append(rows)
        for ref in [r for r in references if r.parent == parent]:
            named = tables[ref.table].select(F.col(ref.column).alias("row")).dropna().groupBy("row").count()
            counts[ref.on_delete == "restrict"].append(rows.join(named, "row").select("root", "count"))
            touched += [ref] if ref not in touched else []
            if ref.on_delete == "cascade" and ref.table in keys:
                if ref.table in path:
                    raise ValueError(f"deletes cascade in a circle: {' -> '.join([*path, ref.table])}")
                below = tables[ref.table].select(F.col(ref.column).alias("row"), F.col(keys[ref.table]).alias("_child"))
                pending.append((ref.table, rows.join(below, "row").select("root", F.col("_child").alias("row")),
                                (*path, ref.table)))

    def totals(frames: list[DataFrame], name: str) -> DataFrame:
        none = roots.select("root", F.lit(0).cast("bigint").alias("count")).limit(0)
        return _union([none, *frames]).groupBy("root").agg(F.sum("count").alias(name))

    decided = roots.join(totals(counts[True], "_forbid"), "root", "left").join(totals(counts[False], "_go"), "root", "left")
    report = decided.select(
        F.col("root").alias("row_id"), F.when(F.col("_forbid").isNull(), "deleted").otherwise("refused").alias("outcome"),
        F.coalesce("_forbid", "_go", F.lit(0)).alias("n_refs"))

    refused = totals(counts[True], "n").select("root")
    gone = {name: _union(rows).join(refused, "root", "left_anti").select("row").distinct()
            if counts[True] else _union(rows).select("row").distinct() for name, rows in doomed.items()}
    changed = {table: tables[table].join(gone[table], F.col(keys[table]) == F.col("row"), "left_anti")
               if counts[True] else delete_where(tables[table], where)}
    for ref in touched:
        child = changed.get(ref.table, tables[ref.table])
        if ref.on_delete == "cascade":
            changed[ref.table] = child.join(gone[ref.parent], F.col(ref.column) == F.col("row"), "left_anti")
        elif ref.on_delete == "set null":
            changed[ref.table] = delete_set_null(child, ref.column, gone[ref.parent], "row")
    return Deletion(changed, report)
