"""Views, writable views and materialized views.

A view is a named lazy query (a session temp view). A writable view is a
projection and filter of one base table: writes through it become base-table
changes. A materialized view stores its result as Parquet under the shared
folder; it stays stale until refreshed, and a refresh writes a fresh
directory and repoints the name, so readers never see a half-written result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.changes import update_where
from relata.session import shared_dir


class ViewRedefinitionError(Exception):
    """A view may only be redefined by appending columns."""


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name``. Replacing an existing view is allowed
    only when the old columns stay first, in order, with their types."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        old = spark.table(name).schema.fields
        new = df.schema.fields
        if len(new) < len(old) or any(
                (a.name, a.dataType) != (b.name, b.dataType) for a, b in zip(old, new)):
            raise ViewRedefinitionError(
                f"view {name} may only gain columns at the end")
    df.createOrReplaceTempView(name)
    return spark.table(name)


def rename_view(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rename a published view; its rows are unchanged."""
    spark.sql(f"ALTER VIEW {old} RENAME TO {new}")
    return spark.table(new)


@dataclass
class WritableView:
    """A single-table view: ``base`` filtered by ``predicate`` and projected
    to ``columns``. With ``check_option`` a write the view would not show is
    rejected (a NULL predicate rejects too)."""

    columns: list[str]
    predicate: Column
    check_option: bool = True

    def read(self, base: DataFrame) -> DataFrame:
        return base.filter(self.predicate).select(*self.columns)

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Offered rows that the check option refuses."""
        return rows.filter(~F.coalesce(self.predicate, F.lit(False)))

    def accepted(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.coalesce(self.predicate, F.lit(False)))

    def insert(self, rows: DataFrame, spec) -> DataFrame:
        """Rows inserted through the view, as base-table rows: columns the
        view hides take the base table's defaults (``spec`` is its
        :class:`relata.operators.tables.TableSpec`). With the check option,
        raises when a row would not be visible through the view."""
        from relata.operators.constraints import ConstraintViolation
        from relata.operators.tables import apply_defaults
        full = apply_defaults(rows.select(*[c for c in self.columns if c in rows.columns]), spec)
        if self.check_option:
            bad = self.rejected(full).limit(5).collect()
            if bad:
                raise ConstraintViolation(f"rows violate the view's check option: {bad}")
        return full

    def update(self, base: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
        """An update through the view changes only base rows the view shows.
        With the check option, raises when a changed row would leave it."""
        from relata.operators.constraints import ConstraintViolation
        if self.check_option:
            changed = base.filter(self.predicate & where).withColumns(assignments)
            bad = self.rejected(changed).limit(5).collect()
            if bad:
                raise ConstraintViolation(f"rows would leave the view: {bad}")
        return update_where(base, self.predicate & where, assignments)


class MaterializedViewNotPopulated(Exception):
    """Reading a materialized view defined without data before any refresh."""


class MaterializedView:
    """A stored query result under the shared folder, refreshed on demand."""

    def __init__(self, spark: SparkSession, name: str,
                 definition: Callable[[], DataFrame], with_data: bool = True,
                 root: str | None = None):
        self.spark = spark
        self.name = name
        self.definition = definition
        self.root = root or f"{shared_dir(spark)}/relata/mviews/{name}-{uuid.uuid4().hex}"
        self.current: str | None = None
        if with_data:
            self.refresh()

    def refresh(self) -> DataFrame:
        """Recompute in full into a new directory, then repoint the name."""
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        result = self.definition()
        result.write.mode("errorifexists").parquet(path)
        self.current = path
        stored = self.spark.read.schema(result.schema).parquet(path)
        stored.createOrReplaceTempView(self.name)
        return stored

    def read(self) -> DataFrame:
        if self.current is None:
            raise MaterializedViewNotPopulated(
                f"materialized view {self.name} has not been populated; refresh it first")
        return self.spark.table(self.name)
