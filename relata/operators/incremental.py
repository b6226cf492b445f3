"""Stored grouped totals that are refreshed from changed rows alone.

Counts and sums can be undone: a line's new total is its stored one, plus the
added rows, minus the removed ones. So a refresh reads the stored lines and
the changes, never the table they were computed from. A changed row is a
removed and an added one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GroupedTotals:
    """Lines by ``keys`` (name to expression), with the number of rows
    (``n_rows``) and, for each of ``sums``, its sum and how many values it has
    (``n_...``), so that a sum without values stays NULL."""

    keys: dict[str, Column]
    sums: list[str]

    def compute(self, rows: DataFrame) -> DataFrame:
        """The lines of ``rows``, computed afresh."""
        return self._signed(rows.select(*[e.alias(k) for k, e in self.keys.items()], *self.sums, F.lit(1).alias("_sign")))

    def refreshed(self, stored: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
        """The lines after rows were added and removed; lines without rows are
        gone. Changes are summed by line before they meet the stored lines."""
        added, removed = (df.select(*[e.alias(k) for k, e in self.keys.items()], *self.sums, F.lit(sign).alias("_sign"))
                          for df, sign in ((added, 1), (removed, -1)))
        changes = self._signed(added.unionByName(removed))
        total = stored.select(*changes.columns).unionByName(changes).groupBy(*self.keys).agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.sum(c).cast(stored.schema[c].dataType).alias(c) for s in self.sums for c in (s, f"n_{s}")])
        return total.filter(F.col("n_rows") != 0).withColumns(
            {s: F.when(F.col(f"n_{s}") != 0, F.col(s)) for s in self.sums})

    def _signed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            F.sum("_sign").cast("bigint").alias("n_rows"),
            *[e for s in self.sums for e in (F.sum(F.col(s) * F.col("_sign")).alias(s),
                                            F.coalesce(F.sum(F.when(F.col(s).isNotNull(), F.col("_sign"))), F.lit(0))
                                            .cast("bigint").alias(f"n_{s}"))])
