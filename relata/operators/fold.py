"""Ordered per-key decisions with carried state.

Some decisions depend on the decisions before them for the same key (a
transfer is accepted only if the sender's earlier accepted transfers leave
room under the daily limit and the balance). Such a fold cannot be a window
sum: a rejected request consumes nothing. The rows are hash-partitioned by
key and sorted within partitions by (key, order); a ``mapInPandas`` function
then streams each partition's Arrow batches in order, carrying only the
current key's small state across rows and batches. No key's rows are ever
gathered into one in-memory group, so a hot key costs time in one task but
not memory.
"""

from __future__ import annotations

import decimal
import sys
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Decide = Callable[[dict, object], tuple[dict, object]]


def _ship_by_value(fn) -> None:
    """Pickle ``fn``'s module by value so Python workers need not import it."""
    from pyspark import cloudpickle
    module = sys.modules.get(getattr(fn, "__module__", ""))
    if module is not None and module.__name__.startswith("relata."):
        cloudpickle.register_pickle_by_value(module)


def ordered_fold(df: DataFrame, key: str, order: list[str], step, out_schema: str,
                 partitions: int | None = None) -> DataFrame:
    """Run ``step`` over the rows of each ``key`` in ``order``.

    ``step(state, row) -> (state, output)`` where ``state`` is ``None`` at the
    start of each key and ``row`` is a dict of the row's values. ``output`` is
    a dict matching ``out_schema``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _ship_by_value(step)
    arranged = df.repartition(n, key).sortWithinPartitions(key, *order)
    cols = df.columns
    out_cols = [f.split()[0] for f in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            for pdf in batches:
                rows = []
                for rec in pdf[cols].itertuples(index=False, name=None):
                    row = dict(zip(cols, rec))
                    k = row[key]
                    if k != current:
                        current, state = k, None
                    state, out = step(state, row)
                    rows.append(out)
                yield pd.DataFrame(rows, columns=out_cols)

    return arranged.mapInPandas(run, out_schema)
