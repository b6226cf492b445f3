"""Range-partitioned numbering and prefix sums equal a brute-force
computation and do not depend on how many ranges Spark uses."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from relata.operators.ids import assign_serial, value_before, weight_before


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        grp = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        rows.append((i, grp, rnd.choice([None] + list(range(40))), rnd.randint(1, 5)))
    # One row per (group, value), as the rank input has.
    seen, uniq = set(), []
    for r in rows:
        if (r[1], r[2]) not in seen:
            seen.add((r[1], r[2]))
            uniq.append(r)
    return uniq, spark.createDataFrame(uniq, "id long, grp string, v long, w long")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_weight_before_matches_brute_force(spark, parts):
    rows, df = _data(spark)
    got = {r.id: r.before for r in weight_before(df, ["grp"], "v", "w", "before", descending=True,
                                                 nulls_first=True, partitions=parts).collect()}

    def rank_key(v):
        return (0, 0) if v is None else (1, -v)

    want = {r[0]: sum(o[3] for o in rows if o[1] == r[1] and rank_key(o[2]) < rank_key(r[2]))
            for r in rows}
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_max_before_matches_brute_force(spark, parts):
    rows, df = _data(spark)
    # Some weights are NULL: a maximum skips them and is NULL over no value.
    df = df.withColumn("w", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("w")))
    w = {r[0]: (None if r[0] % 7 == 0 else r[3]) for r in rows}
    got = {r.id: r.before for r in value_before(df, ["grp"], "v", "w", "before", "max",
                                                nulls_first=True, partitions=parts).collect()}

    def order_key(v):
        return (0, 0) if v is None else (1, v)

    def max_or_none(vals):
        vals = [v for v in vals if v is not None]
        return max(vals) if vals else None

    want = {r[0]: max_or_none(w[o[0]] for o in rows
                              if o[1] == r[1] and order_key(o[2]) < order_key(r[2]))
            for r in rows}
    assert got == want


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_assign_serial_is_a_dense_order(spark, parts):
    rows, df = _data(spark)
    out = assign_serial(df, ["v", "id"], "n", start_after=100, partitions=parts).collect()
    order = sorted(rows, key=lambda r: ((r[2] is not None, r[2] if r[2] is not None else 0), r[0]))
    want = {r[0]: 101 + i for i, r in enumerate(order)}
    assert {r.id: r.n for r in out} == want
