"""Views, materialized views, keyed refresh, estimates, snapshots and strict
validation."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from relata.operators.constraints import ConstraintViolation
from relata.operators.diff import KeyNotUniqueError, keyed_diff
from relata.operators.views import (MaterializedView, MaterializedViewNotPopulated,
                                    ViewRedefinitionError, WritableView, publish_view)
from relata.plans import ledger, org_reports
from relata.sources import Tables


def test_view_redefinition_appends_only(spark, sf0001):
    t = Tables(spark, sf0001)
    publish_view(t.staff.select("emp_id", "first_name"), "v_append")
    publish_view(t.staff.select("emp_id", "first_name", "salary"), "v_append")
    with pytest.raises(ViewRedefinitionError):
        publish_view(t.staff.select("first_name", "emp_id"), "v_append")


def test_high_earners_renamed(spark, sf0001):
    df = org_reports.high_earners.from_tables(spark, sf0001)
    assert spark.catalog.tableExists("top_performers")
    assert not spark.catalog.tableExists("high_earners")
    assert df.filter(F.col("salary") <= 55000).count() == 0


def test_materialized_view_is_stale_until_refresh(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    base = str(tmp_path / "staff")
    t.staff.write.parquet(base)
    def reader():
        return spark.read.parquet(base)
    mv = MaterializedView(spark, "mv_count", lambda: reader().agg(F.count(F.lit(1)).alias("n")))
    before = mv.read().first().n
    t.staff.limit(3).write.mode("append").parquet(base)
    assert mv.read().first().n == before
    mv.refresh()
    assert mv.read().first().n == before + 3
    deferred = MaterializedView(spark, "mv_deferred", lambda: reader().limit(1), with_data=False)
    with pytest.raises(MaterializedViewNotPopulated):
        deferred.read()


def test_writable_view_update_and_check(spark, sf0001):
    t = Tables(spark, sf0001)
    view = WritableView(["emp_id", "salary"], F.col("dept_id") == 1)
    updated = view.update(t.staff, F.lit(True), {"salary": F.col("salary") + 1})
    moved = updated.join(t.staff.select("emp_id", F.col("salary").alias("old")), "emp_id")
    assert moved.filter((F.col("dept_id") == 1) & (F.col("salary") != F.col("old") + 1)).count() == 0
    assert moved.filter(~F.coalesce(F.col("dept_id") == 1, F.lit(False))
                        & ~F.col("salary").eqNullSafe(F.col("old"))).count() == 0
    assert view.rejected(t.staff).filter(F.col("dept_id").isNull()).count() == \
        t.staff.filter(F.col("dept_id").isNull()).count()


def test_keyed_refresh_refuses_duplicate_keys(spark):
    old = spark.createDataFrame([(1, 5), (1, 6)], "k long, v long")
    new = spark.createDataFrame([(1, 5)], "k long, v long")
    with pytest.raises(KeyNotUniqueError):
        keyed_diff(old, new, ["k"], ["v"]).collect()
    a = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "k long, v long")
    b = spark.createDataFrame([(1, 5), (2, None), (3, 2), (4, 0)], "k long, v long")
    got = {tuple(r) for r in keyed_diff(a, b, ["k"], ["v"]).collect()}
    assert got == {(3, "changed", 1, 2), (4, "inserted", None, 0)}


def test_estimates_within_bounds(spark, sf001):
    path = os.path.join(sf001, "ledger_txns.parquet")
    est = {r.day: r for r in ledger.approx_daily_distinct_senders.from_tables(spark, sf001).collect()}
    exact = dict(duckdb.sql(f"select cast(created_at as date), count(distinct from_account_id) from "
                            f"read_parquet('{path}') where from_account_id is not null group by 1").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[d].senders_est - exact[d]) <= 0.05 * exact[d] for d in exact)
    q = {r.type: r for r in ledger.approx_amount_quantiles.from_tables(spark, sf001).collect()}
    vals = {}
    for typ, amt in duckdb.sql(f"select type, amount_kzt from read_parquet('{path}') where status = "
                               f"'completed' and amount_kzt is not null").fetchall():
        vals.setdefault(typ, []).append(float(amt))
    for typ, xs in vals.items():
        xs.sort()
        n = len(xs)
        assert q[typ].n == n
        for p, got in [(0.5, q[typ].p50), (0.9, q[typ].p90), (0.99, q[typ].p99)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_snapshot_reconciles(spark, sf0001):
    rep = {r.table_name: r for r in ledger.snapshot_ledger.from_tables(spark, sf0001).collect()}
    assert set(rep) == set(ledger.LEDGER_TABLES)
    assert all(r.matches and r.source_rows == r.copy_rows for r in rep.values())
    t = Tables(spark, sf0001)
    short = ledger.reconcile(t.fx_rates, t.fx_rates.limit(10)).first()
    assert short.missing_rows == t.fx_rates.count() - 10 and short.extra_rows == 0


def test_strict_validation_fails(spark, sf0001):
    t = Tables(spark, sf0001)
    args = (t.bank_customers, t.bank_accounts, t.fx_rates, t.ledger_txns)
    assert ledger.validate_ledger_tables(*args).count() > 0
    with pytest.raises(ConstraintViolation):
        ledger.validate_ledger_tables(*args, mode="strict")
