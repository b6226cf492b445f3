"""Join helpers and inserts through a writable view."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relata.functions.dates import days_before
from relata.operators.constraints import ConstraintViolation
from relata.operators.joins import (broadcast_if_small, full_join_as_union, left_join_using_both_keys,
                                   natural_join, orphans)
from relata.operators.views import WritableView
from relata.sources import Tables
from relata.sources.specs import staffing_specs


def test_natural_join_without_shared_columns_is_a_product(spark):
    a = spark.createDataFrame([(1,), (2,)], "x long")
    b = spark.createDataFrame([("p",), ("q",), ("r",)], "y string")
    assert natural_join(a, b).count() == 6


def _joined_plan(spark, lookup) -> str:
    facts = spark.range(1000).withColumn("k", F.col("id") % 3)
    return facts.join(lookup, "k")._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, v string")
        assert "BroadcastHashJoin" in _joined_plan(spark, broadcast_if_small(lookup, max_rows=3))
        assert "BroadcastHashJoin" not in _joined_plan(spark, broadcast_if_small(lookup, max_rows=2))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_left_using_keeps_both_keys(spark, sf001):
    t = Tables(spark, sf001)
    j = left_join_using_both_keys(t.staff.select("emp_id", "dept_id"),
                                  t.departments.select("dept_id", "dept_name"), ["dept_id"])
    assert j.count() == t.staff.count()
    lonely = j.filter(F.col("r_dept_id").isNull())
    assert lonely.filter(F.col("l_dept_id").isNotNull()).count() == \
        t.staff.join(t.departments, "dept_id", "left_anti").filter(F.col("dept_id").isNotNull()).count()


def test_orphans_and_union(spark, sf001):
    t = Tables(spark, sf001)
    o = orphans(t.staff.select("emp_id", "dept_id"), t.departments.select("dept_id", "dept_name"),
                "dept_id", "staff", "department")
    assert o.filter(F.col("side") == "department").count() == \
        t.departments.join(t.staff, "dept_id", "left_anti").count()
    s = t.staff.select("emp_id", F.col("dept_id").alias("sd"))
    d = t.departments.select(F.col("dept_id").alias("dd"), "dept_name")
    u = full_join_as_union(s, d, s["sd"] == d["dd"], ["emp_id", "sd", "dd", "dept_name"])
    assert u.count() == s.join(d, s["sd"] == d["dd"], "full").distinct().count()


def test_insert_through_view_takes_defaults_and_checks(spark):
    spec = {s.name: s for s in staffing_specs()}["staff"]
    view = WritableView(["emp_id", "first_name", "last_name", "dept_id"], F.col("dept_id") == 7)
    ok = spark.createDataFrame([(1, "Made", "Up", 7)], "emp_id long, first_name string, "
                               "last_name string, dept_id long")
    row = view.insert(ok, spec).first()
    assert row.dept_id == 7 and row.salary is None and row.hire_date is None
    bad = spark.createDataFrame([(2, "Made", "Up", None)], ok.schema)
    with pytest.raises(ConstraintViolation):
        view.insert(bad, spec)


def test_days_before(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 3, 12),)], "ts timestamp_ntz")
    assert df.select(days_before("ts", 5).alias("t")).first().t == dt.datetime(2024, 2, 27, 12)
