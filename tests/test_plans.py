"""Physical plans: relational jobs stay in the JVM (no Python evaluation),
make no accidental Cartesian product, and push their filters and column
selections into the Parquet scan."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import relata.plans
from relata.plans import ledger, staffing

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# Jobs with a product node: the cross product that is the result itself,
# '*' grants matched to the objects created before them (a range
# condition), and joins to one-row aggregates (a minimum, an id, a base).
PRODUCTS = {"dept_project_cross", "current_grants", "effective_privileges", "salary_above_any",
            "check_view_option", "number_new_transactions"}
# Jobs that write or iterate (their plan is a read of stored results).
SKIP = {"process_transfers", "audit_transfer_outcomes"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for info in pkgutil.iter_modules(relata.plans.__path__):
        mod = importlib.import_module(f"relata.plans.{info.name}")
        for name in dir(mod):
            job = getattr(mod, name)
            if callable(job) and hasattr(job, "from_tables") and name not in SKIP \
                    and getattr(job, "__module__", "") == mod.__name__:
                out.append(pytest.param(job, id=name))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_and_no_accidental_product(spark, sf0001, job):
    plan = _plan(job.from_tables(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES), plan
    if job.__name__ not in PRODUCTS:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(ledger.suspicious_activity.from_tables(spark, sf0001))
    assert "PushedFilters: [IsNotNull(amount_kzt), GreaterThan(amount_kzt,5000000.00)]" in plan
    plan = _plan(staffing.staff_last_name_prefix.from_tables(spark, sf0001))
    assert "StringStartsWith(last_name,S)" in plan and "StringStartsWith(last_name,J)" in plan
    plan = _plan(ledger.daily_transaction_report.from_tables(spark, sf0001))
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<amount_kzt:decimal(18,2),type:string,status:string,created_at:timestamp_ntz>" in plan
