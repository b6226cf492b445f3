"""Every job that has a ``*_SQL`` oracle returns the same multiset of rows as
that SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import relata.plans
from tests.oracle_support import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(relata.plans.__path__):
        mod = importlib.import_module(f"relata.plans.{info.name}")
        for name in dir(mod):
            job = getattr(mod, name)
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(job) and hasattr(job, "from_tables") and sql:
                out.append(pytest.param(job, sql, id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, job, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job.from_tables(spark, tables_dir), tables_dir, sql)
