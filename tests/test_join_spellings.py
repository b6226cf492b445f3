"""Join spellings that must agree: by condition, by shared column (USING),
by natural join, and the three Cartesian-product spellings."""

from __future__ import annotations

from relata.plans import staffing
from relata.sources import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_inner_join_spellings_agree(spark, sf001):
    t = Tables(spark, sf001)
    ref = _rows(staffing.staff_dept_inner_join(t.staff, t.departments))
    for df in staffing.staff_dept_inner_join_spellings(t.staff, t.departments):
        assert _rows(df) == ref


def test_three_table_spellings_agree(spark, sf001):
    t = Tables(spark, sf001)
    ref = _rows(staffing.staff_dept_projects_join(t.staff, t.departments, t.projects))
    for df in staffing.staff_dept_projects_join_spellings(t.staff, t.departments, t.projects):
        assert _rows(df) == ref


def test_cross_join_spellings_agree(spark, sf0001):
    t = Tables(spark, sf0001)
    ref = _rows(staffing.dept_project_cross(t.departments, t.projects))
    assert len(ref) == t.departments.count() * t.projects.count()
    for df in staffing.dept_project_cross_spellings(t.departments, t.projects):
        assert _rows(df) == ref
