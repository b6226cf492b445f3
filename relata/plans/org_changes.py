"""Set-based changes and integrity checks over the staffing tables.

Changes write new table versions under the shared folder and return rows
read back from what was stored; checks return violations as tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.changes import delete_cascade, delete_set_null, update_where
from relata.operators.constraints import foreign_key_violations, row_rule_violations, union_violations
from relata.operators.storage import commit_table_set
from relata.sources import reads
from relata.sources.specs import PROJECT_STATUSES, staffing_specs


@reads
def salary_raise_where(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """One set-based UPDATE: +10% (rounded half away from zero to cents) for
    staff of departments named exactly IT; a NULL predicate changes nothing.
    Writes the new staff table and returns old and new salary per row."""
    it = departments.filter(F.col("dept_name") == "IT").select(
        F.col("dept_id").alias("_it")).distinct().withColumn("_is_it", F.lit(True))
    flagged = staff.join(it, staff["dept_id"] == it["_it"], "left")
    raised = update_where(flagged, F.col("_is_it"),
                          {"salary": F.round(F.col("salary") * F.lit(Decimal("1.10")), 2)})
    stored = commit_table_set(staff.sparkSession, {"staff": raised.select(*staff.columns)},
                              "salary_raise")
    old = staff.select("emp_id", F.col("salary").alias("old_salary"))
    return stored["staff"].join(old, "emp_id").select("emp_id", "old_salary", "salary")


SALARY_RAISE_WHERE_SQL = """
SELECT s.emp_id, s.salary AS old_salary,
       CASE WHEN s.dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'IT')
            THEN CAST(ROUND(s.salary * 1.10, 2) AS DECIMAL(10,2)) ELSE s.salary END AS salary
FROM staff s
"""


@reads
def dissolve_departments_set_null(departments: DataFrame, projects: DataFrame,
                                  staff: DataFrame) -> DataFrame:
    """Delete departments without projects; ON DELETE SET NULL clears the
    department of their staff, whose rows stay. Both new tables commit
    together."""
    gone = departments.join(projects.select("dept_id"), "dept_id", "left_anti").select("dept_id")
    new_departments = departments.join(gone, "dept_id", "left_anti")
    new_staff = delete_set_null(staff, "dept_id", gone, "dept_id")
    stored = commit_table_set(staff.sparkSession, {
        "departments": new_departments, "staff": new_staff}, "dissolve_departments")
    old = staff.select("emp_id", F.col("dept_id").alias("old_dept_id"))
    return stored["staff"].join(old, "emp_id").select("emp_id", "old_dept_id", "dept_id")


DISSOLVE_DEPARTMENTS_SET_NULL_SQL = """
SELECT s.emp_id, s.dept_id AS old_dept_id,
       CASE WHEN s.dept_id IN (SELECT d.dept_id FROM departments d
                               WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.dept_id = d.dept_id))
            THEN NULL ELSE s.dept_id END AS dept_id
FROM staff s
"""


@reads
def delete_completed_projects_cascade(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Delete Completed projects and, by ON DELETE CASCADE, their
    assignments. The new projects and assignments tables commit together;
    the deleted rows are returned."""
    new_p, new_a, gone_p, gone_a = delete_cascade(
        projects, "project_id", F.col("status") == "Completed", assignments, "project_id")
    deleted = gone_p.select(F.lit("projects").alias("table_name"),
                            F.col("project_id").alias("row_id")).unionByName(
        gone_a.select(F.lit("assignments").alias("table_name"),
                      F.col("assignment_id").alias("row_id")))
    stored = commit_table_set(projects.sparkSession, {
        "projects": new_p, "assignments": new_a, "deleted_rows": deleted}, "delete_cascade")
    return stored["deleted_rows"]


DELETE_COMPLETED_PROJECTS_CASCADE_SQL = """
SELECT 'projects' AS table_name, project_id AS row_id FROM projects WHERE status = 'Completed'
UNION ALL
SELECT 'assignments', a.assignment_id FROM assignments a
WHERE a.project_id IN (SELECT project_id FROM projects WHERE status = 'Completed')
"""


@reads
def check_staff_references(staff: DataFrame, departments: DataFrame, projects: DataFrame,
                           assignments: DataFrame) -> DataFrame:
    """Every foreign-key reference that names a missing parent, one row per
    (child row, reference); NULL keys pass."""
    return union_violations([
        foreign_key_violations(staff, "staff", "dept_id", departments, "dept_id", "emp_id"),
        foreign_key_violations(staff, "staff", "manager_id", staff, "emp_id", "emp_id"),
        foreign_key_violations(projects, "projects", "dept_id", departments, "dept_id", "project_id"),
        foreign_key_violations(assignments, "assignments", "employee_id", staff, "emp_id",
                               "assignment_id"),
        foreign_key_violations(assignments, "assignments", "project_id", projects, "project_id",
                               "assignment_id"),
    ])


CHECK_STAFF_REFERENCES_SQL = """
SELECT 'staff' AS child_table, 'dept_id' AS child_column, emp_id AS row_id, dept_id AS missing_key
FROM staff c WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.dept_id = c.dept_id)
UNION ALL
SELECT 'staff', 'manager_id', emp_id, manager_id FROM staff c
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.emp_id = c.manager_id)
UNION ALL
SELECT 'projects', 'dept_id', project_id, dept_id FROM projects c
WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.dept_id = c.dept_id)
UNION ALL
SELECT 'assignments', 'employee_id', assignment_id, employee_id FROM assignments c
WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.emp_id = c.employee_id)
UNION ALL
SELECT 'assignments', 'project_id', assignment_id, project_id FROM assignments c
WHERE project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = c.project_id)
"""



@reads
def check_staff_rules(staff: DataFrame, projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Row rules of the staffing tables; a rule whose test is NULL passes.
    Each table is scanned once for all of its rules."""
    return union_violations([
        row_rule_violations(staff, "staff", {"salary_positive": F.col("salary") > 0}, "emp_id"),
        row_rule_violations(projects, "projects", {
            "budget_nonnegative": F.col("budget") >= 0,
            "end_after_start": F.col("end_date") > F.col("start_date"),
            "status_allowed": F.col("status").isin(*PROJECT_STATUSES),
        }, "project_id"),
        row_rule_violations(assignments, "assignments",
                            {"hours_positive": F.col("hours_worked") > 0}, "assignment_id"),
    ])


CHECK_STAFF_RULES_SQL = """
SELECT 'staff' AS table_name, 'salary_positive' AS rule, emp_id AS row_id FROM staff WHERE NOT (salary > 0)
UNION ALL SELECT 'projects', 'budget_nonnegative', project_id FROM projects WHERE NOT (budget >= 0)
UNION ALL SELECT 'projects', 'end_after_start', project_id FROM projects WHERE NOT (end_date > start_date)
UNION ALL SELECT 'projects', 'status_allowed', project_id FROM projects
  WHERE NOT (status IN ('Active', 'Completed', 'On Hold'))
UNION ALL SELECT 'assignments', 'hours_positive', assignment_id FROM assignments WHERE NOT (hours_worked > 0)
"""


@reads
def validate_staffing_tables(departments: DataFrame, staff: DataFrame, projects: DataFrame,
                             assignments: DataFrame, mode: str = "report") -> DataFrame:
    """Every declared constraint of the staffing schema (keys, required
    columns, references, row rules, allowed statuses) over the four related
    tables; ``strict`` fails the run when any is broken."""
    from relata.operators.tables import validate_tables
    tables = {"departments": departments, "staff": staff, "projects": projects,
              "assignments": assignments}
    return validate_tables(tables, staffing_specs(), mode)
