"""Department and project reports, published as views or stored as
materialized views, plus audience views and the writable-view check.

Every report aggregates each child table (staff, projects) per department
first and joins the small aggregates, so no report joins staff to projects row
by row; the side-by-side dashboard reproduces its multiplied totals from the
aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions import full_name, guarded_ratio, round_half_up
from relata.operators.storage import commit_table_set
from relata.operators.views import (MaterializedView, WritableView, publish_view,
                                    rename_view)
from relata.plans.oracle import round_div
from relata.plans.staffing import _project_counts, _staff_counts
from relata.sources import reads


def employee_details_view(staff: DataFrame, departments: DataFrame) -> DataFrame:
    grade = F.when(F.col("salary") > 60000, "High").when(F.col("salary") > 50000, "Medium") \
             .otherwise("Standard")
    return staff.join(departments, "dept_id", "left").select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_id", "dept_name", "location",
        grade.alias("salary_grade"))


@reads
def employee_details(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every staff member with department, location and salary grade,
    published as the ``employee_details`` view. The view first existed as an
    inner join without the grade; its redefinition keeps those columns first
    and only appends, as a view replacement must."""
    first = staff.join(departments, "dept_id").select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_id", "dept_name", "location")
    staff.sparkSession.catalog.dropTempView("employee_details")
    publish_view(first, "employee_details")
    return publish_view(employee_details_view(staff, departments), "employee_details")


EMPLOYEE_DETAILS_SQL = """
SELECT s.emp_id, s.first_name || ' ' || s.last_name AS emp_name, s.salary, s.dept_id, d.dept_name,
       d.location, CASE WHEN s.salary > 60000 THEN 'High' WHEN s.salary > 50000 THEN 'Medium'
                        ELSE 'Standard' END AS salary_grade
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
"""


@reads
def dept_statistics(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Headcount and salary statistics per department, empty ones included.

    Staff are aggregated per dept_id (partial aggregation before the
    shuffle), then joined to departments, which keeps every department.
    """
    s = _staff_counts(staff)
    return departments.join(s, "dept_id", "left").select(
        "dept_id", "dept_name",
        F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("employee_count"),
        round_half_up(F.try_divide(F.col("sum_salary"), F.col("n_salary")), 2,
                      "decimal(14,2)").alias("avg_salary"),
        "max_salary", "min_salary")


DEPT_STATISTICS_SQL = f"""
SELECT d.dept_id, d.dept_name, COUNT(s.emp_id) AS employee_count,
       CAST({round_div('SUM(s.salary)', 'COUNT(s.salary)', 2)} AS DECIMAL(14,2)) AS avg_salary,
       MAX(s.salary) AS max_salary, MIN(s.salary) AS min_salary
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""


@reads
def project_overview(projects: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Project with department, location and the department's headcount."""
    d = departments.select(F.col("dept_id").alias("_d"), "dept_name", "location")
    counts = _staff_counts(staff).select(F.col("dept_id").alias("_c"), "n_staff")
    return (projects.join(d, projects["dept_id"] == d["_d"], "left")
            .join(counts, F.col("_d") == F.col("_c"), "left")
            .select("project_id", "project_name", "budget", "dept_id", "dept_name", "location",
                    F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("team_size")))


PROJECT_OVERVIEW_SQL = """
SELECT p.project_id, p.project_name, p.budget, p.dept_id, d.dept_name, d.location,
       COALESCE(c.n, 0) AS team_size
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id
LEFT JOIN (SELECT dept_id, COUNT(*) AS n FROM staff GROUP BY dept_id) c ON c.dept_id = d.dept_id
"""


@reads
def high_earners(staff: DataFrame) -> DataFrame:
    """Staff earning over 55000, published as ``high_earners`` and then
    renamed to ``top_performers``; the rows are read through the new name."""
    df = staff.filter(F.col("salary") > Decimal("55000.00")).select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_id")
    spark = staff.sparkSession
    spark.catalog.dropTempView("top_performers")
    publish_view(df, "high_earners")
    return rename_view(spark, "high_earners", "top_performers")


HIGH_EARNERS_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary, dept_id FROM staff
WHERE salary > 55000.00
"""


def dept_summary_query(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    s, p = _staff_counts(staff), _project_counts(projects)
    return departments.join(s, "dept_id", "left").join(p, "dept_id", "left").select(
        "dept_id", "dept_name",
        F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("total_employees"),
        F.coalesce(F.col("sum_salary"), F.lit(0)).cast("decimal(20,2)").alias("total_salaries"),
        F.coalesce(F.col("n_projects"), F.lit(0)).cast("bigint").alias("total_projects"),
        F.coalesce(F.col("sum_budget"), F.lit(0)).cast("decimal(22,2)").alias("total_project_budget"))


@reads
def dept_summary(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """Per-department totals stored as a materialized view (with data) and
    read back from storage; base changes stay invisible until a refresh."""
    mv = MaterializedView(departments.sparkSession, "dept_summary",
                          lambda: dept_summary_query(departments, staff, projects))
    return mv.read()


DEPT_SUMMARY_SQL = """
SELECT d.dept_id, d.dept_name, COALESCE(s.n, 0) AS total_employees,
       CAST(COALESCE(s.total, 0) AS DECIMAL(20,2)) AS total_salaries,
       COALESCE(p.n, 0) AS total_projects,
       CAST(COALESCE(p.total, 0) AS DECIMAL(22,2)) AS total_project_budget
FROM departments d
LEFT JOIN (SELECT dept_id, COUNT(*) AS n, SUM(salary) AS total FROM staff GROUP BY dept_id) s
  ON s.dept_id = d.dept_id
LEFT JOIN (SELECT dept_id, COUNT(*) AS n, SUM(budget) AS total FROM projects GROUP BY dept_id) p
  ON p.dept_id = d.dept_id
"""


def _staff_totals(departments: DataFrame, staff: DataFrame) -> DataFrame:
    s = _staff_counts(staff)
    return departments.join(s, "dept_id", "left").select(
        "dept_id",
        F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("total_employees"),
        F.coalesce(F.col("sum_salary"), F.lit(0)).cast("decimal(20,2)").alias("total_salaries"))


@reads
def dept_summary_refresh_diff(departments: DataFrame, staff: DataFrame,
                              projects: DataFrame, old_hired_before: str = "2023-01-01") -> DataFrame:
    """Keyed refresh of the stored summary emitting only changed departments.

    The stored (old) snapshot stands in as the totals over staff hired before
    ``old_hired_before``; the new result covers all staff. The refresh is
    refused unless dept_id is unique in both.
    """
    from relata.operators.diff import keyed_diff
    old = _staff_totals(departments, staff.filter(F.col("hire_date") < F.lit(old_hired_before).cast("date")))
    new = _staff_totals(departments, staff)
    return keyed_diff(old, new, ["dept_id"], ["total_employees", "total_salaries"])


DEPT_SUMMARY_REFRESH_DIFF_SQL = """
WITH o AS (
  SELECT d.dept_id, COUNT(s.emp_id) AS te, CAST(COALESCE(SUM(s.salary), 0) AS DECIMAL(20,2)) AS ts
  FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id AND s.hire_date < DATE '2023-01-01'
  GROUP BY d.dept_id),
n AS (
  SELECT d.dept_id, COUNT(s.emp_id) AS te, CAST(COALESCE(SUM(s.salary), 0) AS DECIMAL(20,2)) AS ts
  FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id GROUP BY d.dept_id)
SELECT COALESCE(n.dept_id, o.dept_id) AS dept_id,
       CASE WHEN o.dept_id IS NULL THEN 'inserted' WHEN n.dept_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS change,
       o.te AS old_total_employees, n.te AS new_total_employees,
       o.ts AS old_total_salaries, n.ts AS new_total_salaries
FROM o FULL JOIN n ON o.dept_id = n.dept_id
WHERE o.dept_id IS NULL OR n.dept_id IS NULL
   OR o.te IS DISTINCT FROM n.te OR o.ts IS DISTINCT FROM n.ts
"""


def project_stats_query(projects: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    d = departments.select(F.col("dept_id").alias("_d"), "dept_name")
    counts = _staff_counts(staff).select(F.col("dept_id").alias("_c"), "n_staff")
    return (projects.join(d, projects["dept_id"] == d["_d"], "left")
            .join(counts, projects["dept_id"] == counts["_c"], "left")
            .select("project_id", "project_name", "budget", "dept_name",
                    F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("assigned_employees")))


@reads
def project_stats(projects: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Projects with their department's headcount, as a materialized view
    defined without data: unreadable until its first refresh."""
    from relata.operators.views import MaterializedViewNotPopulated
    mv = MaterializedView(projects.sparkSession, "project_stats",
                          lambda: project_stats_query(projects, departments, staff),
                          with_data=False)
    try:
        mv.read()
    except MaterializedViewNotPopulated:
        mv.refresh()
    return mv.read()


PROJECT_STATS_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name, COALESCE(c.n, 0) AS assigned_employees
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id
LEFT JOIN (SELECT dept_id, COUNT(*) AS n FROM staff GROUP BY dept_id) c ON c.dept_id = p.dept_id
"""


def _dashboard(departments: DataFrame, staff: DataFrame, projects: DataFrame,
               fanout: bool) -> DataFrame:
    s, p = _staff_counts(staff), _project_counts(projects)
    j = departments.join(s, "dept_id", "left").join(p, "dept_id", "left")
    n_s = F.coalesce(F.col("n_staff"), F.lit(0))
    n_p = F.coalesce(F.col("n_projects"), F.lit(0))
    budget = F.coalesce(F.col("sum_budget"), F.lit(0))
    if fanout:
        emp = n_s * F.greatest(n_p, F.lit(1))
        projs = n_p * F.greatest(n_s, F.lit(1))
        total = (F.greatest(n_s, F.lit(1)) * budget)
    else:
        emp, projs, total = n_s, n_p, budget
    avg = F.coalesce(round_half_up(F.try_divide(F.col("sum_salary"), F.col("n_salary")), 2),
                     F.lit(0))
    return j.select(
        "dept_id", "dept_name", "location", emp.cast("bigint").alias("employee_count"),
        avg.cast("decimal(14,2)").alias("avg_salary"), projs.cast("bigint").alias("active_projects"),
        total.cast("decimal(22,2)").alias("total_project_budget")
    ).withColumn("budget_per_employee",
                 guarded_ratio("total_project_budget", "employee_count", 2, "decimal(22,2)"))


@reads
def dept_dashboard(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """The dashboard as originally defined: staff and projects joined side by
    side, so counts and budget multiply. The multiplied figures are derived
    from per-department aggregates instead of materialising the fan-out."""
    return _dashboard(departments, staff, projects, fanout=True)


@reads
def dept_dashboard_true(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """The dashboard with staff and projects counted independently."""
    return _dashboard(departments, staff, projects, fanout=False)


DEPT_DASHBOARD_SQL = f"""
SELECT d.dept_id, d.dept_name, d.location, COUNT(s.emp_id) AS employee_count,
       CAST(COALESCE({round_div('SUM(s.salary)', 'COUNT(s.salary)', 2)}, 0) AS DECIMAL(14,2)) AS avg_salary,
       COUNT(p.project_id) AS active_projects,
       CAST(COALESCE(SUM(p.budget), 0) AS DECIMAL(22,2)) AS total_project_budget,
       CAST(CASE WHEN COUNT(s.emp_id) = 0 THEN 0
            ELSE {round_div('COALESCE(SUM(p.budget), 0)', 'COUNT(s.emp_id)', 2)} END AS DECIMAL(22,2))
         AS budget_per_employee
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id
LEFT JOIN projects p ON p.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name, d.location
"""

DEPT_DASHBOARD_TRUE_SQL = f"""
WITH s AS (SELECT dept_id, COUNT(*) AS n, SUM(salary) AS total, COUNT(salary) AS ns FROM staff GROUP BY dept_id),
p AS (SELECT dept_id, COUNT(*) AS n, SUM(budget) AS total FROM projects GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, d.location, COALESCE(s.n, 0) AS employee_count,
       CAST(COALESCE({round_div('s.total', 's.ns', 2)}, 0) AS DECIMAL(14,2)) AS avg_salary,
       COALESCE(p.n, 0) AS active_projects,
       CAST(COALESCE(p.total, 0) AS DECIMAL(22,2)) AS total_project_budget,
       CAST(CASE WHEN COALESCE(s.n, 0) = 0 THEN 0
            ELSE {round_div('COALESCE(p.total, 0)', 's.n', 2)} END AS DECIMAL(22,2)) AS budget_per_employee
FROM departments d LEFT JOIN s ON s.dept_id = d.dept_id LEFT JOIN p ON p.dept_id = d.dept_id
"""


@reads
def high_budget_projects(projects: DataFrame, departments: DataFrame) -> DataFrame:
    """Projects over 75000 with department, creation time and approval tier."""
    b = F.col("budget")
    tier = F.when(b > 150000, "Critical Review Required") \
            .when(b > 100000, "Management Approval Needed").otherwise("Standard Process")
    d = departments.select(F.col("dept_id").alias("_d"), "dept_name")
    return (projects.filter(b > Decimal("75000.00"))
            .join(d, projects["dept_id"] == d["_d"], "left")
            .select("project_id", "project_name", "budget", "dept_name", "created_date",
                    tier.alias("approval_status")))


HIGH_BUDGET_PROJECTS_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name, p.created_date,
       CASE WHEN p.budget > 150000 THEN 'Critical Review Required'
            WHEN p.budget > 100000 THEN 'Management Approval Needed' ELSE 'Standard Process' END
         AS approval_status
FROM projects p LEFT JOIN departments d ON p.dept_id = d.dept_id WHERE p.budget > 75000.00
"""


def _first_dept_id(departments: DataFrame, name: str) -> DataFrame:
    """One-row frame holding the smallest dept_id named ``name`` (or NULL)."""
    return departments.filter(F.col("dept_name") == name).agg(F.min("dept_id").alias("_x"))


@reads
def hr_row_view(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Audience view by row: staff of the first department named HR,
    published as ``hr_staff``."""
    x = _first_dept_id(departments, "HR")
    df = staff.join(F.broadcast(x), staff["dept_id"] == x["_x"]).select(
        "emp_id", full_name().alias("emp_name"), "dept_id", "salary")
    return publish_view(df, "hr_staff")


HR_ROW_VIEW_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS emp_name, dept_id, salary FROM staff
WHERE dept_id = (SELECT MIN(dept_id) FROM departments WHERE dept_name = 'HR')
"""


@reads
def finance_column_view(staff: DataFrame) -> DataFrame:
    """Audience view by column: all staff without the department column,
    published as ``finance_staff``."""
    return publish_view(staff.select("emp_id", full_name().alias("emp_name"), "salary"),
                        "finance_staff")


FINANCE_COLUMN_VIEW_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary FROM staff
"""


@reads
def check_view_option(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Writes through a checked single-department view (the first IT
    department) that the view would not show. Every staff row is offered as
    an insert; a NULL predicate rejects."""
    x = _first_dept_id(departments, "IT")
    offered = staff.crossJoin(F.broadcast(x))
    view = WritableView(columns=["emp_id", "dept_id"], predicate=F.col("dept_id") == F.col("_x"))
    return view.rejected(offered).select("emp_id", "dept_id")


CHECK_VIEW_OPTION_SQL = """
SELECT emp_id, dept_id FROM staff
WHERE NOT COALESCE(dept_id = (SELECT MIN(dept_id) FROM departments WHERE dept_name = 'IT'), FALSE)
"""


@reads
def raise_through_checked_view(staff: DataFrame) -> DataFrame:
    """Raise by 10% the salaries shown by a checked view of staff paid up to
    60,000. A change that would take its row out of the view is refused, and
    that row keeps its salary. Writes the new staff table."""
    view = WritableView(staff.columns, F.col("salary") <= 60000)
    raised = F.round(F.col("salary") * F.lit(Decimal("1.10")), 2).cast("decimal(10,2)")
    stays = view.accepted(staff).select(
        "emp_id", F.col("salary").alias("old_salary"), (raised <= 60000).alias("accepted"),
        F.when(raised <= 60000, raised).otherwise(F.col("salary")).alias("salary"))
    updated = staff.withColumn("salary", F.when(
        (F.col("salary") <= 60000) & (raised <= 60000), raised).otherwise(F.col("salary")))
    commit_table_set(staff.sparkSession, {"staff": updated}, "checked_raise")
    return stays.select("emp_id", "old_salary", "salary", "accepted")


RAISE_THROUGH_CHECKED_VIEW_SQL = """
SELECT emp_id, salary AS old_salary,
       CAST(CASE WHEN ROUND(salary * 1.10, 2) <= 60000 THEN ROUND(salary * 1.10, 2) ELSE salary END AS DECIMAL(10,2)) AS salary,
       ROUND(salary * 1.10, 2) <= 60000 AS accepted
FROM staff WHERE salary <= 60000
"""
