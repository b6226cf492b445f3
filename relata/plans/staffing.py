"""Org and staffing queries: filters, joins, aggregates, subqueries, windows,
set operations and formatted fields over staff, departments, projects and
assignments.

Conventions: a person's name is first_name, one space, last_name as stored;
NULL keys never join; averages divide the exact decimal sum by the count and
round half away from zero; string comparisons are exact.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions import completed_years, exact_avg, full_name, round_half_up
from relata.plans.oracle import round_div
from relata.sources import reads

FULL = "first_name || ' ' || last_name"


def _with_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff with ``department``: the dept_name of their dept_id, else NULL."""
    d = departments.select("dept_id", F.col("dept_name").alias("department"))
    return staff.join(d, "dept_id", "left")


# ---------------------------------------------------------------- filters

@reads
def staff_hired_after_2020(staff: DataFrame) -> DataFrame:
    """Staff hired strictly after 2020-01-01."""
    return staff.filter(F.col("hire_date") > F.lit(dt.date(2020, 1, 1))) \
                .select("emp_id", full_name().alias("full_name"), "hire_date")


STAFF_HIRED_AFTER_2020_SQL = f"""
SELECT emp_id, {FULL} AS full_name, hire_date FROM staff WHERE hire_date > DATE '2020-01-01'
"""


@reads
def staff_salary_between(staff: DataFrame) -> DataFrame:
    """Staff with 60000 <= salary <= 70000."""
    return staff.filter(F.col("salary").between(Decimal("60000"), Decimal("70000"))) \
                .select("emp_id", full_name().alias("full_name"), "salary")


STAFF_SALARY_BETWEEN_SQL = f"""
SELECT emp_id, {FULL} AS full_name, salary FROM staff WHERE salary BETWEEN 60000 AND 70000
"""


@reads
def staff_last_name_prefix(staff: DataFrame) -> DataFrame:
    """Staff whose last name starts with an upper-case S or J (case-sensitive
    prefix match, pushed to the Parquet scan)."""
    ln = F.col("last_name")
    return staff.filter(ln.startswith("S") | ln.startswith("J")) \
                .select("emp_id", full_name().alias("full_name"), "last_name")


STAFF_LAST_NAME_PREFIX_SQL = f"""
SELECT emp_id, {FULL} AS full_name, last_name FROM staff
WHERE starts_with(last_name, 'S') OR starts_with(last_name, 'J')
"""


@reads
def it_staff_with_manager(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff of departments named exactly IT who have a manager."""
    it = departments.filter(F.col("dept_name") == "IT").select("dept_id", "dept_name")
    return (staff.filter(F.col("manager_id").isNotNull()).join(it, "dept_id")
                 .select("emp_id", full_name().alias("full_name"), "manager_id",
                         F.col("dept_name").alias("department")))


IT_STAFF_WITH_MANAGER_SQL = f"""
SELECT s.emp_id, {FULL} AS full_name, s.manager_id, d.dept_name AS department
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
WHERE s.manager_id IS NOT NULL AND d.dept_name = 'IT'
"""


# ---------------------------------------------------------------- joins

@reads
def staff_dept_inner_join(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner equi-join of staff with their department (``USING dept_id``;
    the condition and natural-join spellings give the same rows)."""
    return staff.join(departments, "dept_id", "inner").select(
        "emp_id", full_name().alias("emp_name"), "dept_id", "dept_name", "location")


def staff_dept_inner_join_spellings(staff: DataFrame, departments: DataFrame) -> list[DataFrame]:
    """The same join by condition, by shared column and by natural join."""
    cols = ["emp_id", "emp_name", "dept_id", "dept_name", "location"]
    s = staff.withColumn("emp_name", full_name())
    on_cond = s.alias("s").join(departments.alias("d"), F.col("s.dept_id") == F.col("d.dept_id")) \
               .select("s.emp_id", "s.emp_name", "s.dept_id", "d.dept_name", "d.location")
    using = s.join(departments, ["dept_id"]).select(*cols)
    shared = [c for c in s.columns if c in departments.columns]
    natural = s.join(departments, shared).select(*cols)
    return [on_cond.select(*cols), using, natural]


STAFF_DEPT_INNER_JOIN_SQL = f"""
SELECT s.emp_id, {FULL} AS emp_name, s.dept_id, d.dept_name, d.location
FROM staff s JOIN departments d ON s.dept_id = d.dept_id
"""


@reads
def staff_dept_orphans(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Unmatched rows of both sides, labelled by the side lacking a partner."""
    lonely_staff = staff.join(departments.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("Employee without department").alias("record_status"), "emp_id",
        full_name().alias("emp_name"), F.lit(None).cast("bigint").alias("dept_id"),
        F.lit(None).cast("string").alias("dept_name"))
    empty_depts = departments.join(staff.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("Department without employees").alias("record_status"),
        F.lit(None).cast("bigint").alias("emp_id"), F.lit(None).cast("string").alias("emp_name"),
        "dept_id", "dept_name")
    return lonely_staff.unionByName(empty_depts)


STAFF_DEPT_ORPHANS_SQL = f"""
SELECT 'Employee without department' AS record_status, s.emp_id, {FULL} AS emp_name,
       CAST(NULL AS BIGINT) AS dept_id, CAST(NULL AS VARCHAR) AS dept_name
FROM staff s WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
UNION ALL
SELECT 'Department without employees', NULL, NULL, d.dept_id, d.dept_name
FROM departments d WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
"""


@reads
def staff_without_dept(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff whose department is NULL or unknown (anti join)."""
    return staff.join(departments.select("dept_id"), "dept_id", "left_anti").select(
        "emp_id", full_name().alias("emp_name"), F.lit(None).cast("string").alias("dept_name"))


STAFF_WITHOUT_DEPT_SQL = f"""
SELECT s.emp_id, {FULL} AS emp_name, CAST(NULL AS VARCHAR) AS dept_name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
"""


@reads
def depts_without_staff(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Departments no staff row points to."""
    return departments.join(staff.select("dept_id"), "dept_id", "left_anti") \
                      .select("dept_id", "dept_name")


DEPTS_WITHOUT_STAFF_SQL = """
SELECT d.dept_id, d.dept_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dept_id = d.dept_id)
"""


@reads
def dept_colleague_pairs(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Each unordered pair of colleagues of one existing department once.

    An equi-join on dept_id with the residual ``emp_id1 < emp_id2``; the
    output is quadratic in department size by definition. Adaptive skew-join
    handling splits the partitions of large departments.
    """
    people = staff.filter(F.col("dept_id").isNotNull()).select(
        "emp_id", "dept_id", full_name().alias("name"))
    a = people.join(departments.select("dept_id", "dept_name"), "dept_id").alias("a")
    b = people.alias("b")
    return a.join(b, (F.col("a.dept_id") == F.col("b.dept_id")) &
                  (F.col("a.emp_id") < F.col("b.emp_id"))).select(
        F.col("a.emp_id").alias("emp_id1"), F.col("b.emp_id").alias("emp_id2"),
        F.col("a.name").alias("employee1"), F.col("b.name").alias("employee2"),
        F.col("a.dept_name").alias("dept_name"))


DEPT_COLLEAGUE_PAIRS_SQL = """
SELECT a.emp_id AS emp_id1, b.emp_id AS emp_id2,
       a.first_name || ' ' || a.last_name AS employee1,
       b.first_name || ' ' || b.last_name AS employee2, d.dept_name
FROM staff a JOIN staff b ON a.dept_id = b.dept_id AND a.emp_id < b.emp_id
JOIN departments d ON d.dept_id = a.dept_id
"""


@reads
def dept_staff_projects_fanout(departments: DataFrame, staff: DataFrame,
                               projects: DataFrame) -> DataFrame:
    """Two left joins from each department, to its staff and to its projects;
    children multiply (staff x projects per department)."""
    s = staff.select("dept_id", "emp_id", full_name().alias("emp_name"), "salary")
    p = projects.select("dept_id", "project_id", "project_name", "budget")
    return (departments.select("dept_id", "dept_name")
            .join(s, "dept_id", "left").join(p, "dept_id", "left")
            .select("dept_id", "dept_name", "emp_id", "emp_name", "salary",
                    "project_id", "project_name", "budget"))


DEPT_STAFF_PROJECTS_FANOUT_SQL = """
SELECT d.dept_id, d.dept_name, s.emp_id, s.first_name || ' ' || s.last_name AS emp_name,
       s.salary, p.project_id, p.project_name, p.budget
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id
LEFT JOIN projects p ON p.dept_id = d.dept_id
"""


@reads
def staff_dept_projects_join(staff: DataFrame, departments: DataFrame,
                             projects: DataFrame) -> DataFrame:
    """Three-table inner join on dept_id: each staff member with each project
    of their (existing) department. The USING, ON and NATURAL spellings give
    the same rows, dept_id being the only column the three tables share.
    Projects are joined to the small department table first, so the
    staff-side join is one equi-join on dept_id."""
    dp = departments.select("dept_id", "dept_name").join(
        projects.select("dept_id", "project_id", "project_name"), "dept_id")
    return staff.select("emp_id", full_name().alias("emp_name"), "dept_id").join(dp, "dept_id").select(
        "emp_id", "emp_name", "dept_id", "dept_name", "project_id", "project_name")


def staff_dept_projects_join_spellings(staff: DataFrame, departments: DataFrame,
                                       projects: DataFrame) -> list[DataFrame]:
    """USING, ON and NATURAL spellings of the three-table join."""
    cols = ["emp_id", "emp_name", "dept_id", "dept_name", "project_id", "project_name"]
    s = staff.select("emp_id", full_name().alias("emp_name"), "dept_id")
    d = departments.select("dept_id", "dept_name")
    p = projects.select("dept_id", "project_id", "project_name")
    using = s.join(d, ["dept_id"]).join(p, ["dept_id"]).select(*cols)
    on = (s.alias("s").join(d.alias("d"), F.col("s.dept_id") == F.col("d.dept_id"))
          .join(p.alias("p"), F.col("p.dept_id") == F.col("d.dept_id"))
          .select("s.emp_id", "s.emp_name", "s.dept_id", "d.dept_name", "p.project_id", "p.project_name"))
    shared_sd = [c for c in s.columns if c in d.columns]
    sd = s.join(d, shared_sd)
    natural = sd.join(p, [c for c in sd.columns if c in p.columns]).select(*cols)
    return [using, on, natural]


STAFF_DEPT_PROJECTS_JOIN_SQL = """
SELECT s.emp_id, s.first_name || ' ' || s.last_name AS emp_name, s.dept_id, d.dept_name,
       p.project_id, p.project_name
FROM staff s JOIN departments d USING (dept_id) JOIN projects p USING (dept_id)
"""


@reads
def dept_project_cross(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Every (department, project) combination: an explicit Cartesian product,
    whose size is the product of the two tables by definition."""
    return departments.select("dept_id", "dept_name").crossJoin(
        projects.select("project_id", "project_name"))


def dept_project_cross_spellings(departments: DataFrame, projects: DataFrame) -> list[DataFrame]:
    """CROSS JOIN, comma list and ON TRUE spellings of the same product."""
    spark = departments.sparkSession
    departments.createOrReplaceTempView("_cross_d")
    projects.createOrReplaceTempView("_cross_p")
    cols = "d.dept_id, d.dept_name, p.project_id, p.project_name"
    return [spark.sql(f"SELECT {cols} FROM _cross_d d CROSS JOIN _cross_p p"),
            spark.sql(f"SELECT {cols} FROM _cross_d d, _cross_p p"),
            spark.sql(f"SELECT {cols} FROM _cross_d d JOIN _cross_p p ON TRUE")]


DEPT_PROJECT_CROSS_SQL = """
SELECT d.dept_id, d.dept_name, p.project_id, p.project_name FROM departments d CROSS JOIN projects p
"""


@reads
def outer_join_filter_on(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """All staff; the department name only when it is in Building A (the
    filter sits inside the outer join condition, so no staff row is lost)."""
    d = departments.filter(F.col("location") == "Building A").select(
        F.col("dept_id").alias("_d"), "dept_name")
    return staff.join(d, staff["dept_id"] == d["_d"], "left").select(
        "emp_id", full_name().alias("emp_name"), "dept_name", "salary")


OUTER_JOIN_FILTER_ON_SQL = f"""
SELECT s.emp_id, {FULL} AS emp_name, d.dept_name, s.salary
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id AND d.location = 'Building A'
"""


@reads
def outer_join_filter_where(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff of Building A departments: the same filter after the outer
    join drops unmatched staff, so the plan becomes an inner join."""
    j = staff.join(departments.select("dept_id", "dept_name", "location"), "dept_id", "left")
    return j.filter(F.col("location") == "Building A").select(
        "emp_id", full_name().alias("emp_name"), "dept_name", "salary")


OUTER_JOIN_FILTER_WHERE_SQL = f"""
SELECT s.emp_id, {FULL} AS emp_name, d.dept_name, s.salary
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id WHERE d.location = 'Building A'
"""


@reads
def staff_dept_full_union(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """A full join imitated as the duplicate-removing union of a left and a
    right join; equal output rows collapse."""
    s = staff.select(full_name().alias("emp_name"), F.col("dept_id").alias("emp_dept"))
    d = departments.select(F.col("dept_id").alias("dept_dept"), "dept_name")
    on = s["emp_dept"] == d["dept_dept"]
    cols = ["emp_name", "emp_dept", "dept_dept", "dept_name"]
    left = s.join(d, on, "left").select(*cols)
    right = s.join(d, on, "right").select(*cols)
    return left.union(right).distinct()


STAFF_DEPT_FULL_UNION_SQL = """
SELECT s.first_name || ' ' || s.last_name AS emp_name, s.dept_id AS emp_dept,
       d.dept_id AS dept_dept, d.dept_name
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
UNION
SELECT s.first_name || ' ' || s.last_name, s.dept_id, d.dept_id, d.dept_name
FROM staff s RIGHT JOIN departments d ON s.dept_id = d.dept_id
"""


@reads
def dept_project_full_join(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Full outer join of departments and projects on dept_id."""
    d = departments.select("dept_id", "dept_name")
    p = projects.select(F.col("dept_id").alias("_pd"), "project_id", "project_name")
    return d.join(p, d["dept_id"] == p["_pd"], "full").select(
        "dept_id", "dept_name", "project_id", "project_name")


DEPT_PROJECT_FULL_JOIN_SQL = """
SELECT d.dept_id, d.dept_name, p.project_id, p.project_name
FROM departments d FULL JOIN projects p ON d.dept_id = p.dept_id
"""


@reads
def manager_chain(staff: DataFrame) -> DataFrame:
    """Each person with their manager's and their manager's manager's name
    (two aliased left self-joins)."""
    e = staff.select("emp_id", "manager_id", full_name().alias("employee"))
    m = staff.select(F.col("emp_id").alias("_m"), F.col("manager_id").alias("_mm"),
                     full_name().alias("manager"))
    t = staff.select(F.col("emp_id").alias("_t"), full_name().alias("top_manager"))
    return (e.join(m, e["manager_id"] == m["_m"], "left")
             .join(t, F.col("_mm") == t["_t"], "left")
             .select("emp_id", "employee", "manager", "top_manager"))


MANAGER_CHAIN_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee,
       m.first_name || ' ' || m.last_name AS manager,
       t.first_name || ' ' || t.last_name AS top_manager
FROM staff e LEFT JOIN staff m ON e.manager_id = m.emp_id
LEFT JOIN staff t ON m.manager_id = t.emp_id
"""


@reads
def reporting_closure(staff: DataFrame) -> DataFrame:
    """Every (person, manager above them) with the number of levels between,
    following manager_id upward to the top; unknown managers end the walk."""
    from relata.operators.hierarchy import transitive_closure
    known = staff.select(F.col("emp_id").alias("_known"))
    edges = staff.filter(F.col("manager_id").isNotNull()) \
                 .join(known, F.col("manager_id") == F.col("_known"), "left_semi") \
                 .select(F.col("emp_id").alias("child"), F.col("manager_id").alias("parent"))
    closure = transitive_closure(edges)
    return closure.select(F.col("node").alias("emp_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("depth").cast("int"))


REPORTING_CLOSURE_SQL = """
WITH RECURSIVE up(emp_id, ancestor_id, depth) AS (
  SELECT s.emp_id, s.manager_id, 1 FROM staff s JOIN staff m ON s.manager_id = m.emp_id
  UNION ALL
  SELECT u.emp_id, m.manager_id, u.depth + 1 FROM up u
  JOIN staff m ON m.emp_id = u.ancestor_id JOIN staff a ON a.emp_id = m.manager_id
  WHERE u.depth < 10000
)
SELECT emp_id, ancestor_id, CAST(MIN(depth) AS INTEGER) AS depth FROM up GROUP BY emp_id, ancestor_id
"""


# ---------------------------------------------------------------- aggregates

@reads
def avg_salary_by_department(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Average salary per department name; NULL department is one group and
    departments sharing a name merge."""
    return (_with_department(staff, departments).groupBy("department")
            .agg(exact_avg("salary", 6, "decimal(14,6)").alias("avg_salary")))


AVG_SALARY_BY_DEPARTMENT_SQL = f"""
SELECT d.dept_name AS department,
       CAST({round_div('SUM(s.salary)', 'COUNT(s.salary)', 6)} AS DECIMAL(14,6)) AS avg_salary
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id GROUP BY d.dept_name
"""


@reads
def salary_extremes(staff: DataFrame) -> DataFrame:
    """Highest, lowest and total salary: always exactly one row."""
    return staff.agg(F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"),
                     F.sum("salary").cast("decimal(20,2)").alias("total_payroll"))


SALARY_EXTREMES_SQL = """
SELECT MAX(salary) AS max_salary, MIN(salary) AS min_salary,
       CAST(SUM(salary) AS DECIMAL(20,2)) AS total_payroll FROM staff
"""


@reads
def project_hours(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Total hours per project, 0 without assignments. Assignments are summed
    per project first, then joined (aggregate before join)."""
    hours = assignments.groupBy("project_id").agg(F.sum("hours_worked").alias("h"))
    return projects.join(hours, "project_id", "left").select(
        "project_id", "project_name",
        F.coalesce(F.col("h"), F.lit(0)).cast("decimal(15,1)").alias("total_hours"))


PROJECT_HOURS_SQL = """
SELECT p.project_id, p.project_name,
       CAST(COALESCE(SUM(a.hours_worked), 0) AS DECIMAL(15,1)) AS total_hours
FROM projects p LEFT JOIN assignments a ON a.project_id = p.project_id
GROUP BY p.project_id, p.project_name
"""


def _staff_counts(staff: DataFrame) -> DataFrame:
    return staff.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_staff"), F.sum("salary").alias("sum_salary"),
        F.count("salary").alias("n_salary"), F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"))


def _project_counts(projects: DataFrame) -> DataFrame:
    return projects.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("budget").alias("sum_budget"))


@reads
def dept_headcount(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff count per department, 0 for empty departments."""
    return departments.join(_staff_counts(staff), "dept_id", "left").select(
        "dept_id", "dept_name",
        F.coalesce(F.col("n_staff"), F.lit(0)).cast("bigint").alias("employee_count"))


DEPT_HEADCOUNT_SQL = """
SELECT d.dept_id, d.dept_name, COUNT(s.emp_id) AS employee_count
FROM departments d LEFT JOIN staff s ON s.dept_id = d.dept_id GROUP BY d.dept_id, d.dept_name
"""


@reads
def dept_names_with_several_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Department names (NULL as one group) with more than one staff row."""
    return (_with_department(staff, departments).groupBy("department")
            .agg(F.count(F.lit(1)).alias("num_employees"))
            .filter(F.col("num_employees") > 1))


DEPT_NAMES_WITH_SEVERAL_STAFF_SQL = """
SELECT d.dept_name AS department, COUNT(*) AS num_employees
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
GROUP BY d.dept_name HAVING COUNT(*) > 1
"""


@reads
def projects_over_150_hours(projects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Projects whose assignments total over 150 hours, with the exact number
    of distinct people assigned."""
    per = (assignments.join(projects.select("project_id"), "project_id", "left_semi")
           .groupBy("project_id")
           .agg(F.sum("hours_worked").alias("total_hours"),
                F.count_distinct("employee_id").alias("num_employees_assigned"))
           .filter(F.col("total_hours") > Decimal("150.0")))
    return per.join(projects.select("project_id", "project_name"), "project_id").select(
        "project_id", "project_name", F.col("total_hours").cast("decimal(15,1)"),
        "num_employees_assigned")


PROJECTS_OVER_150_HOURS_SQL = """
SELECT p.project_id, p.project_name, CAST(SUM(a.hours_worked) AS DECIMAL(15,1)) AS total_hours,
       COUNT(DISTINCT a.employee_id) AS num_employees_assigned
FROM projects p JOIN assignments a ON a.project_id = p.project_id
GROUP BY p.project_id, p.project_name HAVING SUM(a.hours_worked) > 150.0
"""


@reads
def dept_avg_salary_above(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Departments whose unrounded staff average salary exceeds 50000."""
    avg = F.try_divide(F.col("sum_salary"), F.col("n_salary"))
    return (departments.join(_staff_counts(staff), "dept_id")
            .filter(avg > 50000)
            .select("dept_name", round_half_up(avg, 6, "decimal(14,6)").alias("avg_salary")))


DEPT_AVG_SALARY_ABOVE_SQL = f"""
SELECT d.dept_name, CAST({round_div('SUM(s.salary)', 'COUNT(s.salary)', 6)} AS DECIMAL(14,6)) AS avg_salary
FROM departments d JOIN staff s ON s.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
HAVING COUNT(s.salary) > 0 AND SUM(s.salary) > 50000 * COUNT(s.salary)
"""


# ---------------------------------------------------------------- windows

@reads
def salary_rank_in_dept(staff: DataFrame, departments: DataFrame,
                        assignments: DataFrame) -> DataFrame:
    """Staff joined to their assignments (a person with k assignments fills k
    rows), with their average hours and their salary rank with gaps within
    the department value, salary descending with NULLs first.

    The rank is computed without a window over a whole department: rows are
    counted per (department, salary), and the rank of a salary is one plus
    the rows ranked before it, summed over range partitions of (department,
    salary) with per-range offsets. A large department is therefore spread
    over several tasks instead of sorting in one.
    """
    per_person = assignments.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("hours_worked").alias("h"),
        F.count("hours_worked").alias("nh"))
    people = _with_department(staff, departments).join(
        per_person, staff["emp_id"] == per_person["employee_id"], "left").select(
        "emp_id", full_name().alias("full_name"), "department", "salary",
        F.greatest(F.coalesce(F.col("n_rows"), F.lit(0)), F.lit(1)).alias("n_rows"),
        round_half_up(F.try_divide(F.col("h"), F.col("nh")), 2, "decimal(9,2)")
        .alias("avg_hours_worked"))
    from relata.operators.ids import weight_before
    per_salary = people.groupBy("department", "salary").agg(F.sum("n_rows").alias("c"))
    before = weight_before(per_salary, ["department"], "salary", "c", "_before",
                           descending=True, nulls_first=True)
    ranks = before.select(F.col("department").alias("_r_dep"), F.col("salary").alias("_r_sal"),
                          (F.col("_before") + 1).cast("int").alias("dept_salary_rank"))
    ranked = people.join(ranks, F.col("department").eqNullSafe(F.col("_r_dep")) &
                         F.col("salary").eqNullSafe(F.col("_r_sal")))
    # One output row per joined assignment row.
    return ranked.select(
        "emp_id", "full_name", "department", "avg_hours_worked", "dept_salary_rank",
        F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))).alias("_copy")
    ).drop("_copy")


SALARY_RANK_IN_DEPT_SQL = f"""
WITH per AS (
  SELECT employee_id, SUM(hours_worked) AS h, COUNT(hours_worked) AS nh FROM assignments GROUP BY employee_id
)
SELECT s.emp_id, {FULL} AS full_name, d.dept_name AS department,
       CAST({round_div('per.h', 'per.nh', 2, 1)} AS DECIMAL(9,2)) AS avg_hours_worked,
       CAST(RANK() OVER (PARTITION BY d.dept_name ORDER BY s.salary DESC NULLS FIRST) AS INTEGER)
         AS dept_salary_rank
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
LEFT JOIN assignments a ON a.employee_id = s.emp_id
LEFT JOIN per ON per.employee_id = s.emp_id
"""


@reads
def top_earner_per_dept(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: headcount, exact average, the top earner(s) found
    by joining the group statistics back on (department, max salary), and the
    average compared with 50000."""
    people = _with_department(staff, departments)
    stats = people.groupBy("department").agg(
        F.count(F.lit(1)).alias("num_employees"),
        exact_avg("salary", 6, "decimal(14,6)").alias("avg_salary"),
        F.max("salary").alias("max_salary"))
    top = people.select(F.col("department").alias("_dep"), F.col("salary").alias("_sal"),
                        F.col("emp_id").alias("top_emp_id"),
                        full_name().alias("highest_paid_employee"))
    j = stats.join(top, (stats["department"] == top["_dep"]) &
                   (stats["max_salary"] == top["_sal"]), "left")
    fifty = F.lit(Decimal("50000")).cast("decimal(14,6)")
    return j.select("department", "num_employees", "avg_salary", "top_emp_id",
                    "highest_paid_employee",
                    F.greatest("avg_salary", fifty).cast("decimal(14,6)").alias("greatest_avg_vs_50000"),
                    F.least("avg_salary", fifty).cast("decimal(14,6)").alias("least_avg_vs_50000"))


TOP_EARNER_PER_DEPT_SQL = f"""
WITH p AS (SELECT s.*, d.dept_name AS department FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id),
st AS (
  SELECT department, COUNT(*) AS num_employees,
         CAST({round_div('SUM(salary)', 'COUNT(salary)', 6)} AS DECIMAL(14,6)) AS avg_salary,
         MAX(salary) AS max_salary
  FROM p GROUP BY department
)
SELECT st.department, st.num_employees, st.avg_salary, p.emp_id AS top_emp_id,
       p.first_name || ' ' || p.last_name AS highest_paid_employee,
       CAST(GREATEST(st.avg_salary, 50000) AS DECIMAL(14,6)) AS greatest_avg_vs_50000,
       CAST(LEAST(st.avg_salary, 50000) AS DECIMAL(14,6)) AS least_avg_vs_50000
FROM st LEFT JOIN p ON p.department = st.department AND p.salary = st.max_salary
"""


# ---------------------------------------------------------------- subqueries

@reads
def staff_with_assignments(staff: DataFrame, assignments: DataFrame) -> DataFrame:
    """EXISTS as a semi join: staff with at least one assignment, once."""
    a = assignments.select(F.col("employee_id").alias("emp_id"))
    return staff.join(a, "emp_id", "left_semi").select("emp_id", full_name().alias("full_name"))


STAFF_WITH_ASSIGNMENTS_SQL = f"""
SELECT emp_id, {FULL} AS full_name FROM staff s
WHERE EXISTS (SELECT 1 FROM assignments a WHERE a.employee_id = s.emp_id)
"""


@reads
def staff_on_active_projects(staff: DataFrame, assignments: DataFrame,
                             projects: DataFrame) -> DataFrame:
    """IN over a joined, filtered subquery: staff on an Active project."""
    active = projects.filter(F.col("status") == "Active").select("project_id")
    on_active = assignments.join(active, "project_id", "left_semi") \
                           .select(F.col("employee_id").alias("emp_id"))
    return staff.join(on_active, "emp_id", "left_semi").select(
        "emp_id", full_name().alias("full_name"))


STAFF_ON_ACTIVE_PROJECTS_SQL = f"""
SELECT emp_id, {FULL} AS full_name FROM staff
WHERE emp_id IN (SELECT a.employee_id FROM assignments a JOIN projects p ON a.project_id = p.project_id
                 WHERE p.status = 'Active')
"""


@reads
def salary_above_any(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """``salary > ANY (Sales salaries)``, i.e. above their minimum; an empty
    set keeps no rows. The subquery is a one-row aggregate joined to every
    row, so it broadcasts with a fixed size."""
    sales = departments.filter(F.col("dept_name") == "Sales").select("dept_id")
    floor = staff.join(sales, "dept_id", "left_semi").agg(F.min("salary").alias("_floor"))
    return staff.crossJoin(F.broadcast(floor)).filter(F.col("salary") > F.col("_floor")) \
                .select("emp_id", full_name().alias("full_name"), "salary")


SALARY_ABOVE_ANY_SQL = f"""
SELECT emp_id, {FULL} AS full_name, salary FROM staff
WHERE salary > ANY (SELECT s.salary FROM staff s JOIN departments d ON s.dept_id = d.dept_id
                    WHERE d.dept_name = 'Sales' AND s.salary IS NOT NULL)
"""


@reads
def multi_project_dept_staff(staff: DataFrame, departments: DataFrame,
                             projects: DataFrame) -> DataFrame:
    """IN over GROUP BY ... HAVING: staff of departments with more than one
    project."""
    busy = projects.filter(F.col("dept_id").isNotNull()).groupBy("dept_id") \
                   .count().filter(F.col("count") > 1).select("dept_id")
    d = departments.join(busy, "dept_id", "left_semi").select("dept_id", "dept_name")
    return staff.join(d, "dept_id").select("emp_id", full_name().alias("emp_name"), "dept_name")


MULTI_PROJECT_DEPT_STAFF_SQL = f"""
SELECT s.emp_id, {FULL} AS emp_name, d.dept_name FROM staff s JOIN departments d ON s.dept_id = d.dept_id
WHERE s.dept_id IN (SELECT dept_id FROM projects WHERE dept_id IS NOT NULL GROUP BY dept_id HAVING COUNT(*) > 1)
"""


@reads
def distinct_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct names of departments that have staff."""
    return departments.join(staff.select("dept_id"), "dept_id", "left_semi") \
                      .select(F.col("dept_name").alias("department")).distinct()


DISTINCT_DEPARTMENTS_SQL = """
SELECT DISTINCT d.dept_name AS department FROM staff s JOIN departments d ON s.dept_id = d.dept_id
"""


# ---------------------------------------------------------------- set operations

@reads
def staff_id_set_ops(staff: DataFrame, departments: DataFrame,
                     assignments: DataFrame) -> DataFrame:
    """UNION, INTERSECT and EXCEPT, all duplicate-removing, tagged by set."""
    rows = staff.select("emp_id", full_name().alias("full_name"), "salary")
    high = staff.filter(F.col("salary") > 65000).select("emp_id", full_name().alias("full_name"), "salary")
    recent = staff.filter(F.col("hire_date") > F.lit(dt.date(2020, 1, 1))) \
                  .select("emp_id", full_name().alias("full_name"), "salary")
    it = staff.join(departments.filter(F.col("dept_name") == "IT").select("dept_id"),
                    "dept_id", "left_semi").select("emp_id", full_name().alias("full_name"), "salary")
    busy = staff.join(assignments.select(F.col("employee_id").alias("emp_id")), "emp_id",
                      "left_semi").select("emp_id", full_name().alias("full_name"), "salary")
    return (high.union(recent).distinct().withColumn("set_name", F.lit("union"))
            .unionByName(it.intersect(high).withColumn("set_name", F.lit("intersect")))
            .unionByName(rows.subtract(busy).withColumn("set_name", F.lit("except")))
            .select("set_name", "emp_id", "full_name", "salary"))


STAFF_ID_SET_OPS_SQL = f"""
SELECT 'union' AS set_name, * FROM (
  SELECT emp_id, {FULL} AS full_name, salary FROM staff WHERE salary > 65000
  UNION SELECT emp_id, {FULL}, salary FROM staff WHERE hire_date > DATE '2020-01-01')
UNION ALL
SELECT 'intersect', * FROM (
  SELECT s.emp_id, s.first_name || ' ' || s.last_name, s.salary FROM staff s JOIN departments d
    ON s.dept_id = d.dept_id WHERE d.dept_name = 'IT'
  INTERSECT SELECT emp_id, {FULL}, salary FROM staff WHERE salary > 65000)
UNION ALL
SELECT 'except', * FROM (
  SELECT emp_id, {FULL}, salary FROM staff
  EXCEPT SELECT s.emp_id, s.first_name || ' ' || s.last_name, s.salary FROM staff s
    JOIN assignments a ON a.employee_id = s.emp_id)
"""


# ---------------------------------------------------------------- scalar expressions

@reads
def staff_name_formats(staff: DataFrame) -> DataFrame:
    """Concatenation, upper case, length, substring and NULL fallbacks."""
    email = F.col("email")
    return staff.select(
        "emp_id", full_name().alias("full_name"), F.upper(full_name()).alias("name_upper"),
        F.length("last_name").cast("int").alias("last_name_length"),
        F.substring(F.coalesce(email, F.lit("")), 1, 3).alias("email_first3"),
        F.coalesce(email, F.lit("No email provided")).alias("email_display"))


STAFF_NAME_FORMATS_SQL = f"""
SELECT emp_id, {FULL} AS full_name, upper({FULL}) AS name_upper,
       CAST(length(last_name) AS INTEGER) AS last_name_length,
       substring(COALESCE(email, ''), 1, 3) AS email_first3,
       COALESCE(email, 'No email provided') AS email_display FROM staff
"""


@reads
def project_labels(projects: DataFrame) -> DataFrame:
    """A text label per project; NULL parts print as empty strings."""
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))
    return projects.select("project_id", F.concat(
        F.lit("Project: "), part("project_name"), F.lit(" - Budget: $"), part("budget"),
        F.lit(" - Status: "), part("status")).alias("project_label"))


PROJECT_LABELS_SQL = """
SELECT project_id, 'Project: ' || COALESCE(project_name, '') || ' - Budget: $'
       || COALESCE(CAST(budget AS VARCHAR), '') || ' - Status: ' || COALESCE(status, '') AS project_label
FROM projects
"""


@reads
def staff_tenure_years(staff: DataFrame, as_of: str = "2024-04-01") -> DataFrame:
    """Completed years of service at ``as_of``."""
    return staff.select("emp_id", full_name().alias("full_name"), "hire_date",
                        completed_years("hire_date", as_of).alias("years_with_company"))


STAFF_TENURE_YEARS_SQL = f"""
SELECT emp_id, {FULL} AS full_name, hire_date,
       CAST(2024 - year(hire_date) - CASE WHEN month(hire_date) > 4
            OR (month(hire_date) = 4 AND day(hire_date) > 1) THEN 1 ELSE 0 END AS INTEGER)
         AS years_with_company FROM staff
"""


@reads
def annual_salary_and_raise(staff: DataFrame) -> DataFrame:
    """Exact decimal salary arithmetic; Decimal literals keep it decimal."""
    sal = F.col("salary")
    twelve = F.lit(Decimal("12"))
    annual = (sal * twelve).cast("decimal(13,2)")
    return staff.select(
        "emp_id", full_name().alias("full_name"), sal.alias("monthly_salary_base"),
        annual.alias("annual_salary"),
        round_half_up(annual / twelve, 2, "decimal(13,2)").alias("monthly_salary_rounded"),
        round_half_up(sal * F.lit(Decimal("0.10")) * twelve, 2, "decimal(15,2)")
        .alias("annual_10pct_raise_amount"))


ANNUAL_SALARY_AND_RAISE_SQL = f"""
SELECT emp_id, {FULL} AS full_name, salary AS monthly_salary_base,
       CAST(salary * 12 AS DECIMAL(13,2)) AS annual_salary,
       CAST(salary AS DECIMAL(13,2)) AS monthly_salary_rounded,
       CAST(ROUND(salary * 1.20, 2) AS DECIMAL(15,2)) AS annual_10pct_raise_amount FROM staff
"""


@reads
def project_budget_bands(projects: DataFrame) -> DataFrame:
    """Searched CASE into Large, Medium or Small; NULL falls to Small."""
    b = F.col("budget")
    band = F.when(b > 150000, "Large").when(b.between(100000, 150000), "Medium") \
            .otherwise("Small")
    return projects.select("project_id", "project_name", "budget", band.alias("budget_category"))


PROJECT_BUDGET_BANDS_SQL = """
SELECT project_id, project_name, budget,
       CASE WHEN budget > 150000 THEN 'Large' WHEN budget BETWEEN 100000 AND 150000 THEN 'Medium'
            ELSE 'Small' END AS budget_category FROM projects
"""
