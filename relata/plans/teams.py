"""Totals over whole reporting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.plans.staffing import REPORTING_CLOSURE_SQL, reporting_closure
from relata.sources import reads


@reads
def manager_team_totals(staff: DataFrame) -> DataFrame:
    """Size and payroll of everyone's whole organisation: all people below
    them at any level, each once, for those who have anyone below. In a circle
    of managers each is below all others, but never below themselves."""
    below = reporting_closure(staff).join(staff.select("emp_id", "salary"), "emp_id")
    return below.groupBy(F.col("ancestor_id").alias("emp_id")).agg(
        F.count_if(F.col("depth") == 1).alias("n_direct"), F.count(F.lit(1)).alias("n_below"),
        F.max("depth").alias("levels"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast("decimal(20,2)").alias("salary_below"))


MANAGER_TEAM_TOTALS_SQL = f"""
SELECT ancestor_id AS emp_id, count(*) FILTER (depth = 1) AS n_direct, count(*) AS n_below, max(depth) AS levels,
       coalesce(sum(salary), 0) AS salary_below
FROM ({REPORTING_CLOSURE_SQL}) JOIN staff USING (emp_id) WHERE emp_id <> ancestor_id GROUP BY 1
"""
