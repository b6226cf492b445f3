"""The daily transaction report as a stored table that is kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions import calendar_day
from relata.operators.diff import keyed_diff
from relata.operators.incremental import GroupedTotals
from relata.operators.storage import materialize


def report_totals() -> GroupedTotals:
    """Completed operations by calendar day and type, with their KZT total."""
    return GroupedTotals({"day": calendar_day("created_at"), "type": F.col("type")}, ["amount_kzt"])


def store_daily_report(ledger_txns: DataFrame) -> DataFrame:
    """Compute the report's lines from a whole ledger and store them."""
    return materialize(report_totals().compute(ledger_txns.filter(F.col("status") == "completed")), "daily_report")


def refresh_daily_report(stored: DataFrame, added: DataFrame, reversed_: DataFrame) -> DataFrame:
    """Bring stored lines up to date from the ledger rows completed since and
    from those reversed since. The new lines are stored beside the old ones.

    Returns the lines in which the count, total or average differs, with
    ``change`` 'inserted', 'deleted' or 'changed' and the old figures."""
    fresh = materialize(report_totals().refreshed(stored, added, reversed_), "daily_report")

    def report(lines: DataFrame) -> DataFrame:
        total = F.col("amount_kzt").cast("decimal(28,2)")
        return lines.select("day", "type", F.col("n_rows").alias("ops"), total.alias("total_kzt"),
                            F.try_divide(total, F.col("n_amount_kzt")).cast("double").alias("avg_kzt"))

    return keyed_diff(report(stored), report(fresh), ["day", "type"], ["ops", "total_kzt", "avg_kzt"]).select(
        "day", "type", "change", "old_ops", F.col("new_ops").alias("ops"), "old_total_kzt",
        F.col("new_total_kzt").alias("total_kzt"), F.col("new_avg_kzt").alias("avg_kzt"))
