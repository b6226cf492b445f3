"""Audit trail rows for transfer and payroll decisions: one row per outcome,
with actor, address and a JSON payload, in the audit_entries layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["log_id", "table_name", "record_id", "action", "old_values", "new_values",
                 "changed_by", "changed_at", "ip_address"]


def payroll_audit_rows(outcomes: DataFrame) -> DataFrame:
    """'paid' and 'employee_not_found' rows holding the item JSON; log_id is
    left NULL until numbered by :func:`number_audit_rows`."""
    rows = outcomes.filter(F.col("outcome").isin("paid", "employee_not_found"))
    return rows.select(
        F.lit(None).cast("bigint").alias("log_id"), F.lit("salary").alias("table_name"),
        F.lit(None).cast("bigint").alias("record_id"), F.col("outcome").alias("action"),
        F.lit(None).cast("string").alias("old_values"), F.col("item_json").alias("new_values"),
        "changed_by", F.col("decided_at").alias("changed_at"), F.col("ip").alias("ip_address"))


def transfer_audit_rows(outcomes: DataFrame) -> DataFrame:
    """'transfer_completed' rows (record_id = new transaction id, payload
    ``{"amount": n}`` as requested) and 'transfer_failed' rows (payload ``{"err": reason}``)."""
    done = F.col("outcome") == "completed"
    payload = F.when(done, F.to_json(F.struct("amount"))) \
               .otherwise(F.to_json(F.struct(F.col("reason").alias("err"))))
    return outcomes.select(
        F.lit(None).cast("bigint").alias("log_id"), F.lit("transactions").alias("table_name"),
        F.when(done, F.col("transaction_id")).cast("bigint").alias("record_id"),
        F.when(done, "transfer_completed").otherwise("transfer_failed").alias("action"),
        F.lit(None).cast("string").alias("old_values"), payload.alias("new_values"),
        "changed_by", F.col("requested_at").alias("changed_at"), F.col("ip").alias("ip_address"))


def number_audit_rows(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Give audit rows new log ids after the highest existing one (from 1
    without ``existing``), in (changed_at, row hash, table_name, action)
    order."""
    from relata.operators.ids import assign_serial
    keyed = rows.drop("log_id").withColumn("_k", F.xxhash64(*[c for c in AUDIT_COLUMNS if c != "log_id"]))
    numbered = assign_serial(keyed, ["changed_at", "_k", "table_name", "action"], "log_id",
                             existing.agg(F.max("log_id")) if existing is not None else 0)
    return numbered.select(*AUDIT_COLUMNS)
