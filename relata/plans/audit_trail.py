"""Bringing tables and the audit trail together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions.json import (json_field_decimal, json_number_texts, json_object_fields)
from relata.operators.changes import sets, update_by_key
from relata.operators.storage import commit_table_set
from relata.sources import reads


def account_changes(audit_entries: DataFrame) -> DataFrame:
    """The changes of ``balance`` and ``is_active`` that audit rows record,
    for :func:`relata.operators.changes.update_by_key`. A value that is not
    one for its column changes nothing; a JSON null clears the column."""
    fields = audit_entries.filter((F.col("table_name") == "accounts") & F.col("record_id").isNotNull()) \
        .select(F.col("record_id").alias("account_id"), "changed_at", "log_id",
                json_object_fields("new_values").alias("_fields"), json_number_texts("new_values").alias("_numbers"))
    balance, active = (F.try_element_at("_fields", F.lit(c)) for c in ("balance", "is_active"))
    amount = json_field_decimal(balance, "_numbers", "balance")
    flag = F.when(F.schema_of_variant(active) == "BOOLEAN", F.try_variant_get(active, "$", "boolean"))
    return fields.select(
        "account_id", "changed_at", "log_id",
        sets(amount, amount.isNotNull() | F.is_variant_null(balance)).alias("balance"),
        sets(flag, flag.isNotNull() | F.is_variant_null(active)).alias("is_active"))


@reads
def apply_audited_account_changes(bank_accounts: DataFrame, audit_entries: DataFrame) -> DataFrame:
    """Bring account balances and active flags up to the state that the audit
    trail records, whatever order its rows come in. The new accounts table is
    stored as a version of its own; old and new balances are returned."""
    accounts = update_by_key(bank_accounts, account_changes(audit_entries), "account_id", ["balance", "is_active"],
                             ["changed_at", "log_id"])
    stored = commit_table_set(bank_accounts.sparkSession, {"bank_accounts": accounts}, "audited_accounts")["bank_accounts"]
    old = bank_accounts.select("account_id", F.col("balance").alias("old_balance"))
    return stored.join(old, "account_id").select("account_id", "old_balance", "balance", "is_active")


APPLY_AUDITED_ACCOUNT_CHANGES_SQL = """
WITH changes AS (
  SELECT record_id AS account_id, changed_at, log_id,
         json_type(new_values, '$.balance') AS balance_type, json_type(new_values, '$.is_active') AS active_type,
         TRY_CAST(json_extract_string(new_values, '$.balance') AS DECIMAL(18,2)) AS balance,
         TRY_CAST(json_extract_string(new_values, '$.is_active') AS BOOLEAN) AS is_active
  FROM audit_entries WHERE table_name = 'accounts' AND json_valid(new_values)),
balances AS (
  SELECT account_id, balance FROM changes
  WHERE balance_type = 'NULL' OR (balance_type NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY') AND balance IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, log_id DESC) = 1),
flags AS (
  SELECT account_id, is_active FROM changes WHERE active_type IN ('NULL', 'BOOLEAN')
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, log_id DESC) = 1)
SELECT a.account_id, a.balance AS old_balance,
       CASE WHEN b.account_id IS NULL THEN a.balance ELSE b.balance END AS balance,
       CASE WHEN f.account_id IS NULL THEN a.is_active ELSE f.is_active END AS is_active
FROM bank_accounts a LEFT JOIN balances b USING (account_id) LEFT JOIN flags f USING (account_id)
"""


@reads
def reconcile_ledger_audit(ledger_txns: DataFrame, audit_entries: DataFrame) -> DataFrame:
    """Completed transfers that do not have exactly one audit row of the same
    amount, and audit rows of transfers that were not completed.

    Audit rows are counted by transaction before the join, so a transaction
    that was logged very often costs one row. Amounts are compared by value:
    5, 5.0 and "5.00" are equal."""
    logged = audit_entries.filter((F.col("table_name") == "transactions") & (F.col("action") == "transfer_completed")
                                  & F.col("record_id").isNotNull())
    amount = json_field_decimal(F.try_element_at(json_object_fields("new_values"), F.lit("amount")),
                                json_number_texts("new_values"), "amount", "decimal(38,18)")
    audits = logged.select(F.col("record_id").alias("_id"), amount.alias("_logged")) \
                   .groupBy("_id").agg(F.count(F.lit(1)).alias("_n"), F.max("_logged").alias("_logged"))
    transfers = ledger_txns.filter((F.col("type") == "transfer") & (F.col("status") == "completed")) \
                           .select("transaction_id", "amount")
    finding = (F.when(F.col("transaction_id").isNull(), "no completed transfer")
               .when(F.col("_n").isNull(), "no audit row")
               .when(F.col("_n") > 1, "several audit rows")
               .when(~F.coalesce(F.col("_logged") == F.col("amount"), F.lit(False)), "amount differs"))
    return transfers.join(audits, F.col("transaction_id") == F.col("_id"), "full") \
        .select(F.coalesce("transaction_id", "_id").alias("transaction_id"), finding.alias("finding"),
                F.coalesce("_n", F.lit(0)).alias("n_audit_rows")).filter(F.col("finding").isNotNull())


RECONCILE_LEDGER_AUDIT_SQL = """
WITH audits AS (
  SELECT record_id, count(*) AS n, max(TRY_CAST(json_extract_string(new_values, '$.amount') AS DECIMAL(38,18))) AS logged
  FROM audit_entries
  WHERE table_name = 'transactions' AND action = 'transfer_completed' AND record_id IS NOT NULL GROUP BY 1),
transfers AS (SELECT transaction_id, amount FROM ledger_txns WHERE type = 'transfer' AND status = 'completed'),
findings AS (
  SELECT coalesce(transaction_id, record_id) AS transaction_id,
         CASE WHEN transaction_id IS NULL THEN 'no completed transfer' WHEN n IS NULL THEN 'no audit row'
              WHEN n > 1 THEN 'several audit rows' WHEN logged IS DISTINCT FROM amount THEN 'amount differs' END AS finding,
         coalesce(n, 0) AS n_audit_rows
  FROM transfers FULL JOIN audits ON transaction_id = record_id)
SELECT * FROM findings WHERE finding IS NOT NULL
"""
