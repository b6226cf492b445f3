"""Payroll batches: expand each batch's JSON item list, resolve payees by
national id, decide every item independently, and post paid items.

Item lists are parsed with Spark's variant type, so amounts keep their exact
decimal digits whether written as JSON numbers or numeric strings. A batch is
exploded into items by ``posexplode`` (one row per element, order kept), so a
large batch is split across tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.functions import json_array_items, json_decimal, json_text
from relata.sources import reads

HOME_CURRENCY = "KZT"


def payees_by_iin(bank_customers: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """``iin, payee_account_id``: per national id (exact text), the lowest
    KZT account of any customer carrying it; status is not checked."""
    kzt = bank_accounts.filter(F.col("currency") == HOME_CURRENCY).select("account_id", "customer_id")
    ids = bank_customers.filter(F.col("iin").isNotNull()).select("customer_id", "iin")
    return kzt.join(ids, "customer_id").groupBy("iin").agg(
        F.min("account_id").alias("payee_account_id"))


def accounts_by_number(bank_accounts: DataFrame, active_only: bool = False) -> DataFrame:
    """``account_number, account_id``: the lowest account id per exact
    account number."""
    acct = bank_accounts.filter(F.col("is_active") == F.lit(True)) if active_only else bank_accounts
    return acct.groupBy("account_number").agg(F.min("account_id").alias("account_id"))


def payroll_items(payroll_batches: DataFrame) -> DataFrame:
    """One row per element of each batch's item array: ``batch_id,
    item_pos`` (from 1), the item as JSON text, ``iin`` and exact ``amount``,
    plus the batch's company account, actor and address."""
    items = payroll_batches.select(
        "batch_id", "company_account", "changed_by", "ip",
        F.posexplode(json_array_items("items")).alias("_pos", "_item"))
    return items.select(
        "batch_id", (F.col("_pos") + 1).cast("int").alias("item_pos"), "company_account",
        "changed_by", "ip", F.to_json(F.col("_item")).alias("item_json"),
        json_text("_item", "$.iin").alias("iin"),
        json_decimal("_item", "$.amount").alias("amount"),
        json_text("_item", "$.description").alias("description"))


@reads
def payroll_resolve(payroll_batches: DataFrame, bank_customers: DataFrame,
                    bank_accounts: DataFrame) -> DataFrame:
    """Each item in order with its payee's KZT account found by national id."""
    items = payroll_items(payroll_batches)
    j = items.join(payees_by_iin(bank_customers, bank_accounts), "iin", "left")
    return j.select("batch_id", "item_pos", "iin", "amount", "payee_account_id",
                    F.col("payee_account_id").isNotNull().alias("found"))


PAYROLL_RESOLVE_SQL = """
WITH items AS (
  SELECT b.batch_id, CAST(i.rowid + 1 AS INTEGER) AS item_pos, i.value AS item
  FROM payroll_batches b, json_each(CASE WHEN json_valid(b.items) AND json_type(b.items) = 'ARRAY'
                                         THEN b.items END) i),
payees AS (SELECT c.iin, MIN(a.account_id) AS payee_account_id
           FROM bank_accounts a JOIN bank_customers c ON c.customer_id = a.customer_id
           WHERE a.currency = 'KZT' AND c.iin IS NOT NULL GROUP BY c.iin)
SELECT items.batch_id, items.item_pos, json_extract_string(item, '$.iin') AS iin,
       TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(18,2)) AS amount,
       p.payee_account_id, p.payee_account_id IS NOT NULL AS found
FROM items LEFT JOIN payees p ON p.iin = json_extract_string(item, '$.iin')
"""


def decide_payroll(payroll_batches: DataFrame, bank_customers: DataFrame,
                   bank_accounts: DataFrame) -> DataFrame:
    """Every item with its outcome, first match wins: 'unknown company',
    'bad amount', 'employee_not_found', else 'paid'. No funds, limit, sign
    or status check, so items are independent and a bad item never stops
    its batch."""
    items = payroll_items(payroll_batches)
    company = accounts_by_number(bank_accounts).select(
        F.col("account_number").alias("company_account"),
        F.col("account_id").alias("company_account_id"))
    j = items.join(company, "company_account", "left") \
             .join(payees_by_iin(bank_customers, bank_accounts), "iin", "left")
    outcome = (F.when(F.col("company_account_id").isNull(), "unknown company")
               .when(F.col("amount").isNull(), "bad amount")
               .when(F.col("payee_account_id").isNull(), "employee_not_found")
               .otherwise("paid"))
    return j.withColumn("outcome", outcome)


@reads
def payroll_batch_totals(payroll_batches: DataFrame, bank_customers: DataFrame,
                         bank_accounts: DataFrame) -> DataFrame:
    """Per batch: item counts by outcome and the total paid, for
    reconciliation with the company account; empty batches give zeros."""
    d = decide_payroll(payroll_batches, bank_customers, bank_accounts)
    o = F.col("outcome")
    per = d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(o == "paid").alias("n_paid"),
        F.count_if(o == "employee_not_found").alias("n_not_found"),
        F.count_if(o == "bad amount").alias("n_bad_amount"),
        F.count_if(o == "unknown company").alias("n_unknown_company"),
        F.sum(F.when(o == "paid", F.col("amount"))).alias("paid_total"))
    j = payroll_batches.select("batch_id").join(per, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("batch_id", *[F.coalesce(F.col(c), zero).alias(c) for c in
                                  ["n_items", "n_paid", "n_not_found", "n_bad_amount",
                                   "n_unknown_company"]],
                    F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(28,2)").alias("paid_total"))


PAYROLL_BATCH_TOTALS_SQL = """
WITH items AS (
  SELECT b.batch_id, b.company_account, i.value AS item
  FROM payroll_batches b, json_each(CASE WHEN json_valid(b.items) AND json_type(b.items) = 'ARRAY'
                                         THEN b.items END) i),
payees AS (SELECT c.iin, MIN(a.account_id) AS payee_account_id
           FROM bank_accounts a JOIN bank_customers c ON c.customer_id = a.customer_id
           WHERE a.currency = 'KZT' AND c.iin IS NOT NULL GROUP BY c.iin),
d AS (
  SELECT items.batch_id, TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(18,2)) AS amount,
         CASE WHEN NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_number = items.company_account)
                THEN 'unknown company'
              WHEN TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(18,2)) IS NULL THEN 'bad amount'
              WHEN p.payee_account_id IS NULL THEN 'employee_not_found' ELSE 'paid' END AS outcome
  FROM items LEFT JOIN payees p ON p.iin = json_extract_string(item, '$.iin'))
SELECT b.batch_id, COUNT(d.outcome) AS n_items,
       COUNT(*) FILTER (WHERE d.outcome = 'paid') AS n_paid,
       COUNT(*) FILTER (WHERE d.outcome = 'employee_not_found') AS n_not_found,
       COUNT(*) FILTER (WHERE d.outcome = 'bad amount') AS n_bad_amount,
       COUNT(*) FILTER (WHERE d.outcome = 'unknown company') AS n_unknown_company,
       CAST(COALESCE(SUM(d.amount) FILTER (WHERE d.outcome = 'paid'), 0) AS DECIMAL(28,2)) AS paid_total
FROM payroll_batches b LEFT JOIN d ON d.batch_id = b.batch_id GROUP BY b.batch_id
"""


def payroll_ledger_rows(outcomes: DataFrame, start_after) -> DataFrame:
    """One completed salary ledger row per paid item: KZT, amount_kzt equal
    to amount, NULL rate, the item's description, a new transaction id in
    (batch_id, item_pos) order after ``start_after``."""
    from relata.operators.ids import assign_serial
    paid = outcomes.filter(F.col("outcome") == "paid")
    numbered = assign_serial(paid, ["batch_id", "item_pos"], "transaction_id", start_after)
    return numbered.select(
        "transaction_id", F.col("company_account_id").alias("from_account_id"),
        F.col("payee_account_id").alias("to_account_id"), "amount",
        F.lit(HOME_CURRENCY).alias("currency"), F.lit(None).cast("decimal(18,6)").alias("exchange_rate"),
        F.col("amount").alias("amount_kzt"), F.lit("salary").alias("type"),
        F.lit("completed").alias("status"), F.col("decided_at").alias("created_at"),
        F.col("decided_at").alias("completed_at"), "description")


@reads
def process_payroll(payroll_batches: DataFrame, bank_customers: DataFrame,
                    bank_accounts: DataFrame, ledger_txns: DataFrame | None = None,
                    as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Pay every payable item from its company account to the payee's KZT
    account and skip the rest. Outcomes are stored once; the new ledger rows,
    the debited and credited balances and the audit rows ('paid' and
    'employee_not_found', holding the item JSON) are derived from the stored
    outcomes and committed together."""
    from relata.operators.storage import commit_table_set, write_table
    from relata.plans.ledger import apply_postings
    from relata.plans.audit import number_audit_rows, payroll_audit_rows
    from relata.session import new_output_dir

    spark = payroll_batches.sparkSession
    decided = decide_payroll(payroll_batches, bank_customers, bank_accounts).withColumn(
        "decided_at", F.lit(as_of).cast("timestamp_ntz"))
    outcomes = write_table(decided, new_output_dir(spark, "payroll_outcomes"))
    paid = outcomes.filter(F.col("outcome") == "paid")
    legs = paid.select(F.col("company_account_id").alias("account_id"),
                       (-F.col("amount")).alias("posted_amount")).unionByName(
        paid.select(F.col("payee_account_id").alias("account_id"),
                    F.col("amount").alias("posted_amount"))).withColumn("posted", F.lit(True))
    posted = apply_postings(bank_accounts, legs)
    tables = {
        "bank_accounts": posted.withColumn("balance", F.col("new_balance")).select(*bank_accounts.columns),
        "audit_entries": number_audit_rows(payroll_audit_rows(outcomes)),
    }
    if ledger_txns is not None:
        tables["ledger_txns"] = payroll_ledger_rows(
            outcomes, ledger_txns.agg(F.max("transaction_id")))
    commit_table_set(spark, tables, "payroll_posting")
    return outcomes.select("batch_id", "item_pos", "company_account_id", "payee_account_id",
                           "amount", "outcome")


def _process_payroll_from_tables(spark, tables_dir: str, **kwargs) -> DataFrame:
    from relata.sources.tables import read_table
    t = {n: read_table(spark, tables_dir, n) for n in
         ["payroll_batches", "bank_customers", "bank_accounts", "ledger_txns"]}
    return process_payroll(t["payroll_batches"], t["bank_customers"], t["bank_accounts"],
                           t["ledger_txns"], **kwargs)


process_payroll.from_tables = _process_payroll_from_tables


PROCESS_PAYROLL_SQL = """
WITH items AS (
  SELECT b.batch_id, CAST(i.rowid + 1 AS INTEGER) AS item_pos, b.company_account, i.value AS item
  FROM payroll_batches b, json_each(CASE WHEN json_valid(b.items) AND json_type(b.items) = 'ARRAY'
                                         THEN b.items END) i),
payees AS (SELECT c.iin, MIN(a.account_id) AS payee_account_id
           FROM bank_accounts a JOIN bank_customers c ON c.customer_id = a.customer_id
           WHERE a.currency = 'KZT' AND c.iin IS NOT NULL GROUP BY c.iin),
co AS (SELECT account_number, MIN(account_id) AS company_account_id FROM bank_accounts GROUP BY 1)
SELECT items.batch_id, items.item_pos, co.company_account_id, p.payee_account_id,
       TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(18,2)) AS amount,
       CASE WHEN co.company_account_id IS NULL THEN 'unknown company'
            WHEN TRY_CAST(json_extract_string(item, '$.amount') AS DECIMAL(18,2)) IS NULL THEN 'bad amount'
            WHEN p.payee_account_id IS NULL THEN 'employee_not_found' ELSE 'paid' END AS outcome
FROM items LEFT JOIN co ON co.account_number = items.company_account
LEFT JOIN payees p ON p.iin = json_extract_string(item, '$.iin')
"""
