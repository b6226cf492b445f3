"""Posting side effects: stored tables agree with the returned outcomes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from relata.plans import ledger, payroll
from relata.sources import Tables


def test_payroll_posts_paid_items_once(spark, sf001, monkeypatch):
    import relata.operators.storage as storage
    captured = {}
    real = storage.commit_table_set

    def keep(spark_, tables, label):
        out = real(spark_, tables, label)
        captured.update(out)
        return out

    monkeypatch.setattr(storage, "commit_table_set", keep)
    t = Tables(spark, sf001)
    outcomes = payroll.process_payroll(t.payroll_batches, t.bank_customers, t.bank_accounts, t.ledger_txns)
    paid = outcomes.filter(F.col("outcome") == "paid")
    rows = captured["ledger_txns"]
    assert rows.count() == paid.count()
    assert rows.select("transaction_id").distinct().count() == rows.count()
    top = t.ledger_txns.agg(F.max("transaction_id")).first()[0]
    assert rows.agg(F.min("transaction_id")).first()[0] == top + 1
    audit = captured["audit_entries"].groupBy("action").count().collect()
    want = dict(outcomes.filter(F.col("outcome").isin("paid", "employee_not_found"))
                .groupBy("outcome").count().collect())
    assert dict(audit) == want
    # Each account moves by its credits minus its debits; NULL balances stay NULL.
    legs = paid.select(F.col("payee_account_id").alias("account_id"), F.col("amount").alias("d")) \
        .unionByName(paid.select(F.col("company_account_id").alias("account_id"), (-F.col("amount")).alias("d")))
    expect = legs.groupBy("account_id").agg(F.sum("d").alias("d"))
    old = t.bank_accounts.select("account_id", F.col("balance").alias("old"))
    moved = captured["bank_accounts"].join(old, "account_id").join(expect, "account_id", "left")
    wrong = moved.filter(~(F.col("balance") - F.col("old")).eqNullSafe(
        F.when(F.col("old").isNull(), None).otherwise(F.coalesce(F.col("d"), F.lit(Decimal("0"))))))
    assert wrong.count() == 0


def test_post_balances_keeps_accounts(spark, sf001):
    t = Tables(spark, sf001)
    out = ledger.post_balances.from_tables(spark, sf001)
    assert out.count() == t.bank_accounts.count()
    no_legs = out.filter((F.col("posted_legs") == 0) & (F.col("unposted_legs") == 0))
    assert no_legs.filter(~F.col("new_balance").eqNullSafe(F.col("old_balance"))).count() == 0
