"""Merged customers keep their accounts, and no national id is left twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from relata.operators.storage import read_table_set
from relata.plans import customer_merge
from relata.sources import Tables


def test_tables_after_the_merge(spark, sf001, monkeypatch):
    roots, real, t = [], customer_merge.new_output_dir, Tables(spark, sf001)
    monkeypatch.setattr(customer_merge, "new_output_dir", lambda *a: roots.append(real(*a)) or roots[-1])
    merged = customer_merge.merge_duplicate_customers.from_tables(spark, sf001)
    new = read_table_set(spark, roots[0])
    lost = merged.agg(F.sum(F.col("n_customers") - 1)).first()[0]
    assert lost > 0 and new["bank_customers"].count() == t.bank_customers.count() - lost
    assert new["bank_customers"].groupBy(F.trim("iin")).count().filter("count > 1 and `trim(iin)` <> ''").count() == 0
    owned = [a.join(c, "customer_id", "left_semi").count() for a, c in (
        (new["bank_accounts"], new["bank_customers"]), (t.bank_accounts, t.bank_customers))]
    assert owned[0] == owned[1] and new["bank_accounts"].count() == t.bank_accounts.count()
