"""Account statements come sorted, and one hot account is split over tasks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from relata.operators import ids
from relata.plans import statements
from relata.sources.schemas import SCHEMAS


def _ledger(spark, n):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, 1, 2 + i % 3 if i % 7 else 1, Decimal(i), None if i % 11 == 0 else Decimal(i),
             None if i % 50 == 1 else start + dt.timedelta(minutes=i % 13)) for i in range(n)]
    columns = ["transaction_id", "from_account_id", "to_account_id", "amount", "amount_kzt", "completed_at"]
    types = {c.split()[0]: c.split()[1] for c in SCHEMAS["ledger_txns"].split(", ")}
    known = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))
    return known.withColumn("status", F.when(F.col("transaction_id") % 5 == 0, "pending").otherwise("completed")), rows


def test_statements_are_sorted_and_totalled(spark, monkeypatch):
    ledger, rows = _ledger(spark, 900)
    accounts = spark.createDataFrame([(1,), (2,), (9,)], "account_id long")
    tagged, real = [], ids._tag_ranges
    monkeypatch.setattr(ids, "_tag_ranges", lambda *a: tagged.append(real(*a)) or tagged[-1])
    found = statements.account_statements(accounts, ledger.repartition(6)).collect()
    assert tagged[0].where("account_id = 1").select("_range").distinct().count() > 3  # the hot account's tasks

    legs = []
    for t, sender, receiver, _, kzt, at in rows:
        if t % 5:
            legs += [(sender, at is None, at or dt.datetime.max, t, 0, receiver, None if kzt is None else -kzt),
                     (receiver, at is None, at or dt.datetime.max, t, 1, sender, kzt)]
    want, line, total = [], {}, {}
    for account, _, at, t, _, other, change in sorted((leg for leg in legs if leg[0] in (1, 2)), key=lambda leg: leg[:5]):
        line[account] = line.get(account, 0) + 1
        total[account] = total.get(account, 0) + (change or 0)
        want.append((account, line[account], t, None if at == dt.datetime.max else at, other, change, total[account]))
    assert [tuple(r) for r in found] == want


def test_newest_lines_first(spark):
    ledger, _ = _ledger(spark, 200)
    accounts = spark.createDataFrame([(1,), (3,)], "account_id long")
    found = statements.account_statements(accounts, ledger, newest_first=True).collect()
    assert [(r["account_id"], -r["line_no"]) for r in found] == sorted((r["account_id"], -r["line_no"]) for r in found)
    assert found[0]["completed_at"] is None and found[0]["line_no"] > 1
