"""Changes read from JSON payloads, and the audit trail against the ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from relata.functions.json import json_number_texts
from relata.operators.changes import sets, update_by_key
from relata.operators.tables import create_table
from relata.plans import audit_trail, layouts

DAY = dt.datetime(2024, 1, 1)


def _audit(spark, rows):
    full = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, "log_id long, table_name string, action string, record_id long, "
                                       "changed_at timestamp_ntz, new_values string").repartition(4)


@pytest.mark.parametrize("text,found", [
    ('{"n":{"amount":5.00},"amount":5.0}', [("amount", "5.0")]),
    ('{"a": 1.50, "b": "2.00", "a":-0.0e+1, "c": [1.0, {"a": 3}], "d": null}', [("a", "1.50"), ("a", "-0.0e+1")]),
    (r'{"x\"y": 1.0, "a": 7.70, "s": "a\\", "t": ",\"z\":9", "": 3.0}', [('x"y', "1.0"), ("a", "7.70"), ("", "3.0")]),
    ('{"note": "' + "long, " * 20_000 + '", "a": 10.10}', [("a", "10.10")]), ("{}", [])])
def test_numbers_keep_their_digits(spark, text, found):
    row = spark.createDataFrame([(text,)], "t string").select(json_number_texts("t").alias("n")).first()
    assert [tuple(f) for f in row["n"]] == found


def test_lookup_keeps_digits_of_nested_namesakes(spark):
    rows = layouts.audit_key_values(_audit(spark, [("t", "a", 1, DAY, '{"n":{"amount":5.00},"amount":5.0}')])).collect()
    assert ("amount", "5.0") in [(r["key"], r["value"]) for r in rows]


def test_last_change_wins_for_each_field(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [(1, later, '{"balance": 7.005}'), (1, DAY, '{"balance": 1, "is_active": false}'), (1, later, '{"balance": true}'),
            (2, later, '{"balance": null}'), (2, DAY, '{"balance": "3.10"}'), (3, DAY, '{"balance": 1}'),
            (3, DAY, '{"balance": 2, "balance": "4", "is_active": null}'), (4, DAY, '{"is_active": "true", "balance": "n/a"}'),
            (4, later, '{"balance": 12345678901234567890}'), (4, DAY, '[1]'), (4, DAY, '{"balance'), (4, DAY, None),
            (None, DAY, '{"balance": 1}'), (99, DAY, '{"balance": 1}')]
    audit = _audit(spark, [("accounts", "x", i, at, v) for i, at, v in rows] + [("Accounts", "x", 4, later, '{"balance": 1}')])
    accounts = spark.createDataFrame([(i, D("0.50"), True, "kept") for i in (1, 2, 3, 4, 5)],
                                     "account_id long, balance decimal(18,2), is_active boolean, currency string")
    found = audit_trail.apply_audited_account_changes(accounts, audit).collect()
    assert sorted((r["account_id"], r["old_balance"], r["balance"], r["is_active"]) for r in found) == [
        (1, D("0.50"), D("7.01"), False), (2, D("0.50"), None, True), (3, D("0.50"), D("4.00"), None),
        (4, D("0.50"), D("0.50"), True), (5, D("0.50"), D("0.50"), True)]


def test_update_by_key_needs_no_unique_changes(spark):
    table = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), (None, 3, 3)], "k string, x int, y int")
    log = spark.createDataFrame([("a", i, i % 7) for i in range(50)] + [("b", 1, None), (None, 1, 9)], "k string, at int, v int")
    changes = log.select("k", "at", sets(F.col("v")).alias("x"), sets(F.col("v"), F.col("at") < 3).alias("y"))
    found = update_by_key(table, changes, "k", ["x", "y"], ["at"]).collect()
    assert {tuple(r) for r in found} == {("a", 0, 2), ("b", None, None), (None, 3, 3)} and len(found) == 3


def test_reconciliation_tells_findings_apart(spark):
    ledger = spark.createDataFrame(
        [(i, D("5.00"), "transfer", "completed") for i in range(1, 8)] + [(8, D("5.00"), "transfer", "failed"), (9, D(5), "fee", "completed")],
        "transaction_id long, amount decimal(18,2), type string, status string")
    payloads = {2: ["5"], 3: ['"5.00"'], 4: ["5.0", "5.0"], 5: ["5.001"], 6: ["null"], 7: ['{"amount": 5}'], 8: ["5"], 9: ["5"]}
    audit = _audit(spark, [("transactions", "transfer_completed", i, DAY, f'{{"amount": {v}}}') for i, vs in payloads.items() for v in vs])
    assert sorted(map(tuple, audit_trail.reconcile_ledger_audit(ledger, audit).collect())) == [
        (1, "no audit row", 0), (4, "several audit rows", 2), (5, "amount differs", 1), (6, "amount differs", 1),
        (7, "amount differs", 1), (8, "no completed transfer", 1), (9, "no completed transfer", 1)]


def test_stored_tables_are_never_replaced(spark, tmp_path):
    one, two = spark.range(1), spark.range(2)
    assert create_table(one, f"{tmp_path}/t").count() == 1
    assert create_table(two, f"{tmp_path}/t", if_not_exists=True).count() == 1
    with pytest.raises(Exception, match="(?i)exist"):
        create_table(two, f"{tmp_path}/t")
