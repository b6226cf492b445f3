"""Edge cases of reading JSON amounts, streams over folder tables, inserts
and updates through views, snapshots and repeated posting runs."""

import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relata.functions.json import json_array_items, json_decimal
from relata.operators.constraints import ConstraintViolation
from relata.operators.views import WritableView
from relata.plans import ledger, transfers
from relata.sources.tables import Tables
from relata.streaming import ledger_streams
from tests.oracle_support import assert_same


def test_amounts_in_json(spark):
    # Made-up payroll items: a boolean, a quoted number, a repeated key.
    items = '[{"amount": true}, {"amount": "7.50"}, {"amount": 1, "amount": 2}, {}]'
    found = spark.range(1).select(F.explode(json_array_items(F.lit(items))).alias("i")) \
                 .select(json_decimal("i", "$.amount")).collect()
    assert [r[0] for r in found] == [None, Decimal("7.50"), Decimal("2.00"), None]


def test_daily_spend_over_folders_newest_first(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "ledger_txns.parquet")).sort_by([("created_at", "descending")])
    folder = tmp_path / "live" / "ledger_txns.parquet"
    folder.mkdir(parents=True)
    for i in range(3):
        step = -(-table.num_rows // 3)
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
        result = ledger_streams.run_daily_spend(spark, str(tmp_path / "live"), str(tmp_path / "ck"), str(tmp_path / "sink"))
    assert_same(result, sf001, ledger_streams.STREAM_DAILY_SPEND_SQL)


def test_view_update_keeps_rows_in_a_checked_view(spark):
    base = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, v int")
    view = WritableView(["id", "v"], F.col("v") < 25)
    kept = view.update(base, F.col("id") == 1, {"v": F.col("v") + 10})
    assert sorted(map(tuple, kept.collect()))[0] == (1, 20)
    with pytest.raises(ConstraintViolation):
        view.update(base, F.lit(True), {"v": F.col("v") + 10})


def test_empty_tables_reconcile_to_zero(spark):
    empty = spark.createDataFrame([], "a int")
    assert tuple(ledger.reconcile(empty, empty).first()) == (0, 0, 0, 0)


def test_postings_of_two_runs_add_up(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    args = (t.bank_accounts, t.bank_customers, t.fx_rates, t.ledger_txns)
    requests, state = t.transfer_requests, str(tmp_path / "two")
    transfers.run_transfers(requests.filter("requested_at < '2024-02-15'"), *args, state_dir=state)
    transfers.run_transfers(requests, *args, state_dir=state)
    # Every accepted amount has moved once, whichever run accepted it.
    moved = Counter()
    for r in transfers.read_decided(spark, state).filter("outcome = 'completed'").collect():
        moved[r.from_account_id] -= r.amount_kzt
        moved[r.to_account_id] += r.amount_kzt
    left = {r.account_id: r.balance for r in spark.read.parquet(f"{transfers._committed_runs(spark, state)[-1]}/posting/bank_accounts").collect()}
    home = t.bank_accounts.filter("currency = 'KZT' and balance is not null").collect()
    assert {r.account_id: left[r.account_id] - r.balance for r in home} == {r.account_id: moved[r.account_id] for r in home}
    assert any(moved[r.account_id] for r in home)
    audit = spark.read.parquet(f"{state}/run-*/posting/audit_entries").select("log_id").collect()
    assert sorted(r.log_id for r in audit) == list(range(1, len(audit) + 1))
    assert len(audit) == requests.select("request_id").distinct().count()
