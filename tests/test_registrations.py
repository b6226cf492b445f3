"""New rows are entered with their defaults, checks and ids."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from relata.plans import registrations
from relata.sources import Tables
from relata.sources.schemas import SCHEMAS


@pytest.fixture()
def stored(monkeypatch):
    """The table sets that a job commits."""
    sets, real = {}, registrations.commit_table_set

    def keep(*args):
        sets.update(real(*args))
        return sets

    monkeypatch.setattr(registrations, "commit_table_set", keep)
    return sets


def _entered(tables_dir, spark, n=None):
    return sorted(Tables(spark, tables_dir).customer_registrations.collect(), key=lambda r: r["registration_id"])[:n]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registering_one_by_one_through_the_view(spark, stored, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, tables_dir)
    held = {r["iin"].rstrip(" ") for r in t.bank_customers.select("iin").dropna().collect()}
    want = []
    for r in _entered(tables_dir, spark):
        named = r["column_list"] or []
        iin, name, status = (r[c] if c in named else d for c, d in (("iin", None), ("full_name", None), ("status", "active")))
        iin = iin and iin.rstrip(" ")
        problem = ("missing value" if iin is None or name is None else "iin too long" if len(iin) > 12
                   else "iin taken" if iin in held else None if status == "active" else "outside the view")
        if problem is None:
            held.add(iin)
        want.append((r["registration_id"], status, Decimal("5000000.00"), problem))
    found = registrations.register_through_view.from_tables(spark, tables_dir)
    assert sorted(map(tuple, found.collect())) == want
    new = stored["bank_customers"].join(t.bank_customers, "customer_id", "left_anti")
    assert new.count() == new.select("iin").distinct().count() == sum(w[3] is None for w in want)
    assert stored["refused_registrations"].count() == sum(w[3] is not None for w in want)


def test_new_customers_and_accounts_belong_together(spark, stored, sf001):
    now, t = dt.datetime(2024, 5, 1, 12), Tables(spark, sf001)
    found = registrations.apply_column_defaults(t.customer_registrations, t.bank_customers, t.bank_accounts, as_of=now)
    accepted = found.filter(F.col("problem").isNull())
    assert 0 < accepted.count() < found.count() and stored["refused_registrations"].count() == found.count() - accepted.count()
    accounts = stored["bank_accounts"].join(t.bank_accounts, "account_id", "left_anti")
    assert accounts.join(accepted, ["account_id", "customer_id"]).count() == accounts.count() == accepted.count()
    assert stored["bank_accounts"].columns == t.bank_accounts.columns
    customers = stored["bank_customers"].join(accepted, "customer_id", "left_semi")
    assert [tuple(r) for r in customers.select("created_at").distinct().collect()] == [(now,)]
    assert [tuple(r) for r in accounts.select("opened_at", "closed_at").distinct().collect()] == [(now, None)]


def test_entered_nulls_stay(spark, stored):
    rows = [(5, ["iin", "full_name", "account_number", "currency", "status", "balance"], "1 ", "A", None, "x", "KZT ", None),
            (3, ["iin", "full_name", "account_number", "currency"], "2", "B", "blocked", "y", "KZT", Decimal(9)),
            (4, None, "3", "C", "active", "z", "KZT", Decimal(9))]
    forms = spark.createDataFrame(rows, "registration_id long, column_list array<string>, iin string, full_name string, "
                                        "status string, account_number string, currency string, balance decimal(18,2)") \
        .withColumns({"phone": F.lit("p"), "email": F.lit("e"), "daily_limit_kzt": F.lit(Decimal("1.00")).cast("decimal(18,2)"),
                      "is_active": F.lit(False)})
    none = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("bank_customers", "bank_accounts")}
    found = registrations.apply_column_defaults(forms, **none).collect()
    limit, zero = Decimal("5000000.00"), Decimal("0.00")
    assert sorted(map(tuple, found)) == [(3, 1, 1, "active", limit, zero, True, None),
                                         (4, None, None, "active", limit, zero, True, "missing value"),
                                         (5, 2, 2, None, limit, None, True, None)]
    assert {(r["iin"], r["phone"]) for r in stored["bank_customers"].collect()} == {("1", None), ("2", None)}


def test_loading_accepted_rows_refuses_none(spark, stored, sf001):
    refused = registrations.load_constrained_ledger.from_tables(spark, sf001)
    assert refused.select("table_name").distinct().count() == 3
    again = [stored[n] for n in ("bank_customers", "bank_accounts", "ledger_txns")]
    assert registrations.load_constrained_ledger(*again).count() == 0


def test_staged_requests_are_pending_ledger_rows(spark, stored, sf001):
    t, now = Tables(spark, sf001), dt.datetime(2024, 5, 1)
    staged = registrations.stage_transfer_requests(t.transfer_requests, t.bank_accounts, t.ledger_txns, as_of=now)
    new = stored["ledger_txns"].join(t.ledger_txns, "transaction_id", "left_anti")
    assert new.count() == staged.count() > 0
    assert new.filter("exchange_rate is null and amount_kzt is null and completed_at is null and status = 'pending'") \
              .filter(F.col("created_at") == F.lit(now).cast("timestamp_ntz")).count() == new.count()
    requests = t.transfer_requests.select("request_id").distinct().count()
    assert stored["refused_requests"].count() == requests - new.count()
