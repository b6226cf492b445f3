"""Storage layouts: reads through a layout return exactly what a plain
filter on the source returns, and range reads prune partitions."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
from pyspark.sql import functions as F

from relata.plans import layouts
from relata.sources import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_by_date_range_law(spark, sf001):
    t = Tables(spark, sf001)
    lay = layouts.layout_ledger_by_date(t.ledger_txns)
    for a, b in [(dt.datetime(2024, 1, 5, 6), dt.datetime(2024, 1, 9)),
                 (dt.datetime(2023, 12, 30), dt.datetime(2024, 1, 2, 12))]:
        got = layouts.ledger_range(lay, a, b).drop("day")
        want = t.ledger_txns.filter((F.col("created_at") >= F.lit(a).cast("timestamp_ntz"))
                                    & (F.col("created_at") < F.lit(b).cast("timestamp_ntz")))
        assert _rows(got) == _rows(want)
    plan = layouts.ledger_range(lay, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan


def test_pair_and_customer_lookups(spark, sf001):
    t = Tables(spark, sf001)
    pair = layouts.layout_ledger_by_pair(t.ledger_txns)
    led = t.ledger_txns
    for f_, to in led.filter("from_account_id = 1").select("from_account_id", "to_account_id").limit(3).collect():
        if to is None:
            continue
        assert _rows(layouts.ledger_pair(pair, f_, to)) == _rows(
            led.filter((F.col("from_account_id") == f_) & (F.col("to_account_id") == to)))
    active = layouts.layout_active_accounts(t.bank_accounts)
    for cid in [1, 2, 3, 50]:
        assert _rows(layouts.active_accounts_of(active, cid)) == _rows(
            t.bank_accounts.filter((F.col("customer_id") == cid) & F.col("is_active")))
    emails = layouts.layout_customer_email_key(t.bank_customers)
    sample = [r.email for r in t.bank_customers.filter("email is not null").limit(5).collect()]
    for e in sample:
        got = {r.customer_id for r in layouts.customers_by_email(emails, e.upper()).collect()}
        want = {r.customer_id for r in t.bank_customers.filter(F.lower("email") == e.lower()).collect()}
        assert got == want


class _Digits(str):
    """A JSON number kept as the digits it was written with."""


def _json_text(v):
    if v is None:
        return "null"
    if isinstance(v, _Digits):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_audit_json_keys_match_python_parser(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.log_id, r.key): r.value for r in layouts.layout_audit_json_keys(t.audit_entries).collect()}
    want = {}
    for log_id, text in duckdb.sql(
            f"select log_id, new_values from read_parquet('{os.path.join(sf001, 'audit_entries.parquet')}')").fetchall():
        try:
            doc = json.loads(text, parse_float=_Digits, parse_int=_Digits) if text else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            for k, v in doc.items():
                want[(log_id, k)] = _json_text(v)
    assert got.keys() == want.keys()
    assert got == want
