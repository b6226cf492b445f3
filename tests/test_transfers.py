"""The transfer decision job against a serial, row-by-row model of the same
rules, on small tables built here (all names, ids and amounts are made up for
the test), including ties at the limit, rejected requests that must not
consume, unknown and inactive parties, missing rates and repeated requests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from relata.plans import transfers
from relata.sources.schemas import SCHEMAS

D = Decimal


def _tables(seed: int):
    rnd = random.Random(seed)
    customers = [
        (1, "000000000001", "Acme Ltd", None, None, "active", dt.datetime(2020, 1, 1), D("1000.00")),
        (2, "000000000002", "Beta", None, None, "active", dt.datetime(2020, 1, 1), None),
        (3, "000000000003", "Gamma", None, None, "blocked", dt.datetime(2020, 1, 1), D("500.00")),
        (4, "000000000004", "Delta", None, None, "Active ", dt.datetime(2020, 1, 1), D("800.00")),
        (5, "000000000005", "Eps", None, None, "active", dt.datetime(2020, 1, 1), D("300.00")),
    ]
    accounts = [
        (1, 1, "KZ01KZT", "KZT", D("2500.00"), True, dt.datetime(2020, 1, 1), None),
        (2, 2, "KZ02USD", "USD", D("10.00"), True, dt.datetime(2020, 1, 1), None),
        (3, 3, "KZ03KZT", "KZT", D("900.00"), True, dt.datetime(2020, 1, 1), None),
        (4, 4, "KZ04KZT", "KZT", D("900.00"), True, dt.datetime(2020, 1, 1), None),
        (5, 5, "KZ05KZT", "KZT", None, True, dt.datetime(2020, 1, 1), None),
        (6, 5, "KZ06KZT", "KZT", D("700.00"), False, dt.datetime(2020, 1, 1), None),
        (7, 5, "KZ07CNY", "CNY", D("700.00"), True, dt.datetime(2020, 1, 1), None),
        (8, 99, "KZ08KZT", "KZT", D("700.00"), True, dt.datetime(2020, 1, 1), None),
        (9, 2, "KZ01KZT", "KZT", D("1.00"), True, dt.datetime(2020, 1, 1), None),
    ]
    rates = [
        (1, "USD", "KZT", D("450.000000"), dt.datetime(2024, 1, 1), None),
        (2, "USD", "KZT", D("470.000000"), dt.datetime(2024, 1, 2), None),
        (3, "USD", "KZT", D("460.000000"), dt.datetime(2024, 1, 2), None),
        (4, "KZT", "USD", D("0.002100"), dt.datetime(2024, 1, 2), None),
        (5, "EUR", "KZT", D("500.125000"), dt.datetime(2024, 1, 1), None),
    ]
    ledger = [
        (1, 1, 2, D("100.00"), "KZT", None, D("100.00"), "transfer", "completed",
         dt.datetime(2024, 1, 2, 1), None, None),
        (2, 1, None, D("50.00"), "KZT", None, None, "fee", "pending",
         dt.datetime(2024, 1, 2, 2), None, None),
        (3, 4, 1, D("300.00"), "KZT", None, D("300.00"), "transfer", "failed",
         dt.datetime(2024, 1, 3, 2), None, None),
    ]
    senders = ["KZ01KZT", "KZ02USD", "KZ03KZT", "KZ04KZT", "KZ05KZT", "KZ07CNY", "KZ08KZT",
               "NOPE", None, "kz01kzt"]
    receivers = ["KZ01KZT", "KZ02USD", "KZ04KZT", "KZ06KZT", "KZ09", None]
    currencies = ["KZT", "KZT", "KZT", "USD", "EUR", "CNY", "usd", None]
    requests = []
    for rid in range(1, 260):
        when = dt.datetime(2024, 1, 2) + dt.timedelta(hours=rnd.randint(0, 60))
        amount = rnd.choice([D("-5.00"), D("0.00"), None] + [D(f"{rnd.randint(1, 400)}.{rnd.randint(0, 99):02d}")] * 12)
        row = (rid, when, rnd.choice(senders), rnd.choice(receivers), amount,
               rnd.choice(currencies), None, "clerk", "10.0.0.1")
        requests.append(row)
        if rnd.random() < 0.05:
            requests.append(row)
    # Ties at the daily limit: 600 + 400 equals the 1000 limit and passes.
    requests += [(1001, dt.datetime(2024, 1, 5, 9), "KZ01KZT", "KZ04KZT", D("600.00"), "KZT", None, None, None),
                 (1002, dt.datetime(2024, 1, 5, 9), "KZ01KZT", "KZ04KZT", D("600.00"), "KZT", None, None, None),
                 (1003, dt.datetime(2024, 1, 5, 10), "KZ01KZT", "KZ04KZT", D("400.00"), "KZT", None, None, None)]
    return customers, accounts, rates, ledger, requests


def _serial_model(customers, accounts, rates, ledger, requests):
    """Straightforward per-request replay of the rules."""
    cust = {c[0]: c for c in customers}
    by_number = {}
    active_by_number = {}
    for a in sorted(accounts):
        by_number.setdefault(a[2], a)
        if a[5] is True:
            active_by_number.setdefault(a[2], a)
    latest = {}
    for r in rates:
        k = (r[1], r[2])
        if k not in latest or (r[4], r[0]) > (latest[k][4], latest[k][0]):
            latest[k] = r

    def rate_to_kzt(cur):
        if cur == "KZT":
            return D(1)
        r = latest.get((cur, "KZT"))
        return r[3] if r else None

    spent = {}
    for row in ledger:
        if row[1] is not None:
            k = (row[1], row[9].date())
            spent[k] = spent.get(k, D(0)) + (row[6] or D(0))
    seen, uniq = set(), []
    for r in requests:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    uniq.sort(key=lambda r: (r[1], r[0]))
    run_day, run_total, out = {}, {}, {}
    for rid, when, frm, to, amount, cur, *_ in uniq:
        sender = by_number.get(frm)
        receiver = active_by_number.get(to)
        rate = rate_to_kzt(cur)
        kzt = amount * rate if amount is not None and rate is not None else None
        c = cust.get(sender[1]) if sender else None
        if amount is None or amount <= 0:
            reason = "amount must be positive"
        elif sender is None:
            reason = "unknown sender"
        elif c is None or c[5] != "active":
            reason = "customer inactive"
        elif receiver is None:
            reason = "unknown receiver"
        elif rate is None:
            reason = "no rate"
        else:
            acct_rate = rate_to_kzt(sender[3])
            avail = sender[4] * acct_rate if sender[4] is not None and acct_rate is not None else None
            k = (sender[0], when.date())
            limit = c[7]
            if limit is not None and spent.get(k, D(0)) + run_day.get(k, D(0)) + kzt > limit:
                reason = "daily limit exceeded"
            elif avail is None or avail - run_total.get(sender[0], D(0)) < kzt:
                reason = "insufficient funds"
            else:
                reason = None
                run_day[k] = run_day.get(k, D(0)) + kzt
                run_total[sender[0]] = run_total.get(sender[0], D(0)) + kzt
        rounded = kzt.quantize(D("0.01"), ROUND_HALF_UP) if kzt is not None else None
        out[rid] = (rid, sender[0] if sender else None, receiver[0] if receiver else None, rounded,
                    "completed" if reason is None else "rejected", reason)
    return out


def _frames(spark, seed):
    names = ["bank_customers", "bank_accounts", "fx_rates", "ledger_txns", "transfer_requests"]
    return {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in zip(names, _tables(seed))}


@pytest.mark.parametrize("seed", [1, 2])
def test_fold_matches_serial_model(spark, seed):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        f = _frames(spark, seed)
        got = transfers.process_transfers(f["transfer_requests"], f["bank_accounts"], f["bank_customers"],
                                          f["fx_rates"], f["ledger_txns"])
        rows = {r.request_id: tuple(r) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _serial_model(*_tables(seed))
    assert rows == want
    reasons = {v[5] for v in want.values()}
    assert {"daily limit exceeded", "insufficient funds", None, "no rate", "unknown sender"} <= reasons
    assert want[1001][4] == "completed" and want[1002][5] == "daily limit exceeded" \
        and want[1003][4] == "completed"


def test_runs_in_a_row_match_serial_model(spark, tmp_path):
    customers, accounts, rates, ledger, requests = _tables(4)
    f, state = _frames(spark, 4), str(tmp_path / "state")
    for ids in ("request_id % 3 = 1", "request_id % 3 = 2", "request_id % 3 = 0"):
        part = f["transfer_requests"].filter(ids)
        found = transfers.run_transfers(part, f["bank_accounts"], f["bank_customers"], f["fx_rates"], f["ledger_txns"],
                                        state_dir=state)
        rows = {r.request_id: (r.request_id, r.from_account_id, r.to_account_id, r.amount_kzt, r.outcome, r.reason)
                for r in found.collect()}
        assert rows == _serial_model(customers, accounts, rates, ledger, [tuple(r) for r in part.collect()])
        # The next run starts from the balances and ledger rows of this one.
        accounts = [tuple(r) for r in spark.read.parquet(f"{transfers._committed_runs(spark, state)[-1]}/posting/bank_accounts").collect()]
        posted = found.filter("outcome = 'completed'").collect()
        ledger = ledger + [(None, r.from_account_id, None, None, None, None, r.kzt_exact, None, None, r.requested_at) for r in posted]
    assert posted


def test_received_money_is_spendable_in_the_next_run(spark, tmp_path):
    f, day = _frames(spark, 5), dt.datetime(2024, 2, 1)
    accounts = spark.createDataFrame([(1, 1, "A", "KZT", D(100), True, day, None), (2, 2, "B", "KZT", D(0), True, day, None)],
                                     SCHEMAS["bank_accounts"])
    requests = [(1, day, "A", "B", D(80), "KZT", None, None, None), (2, day, "B", "A", D(50), "KZT", None, None, None),
                (3, day, "B", "A", D(50), "KZT", None, None, None), (4, day, "B", "A", D(50), "KZT", None, None, None)]
    outcomes = {}
    for batch in (requests[:2], requests[2:]):
        found = transfers.run_transfers(spark.createDataFrame(batch, SCHEMAS["transfer_requests"]), accounts, f["bank_customers"],
                                        f["fx_rates"], f["ledger_txns"], state_dir=str(tmp_path / "state"))
        outcomes |= {r.request_id: r.reason for r in found.collect()}
    assert outcomes == {1: None, 2: "insufficient funds", 3: None, 4: "insufficient funds"}


def test_only_requests_from_the_first_refusal_on_are_folded(spark, monkeypatch):
    from pyspark.sql import functions as F

    from relata.operators import ids
    start = dt.datetime(2024, 2, 1)
    rows = [(1 + (i % 9 == 0), start + dt.timedelta(minutes=i), i, start.date(), D(1), None, D(700), D(0)) for i in range(900)]
    candidates = spark.createDataFrame(rows, "from_account_id long, requested_at timestamp_ntz, request_id long, day date, "
                                             "kzt_exact decimal(38,8), daily_limit_kzt decimal(18,2), "
                                             "available_kzt decimal(38,8), prior_spend decimal(38,8)")
    tagged, real = [], ids._tag_ranges
    monkeypatch.setattr(ids, "_tag_ranges", lambda *a: tagged.append(real(*a)) or tagged[-1])
    left = transfers.from_first_refusal(transfers.sums_before(candidates.repartition(5))).collect()
    assert len(left) == 100 and {(r.from_account_id, r.all_before >= 700) for r in left} == {(1, True)}
    assert tagged[0].filter(F.col("from_account_id") == 1).select("_range").distinct().count() > 3  # the hot sender's tasks


def test_rerun_decides_nothing_twice(spark, tmp_path):
    f = _frames(spark, 3)
    args = (f["transfer_requests"], f["bank_accounts"], f["bank_customers"], f["fx_rates"], f["ledger_txns"])
    state = str(tmp_path / "state")
    first_half = f["transfer_requests"].filter("request_id <= 130")
    transfers.run_transfers(first_half, *args[1:], state_dir=state)
    again = transfers.run_transfers(first_half, *args[1:], state_dir=state)
    assert again.count() == 0
    transfers.run_transfers(f["transfer_requests"], *args[1:], state_dir=state)
    decided = transfers.read_decided(spark, state)
    ids = [r.request_id for r in decided.select("request_id").collect()]
    assert len(ids) == len(set(ids)) == f["transfer_requests"].select("request_id").distinct().count()
    # Completed transfers get unique new transaction ids across runs.
    tx = [r.transaction_id for r in decided.filter("outcome = 'completed'").select("transaction_id").collect()]
    assert len(tx) == len(set(tx)) and min(tx) > 3


def test_ingest_rerun_writes_the_same_rows(spark, sf0001):
    first = sorted(map(tuple, transfers.ingest_transfer_requests.from_tables(spark, sf0001).collect()), key=repr)
    second = sorted(map(tuple, transfers.ingest_transfer_requests.from_tables(spark, sf0001).collect()), key=repr)
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
