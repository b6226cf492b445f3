"""Streaming jobs converge to their batch statements, and a stopped and
restarted query neither loses nor double counts rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from relata.sources.tables import read_table
from relata.streaming import ledger_streams as ls
from tests.oracle_support import assert_same


def _split(table_path: str, dest: str, name: str, parts: int) -> None:
    """Cut one table into several files (later files hold later ids)."""
    t = pq.read_table(table_path)
    step = -(-t.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"{name}-{i:02d}.parquet"))


def _stage(src_files: str, live: str, upto: int) -> None:
    os.makedirs(live, exist_ok=True)
    for f in sorted(os.listdir(src_files))[:upto]:
        if not os.path.exists(os.path.join(live, f)):
            os.link(os.path.join(src_files, f), os.path.join(live, f))


def test_daily_spend_restart(spark, sf001, tmp_path):
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(os.path.join(sf001, "ledger_txns.parquet"), parts, "ledger_txns", 6)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(parts, live, 3)
    ls.run_daily_spend(spark, live, ck, sink, files_per_trigger=1)
    _stage(parts, live, 6)
    result = ls.run_daily_spend(spark, live, ck, sink, files_per_trigger=2)
    assert_same(result, sf001, ls.STREAM_DAILY_SPEND_SQL)


def test_alerts_exactly_once(spark, sf001, tmp_path):
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(os.path.join(sf001, "ledger_txns.parquet"), parts, "ledger_txns", 4)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "alerts")
    _stage(parts, live, 2)
    ls.run_suspicious_alerts(spark, live, ck, sink)
    ls.run_suspicious_alerts(spark, live, ck, sink)
    _stage(parts, live, 4)
    result = ls.run_suspicious_alerts(spark, live, ck, sink, files_per_trigger=1)
    assert_same(result, sf001, ls.STREAM_SUSPICIOUS_ALERTS_SQL)


def test_audit_counts_restart(spark, sf001, tmp_path):
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(os.path.join(sf001, "audit_entries.parquet"), parts, "audit_entries", 4)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(parts, live, 1)
    ls.run_audit_action_counts(spark, live, ck, sink)
    _stage(parts, live, 4)
    result = ls.run_audit_action_counts(spark, live, ck, sink, files_per_trigger=1)
    assert_same(result, sf001, ls.STREAM_AUDIT_ACTION_COUNTS_SQL)


def test_transfer_stream_matches_batch(spark, sf0001, tmp_path):
    from relata.plans import transfers
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(os.path.join(sf0001, "transfer_requests.parquet"), parts, "transfer_requests", 3)
    _stage(parts, live, 3)
    streamed = ls.run_transfer_stream(spark, live, sf0001, str(tmp_path / "ck"), str(tmp_path / "state"),
                                      files_per_trigger=3)
    batch = transfers.process_transfers.from_tables(spark, sf0001)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_transfer_stream_restart_decides_each_request_once(spark, sf0001, tmp_path):
    parts, live = str(tmp_path / "parts"), str(tmp_path / "live")
    _split(os.path.join(sf0001, "transfer_requests.parquet"), parts, "transfer_requests", 3)
    ck, state = str(tmp_path / "ck"), str(tmp_path / "state")
    _stage(parts, live, 1)
    first = ls.run_transfer_stream(spark, live, sf0001, ck, state).count()
    _stage(parts, live, 3)
    out = ls.run_transfer_stream(spark, live, sf0001, ck, state, files_per_trigger=1)
    ids = [r.request_id for r in out.select("request_id").collect()]
    total = spark.read.parquet(os.path.join(sf0001, "transfer_requests.parquet")) \
                 .select("request_id").distinct().count()
    assert 0 < first < total
    assert len(ids) == len(set(ids)) == total


def test_transfer_batches_read_only_the_state_of_the_one_before(spark, sf0001, tmp_path, monkeypatch):
    from relata.plans import transfers
    parts, live, state = str(tmp_path / "parts"), str(tmp_path / "live"), str(tmp_path / "state")
    _split(os.path.join(sf0001, "transfer_requests.parquet"), parts, "transfer_requests", 3)
    # The last file is the first one again: every request in it is a retry.
    os.link(f"{parts}/transfer_requests-00.parquet", f"{parts}/transfer_requests-99.parquet")
    _stage(parts, live, 4)
    asked, real = [], transfers._committed_runs
    monkeypatch.setattr(transfers, "_committed_runs", lambda s, d, batch=None: asked.append(batch) or real(s, d, batch))
    out = ls.run_transfer_stream(spark, live, sf0001, str(tmp_path / "ck"), state, files_per_trigger=1)
    assert asked == [0, 1, 0, 2, 1, 3, 2, None]  # the batch itself, the one before; None: all, for the result
    ids = [r.request_id for r in out.select("request_id").collect()]
    assert len(ids) == len(set(ids)) > 0
    log = [r.log_id for r in spark.read.parquet(f"{state}/run-*/posting/audit_entries").select("log_id").collect()]
    assert sorted(log) == list(range(1, len(ids) + 1))
    # A batch that is run again posts nothing.
    t = [read_table(spark, sf0001, n) for n in ("transfer_requests", "bank_accounts", "bank_customers", "fx_rates", "ledger_txns")]
    before = len(os.listdir(state))
    assert transfers.run_transfers(*t, state_dir=state, batch=1).count() < len(ids) and len(os.listdir(state)) == before
