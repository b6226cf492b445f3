"""Totals refreshed from changes equal totals computed afresh."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from relata.operators.incremental import GroupedTotals
from relata.plans import daily_report, layouts
from relata.sources import Tables

SCHEMA = "transaction_id long, created_at timestamp_ntz, type string, status string, amount_kzt decimal(18,2)"


def _row(rnd, i):
    return (i, dt.datetime(2024, 1, rnd.randint(1, 4), rnd.randint(0, 23)), rnd.choice(["fee", "transfer", None]), "completed",
            rnd.choice([None, Decimal(rnd.randint(-300, 300)) / 4]))


def test_random_changes_equal_a_full_refresh(spark):
    rnd, totals = random.Random(2), GroupedTotals({"day": F.to_date("created_at"), "type": F.col("type")}, ["amount_kzt"])
    rows = {i: _row(rnd, i) for i in range(60)}
    stored = totals.compute(spark.createDataFrame(list(rows.values()), SCHEMA))
    for step in range(3):
        gone = [rows.pop(i) for i in rnd.sample(sorted(rows), 25)]
        new = [_row(rnd, 100 * step + 100 + k) for k in range(10)]
        new += [(*r[:4], None) for r in gone[:5]]  # changed rows: out with the old value, in with the new one
        rows |= {r[0]: r for r in new}
        stored = totals.refreshed(stored, spark.createDataFrame(new, SCHEMA), spark.createDataFrame(gone, SCHEMA)).checkpoint()
        afresh = totals.compute(spark.createDataFrame(list(rows.values()), SCHEMA))
        assert sorted(map(str, stored.collect())) == sorted(map(str, afresh.collect()))
    none = spark.createDataFrame([], SCHEMA)
    assert totals.refreshed(stored, none, spark.createDataFrame(list(rows.values()), SCHEMA)).count() == 0


def test_daily_report_lists_changed_lines(spark):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9)
    old = spark.createDataFrame([(1, at, "a", "completed", Decimal(4)), (2, at, "b", "completed", None), (3, at, "c", "completed", Decimal(1)),
                                 (4, at, "d", "failed", Decimal(1))], SCHEMA)
    added = spark.createDataFrame([(5, at, "a", "completed", Decimal(1)), (6, at, "e", "completed", None)], SCHEMA)
    changed = daily_report.refresh_daily_report(daily_report.store_daily_report(old), added, old.filter("type = 'c'"))
    assert sorted(map(tuple, changed.collect())) == [
        (day, "a", "changed", 1, 2, Decimal(4), Decimal(5), 2.5), (day, "c", "deleted", 1, None, Decimal(1), None, None),
        (day, "e", "inserted", None, 1, None, None, None)]


def test_receiver_lookups_have_bloom_filters(spark, sf001):
    ledger = Tables(spark, sf001).ledger_txns
    layout = layouts.layout_ledger_by_pair(ledger)
    java = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(layout.inputFiles()[0])
    source = java.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    reader = java.ParquetFileReader.open(source)
    columns = {c.getPath().toDotString(): c.getBloomFilterOffset() for c in reader.getFooter().getBlocks()[0].getColumns()}
    reader.close()
    assert columns["to_account_id"] > 0 > columns["from_account_id"]
    for account in [r[0] for r in ledger.select("to_account_id").dropna().distinct().limit(2).collect()] + [-1]:
        found = layouts.ledger_received(layout, account).select("transaction_id").collect()
        assert sorted(found) == sorted(ledger.filter(F.col("to_account_id") == account).select("transaction_id").collect())
