"""Delete actions over several tables, on small made-up tables and on the shop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.operators.deletes import Reference, delete_rows
from relata.operators.storage import read_table_set
from relata.plans import shop
from relata.sources import Tables

KEYS = {"team": "team_id", "person": "person_id", "report": "report_id"}


@pytest.fixture()
def tables(spark):
    return {
        "team": spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "team_id long, kind string"),
        "person": spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 99)], "person_id long, team long"),
        "report": spark.createDataFrame([(20, 10), (21, 12), (21, 12), (22, 13)], "report_id long, author long"),
        "note": spark.createDataFrame([(21,), (21,), (None,), (77,)], "about long"),
    }


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("action,outcomes,people,notes", [
    ("restrict", [(1, "deleted", 3), (2, "refused", 4)], [10, 11], [21, 21, 77, None]),
    ("set null", [(1, "deleted", 3), (2, "deleted", 7)], [10, 11, 12], [77, None, None, None]),
    ("cascade", [(1, "deleted", 3), (2, "deleted", 7)], [10, 11, 12], [77, None])])
def test_cascade_passes_every_level(tables, action, outcomes, people, notes):
    references = [Reference("person", "team", "team", "cascade"), Reference("report", "author", "person", "cascade"),
                  Reference("note", "about", "report", action)]
    done = delete_rows(tables, KEYS, references, "team", F.col("kind") == "a")
    assert _rows(done.report) == outcomes
    left = {r["person_id"] for r in done.tables["person"].collect()}
    assert {10, 11, 12, 13, 14} - left == set(people)
    assert sorted((r["about"] for r in done.tables.get("note", tables["note"]).collect()), key=str) == notes


def test_circles_and_unknown_actions_are_refused(tables):
    with pytest.raises(ValueError, match="circle"):
        delete_rows(tables, KEYS, [Reference("person", "team", "team", "cascade"),
                                   Reference("team", "team_id", "person", "cascade")], "team", F.lit(True))
    with pytest.raises(ValueError, match="unknown"):
        Reference("person", "team", "team", "ignore")


def test_no_row_names_a_deleted_one(spark, sf001, monkeypatch):
    roots, real = [], shop.new_output_dir
    monkeypatch.setattr(shop, "new_output_dir", lambda *a: roots.append(real(*a)) or roots[-1])
    outcomes = shop.delete_across_shop_tables.from_tables(spark, sf001).filter("outcome = 'deleted'")
    new, old = read_table_set(spark, roots[0]), Tables(spark, sf001)
    for table, column, parent in (("lineitem", "l_orderkey", "orders"), ("orders", "o_custkey", "customer"),
                                  ("lineitem", "l_partkey", "part")):
        gone = outcomes.filter(F.col("table_name") == parent).select(F.col("row_id").alias(column))
        assert gone.count() > 0 and new[table].join(gone, column, "left_semi").count() == 0
    for table in ("orders", "customer", "part"):
        gone = outcomes.filter(F.col("table_name") == table).count()
        assert new[table].count() == getattr(old, table).count() - gone
