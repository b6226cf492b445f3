"""Changes to a shop's customers, orders, line items and parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.deletes import Reference, delete_rows
from relata.operators.storage import commit_table_set, write_table
from relata.session import new_output_dir
from relata.sources import reads

# What becomes of the rows that name a deleted one.
SHOP_REFERENCES = [
    Reference("lineitem", "l_orderkey", "orders", "cascade"),
    Reference("orders", "o_custkey", "customer", "set null"),
    Reference("lineitem", "l_partkey", "part", "restrict"),
]
SHOP_KEYS = {"orders": "o_orderkey", "customer": "c_custkey", "part": "p_partkey"}


@reads
def delete_across_shop_tables(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame,
                              before: dt.datetime = dt.datetime(2001, 1, 1), segment: str = "FURNITURE",
                              part_type: str = "PROMO") -> DataFrame:
    """Clean up a shop: old orders go with their line items, then a segment's
    customers, whose orders stay without one, then a type's parts, except
    those that a line item still names.

    Each delete sees what the one before it left. The four new tables commit
    together; the outcome of every selected row is stored with them and
    returned.
    """
    spark = orders.sparkSession
    tables = {"customer": customer, "orders": orders, "lineitem": lineitem, "part": part}
    root, written, reports = new_output_dir(spark, "shop_cleanup"), {}, []

    def delete(table: str, where) -> None:
        done = delete_rows(tables, SHOP_KEYS, SHOP_REFERENCES, table, where)
        tables.update(done.tables)
        reports.append(done.report.select(F.lit(table).alias("table_name"), "row_id", "outcome", "n_refs"))

    delete("orders", F.col("o_orderdate") < F.lit(before).cast("timestamp_ntz"))
    # The largest table is final now, and later deletes read it back.
    tables["lineitem"] = written["lineitem"] = write_table(tables["lineitem"], f"{root}/lineitem")
    delete("customer", F.col("c_mktsegment") == segment)
    delete("part", F.col("p_type") == part_type)
    tables["outcomes"] = reports[0].unionByName(reports[1]).unionByName(reports[2])
    stored = commit_table_set(spark, {n: df for n, df in tables.items() if n not in written}, "shop_cleanup", root, written)
    return stored["outcomes"]


DELETE_ACROSS_SHOP_TABLES_SQL = """
WITH old_orders AS (SELECT o_orderkey FROM orders WHERE o_orderdate < TIMESTAMP '2001-01-01'),
left_orders AS (SELECT * FROM orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM old_orders)),
left_items AS (SELECT * FROM lineitem WHERE l_orderkey NOT IN (SELECT o_orderkey FROM old_orders))
SELECT 'orders' AS table_name, o_orderkey AS row_id, 'deleted' AS outcome,
       (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS n_refs FROM old_orders
UNION ALL
SELECT 'customer', c_custkey, 'deleted', (SELECT count(*) FROM left_orders WHERE o_custkey = c_custkey)
FROM customer WHERE c_mktsegment = 'FURNITURE'
UNION ALL
SELECT 'part', p_partkey, CASE WHEN n > 0 THEN 'refused' ELSE 'deleted' END, n
FROM (SELECT p_partkey, (SELECT count(*) FROM left_items WHERE l_partkey = p_partkey) AS n
      FROM part WHERE p_type = 'PROMO')
"""
