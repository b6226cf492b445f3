"""Connected components of a graph too large for one machine.

Each round, every node hooks to its smallest neighbour, hooks are followed a
few steps, and edges are redrawn between what is left. Nodes stand in hashed
order, so long chains shrink by a constant factor a round as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b`` bigint): ``node``, ``label``;
    nodes are connected if and only if their labels are equal."""
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.where("a <> b").select(F.xxhash64("a").alias("x"), F.xxhash64("b").alias("y"), "a", "b")
    nodes = both.select(F.col("a").alias("node"), F.col("x").alias("label")) \
                .union(both.select("b", "y")).distinct().checkpoint()
    left = both.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct().checkpoint()
    while not left.isEmpty():
        # A hook always leads to a smaller node, so there are no cycles.
        hooks = left.groupBy("x").agg(F.min("y").alias("to"))
        for _ in range(2):
            further = hooks.select(F.col("x").alias("to"), F.col("to").alias("next"))
            hooks = hooks.join(further, "to", "left").select("x", F.coalesce("next", "to").alias("to"))
        hooks = hooks.checkpoint()
        for side in ("x", "y"):
            moved = hooks.withColumnsRenamed({"x": side, "to": "_to"})
            left = left.join(moved, side, "left").withColumn(side, F.coalesce("_to", side)).drop("_to")
        left = left.where("x <> y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")) \
                   .distinct().checkpoint()
        nodes = nodes.join(hooks.withColumnRenamed("x", "label"), "label", "left") \
                     .select("node", F.coalesce("to", "label").alias("label")).checkpoint()
    return nodes
