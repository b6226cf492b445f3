"""Transitive closure of a parent relation with shortest depths.

Semi-naive path doubling. ``known`` holds (node, ancestor, depth) pairs at
their shortest depth; after round i it holds exactly the pairs whose
shortest path has at most 2^i edges. A shortest path of length L in
(2^i, 2^(i+1)] splits into a prefix of exactly 2^i edges, which was found in
round i (the ``fresh`` pairs), and a remainder of at most 2^i edges, which is
in ``known``. So each round joins only the previous round's fresh pairs with
``known`` instead of ``known`` with itself, keeps the smallest depth per
pair, and drops pairs already known (those have a shorter depth). A
hierarchy of depth d needs about log2(d) + 1 rounds, and the join work per
round is proportional to the pairs found in the round before. The loop stops
when a round finds no new pair. Each round's fresh pairs are stored once with
a reliable checkpoint in the shared folder (spark.checkpoint.dir); ``known``
is the union of those stored rounds, so lineage stays one round deep and no
round rewrites the pairs found before it. Cycles are harmless: a node
reaching itself is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import ensure_checkpoint_dir


def transitive_closure(edges: DataFrame, child: str = "child", parent: str = "parent",
                       max_rounds: int = 64) -> DataFrame:
    """``(node, ancestor, depth)`` for every ancestor reachable by one or more
    edges, at the shortest depth; a node is never its own ancestor."""
    ensure_checkpoint_dir(edges.sparkSession)
    known = (edges.select(F.col(child).alias("node"), F.col(parent).alias("ancestor"))
             .filter(F.col("node") != F.col("ancestor")).distinct()
             .withColumn("depth", F.lit(1)))
    known = known.checkpoint()
    fresh = known
    for _ in range(max_rounds):
        a = fresh.select("node", F.col("ancestor").alias("_mid"), F.col("depth").alias("_d1"))
        b = known.select(F.col("node").alias("_mid"), "ancestor", F.col("depth").alias("_d2"))
        longer = (a.join(b, "_mid").filter(F.col("node") != F.col("ancestor"))
                  .groupBy("node", "ancestor").agg(F.min(F.col("_d1") + F.col("_d2")).alias("depth")))
        fresh = longer.join(known.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        fresh = fresh.checkpoint()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
    raise RuntimeError("closure did not converge")
