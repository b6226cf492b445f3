"""Mixing sources to target weights by a splitting tree.

Each source gets a target number of words. Its documents lie in blocks by
hash; a target is met by whole passes over all blocks and then by blocks in a
fixed random order, the last one in part. Every block drawn is a card of its
source's colour. A tree deals the cards to the output shards: at each node
the number of cards of each source that go left follows the multivariate
hypergeometric law, so every shard is a fair random draw although the quotas
hold exactly. The blocks of a source are then handed out in random order
without overlap, and rows are shuffled inside each shard.

All work on rows and sources is DataFrame operations, so there may be as many
sources as web sites. A card's colour is the hash of its source, one of
``COLOURS``; sources of one colour are dealt as one pile, just as fairly, and
only the number of cards of each colour reaches the driver. Hashes replace
random numbers, so reruns agree.

Defined results: sources are ordered by code point with NULL last and weigh
1, 2, 3, 1, ...; a NULL text has size 0 and is never taken; repeated rows are
drawn apart; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.ids import assign_serial
from relata.operators.storage import materialize
from relata.sources.tables import read_table

# Blocks of each source, and how often a document may be taken.
BLOCKS = 1024
MOST_REPEATS = 3
SHARDS = 64

# Piles of cards that the tree deals.
COLOURS = 1024

# Words in one partition of the mix, about; a larger shard takes several.
PARTITION_WORDS = 20_000_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text="text"):
    """Number of words (runs without ASCII white space), 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("bigint"), F.lit(0))


def targets(totals: DataFrame) -> DataFrame:
    """Share all words among the sources by weight, as ``target``.

    ``totals`` has one row for each ``source`` with its ``source_size``. A
    source gets at most ``MOST_REPEATS`` times its own words; what is left over
    is shared again. The share of weight 1 rises until no further source is
    above its limit.
    """
    placed = assign_serial(totals.withColumn("_unnamed", F.col("source").isNull()), ["_unnamed", "source"], "_place")
    weighed = materialize(placed.withColumn("_weight", (F.col("_place") - 1) % 3 + 1), "mix")
    limit, share, last = MOST_REPEATS * F.col("source_size"), 0.0, None
    while share != last:
        full = F.col("_weight") * F.lit(share) > limit
        words, limits, weights = weighed.agg(F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)),
                                             F.sum(F.when(full, 0).otherwise(F.col("_weight")))).first()
        last, share = share, (words - limits) / weights if weights else share
    return weighed.withColumn("target", F.least(F.col("_weight") * F.lit(share), limit.cast("double"))) \
                  .drop("_unnamed", "_place", "_weight")


def _drawn(rng: np.random.Generator, good: int, others: int, draws: int) -> int:
    """A hypergeometric number: good cards among ``draws`` from the pile. From
    a billion cards on, where the two laws agree, a rounded normal number."""
    total = good + others
    if total < 10**9:
        return int(rng.hypergeometric(good, others, draws))
    mean = draws * good / total
    number = round(rng.normal(mean, math.sqrt(mean * (others / total) * ((total - draws) / total))))
    return min(good, draws, max(0, draws - others, number))


def split_quotas(quotas: dict, shards: int, seed: int = 0) -> list[dict]:
    """Deal ``quotas`` (cards by colour) to ``shards`` shards of equal size."""
    rng = np.random.default_rng(seed)

    def deal(held: dict, count: int) -> list[dict]:
        if count == 1:
            return [held]
        total, left_shards = sum(held.values()), count // 2
        draws, others, left = total * left_shards // count, total, {}
        for colour, cards in held.items():
            others -= cards
            left[colour] = _drawn(rng, cards, others, draws)
            draws -= left[colour]
        right = {c: n - left[c] for c, n in held.items()}
        return deal(left, left_shards) + deal(right, count - left_shards)

    return deal(dict(quotas), shards)


def mix(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """How often each stored row is taken, and where to.

    ``docs`` has ``row`` (a unique number), ``doc_id``, ``source`` and
    ``size``. The result has these and ``source_size``, ``target``,
    ``copies`` and ``shards`` (one shard for each copy).
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))) \
               .withColumn("_block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(BLOCKS)).cast("int"))
    # At most BLOCKS rows for each source.
    blocks = docs.groupBy("_key", "_block").agg(F.sum("size").alias("words"))
    totals = blocks.groupBy("_key").agg(F.sum("words").alias("source_size")) \
                   .withColumn("source", F.when(F.col("_key") != "", F.expr("substring(_key, 2)")))
    passes = F.when(F.col("source_size") > 0, F.least(F.lit(MOST_REPEATS), F.floor(F.col("target") / F.col("source_size"))))
    plan = targets(totals).drop("source").withColumn("_passes", F.coalesce(passes, F.lit(0)).cast("int")) \
                          .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))

    # Blocks stand in random order, and documents in random order inside a
    # block. The last, partial pass takes a document if it ends in the rest.
    shuffled = Window.partitionBy("_key").orderBy(F.xxhash64("_key", "_block"), "_block")
    before = F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, -1))
    ordered = blocks.select("_key", "_block", F.coalesce(before, F.lit(0)).alias("_before")).join(plan, "_key")
    upto = Window.partitionBy("_key", "_block").orderBy(F.xxhash64("doc_id", "size", F.lit(1)), "doc_id", "row") \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = docs.withColumn("_upto", F.sum("size").over(upto)).join(ordered, ["_key", "_block"]) \
                .withColumn("_last", F.col("_before") + F.col("_upto") <= F.col("_rest"))

    # What is still missing is filled from one spare document of each power
    # of two, largest first, so that the sum comes near the target.
    spare = drawn.where("not _last and size > 0") \
        .groupBy("_key", F.floor(F.log2("size")).alias("_scale")) \
        .agg(F.min(F.struct(F.xxhash64("doc_id", "size", F.lit(2)), "doc_id", "row", "size")).alias("s")) \
        .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_scale", "s.row", "s.size")), asc=False).alias("spare"))
    missing = drawn.groupBy("_key").agg((F.first("_rest") - F.sum(
        F.when(F.col("_last"), F.col("size")).otherwise(0))).alias("missing"))
    fill = missing.join(spare, "_key").select(F.explode(F.expr("""
        aggregate(spare, named_struct('missing', missing, 'rows', cast(array() as array<bigint>)),
                  (a, s) -> if(s.size <= a.missing,
                               named_struct('missing', a.missing - s.size, 'rows', array_append(a.rows, s.row)),
                               a)).rows""")).alias("row"), F.lit(1).alias("_fill"))
    taken = drawn.join(fill, "row", "left").withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(
        F.col("_passes") + F.when(F.col("_last"), 1).otherwise(F.coalesce("_fill", F.lit(0)))))

    # The cards: each block once for every pass that draws it.
    cards = ordered.withColumn("_draws", F.col("_passes") + (F.col("_before") < F.col("_rest")).cast("int")) \
                   .where("_draws > 0") \
                   .select("_key", "_block", F.explode(F.sequence(F.lit(1), "_draws")).alias("_pass"))
    cards = cards.withColumn("_colour", F.pmod(F.xxhash64("_key"), F.lit(COLOURS)).cast("int"))
    quotas = {r["_colour"]: r["count"] for r in cards.groupBy("_colour").count().orderBy("_colour").collect()}
    # For each colour, how many cards the shards up to each one hold: COLOURS short rows at most.
    dealt = split_quotas(quotas, shards)
    hand = F.broadcast(spark.createDataFrame([(c, list(accumulate(held[c] for held in dealt))) for c in quotas],
                                             "_colour int, _ends array<bigint>"))
    turn = Window.partitionBy("_colour").orderBy(F.xxhash64("_key", "_block", "_pass"), "_key", "_block", "_pass")
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_turn")))
    places = cards.withColumn("_turn", F.row_number().over(turn)).join(hand, "_colour") \
                  .groupBy("_key", "_block").agg(F.sort_array(F.collect_list(F.struct("_pass", shard.alias("_shard")))).alias("_cards"))
    # A document that only fills a gap has no card of its own.
    spare_shard = F.array(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shards)).cast("int"))
    held = F.concat(F.coalesce("_cards._shard", F.array().cast("array<int>")), spare_shard)
    return taken.join(places, ["_key", "_block"], "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "copies",
        F.slice(held, F.lit(1), F.col("copies")).alias("shards"))


def mixed_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix itself: rows of ``docs`` (``doc_id``, ``text``, ``source`` and
    any others), each as often as it is taken, shuffled in the partitions of
    its shard: one, or as many as the words of the mix need."""
    stored = materialize(docs.withColumn("_mix_row", F.monotonically_increasing_id()), "mix")
    sizes = stored.select(F.col("_mix_row").alias("row"), "doc_id", "source", word_count().alias("size"))
    sizes = materialize(sizes, "mix")
    words = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-words // (shards * PARTITION_WORDS)))
    chosen = mix(sizes, shards).where("copies > 0") \
        .select(F.col("row").alias("_mix_row"), F.posexplode("shards").alias("_mix_copy", "_mix_shard"))
    order = F.xxhash64("_mix_row", "_mix_copy")
    part = F.col("_mix_shard") * parts + F.pmod(order, F.lit(parts)).cast("int")
    return stored.join(chosen, "_mix_row").repartitionById(shards * parts, part) \
                 .sortWithinPartitions(order).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    sizes = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count().alias("size"))
    return mix(materialize(sizes, "mix")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
