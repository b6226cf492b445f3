"""Sharding documents through fixed virtual slots.

Every document belongs to one of ``SLOTS`` virtual slots by the hash of its
text, so copies stay together. A stored, versioned map says which shard
holds each slot. Rebalancing sums the bytes in each slot and edits the map:
it moves as few slots as even shards need, and the documents of other slots
stay where they are. A large slot may be moved in parts, to which its texts
belong by a second hash, so equal texts still share a shard. Only a text whose
copies are more than an even shard holds is dealt out by ``doc_id``, over
parts of its own; there are fewer such texts than shards.

Defined results: a NULL text has no bytes and belongs to one slot with all
other NULL texts; a document's size is its UTF-8 bytes plus one; repeated
rows and NULL ids are placed row by row; other columns pass through
:func:`assign` unchanged unless they bear the name of a result column, which
then holds the result; an empty table gives an empty table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.session import new_output_dir
from relata.sources.tables import read_table

SLOTS = 4096
# The first parts of a slot are for texts, the others for rows of very large groups.
TEXT_PARTS, ROW_PARTS = 16, 16
PARTS = TEXT_PARTS + ROW_PARTS
# A text with more than this part of a shard's bytes is numbered in several tasks.
DEALT = 100
MAP_SCHEMA = "virtual_slot int, part int, shard int"


def with_slots(docs: DataFrame, shards: int) -> DataFrame:
    """Add each document's ``size``, ``virtual_slot`` and ``part``, and the
    ``deal`` in which :func:`assign` numbers it."""
    sized = docs.withColumns({"size": F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0)) + 1,
                              "_text": F.xxhash64("text")})
    groups = sized.groupBy("_text").agg(F.sum("size").alias("_group"))
    total = groups.agg(F.sum("_group").alias("_all"))
    # At most DEALT texts for each shard, as each has so large a share of all bytes.
    large = groups.join(F.broadcast(total), F.col("_group") * shards * DEALT > F.col("_all")) \
                  .select("_text", (F.col("_group") * shards > F.col("_all")).alias("_split"))
    by_row = F.pmod(F.xxhash64("doc_id"), F.lit(ROW_PARTS)).cast("int")
    by_text = F.pmod(F.shiftright("_text", 32), F.lit(TEXT_PARTS)).cast("int")
    return sized.join(F.broadcast(large), "_text", "left").withColumns({
        "virtual_slot": F.pmod("_text", F.lit(SLOTS)).cast("int"),
        "part": F.when(F.col("_split"), TEXT_PARTS + by_row).otherwise(by_text),
        "deal": F.when(F.col("_split").isNotNull(), by_row).otherwise(0)}).drop("_text", "_split")


def first_map(shards: int) -> dict[tuple[int, int], int]:
    """The map of an empty store: slots dealt out in turn."""
    return {(s, p): s % shards for s in range(SLOTS) for p in range(PARTS)}


def rebalanced(slot_map: dict[tuple[int, int], int], sizes: dict[tuple[int, int], int],
               shards: int) -> dict[tuple[int, int], int]:
    """Edit a map so that ``shards`` shards hold nearly equal bytes.

    Shards above the mean give up slots, largest first, and the emptiest
    shards take them. Only a slot above a hundredth of a shard is moved in
    parts. ``shards`` may be more than the map had before.
    """
    for _ in range(3):  # later passes even out what a large slot upset
        slot_map = _moved_once(slot_map, sizes, shards)
    return slot_map


def _moved_once(slot_map: dict[tuple[int, int], int], sizes: dict[tuple[int, int], int],
                shards: int) -> dict[tuple[int, int], int]:
    mean = sum(sizes.values()) / shards
    units: dict[tuple, int] = {}
    whole: dict[int, int] = {}
    for (slot, _), size in sizes.items():
        whole[slot] = whole.get(slot, 0) + size
    for (slot, part), size in sizes.items():
        split = whole[slot] > mean / 100 or len({slot_map[slot, p] for p in range(PARTS)}) > 1
        key = (slot, part if split else None)
        units[key] = units.get(key, 0) + size
    load, held = [0] * shards, [[] for _ in range(shards)]
    for (slot, part), size in sorted(units.items(), key=lambda u: (-u[1], str(u[0]))):
        shard = slot_map[slot, part or 0]
        load[shard] += size
        held[shard].append((slot, part))
    moved = []
    for shard in range(shards):
        kept = []
        for unit in held[shard]:
            if load[shard] - units[unit] >= mean:
                load[shard] -= units[unit]
                moved.append(unit)
            else:
                kept.append(unit)
        while kept and load[shard] > 0.99 * mean:  # small slots even out the rest
            load[shard] -= units[kept[-1]]
            moved.append(kept.pop())
    edited = dict(slot_map)
    emptiest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(emptiest)
    for slot, part in sorted(moved, key=lambda u: (-units[u], str(u))):
        size, shard = heapq.heappop(emptiest)
        for p in range(PARTS) if part is None else [part]:
            edited[slot, p] = shard
        heapq.heappush(emptiest, (size + units[slot, part], shard))
    return edited


def store_map(spark: SparkSession, slot_map: dict[tuple[int, int], int], path: str, version: int) -> DataFrame:
    """Write a map as a new version below ``path`` and read it back."""
    rows = [(slot, part, shard) for (slot, part), shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists") \
         .parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a slot map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Bytes in each part of each slot: at most ``SLOTS * PARTS`` rows."""
    return slotted.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"))


def assign(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in its shard."""
    keys = ["virtual_slot", "part", "deal"]
    before = Window.partitionBy("shard").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # The map has at most SLOTS * PARTS rows, and only large texts have several deals.
    starts = slotted.groupBy(*keys).count().join(F.broadcast(slot_map), ["virtual_slot", "part"]).select(
        *keys, "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy("doc_id")
    return slotted.drop("shard", "slot").withColumn("_row", F.row_number().over(within)) \
                  .join(F.broadcast(starts), keys) \
                  .withColumn("slot", F.col("_before") + F.col("_row") - 1).drop("_before", "_row", "deal")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Place all documents in shards of nearly equal bytes: an even first map
    is stored, the bytes of its slots are summed and the edited map is stored
    as the next version."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    slotted = with_slots(docs, shards).withColumn("text_crc32", F.crc32(F.encode("text", "utf-8"))).drop("text")
    sizes = {(r["virtual_slot"], r["part"]): r["bytes"] for r in slot_sizes(slotted).collect()}
    path, even = new_output_dir(spark, "slot-map"), first_map(shards)
    store_map(spark, even, path, 1)
    current = store_map(spark, rebalanced(even, sizes, shards), path, 2)
    return assign(slotted, current).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")
