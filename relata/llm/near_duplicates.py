"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is its set of five-word shingles, and a signature of
``COORDINATES`` minima stands for the set. Signatures are posted under each
coordinate-value pair. Documents as alike as ``LIKENESS`` agree on at least
``MATCHES`` coordinates (of a trillion such pairs at the limit, one or two miss
that), so

* a document with fewer shared pairs than that has no partner (skipping),
* and of the others only the rarest pairs need posting: two signatures with
  enough matches must meet in those prefixes.

In a posting list, members are first compared with two pivots. That joins
large groups of copies with a number of comparisons that follows their size.
What is still apart in one list is joined exactly, by the rarest shingles of
the full sets, where only a pair that can be alike enough becomes a row.
Every link is confirmed on full shingle sets.

Defined results: equal sets are one node, so exact copies cost nothing; a
text without words is linked with nothing; fewer than five words count as one
shingle; NULL ids never name a group unless all its ids are NULL; repeated
rows belong to one group; other columns are ignored or, in
:func:`without_copies`, kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.components import components
from relata.llm.word_hashes import chunks, mixed, sequence_hashes, word_hashes
from relata.operators.storage import materialize
from relata.sources.tables import read_table

WORDS = 5
LIKENESS = 75  # percent
COORDINATES = 64
MATCHES = 22

_SKETCH = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                     ("node", pa.int64()), ("signature", pa.list_(pa.int32()))])
_SET = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])
_SEEDS = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array):
    """The distinct shingle hashes of each text, in order."""
    for _, part in chunks(texts):
        words, bounds = word_hashes(part)
        windows = sequence_hashes(words, WORDS)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(windows[a:b - WORDS + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else words[:0]


def _node(shingles: np.ndarray) -> int:
    """A number that only equal sets share."""
    if not len(shingles):
        return 0
    with np.errstate(over="ignore"):
        parts = np.array([len(shingles), shingles.sum(), (shingles * mixed(shingles)).sum()], np.uint64)
    return int(sequence_hashes(parts, 3).view(np.int64)[0])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of each non-empty set, as 32-bit numbers."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    with np.errstate(over="ignore"):
        for k in range(COORDINATES):
            hashed = (values ^ _SEEDS[2 * k]) * _SEEDS[2 * k + 1]
            out[:, k] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return out.view(np.int32)


def sketch(docs: DataFrame) -> DataFrame:
    """``node`` (a set's number), ``n_shingles`` and ``signature`` for each
    row of ``docs`` (``row``, ``doc_id``, ``text``)."""
    def sketched(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part["text"]))
                full = [i for i, s in enumerate(sets) if len(s)]
                signatures: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, _signatures([sets[i] for i in full]).tolist()):
                        signatures[i] = row
                yield pa.RecordBatch.from_arrays([
                    part["row"], part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array(signatures, _SKETCH.field("signature").type)], schema=_SKETCH)

    return docs.select("row", F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sketched, "row bigint, doc_id bigint, n_shingles bigint, node bigint, signature array<int>")


def _sets(docs: DataFrame) -> DataFrame:
    """``node`` and full ``shingles`` of the texts of ``docs``."""
    def listed(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = list(shingle_sets(batch["text"].slice(at, 500)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], _SET.field("shingles").type)], schema=_SET)

    return docs.select(F.col("text").cast("string")).mapInArrow(listed, "node bigint, shingles array<bigint>")


def _postings(nodes: DataFrame) -> DataFrame:
    """Each node under the rarest coordinate-value pairs (``pair``) of its
    signature, as many as two alike signatures need to meet."""
    pairs = nodes.select("node", F.posexplode("signature").alias("k", "value")).select(
        "node", (F.shiftleft(F.col("k").cast("bigint"), 32) + F.col("value").cast("bigint")).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Pairs that nobody shares come first in the order and need no posting.
    prefix = F.size("held") - (MATCHES - 1)
    return pairs.join(shared, "pair").groupBy("node") \
                .agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("held")) \
                .where(F.size("held") >= MATCHES) \
                .select("node", F.aggregate("held", F.lit(0).cast("bigint"), lambda sum, h: sum + h.n).alias("weight"),
                        F.explode(F.slice("held", F.lit(1), prefix)).alias("h")) \
                .select("node", "weight", "h.pair")


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Every member of a posting list with two pivots of the list: one by
    hash, and the one whose signature is shared most, which in a group of
    edited copies is the text that they were made from."""
    pivots = postings.groupBy("pair").agg(F.max(F.struct("weight", "node")).alias("shared"),
                                          F.min(F.struct(F.xxhash64("node"), "node")).alias("hashed"))
    listed = pivots.select("pair", F.explode(F.array_distinct(F.array("shared.node", "hashed.node"))).alias("pivot"))
    return postings.join(listed, "pair").where("node <> pivot") \
                   .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are as alike as ``LIKENESS``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"s{side}")), side)
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.where(100 * common >= LIKENESS * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _matching(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose signatures have enough matches."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("signature").alias(f"s{side}"),
                                        F.col("n_shingles").alias(f"n{side}")), side)
    matches = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.where((100 * F.least("na", "nb") >= LIKENESS * F.greatest("na", "nb")) & (matches >= MATCHES)) \
                .select("a", "b")


def _still_apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and group ``label`` of the members of those posting lists
    that hold more than one group."""
    held = postings.select("pair", "node").join(groups, "node", "left") \
                   .withColumn("label", F.coalesce("label", F.xxhash64("node")))
    open_lists = held.groupBy("pair").agg(F.min("label").alias("lo"), F.max("label").alias("hi")) \
                     .where("lo <> hi").select("pair")
    return held.join(open_lists, "pair", "left_semi").select("node", "label").distinct()


def _set_pairs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different groups that may be alike enough, none left out.

    Shingles stand in order of frequency. Of two alike sets, the larger has
    the first common shingle among its first quarter and the smaller among
    its first seventh; and from there on both hold enough for the likeness.
    """
    held = sets.join(apart, "node").select("node", "label", F.size("shingles").alias("n"),
                                           F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    alone = F.col("n") - F.size("common")
    first = held.join(shared, "shingle").groupBy("node", "label", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("common")) \
        .withColumn("alone", alone) \
        .withColumn("prefix", F.col("n") - F.ceil(F.col("n") * LIKENESS / 100) + 1 - F.col("alone")) \
        .where("prefix > 0") \
        .select("node", "label", "n", "alone", F.posexplode(F.expr("slice(common, 1, cast(prefix as int))")).alias("at", "c")) \
        .select("node", "label", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"), "c.shingle")
    larger = first.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "label", "n", "left")])
    smaller = first.where(F.col("n") - F.col("left") <= F.col("n") - F.ceil(F.col("n") * 2 * LIKENESS / (100 + LIKENESS))) \
                   .select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "label", "n", "left")])
    alike = F.expr(f"""label_a <> label_b and (n_a > n_b or n_a = n_b and node_a <> node_b)
        and 100 * n_b >= {LIKENESS} * n_a
        and {100 + LIKENESS} * least(left_a, left_b) >= {LIKENESS} * (n_a + n_b)""")
    return larger.join(smaller, (larger["shingle"] == smaller["shingle"]) & alike) \
                 .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def grouped(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` linked, itself included) and ``label`` (a number for each
    group, NULL without words) for stored ``docs`` (``row``, ``doc_id``,
    ``text``)."""
    sketches = materialize(sketch(docs), "near-duplicates")
    nodes = materialize(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("row", "signature", "n_shingles")).alias("s")).select("node", "s.*"), "near-duplicates")
    postings = materialize(_postings(nodes), "near-duplicates")
    posted = postings.select("node").distinct().join(nodes, "node").select("row")
    sets = materialize(_sets(docs.join(posted, "row", "left_semi")).dropDuplicates(["node"]), "near-duplicates")
    links = materialize(_confirmed(_matching(_pivot_pairs(postings), nodes), sets), "near-duplicates")
    more = materialize(_confirmed(_set_pairs(_still_apart(postings, components(links)), sets), sets),
                       "near-duplicates")
    groups = components(links.union(more))
    named = sketches.join(groups, "node", "left").withColumn("label", F.coalesce("label", F.xxhash64("node")))
    smallest = named.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    # Texts without words share a node but no group.
    return named.withColumn("label", F.when(F.col("n_shingles") > 0, F.col("label"))) \
                .join(smallest, "label", "left").select(
                    "row", "doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    "label")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with the columns of stored
    ``docs`` (``doc_id``, ``text`` and any others). Texts without words all
    stay."""
    keyed = docs.withColumn("_copy_row", F.xxhash64("doc_id", "text"))
    found = grouped(keyed.select(F.col("_copy_row").alias("row"), "doc_id", "text"))
    # Each text without words is a group of its own.
    own = F.when(F.col("n_shingles") == 0, F.col("row"))
    chosen = materialize(found.where("doc_id <=> component_id").groupBy("label", own.alias("own")).agg(
        F.min("row").alias("_copy_row")).select("_copy_row", F.col("label").isNull().alias("_copy_all")), "near-duplicates")
    # Repeated rows share a key, and the join has brought them together.
    repeats = Window.partitionBy("_copy_row").orderBy("_copy_row")
    return keyed.join(chosen, "_copy_row").withColumn("_copy_number", F.row_number().over(repeats)) \
                .where("_copy_all or _copy_number = 1").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether the
    document is the one of its group to keep."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"]) \
        .withColumn("row", F.xxhash64("doc_id", "text"))
    return grouped(docs).select("doc_id", "n_shingles", "component_id",
                                (F.col("doc_id") == F.col("component_id")).alias("kept"))
