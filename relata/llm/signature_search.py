"""Ranked lexical search over bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms, and of how often each
occurs: a term is entered once more for each of ``LEVELS`` that its count
reaches. Documents with about as many entries share a block, whose signatures
lie in slices: one bitmap over the documents for each bit. The slices of a
query's terms, combined, show which documents may hold each term and at most
how often. A signature never misses a term, so the weighted sums over the
terms are upper bounds of the scores.

The documents with the highest bounds are scored from their texts first. Their
lowest score is a limit that every result must reach, and all documents whose
bound reaches it are then scored from their texts. So results are exact, and
a limit never hides a document.

A term is a run of letters and digits, counting every character beyond ASCII
as a letter, with A-Z lower-cased. A document's score for a query sums over
the query's distinct terms ``w * ((1000000000 * tf) div (1000 * tf + 20 * m))``:
``tf`` is the term's count in the document, ``w`` rises with the term's
rarity, and ``m`` with the document's length against the mean.

Queries are a given set, held by the driver and every task, and are evaluated
``QUERIES`` at a time. Everything else is spread over tasks.

Defined results: a NULL text has no terms and is never found; documents with
the same ``doc_id`` are found row by row, each with its own rank; a NULL
``doc_id`` comes last among equal scores; each row of the queries is searched
on its own; a query without terms, and an empty table, find nothing; other
columns are ignored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.word_hashes import chunks, mixed, word_hashes
from relata.operators.storage import materialize
from relata.sources.tables import read_table

# Counts that are told apart in a signature.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128, 256])
# Bits of a signature for each entry, at least, and bits that an entry sets.
BITS, HASHES = 16, 8
# Entries in a block, at most (one document may have more), and its documents.
BLOCK_ENTRIES, BLOCK_DOCS = 1 << 18, 1024
# Queries evaluated at once, and most bounds of terms held at once.
QUERIES, BOUNDS = 256, 1 << 22
# Groups of tasks whose best documents are compared first.
GROUPS = 16

INDEX_SCHEMA = ("width bigint, doc_ids array<bigint>, lengths array<bigint>, slices binary, "
                "query_counts array<bigint>")
_INDEX = pa.schema([("width", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("slices", pa.binary()), ("query_counts", pa.list_(pa.int64()))])
_SEPARATORS = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of a slice of texts, and the bounds of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return word_hashes(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(_SEPARATORS[data].tobytes())))


def _positions(terms: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """The bits that terms set for a level, in signatures of ``width`` (a power of two)."""
    with np.errstate(over="ignore"):
        keys = mixed(terms + np.uint64(level) if np.isscalar(level) else terms + level.astype(np.uint64))
        step = (keys >> np.uint64(32)) | np.uint64(1)
        return ((keys[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


class _Block:
    """Documents of one size class whose signatures are not yet written."""

    def __init__(self, width: int):
        self.width, self.docs, self.lengths, self.entries = width, [], [], []

    def add(self, doc_id, length: int, terms: np.ndarray, levels: np.ndarray) -> bool:
        """Take a document; whether the block is full."""
        self.docs.append(doc_id)
        self.lengths.append(length)
        self.entries.append((terms, levels))
        return len(self.docs) >= min(BLOCK_DOCS, max(8, BLOCK_ENTRIES * BITS // self.width))

    def row(self) -> dict:
        bits = np.zeros((self.width, len(self.docs)), bool)
        doc = np.repeat(np.arange(len(self.docs)), [len(t) for t, _ in self.entries])
        terms, levels = (np.concatenate(c) for c in zip(*self.entries))
        bits[_positions(terms, levels, self.width), doc[:, None]] = True
        return {"width": self.width, "doc_ids": self.docs, "lengths": self.lengths,
                "slices": np.packbits(bits, axis=1).tobytes(), "query_counts": None}


def build_index(docs: DataFrame, query_terms: np.ndarray) -> DataFrame:
    """The signatures of ``docs`` (``doc_id``, ``text``) in blocks, stored. Each
    task also counts its documents with each of the (sorted) ``query_terms``."""
    def blocks(batches):
        open_blocks: dict[int, _Block] = {}
        counts = np.zeros(len(query_terms), np.int64)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for at, texts in chunks(batch["text"]):
                hashes, bounds = term_hashes(texts)
                found = []
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    terms, tf = np.unique(hashes[bounds[i]:bounds[i + 1]], return_counts=True)
                    found.append(terms)
                    reached = np.searchsorted(LEVELS, tf, "right")
                    levels = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
                    width = BITS << max(3, int(len(levels) - 1).bit_length())
                    block = open_blocks.setdefault(width, _Block(width))
                    if block.add(ids[at + i], int(tf.sum()), np.repeat(terms, reached), levels):
                        yield pa.RecordBatch.from_pylist([open_blocks.pop(width).row()], schema=_INDEX)
                if found and len(query_terms):
                    found = np.concatenate(found)
                    place = np.minimum(np.searchsorted(query_terms, found), len(query_terms) - 1)
                    counts += np.bincount(place[query_terms[place] == found], minlength=len(query_terms))
        for block in open_blocks.values():
            yield pa.RecordBatch.from_pylist([block.row()], schema=_INDEX)
        if counts.any():
            yield pa.RecordBatch.from_pylist([{"query_counts": counts.tolist()}], schema=_INDEX)

    return materialize(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                           .mapInArrow(blocks, INDEX_SCHEMA), "signatures")


class Queries(NamedTuple):
    """A set of queries with the figures of the corpus that scores need."""
    terms: np.ndarray    # sorted hashes of all queries' terms
    weights: np.ndarray  # of each term
    places: list         # of each query: its terms' places in ``terms``
    docs: int            # documents with a term
    length: int          # their terms, with repeats

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths * self.docs // self.length

    def blocks(self):
        """Parts of the queries: the first one's number, the terms' places and each query's places among these."""
        for first in range(0, len(self.places), QUERIES):
            part = self.places[first:first + QUERIES]
            used = np.unique(np.concatenate(part))
            if len(used):
                yield first, used, [np.searchsorted(used, p) for p in part]


def gain(tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norms)


def score_bounds(row: dict, queries: Queries):
    """For each query and some documents of a block at a time: the query's
    number, the first document, and the documents' highest possible scores."""
    lengths, width = np.array(row["lengths"], np.int64), row["width"]
    slices = np.frombuffer(row["slices"], np.uint8).reshape(width, -1)
    most = np.append(np.append(0, LEVELS[1:] - 1), np.iinfo(np.int32).max)
    gains = gain(np.minimum(most[:, None], lengths), queries.norms(lengths)).astype(float)
    for first, used, parts in queries.blocks():
        terms, step = queries.terms[used], max(1, BOUNDS // len(used) // 8)
        for left in range(0, slices.shape[1], step):
            some = slices[:, left:left + step]
            docs = slice(8 * left, min(8 * (left + step), len(lengths)))
            reached = np.zeros((len(terms), docs.stop - docs.start), np.int64)
            alive, held = np.arange(len(terms)), np.full((len(terms), some.shape[1]), 255, np.uint8)
            for level in range(len(LEVELS)):
                held = held & np.bitwise_and.reduce(some[_positions(terms[alive], level, width)], axis=1)
                left_over = held.any(axis=1)
                alive, held = alive[left_over], held[left_over]
                if not len(alive):
                    break
                reached[alive] += np.unpackbits(held, axis=1, count=reached.shape[1])
            bounds = np.take_along_axis(gains[:, docs], reached, axis=0)
            for k, places in enumerate(parts):
                if len(places):
                    yield first + k, docs.start, queries.weights[used[places]] @ bounds[places]


_BOUND_SCHEMA = "query int, doc_id bigint, bound bigint"
_BOUNDS = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("bound", pa.int64())])


def _ranked(found: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each query with the highest ``by``, and their ``rank``.
    Each task may have k rows for a query, so groups of tasks are reduced first."""
    found = found.withColumn("group", F.spark_partition_id() % GROUPS)
    for keys in (["query", "group"], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc(by), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.drop("group")


def _highest(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` documents with the highest bounds for each query."""
    def best(batches):
        kept = [(np.zeros(0), []) for _ in queries.places]
        for batch in batches:
            for row in batch.to_pylist():
                for q, start, bounds in score_bounds(row, queries):
                    had, ids = kept[q]
                    good = np.flatnonzero(bounds > (had[-1] if len(had) == k else 0))
                    if len(good):
                        bounds = np.concatenate([had, bounds[good]])
                        order = np.argsort(-bounds, kind="stable")[:k]
                        ids = ids + [row["doc_ids"][start + i] for i in good.tolist()]
                        kept[q] = bounds[order], [ids[i] for i in order.tolist()]
        for q, (bounds, ids) in enumerate(kept):
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int32()), pa.array(ids, pa.int64()),
                                                  pa.array(bounds.astype(np.int64))], schema=_BOUNDS)

    return _ranked(index.mapInArrow(best, _BOUND_SCHEMA), "bound", k).select("query", "doc_id")


def _not_excluded(index: DataFrame, queries: Queries, limits: dict[int, tuple[int, int | None]]) -> DataFrame:
    """Every document that may score above its query's limit, or as much with
    no greater ``doc_id``."""
    def possible(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, found = np.array([-1 if d is None else d for d in row["doc_ids"]]), []
                for q, start, bounds in score_bounds(row, queries):
                    score, last = limits.get(q, (0, None))
                    good = np.flatnonzero((bounds >= score) & (bounds > 0))
                    if last is not None:
                        good = good[(bounds[good] > score) | (ids[start + good] <= last)]
                    found += [(q, row["doc_ids"][start + i], int(bounds[i])) for i in good.tolist()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _BOUNDS)],
                                                     schema=_BOUNDS)

    return index.mapInArrow(possible, _BOUND_SCHEMA)


def _scored(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above 0 of the ``wanted`` pairs (``query``, ``doc_id``)."""
    def scores(batches):
        for batch in batches:
            ids, asked = batch["doc_id"].to_pylist(), batch["queries"].to_pylist()
            for at, texts in chunks(batch["text"]):
                found = []
                hashes, bounds = term_hashes(texts)
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    own = hashes[bounds[i]:bounds[i + 1]]
                    place = np.minimum(np.searchsorted(queries.terms, own), len(queries.terms) - 1)
                    tf = np.bincount(place[queries.terms[place] == own], minlength=len(queries.terms))
                    gains = queries.weights.astype(np.int64) * gain(tf, queries.norms(np.int64(len(own))))
                    found += [(q, ids[at + i], int(gains[queries.places[q]].sum())) for q in asked[at + i]]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _BOUNDS)],
                                                     schema=_BOUNDS)

    # A document is asked for by each query once at most. The stored pairs have a
    # known size, so Spark broadcasts them only where they are few.
    pairs = materialize(wanted.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("query").alias("queries")), "candidates")
    return docs.join(pairs, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "text", "queries") \
               .mapInArrow(scores, _BOUND_SCHEMA).where("bound > 0").withColumnRenamed("bound", "score")


def search(docs: DataFrame, texts: list[str | None], k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query text: ``query`` (its place in
    ``texts``), ``rank``, ``doc_id`` and ``score``; fewer if fewer score above 0."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    own = [np.unique(term_hashes(pa.array([t or ""], pa.large_string()))[0]) for t in texts]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    index = build_index(docs, terms)
    signed = index.where("width is not null")
    count, length = signed.select(F.explode("lengths").alias("n")).agg(F.count("n"), F.sum("n")).first()
    holding = np.zeros(len(terms))
    for place, n in index.where("query_counts is not null").select(F.posexplode("query_counts").alias("place", "n")) \
                         .groupBy("place").agg(F.sum("n")).collect():  # a row for each term of the queries
        holding[place] = n
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], float)
    queries = Queries(terms, weights, [np.searchsorted(terms, t) for t in own], count, length or 1)

    first = _ranked(_scored(docs, _highest(signed, queries, k), queries), "score", k)
    limits = {r["query"]: (r["score"], r["doc_id"]) for r in first.where(F.col("rank") == k).collect()}  # one for each query
    return _ranked(_scored(docs, _not_excluded(signed, queries, limits), queries), "score", k) \
        .select("query", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents nearest to each benchmark item by their words, as a lead
    for texts that quote it."""
    items = read_table(spark, tables_dir, "benchmark", ["item_id", "text"]).collect()  # the given set of queries
    found = search(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), [i["text"] for i in items], k)
    names = spark.createDataFrame([(q, i["item_id"]) for q, i in enumerate(items)], "query int, item_id bigint")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
