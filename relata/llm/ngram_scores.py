"""Scores texts with an n-gram language model made by deleted interpolation.

The probability of a token mixes three estimates: how often it followed the
token before it, how often it occurs at all, and a smoothed floor that no
token falls below. The mixture weights depend on how often the token before
was seen. They are learned by expectation-maximisation on held-out counts:
the training documents form two halves, and each half is predicted with the
counts of the other.

Counting works on blocks of documents. A block asks for the counts of its
distinct words and word pairs, and the totals come back to it through an
exchange whose rows grow in proportion to the number of blocks
(:mod:`relata.llm.key_counts`). No vocabulary is held in one place.

Defined results: a NULL or empty text is its end alone; documents with a
NULL id are training documents; repeated rows count and are scored as often
as they come; without training documents every count is zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.key_counts import FAN, joined_totals, key_totals, packed, unpacked
from relata.llm.shuffle_space import shuffles_freed_early
from relata.llm.word_hashes import chunks, mixed, word_hashes
from relata.operators.storage import materialize
from relata.sources.tables import read_table

# Hashes of pairs have their lowest bit set, those of words don't.
_PAIR = np.uint64(1)
_START, _END = mixed(np.array([11, 12], np.uint64)) & ~_PAIR
_ODD = np.uint64(0xD6E8FEB86659FD93)

_BLOCK = "block string, doc_ids array<bigint>, folds array<int>, bounds binary, words binary, tokens binary"
_SCORE = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def token_blocks(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``fold``, ``text``) as blocks: the distinct word
    hashes of a block and each document's tokens as places in them. Folds 0
    and 1 are the halves of the training documents, -1 is held out."""
    def blocks(batches):
        number = 0
        for batch in batches:
            for at, texts in chunks(batch["text"]):
                words, bounds = word_hashes(texts)
                words &= ~_PAIR
                ends = bounds[1:] + np.arange(len(texts))
                tokens = np.full(len(words) + len(texts), _END)
                tokens[np.delete(np.arange(len(tokens)), ends)] = words
                distinct, place = np.unique(tokens, return_inverse=True)
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "block": [f"{TaskContext.get().partitionId()}-{number}"],
                    "doc_ids": [batch["doc_id"].slice(at, len(texts)).to_pylist()],
                    "folds": [batch["fold"].slice(at, len(texts)).to_pylist()],
                    "bounds": [np.append(0, ends + 1).astype(np.int64).tobytes()],
                    "words": [distinct.tobytes()],
                    "tokens": [packed(place.astype(np.uint32))]},
                    schema=pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                                      ("folds", pa.list_(pa.int32())), ("bounds", pa.binary()),
                                      ("words", pa.binary()), ("tokens", pa.binary())]))

    return docs.mapInArrow(blocks, _BLOCK)


class _Block:
    """One stored block with its distinct words and pairs of neighbours."""

    def __init__(self, row: dict):
        self.doc_ids, self.folds = row["doc_ids"], np.array(row["folds"], np.int64)
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), unpacked(row["tokens"], np.uint32)
        # The token before; a document's first token follows the start mark.
        before = np.append(len(self.words), self.tokens[:-1]).astype(np.int64)
        before[self.bounds[:-1]] = len(self.words)
        self.before = before
        pairs, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        known = np.append(self.words, _START)
        with np.errstate(over="ignore"):
            self.pairs = mixed(known[pairs // len(self.words)] * _ODD + self.words[pairs % len(self.words)]) | _PAIR
        self.fold = np.repeat(self.folds, np.diff(self.bounds))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, then of all pairs, and their ascending order."""
        keys = np.append(self.words, self.pairs)
        return keys, np.argsort(keys)


def _held_keys(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A stored block's words and pairs in ascending order of their hashes,
    with their counts in both training halves."""
    block = _Block(row)
    keys, order = block.keys()
    counts = [np.append(np.bincount(block.tokens[block.fold == f], minlength=len(block.words)),
                        np.bincount(block.pair_of[block.fold == f], minlength=len(block.pairs))) for f in (0, 1)]
    return keys[order], np.stack(counts, axis=1)[order]


def _answered(block: _Block, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the counts in both halves of the pair it ends, of the
    token before it and of itself."""
    keys, order = block.keys()
    totals = np.empty((len(keys), 2), np.int64)
    totals[order] = joined_totals(answers)
    words, pairs = totals[:len(block.words)], totals[len(block.words):]
    # The start mark comes before as many tokens as there are ends.
    contexts = np.vstack([words, words[np.searchsorted(block.words, _END)]])
    return pairs[block.pair_of], contexts[block.before], words[block.tokens]


def _floor(count, total, vocabulary):
    return (count + 0.5) / (total + 0.5 * (vocabulary + 1))


def _bucket(count: np.ndarray) -> np.ndarray:
    """Context-frequency bucket: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(count.astype(np.float64))[1]


def learned_weights(rows: list[tuple[int, float, float, float]], rounds: int = 100) -> dict[int, np.ndarray]:
    """Mixture weights of each bucket by expectation-maximisation. Rows are
    (bucket, pair estimate and word estimate as multiples of the floor,
    number of tokens)."""
    weights = {}
    for bucket in {r[0] for r in rows}:
        part = np.array([r[1:] for r in rows if r[0] == bucket])
        ratios = np.column_stack([part[:, 0], part[:, 1], np.ones(len(part))])
        mix = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = ratios * mix
            mix = (share / share.sum(axis=1, keepdims=True) * part[:, 2:]).sum(axis=0) / part[:, 2].sum()
        weights[bucket] = mix
    return weights


def score(docs: DataFrame, fan: int = FAN) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``, ``fold``; see
    :func:`token_blocks`) with a model of those whose fold is not -1.
    ``fan`` is the number of blocks that exchange counts in one step."""
    with shuffles_freed_early(docs.sparkSession):
        return _scored(docs, fan)


def _scored(docs: DataFrame, fan: int) -> DataFrame:
    blocks = materialize(token_blocks(docs), "ngram-scores")
    counts, vocabulary = key_totals(blocks, _held_keys, "ngram-scores", fan)

    def halves(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.diff(np.frombuffer(row["bounds"], np.int64))
                folds = np.array(row["folds"])
                yield pa.RecordBatch.from_pydict({f"n{f}": [int(sizes[folds == f].sum())] for f in (0, 1)})

    half = blocks.select("folds", "bounds").mapInArrow(halves, "n0 bigint, n1 bigint") \
                 .agg(F.sum("n0"), F.sum("n1")).first()
    totals = np.array([half[0] or 0, half[1] or 0])

    def held_out(_, block: pa.Table, answers: pa.Table) -> pa.Table:
        held = _Block(block.to_pylist()[0])
        pair, before, word = _answered(held, answers.to_pylist())
        found = []
        for fold in (0, 1):
            chosen, other = held.fold == fold, 1 - fold
            p, b, w = pair[chosen, other], before[chosen, other], word[chosen, other]
            floor = _floor(w, totals[other], vocabulary)
            with np.errstate(divide="ignore"):
                ratio = np.log2(p / np.maximum(b, 1) / floor)
            # Quarter octaves; -1000 stands for a pair never seen. One number holds all three.
            ratio = np.where(p > 0, np.round(4 * ratio), -1000).astype(np.int64)
            found.append((_bucket(b).astype(np.int64) << 20) + (ratio + 1000 << 5) + np.minimum(w, 20))
        kinds, times = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"bucket": kinds >> 20, "ratio": (kinds >> 5) % (1 << 15) - 1000, "count": kinds % 32, "n": times})

    together = blocks.groupBy("block").cogroup(counts.groupBy("child"))
    seen = together.applyInArrow(held_out, "bucket bigint, ratio bigint, count bigint, n bigint") \
                   .groupBy("bucket", "ratio", "count").agg(F.sum("n").alias("n")).collect()
    total = int(totals.sum())
    # A word's own estimate over the floor depends on its count alone.
    scale = 1 + 0.5 * (vocabulary + 1) / max(1, total)
    mix = learned_weights([(r["bucket"], 2.0 ** (r["ratio"] / 4) if r["ratio"] > -1000 else 0.0,
                            r["count"] / (r["count"] + 0.5) * scale, r["n"]) for r in seen])
    table = np.array([mix.get(b, mix[max(mix)] if mix and b > max(mix) else (0, 0, 1)) for b in range(65)])

    def scored(_, block: pa.Table, answers: pa.Table) -> pa.Table:
        held = _Block(block.to_pylist()[0])
        pair, before, word = (c.sum(axis=1) for c in _answered(held, answers.to_pylist()))
        weight, floor = table[_bucket(before)], _floor(word, total, vocabulary)
        chance = (weight[:, 0] * pair / np.maximum(before, 1) + weight[:, 1] * word / max(1, total)
                  + weight[:, 2] * floor)
        first = held.bounds[:-1]
        return pa.table({
            "doc_id": pa.array(held.doc_ids, pa.int64()), "held_out": held.folds < 0,
            "n_tokens": np.diff(held.bounds), "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), total),
            "base_score": np.add.reduceat(np.log10(floor), first), "score": np.add.reduceat(np.log10(chance), first)})

    return together.applyInArrow(scored, _SCORE)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return score(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                             F.when(part == 1, -1).otherwise((part > 2).cast("int")).alias("fold")))
