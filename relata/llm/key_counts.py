"""Totals of keys that many blocks of data hold, sent back to each block.

A block names its distinct keys, 64-bit hashes, with their counts, and needs
the total of each over all blocks. Sending every block's keys to every range
of hashes would take rows that grow with the square of the data. Here a block
meets at most ``FAN`` others at a time: they send each other ranges of their
keys, and what one range of such a cluster adds up to is a node about as
large as a block. Nodes meet again in the same way until every node knows all
blocks, and the totals return along the same paths.

So each step shuffles about ``FAN`` rows a block at most, a task holds about one
block's worth of keys however frequent a key is, and the number of steps is
the logarithm of the number of blocks to base ``FAN``: one up to 512 blocks,
two up to 260,000, three up to 130 million.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.operators.storage import materialize

# Blocks or nodes that meet in one step; a power of two.
FAN = 512

_PIECE = "node string, part bigint, child string, keys binary, counts binary"
_ANSWER = "child string, part bigint, counts binary, known bigint"
_PIECE_ARROW = pa.schema([("node", pa.string()), ("part", pa.int64()), ("child", pa.string()),
                          ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER_ARROW = pa.schema([("child", pa.string()), ("part", pa.int64()), ("counts", pa.binary()),
                           ("known", pa.int64())])


def packed(values: np.ndarray) -> bytes:
    """Numbers with their equal-ranking bytes side by side, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_counts(counts: np.ndarray) -> bytes:
    """Two counts a key in the fewest bytes that hold the largest; the first
    byte tells how many."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + packed(counts.astype(kind).ravel())


def _unpacked_counts(data: bytes) -> np.ndarray:
    return unpacked(data[1:], f"u{data[0]}").reshape(-1, 2).astype(np.int64)


def steps(blocks: int, fan: int = FAN) -> list[tuple[int, int]]:
    """For each step, the clusters that remain after it and how many leading
    bits of a hash name its range. The first step cuts ``fan`` ranges, a later
    one as many as there are clusters to meet, so that nodes keep their size."""
    found, left, bits = [], blocks, 0
    while not found or left > 1:
        bits += ((min(left, fan) if found else fan) - 1).bit_length()
        left = max(1, -(-left // fan))
        found.append((left, bits))
    return found


def _pieces(child: str, cluster: int, bits: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Ascending keys cut into ranges, each for the node of its range and cluster."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(keys)).tolist()
    rows = [{"node": f"{part[a]}.{cluster}", "part": int(part[a]), "child": child,
             "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": _packed_counts(counts[a:b])}
            for a, b in zip(cuts, cuts[1:])]
    return pa.Table.from_pylist(rows, schema=_PIECE_ARROW)


class _Node:
    """The pieces that met in one node, with its distinct keys in order."""

    def __init__(self, table: pa.Table):
        self.pieces = table.to_pylist()
        keys = [np.cumsum(unpacked(p.pop("keys"), np.uint64), dtype=np.uint64) for p in self.pieces]
        self.ends = np.cumsum([len(k) for k in keys]).tolist()
        self.keys, self.place = np.unique(np.concatenate(keys), return_inverse=True)

    def sums(self) -> np.ndarray:
        counts = np.concatenate([_unpacked_counts(p["counts"]) for p in self.pieces])
        return np.stack([np.bincount(self.place, counts[:, i], len(self.keys)) for i in (0, 1)], axis=1).astype(np.int64)

    def answers(self, totals: np.ndarray, known: int = 0) -> pa.Table:
        """The totals that each piece asked for; the first also carries ``known``."""
        rows = [{"child": p["child"], "part": p["part"], "counts": _packed_counts(totals[self.place[a:b]]),
                 "known": 0 if a else known} for p, a, b in zip(self.pieces, [0, *self.ends], self.ends)]
        return pa.Table.from_pylist(rows, schema=_ANSWER_ARROW)


def joined_totals(answers: list[dict]) -> np.ndarray:
    """The answers of one block as one row of two totals for each of its keys,
    in ascending order of the keys."""
    return np.concatenate([_unpacked_counts(a["counts"]) for a in sorted(answers, key=lambda a: a["part"])])


def first_pieces(blocks: DataFrame, held: Callable[[dict], tuple[np.ndarray, np.ndarray]],
                 clusters: int, bits: int) -> DataFrame:
    """What every block sends in the first step."""
    def sent(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                cluster = zlib.crc32(row["block"].encode()) % clusters
                yield from _pieces(row["block"], cluster, bits, *held(row)).to_batches()

    return blocks.mapInArrow(sent, _PIECE)


def key_totals(blocks: DataFrame, held: Callable[[dict], tuple[np.ndarray, np.ndarray]],
               label: str, fan: int = FAN) -> tuple[DataFrame, int]:
    """Add up the keys of all ``blocks`` (stored rows, named by ``block``).

    ``held`` gives a block's distinct keys in ascending order and two counts
    for each. Returns stored answers by block (``child``; see
    :func:`joined_totals`) and how many distinct even keys have a total above
    zero. Without blocks there are no answers.
    """
    def merged(bits: int):
        def merge(table: pa.Table) -> pa.Table:
            node, name = _Node(table), table["node"][0].as_py()
            return _pieces(name, int(name.split(".")[1]) // fan, bits, node.keys, node.sums())
        return merge

    def total(table: pa.Table) -> pa.Table:
        node = _Node(table)
        sums = node.sums()
        return node.answers(sums, int(((sums.sum(axis=1) > 0) & (node.keys % np.uint64(2) == 0)).sum()))

    def passed_on(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _Node(table).answers(joined_totals(answers.to_pylist()))

    (clusters, bits), *later = steps(blocks.count(), fan)
    sent = [first_pieces(blocks, held, clusters, bits)]
    for _, bits in later:
        # The first pieces are made again from their blocks, which costs less than storing them.
        if len(sent) > 1:
            sent[-1] = materialize(sent[-1], label)
        sent.append(sent[-1].groupBy("node").applyInArrow(merged(bits), _PIECE))
    answers = materialize(sent.pop().groupBy("node").applyInArrow(total, _ANSWER), label)
    known = answers.agg(F.sum("known")).first()[0] or 0
    while sent:
        answers = materialize(sent.pop().groupBy("node").cogroup(answers.groupBy("child"))
                              .applyInArrow(passed_on, _ANSWER), label)
    return answers, known
