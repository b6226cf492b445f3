"""A trie of conversation openings, built from ranges of sorted paths.

A conversation is a path of turns (role and text), and conversations that
begin with the same turns share those nodes. The trie shows how many tokens
are saved when shared openings are processed once.

Paths are sorted over all tasks, so a node's subtree is one run of rows. Most
nodes lie within one range and are finished there, by one pass that keeps the
open path only. The skeleton consists of the nodes that lie on both sides of a
splitter: the trie of the splitters' paths. It is broadcast, each range adds
its part of a skeleton node, and the parts are summed. So an opening that most
conversations share is spread over as many tasks as its rows need.

The skeleton has at most as many nodes as there are ranges times the turns of
the longest conversation. One conversation is one row, with 20 bytes a turn.

Defined results: turns are ordered by ``turn``, NULL first, then by content;
a NULL role or text is empty; repeated rows are repeated turns; rows without
a ``conv_id`` belong to no conversation; a conversation without turns is a
member of the root; other columns are ignored; without conversations there is
no node, not even a root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.source_mix import word_count
from relata.operators.storage import materialize
from relata.session import ensure_checkpoint_dir

# Bytes of the digest that stands for a turn in a path.
DIGEST = 16
# Conversations named in one row when the ends of a skeleton node are joined.
ENDS = 10_000
# Nodes finished in one range are numbered from a multiple of this.
IDS = 1 << 40

_NODES = pa.schema([
    ("node", pa.int64()), ("parent", pa.int64()), ("depth", pa.int64()), ("shared", pa.bool_()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends", pa.string()), ("place", pa.int64())])
_SCHEMA = ("node bigint, parent bigint, depth bigint, shared boolean, conv_id bigint, n_convs bigint, "
           "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, place bigint")
_NO_ENDS = hashlib.sha256().hexdigest()


def sorted_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``path`` (a digest for each turn)
    and the ``words`` of each turn, in ranges of ascending paths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    turn = F.struct("turn", F.left(digest, F.lit(2 * DIGEST)).alias("digest"), word_count().cast("int").alias("words"))
    members = conversations.select("conv_id", F.lit(None).alias("t"))
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(turns.sparkSession)
    return turns.select("conv_id", turn.alias("t")).union(members).where("conv_id is not null") \
                .groupBy(F.col("conv_id").cast("bigint").alias("conv_id")) \
                .agg(F.sort_array(F.collect_list("t")).alias("t")) \
                .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words")) \
                .repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id") \
                .withColumn("range", F.spark_partition_id()).checkpoint()


def _common(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share."""
    turns = min(len(a), len(b)) // DIGEST
    for k in range(turns):
        if a[k * DIGEST:(k + 1) * DIGEST] != b[k * DIGEST:(k + 1) * DIGEST]:
            return k
    return turns


def skeleton(bounds: list[tuple[int, bytes, bytes]]) -> dict[int, tuple[list[int], list[int], bytes]]:
    """The nodes that go on over splitters, from each range's first and last
    path. For each range: the nodes open at its start, those open at its end,
    both from the root down, and the path of the next splitter."""
    trie, count, open_at = {}, 0, [[]]
    for (_, _, last), (_, path, _) in zip(bounds, bounds[1:]):
        level, ids = trie, []
        for depth in range(_common(last, path) + 1):
            turn = path[(depth - 1) * DIGEST:depth * DIGEST] if depth else b""
            if turn not in level:
                count += 1
                level[turn] = (-count, {})
            node, level = level[turn]
            ids.append(node)
        open_at.append(ids)
    splitters = [path for _, path, _ in bounds[1:]] + [b""]
    return {number: (own, after, splitter) for (number, _, _), own, after, splitter
            in zip(bounds, open_at, [*open_at[1:], []], splitters)}


class _Node:
    __slots__ = ("id", "words", "begun", "goes_on", "least", "convs", "children", "leaves", "saved", "inner", "ends")

    def __init__(self, number: int, words: int, begun: bool, goes_on: bool):
        self.id, self.words, self.begun, self.goes_on = number, words, begun, goes_on
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.inner, self.ends = False, None


class _Range:
    """Builds the part of the trie that lies in one range.

    All figures of a node are sums over its parts. What counts once for each
    node is added where the node begins; whether it is a leaf is seen where it
    ends, as members that end in a node come before those that go on.
    """

    def __init__(self, number: int, own: list[int], after: list[int], splitter: bytes):
        self.own, self.after, self.splitter = own, after, splitter
        self.next_id, self.place = number * IDS, number * IDS
        self.open: list[_Node] = []
        self.path, self.rows = b"", []

    def add(self, conv: int, path: bytes, words: list[int]) -> None:
        keep = _common(path, self.path) + 1 if self.open else 0
        first = not self.open
        while len(self.open) > keep:
            self._close()
        for depth in range(keep, len(path) // DIGEST + 1):
            goes_on = depth < len(self.after) and path[:depth * DIGEST] == self.splitter[:depth * DIGEST]
            begun = not (first and depth < len(self.own))
            number = self.after[depth] if goes_on else self.next_id if begun else self.own[depth]
            self.next_id += 1
            self.open.append(_Node(number, words[depth - 1] if depth else 0, begun, goes_on))
        self.path, node = path, self.open[-1]
        node.convs += 1
        node.least = conv if node.least is None else min(node.least, conv)
        if node.begun and not node.goes_on:
            if node.ends is None:
                node.ends = hashlib.sha256(b"%d" % conv)
            else:
                node.ends.update(b",%d" % conv)
        else:
            node.ends = node.ends or []
            node.ends.append(str(conv))
            if len(node.ends) == ENDS:
                self._emit(node, len(self.open) - 1, True, None, 0, 0, 0, 0, ",".join(node.ends))
                node.ends = []

    def _close(self) -> None:
        node = self.open.pop()
        node.saved += (node.convs - node.begun) * node.words
        node.leaves += not node.inner and not node.goes_on
        shared = node.goes_on or not node.begun
        ends = (",".join(node.ends) if node.ends else None) if shared else \
            node.ends.hexdigest() if node.ends else _NO_ENDS
        self._emit(node, len(self.open), shared, node.least, node.convs, node.children, node.leaves, node.saved, ends)
        if self.open:
            above = self.open[-1]
            above.inner = True
            above.least = node.least if above.least is None else min(above.least, node.least)
            above.convs += node.convs
            above.children += node.begun
            above.leaves += node.leaves
            above.saved += node.saved

    def _emit(self, node: _Node, depth: int, shared: bool, *figures) -> None:
        self.place += 1
        parent = self.open[depth - 1].id if depth else None
        self.rows.append((node.id, parent, depth, shared, *figures, self.place))

    def finished(self, least: int = 1):
        """The rows of closed nodes, once there are ``least`` of them."""
        if len(self.rows) >= least:
            columns, self.rows = list(zip(*self.rows)), []
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)

    def close_all(self) -> None:
        while self.open:
            self._close()


def _joined_ends(batches):
    """The digest of every skeleton node's members that end there, from rows
    sorted by node and place."""
    node, digest = None, None
    for batch in batches:
        found = []
        for number, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if number == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                found.append((node, digest.hexdigest()))
            node, digest = number, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in found], pa.int64()),
                                          "ends_sha256": pa.array([e for _, e in found], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``). ``conversations`` (``conv_id``) names the members, so that
    those without turns count too.

    A node is known by ``conv_id``, its smallest member, and ``depth``.
    ``saved_tokens`` are the words that need not be processed again in its
    subtree; ``ends_sha256`` is the digest of the members that end there.
    """
    paths = sorted_paths(turns, conversations)
    bounds = paths.groupBy("range").agg(F.min("path"), F.max("path")).collect()  # a row for each range
    ranges = skeleton(sorted((r[0], bytes(r[1]), bytes(r[2])) for r in bounds))

    def nodes(batches):
        part = None
        for batch in batches:
            rows = batch.to_pydict()
            for number, conv, path, words in zip(rows["range"], rows["conv_id"], rows["path"], rows["words"]):
                part = part or _Range(number, *ranges[number])
                part.add(conv, path, words)
            if part:
                yield from part.finished(10_000)
        if part:
            part.close_all()
            yield from part.finished()

    found = materialize(paths.mapInArrow(nodes, _SCHEMA), "conversation-trie")
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = found.where("shared and ends is not null").select("node", "place", "ends").repartition(n, "node") \
                .sortWithinPartitions("node", "place").select("node", "ends") \
                .mapInArrow(_joined_ends, "node bigint, ends_sha256 string")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    top = found.where("shared").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures]).join(ends, "node", "left")
    top = materialize(top.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "trie-skeleton")
    local = found.where("not shared").withColumnRenamed("ends", "ends_sha256")
    # A node may have very many children only if it is in the skeleton, which is small.
    named = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    own = local.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    high, low = "parent is null or parent < 0", "parent >= 0"
    return top.join(named, "parent", "left").select(*columns) \
              .union(local.where(high).join(named, "parent", "left").select(*columns)) \
              .union(local.where(low).join(own, "parent").select(*columns))
