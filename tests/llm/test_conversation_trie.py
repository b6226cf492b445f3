"""The conversation trie against brute force. The turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from relata.llm import conversation_trie

RNG = random.Random(11)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(paths):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        path = tuple(paths[conv])
        ends[path].append(str(conv))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
                   leaves[n], saved[n], hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n in members)


def _found(spark, paths, **extra):
    rows = [(c, t, role, text) for c, path in paths.items() for t, (role, text) in enumerate(path)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    members = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    return sorted(tuple(r) for r in conversation_trie.prefix_trie(turns, members).select(*COLUMNS).collect())


@pytest.mark.parametrize("hot", [0, 3], ids=["mixed", "mostly one conversation"])
def test_trie_equals_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(conversation_trie, "ENDS", 7)
    turns = [("user", "a b"), ("user", ""), ("assistant", "a b"), ("us", "er a  b c"), ("", "\n")]
    paths = {c: [turns[int(RNG.random() ** 2 * 5)] for _ in range(RNG.randint(0, 6))] for c in range(600)}
    for c in range(100, 100 + 100 * hot):
        paths[c] = turns[:3]
    paths[7] = [turns[2]] * 300
    paths[8] = [turns[2]] * 301
    assert _found(spark, paths) == brute_force(paths)


def test_odd_rows(spark):
    turns = spark.createDataFrame(
        [(1, None, None, None), (1, 2, "user", "x y"), (1, 2, "user", "x y"), (None, 1, "user", "lost"), (2, 5, "", "")],
        "conv_id long, turn int, role string, text string").selectExpr("*", "'other' depth")
    members = turns.select("conv_id").distinct()
    found = conversation_trie.prefix_trie(turns, members).select(*COLUMNS)
    twice = [("", ""), ("user", "x y"), ("user", "x y")]
    assert sorted(map(tuple, found.collect())) == brute_force({1: twice, 2: [("", "")]})
    none = turns.where("false")
    assert conversation_trie.prefix_trie(none, none.select("conv_id")).count() == 0
