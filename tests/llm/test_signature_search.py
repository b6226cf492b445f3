"""Ranked search against brute force over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from relata.llm import signature_search

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdeÉñ7", k=RNG.randint(1, 4))) for _ in range(300)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, length, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    out = []
    for q, text in enumerate(queries):
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 50 + 50 * size * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)))
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(q, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    def text(n):
        return "".join(w + RNG.choice([" ", " ", ", ", "_", "\n"]) for w in RNG.choices(WORDS, [1 / i for i in range(1, 301)], k=n))

    base = [text(RNG.choice([1, 5, 40, 40, 200])) for _ in range(400)]
    texts = base + [base[3]] * 150 + [text(9000), None, "", "?!", "a" * 3000]
    return [(None if i % 71 == 3 else i // 2 if i % 50 == 9 else i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("k", [1, 10])
def test_results_equal_brute_force(spark, monkeypatch, rows, k):
    monkeypatch.setattr(signature_search, "QUERIES", 3)
    monkeypatch.setattr(signature_search, "BLOCK_DOCS", 50)
    queries = [rows[3][1], "A_b;É", None, "", "nowhere", *[rows[i][1] + " x" for i in (8, 90, 91)], rows[3][1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 score").repartition(4)
    found = signature_search.search(docs, queries, k).select("query", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, queries, k)


def test_most_documents_are_excluded(spark, monkeypatch, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    queries = [rows[i][1] for i in (20, 21, 22, 23)]
    pairs, scored = [], signature_search._scored
    monkeypatch.setattr(signature_search, "_scored", lambda docs, wanted, queries: (
        pairs.append(wanted.count()), scored(docs, wanted, queries))[1])
    signature_search.search(docs, queries, 5).count()
    assert pairs[0] == 20 and pairs[1] < 0.1 * len(rows) * len(queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert signature_search.search(docs, []).count() == 0
    assert signature_search.search(docs.where("false"), ["a"]).count() == 0
