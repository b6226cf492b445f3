"""Groups of equal texts against brute force."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from relata.llm import content_sort

RNG = random.Random(3)


@pytest.fixture(scope="module")
def rows():
    base = ["".join(RNG.choices("ab \n\tÉ", k=RNG.randint(0, 6))) for _ in range(300)]
    head = "the same long beginning of many texts " * 3
    texts = [None, "", " \n\x0b", "\x85", " ", *base, *["hot copy"] * 400, *["hot  copy\n"] * 40,
             *[head + str(i % 30) for i in range(90)], "x" * 200_000, "x" * 200_000 + " "]
    return [(None if i % 97 == 5 else i, t, f"s{i % 4}") for i, t in enumerate(texts)]


def _expected(rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    out = []
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), k == 0, digest) for k, m in enumerate(members)]
    return sorted(out, key=str)


def test_groups_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(7)
    found = content_sort.grouped(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows)


def test_repeated_rows_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7)] * 3 + [(2, None, 8)], "doc_id long, text string, extra int")
    found = content_sort.grouped(docs)
    assert found.columns == ["doc_id", "extra", *content_sort.RESULTS]
    assert sorted((r["doc_id"], r["extra"], r["group_size"], r["kept"]) for r in found.collect()) == [
        (1, 7, 3, False), (1, 7, 3, False), (1, 7, 3, True), (2, 8, 1, True)]
    assert content_sort.grouped(docs.where("false")).count() == 0


def test_runs_go_on_over_batches():
    batches = [pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "_text": texts}) for ids, texts in [
        ([1, 2], ["a", "a"]), ([3], ["a"]), ([4, 5, 6], ["a", "b", "c"]), ([7, 8], ["c", "d"]), ([9], ["e"])]]
    rows = [tuple(r.values()) for b in content_sort._compared(iter(batches)) for r in b.to_pylist()]
    assert rows == [(1, 1, 4, True, True), (2, 1, 4, False, True), (3, 1, 4, False, True), (4, 1, 4, False, True),
                    (5, 5, 1, True, False), (6, 6, 2, True, False), (7, 6, 2, False, False), (8, 8, 1, True, False),
                    (9, 9, 1, True, True)]
