"""Corpus jobs on small made-up tables against brute force, with NULLs, empty
and repeated rows, and the pipeline from end to end."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from relata.llm import (key_counts, near_duplicates, ngram_scores, packing, quality_rules, sharding, source_mix,
                        token_files, version_sketches)
from relata.llm.encoding import encoder, tokenizer_path

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefg", k=RNG.randint(1, 6))) for _ in range(400)]


def _text(n):
    return " ".join(RNG.choices(WORDS, k=n))


def _edited(text, share):
    return " ".join(w if RNG.random() > share else "new" + w for w in text.split())


@pytest.fixture(scope="module")
def rows():
    base = [_text(RNG.choice([3, 8, 60, 150, 700])) for _ in range(60)]
    texts = base + base[:8] + [_edited(t, s) for t in base[:30] for s in (0.01, 0.03, 0.2)] + [None, "", " \n", "Hi", "HI"]
    return [(i, t, ["b", "a", None][i % 3], "en", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, row long").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = _words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.grouped(docs.select("row", "doc_id", "text")).collect()}
    assert found == group
    kept = near_duplicates.without_copies(docs.union(docs)).select("doc_id").collect()
    assert Counter(r["doc_id"] for r in kept if sets[r["doc_id"]]) == Counter(set(group[i] for i in group if sets[i]))
    unnamed = docs.where("row in (2, 3, 4)").withColumn("doc_id", F.lit(None).cast("long"))
    assert near_duplicates.without_copies(unnamed.union(unnamed)).count() == unnamed.count()
    assert near_duplicates.grouped(empty).count() == 0


def test_signatures_with_few_matches_are_still_compared(spark):
    # Of a billion pairs at the limit of likeness, hardly one has fewer matches than this.
    same = list(range(24))
    nodes = spark.createDataFrame([(1, 100, same + [1000 + i for i in range(40)]), (2, 100, same + [2000 + i for i in range(40)])],
                                  "node long, n_shingles long, signature array<int>")
    pairs = near_duplicates._pivot_pairs(near_duplicates._postings(nodes))
    assert [tuple(r) for r in near_duplicates._matching(pairs, nodes).collect()] == [(1, 2)]


def test_scores_equal_brute_force_and_beat_the_base(docs, rows, empty):
    fold = F.when(F.col("doc_id") % 5 == 1, -1).otherwise((F.col("doc_id") % 2).cast("int"))
    found = {r["doc_id"]: r for r in ngram_scores.score(docs.select("doc_id", "text", fold.alias("fold"))).collect()}
    counts = Counter(w for i, t, *_ in rows if i % 5 != 1 for w in [*_words(t), None])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*_words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert ngram_scores.score(empty.select("doc_id", "text", F.lit(0).alias("fold"))).count() == 0


def _expected_scores(rows, fold_of):
    """The same model from plain dictionaries."""
    texts = {i: [None, *_words(t), "\n"] for i, t, *_ in rows}
    words, pairs, before = ([Counter(), Counter()] for _ in range(3))
    for i, tokens in texts.items():
        if fold_of(i) >= 0:
            words[fold_of(i)].update(tokens[1:])
            before[fold_of(i)].update(tokens[:-1])
            pairs[fold_of(i)].update(zip(tokens, tokens[1:]))
    vocabulary, sizes = len(words[0] + words[1]), [sum(w.values()) for w in words]
    scale = 1 + 0.5 * (vocabulary + 1) / sum(sizes)

    def floor(count, size):
        return (count + 0.5) / (size + 0.5 * (vocabulary + 1))

    seen = Counter()
    for i, tokens in texts.items():
        if fold_of(i) >= 0:
            other = 1 - fold_of(i)
            for a, b in zip(tokens, tokens[1:]):
                p, c, w = pairs[other][a, b], before[other][a], words[other][b]
                ratio = round(4 * math.log2(p / c / floor(w, sizes[other]))) if p else None
                seen[c.bit_length(), ratio, min(w, 20)] += 1
    weights = ngram_scores.learned_weights([(c, 0.0 if r is None else 2 ** (r / 4), w / (w + 0.5) * scale, n)
                                            for (c, r, w), n in seen.items()])
    words, pairs, before, size = words[0] + words[1], pairs[0] + pairs[1], before[0] + before[1], sum(sizes)
    scores = {}
    for i, tokens in texts.items():
        scores[i] = 0.0
        for a, b in zip(tokens, tokens[1:]):
            bucket = before[a].bit_length()
            mix = weights.get(bucket, weights[max(weights)] if bucket > max(weights) else (0, 0, 1))
            scores[i] += math.log10(mix[0] * pairs[a, b] / max(1, before[a]) + mix[1] * words[b] / size
                                    + mix[2] * floor(words[b], size))
    return scores


@pytest.mark.parametrize("fan", [2, 4, 512])
def test_model_scores_equal_brute_force_however_many_steps_count(docs, rows, fan):
    fold = F.when(F.col("doc_id") % 5 == 1, -1).otherwise((F.col("doc_id") % 2).cast("int"))
    spread = docs.repartition(9).select("doc_id", "text", fold.alias("fold"))
    expected = _expected_scores(rows, lambda i: -1 if i % 5 == 1 else i % 2)
    found = {r["doc_id"]: r["score"] for r in ngram_scores.score(spread, fan).collect()}
    assert found == pytest.approx(expected)


def test_rows_that_count_words_grow_with_the_number_of_blocks():
    def rows(blocks):
        # Every node of a step sends one row for each range that the step cuts.
        sent, nodes, cut = 0, blocks, 0
        for clusters, bits in key_counts.steps(blocks):
            sent += nodes << (bits - cut)
            nodes, cut = clusters << bits, bits
        return sent

    for blocks in (100, 600, 10_000, 1_000_000, 50_000_000):
        # Rounding up clusters and bits may double the nodes of a step.
        assert rows(blocks) <= 2 * len(key_counts.steps(blocks)) * key_counts.FAN * blocks
    assert [len(key_counts.steps(n)) for n in (0, 1, 512, 513, 50_000_000)] == [1, 1, 1, 2, 3]


def test_sketches_recover_the_differences(docs, rows):
    texts = docs.select("row", version_sketches.passages(F.regexp_replace("text", " ", ". ")).alias("a"),
                        version_sketches.passages(F.regexp_replace(F.lower("text"), " (n|b)", ". $1")).alias("b"))
    sets = {r["row"]: (set(r["a"]), set(r["b"])) for r in texts.collect()}
    for r in version_sketches.likeness(texts, "a", {"b": "near"}).collect():
        a, b = sets.pop(r["row"])
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert not sets


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs.union(docs.limit(1)), str(tmp_path / "ids"), path, 2)
    start = 0
    for r in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"]):
        import pyarrow as pa
        assert r["start"] == start
        assert bytes(r["ids"]) == encoder(path).encode(pa.array([rows[r["doc_id"]][1]]))[0] + b"\2\0\0\0"
        start += len(r["ids"]) // 4
    token_files.write_token_files(empty, str(tmp_path / "none"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_id_once(docs, rows, empty):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, sequence=256).collect()
    ends, filled = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == ends[p["doc_id"]] and p["length"] == len(p["ids"]) // 4
        ends[p["doc_id"]] += p["length"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert set(ends) == {r[0] for r in rows} and max(filled.values()) <= 256
    assert sorted(filled) == list(range(len(filled)))
    assert sum(filled.values()) > 0.9 * 256 * len(filled)
    assert packing.pack_documents(empty, path).count() == 0


def test_shards_are_even_and_keep_slots(docs):
    slotted = sharding.with_slots(docs, 4)
    sizes = {(r["virtual_slot"], r["part"]): r["bytes"] for r in sharding.slot_sizes(slotted).collect()}
    four = sharding.rebalanced(sharding.first_map(4), sizes, 4)
    five = sharding.rebalanced(four, sizes, 5)
    for slot_map, n in ((four, 4), (five, 5)):
        load = Counter()
        for key, size in sizes.items():
            load[slot_map[key]] += size
        assert max(load.values()) - min(load[s] for s in range(n)) <= 2 * max(sizes.values())
    assert sum(four[k] != five[k] for k in sizes) < 0.5 * len(sizes)


def test_only_a_text_too_large_for_a_shard_is_split(spark, tmp_path):
    texts = [_text(30) for _ in range(900)]
    # One text has a third of all bytes, another most of a shard; a slot may hold several texts.
    texts += [texts[0]] * 600 + [texts[1]] * 160 + texts[2:40] + [None, None, "", ""]
    rows = [(None if i % 90 == 7 else i, t, "kept") for i, t in enumerate(texts)] + [(5, texts[5], "kept")]
    (tmp_path / "documents.parquet").mkdir()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents(spark, str(tmp_path)).collect()
    sizes = Counter((i, len((t or "").encode()) + 1, zlib.crc32(t.encode()) if t is not None else None) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sizes
    shards, load, slots = {}, Counter(), {}
    for r in found:
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
        load[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {t for t, s in shards.items() if len(s) > 1} == {zlib.crc32(texts[0].encode())}
    assert set(load) == set(range(8)) and max(load.values()) < 1.05 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    spark.createDataFrame([], docs.schema).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert sharding.shard_documents(spark, str(tmp_path)).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, rows, empty):
    sized = docs.select("row", "doc_id", "source", source_mix.word_count().alias("size"))
    found = source_mix.mix(sized).collect()
    assert len(found) == len(rows)
    taken, aims = Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 3 and len(r["shards"]) == r["copies"] and r["size"] == len(_words(rows[r["row"]][1]))
        taken[r["source"]] += r["copies"] * r["size"]
        aims[r["source"]] = r["target"]
    for source, aim in aims.items():
        assert taken[source] == pytest.approx(aim, rel=0.05)
    again = source_mix.mix(sized.repartition(2)).collect()
    assert {r["row"]: r["copies"] for r in again} == {r["row"]: r["copies"] for r in found}
    assert source_mix.mix(empty.selectExpr("row", "doc_id", "source", "0L size")).count() == 0


def test_mixed_rows_lie_in_the_partitions_of_their_shard(docs, monkeypatch):
    monkeypatch.setattr(source_mix, "PARTITION_WORDS", 1500)
    sized = docs.select("row", "doc_id", "source", source_mix.word_count().alias("size"))
    chosen = {r["row"]: r["copies"] for r in source_mix.mix(sized, 4).collect() if r["copies"]}
    mixed = source_mix.mixed_documents(docs, 4)
    parts = mixed.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert mixed.rdd.getNumPartitions() == len(parts) > 4 and len(parts) % 4 == 0
    assert mixed.columns == docs.columns and mixed.count() == sum(r["count"] for r in parts)
    assert mixed.count() == pytest.approx(sum(chosen.values()), rel=0.1)


def test_many_small_sources_share_piles(spark):
    # More sources than colours; every shard still gets its even part of the cards.
    docs = spark.range(6000).selectExpr("id row", "id doc_id", "concat('site', id % 3000) source", "10L size")
    found = source_mix.mix(docs, 8).collect()
    shards = Counter(s for r in found for s in r["shards"])
    assert len(found) == 6000 and set(shards) == set(range(8))
    assert sum(r["copies"] for r in found) == pytest.approx(6000, rel=0.25)
    assert max(shards.values()) < 1.3 * min(shards.values())


def test_quality_cutoffs_reject_junk_and_keep_good(spark):
    # Good texts have no symbols, poor ones have them on every word.
    def text(good):
        return " ".join(RNG.choice(WORDS) + ("" if good else "###") for _ in range(60))

    rows = [(i, text(i % 10 > 0), "en") for i in range(1500)] + [(None, None, None), (None, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_words", F.lit("kept"))
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 1400)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(1500) if i % 10 > 0}
    assert quality_rules.keep_good(docs.where("false"), labels).count() == 0


def test_pipeline_stages_pass_documents_on(spark, sf0001, rows):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = table.union(table.limit(3)).union(table.limit(2).selectExpr("null", "text", "null", "null", "null")) \
               .union(table.limit(1).selectExpr("null", "null", "null", "null", "null"))
    docs, before = odd, set(odd.toPandas()["text"])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "test")
        texts = set(docs.toPandas()["text"])
        assert docs.columns == table.columns and texts and texts <= before, name
        before = texts
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.collect()}


def test_long_texts_reach_python_workers_in_small_batches(spark, docs, sf0001):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    corpus_pipeline.keep_good_quality(spark, docs.where("false"), sf0001)
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('word ', 100000) as text")
    sizes = [r["size"] for r in texts.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size bigint").collect()]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 6_000_000
