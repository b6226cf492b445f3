"""Encoding, licences, pages, hashes, trees: parts that need no cluster.
All texts here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from relata.llm import elias_fano, source_mix
from relata.llm.cutting_stock import patterns
from relata.llm.encoding import TextEncoder, tokenizer_path
from relata.llm.license_scans import aligned, notices
from relata.llm.page_text import Page, decoded, layouts, main_texts, trained
from relata.llm.quality_rules import surely_within, text_stats
from relata.llm.source_mix import split_quotas
from relata.llm.word_hashes import word_hashes

ODD_TEXTS = [None, "", " ", "  a  b ", "a\n\n b", "don't  stop\t\n", "<|endoftext|> a", "b<|endoftext|><|startoftext|> \n<|ENDOFTEXT|>", "x\r\ny \x1c z",
             "ΑΣ Σ. Σ", "a\xa0 b", "x　 y z", "İ 12³ ½ 😀 ok", "é é", "word " * 3000, "Same same. Same,"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(tokenizer_path(name), remembered=5)
    for ids, text in zip(encoder.encode(pa.array(ODD_TEXTS)), ODD_TEXTS):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 7, 900_000], list(range(0, 70_000, 7))])
def test_offsets_round_trip_and_select(values):
    coded = elias_fano.encode(np.array(values, np.int64))
    assert elias_fano.decode(coded).tolist() == values
    for i in range(0, len(values), max(1, len(values) // 50)):
        assert elias_fano.select(coded, i) == values[i]
    if len(values) > 1000:
        assert len(coded["low"]) + len(coded["high"]) < len(values)


def test_patterns_hold_every_item_once_and_fill_bins():
    rng = random.Random(1)
    demand = [rng.randint(0, 400) for _ in range(64)]
    made, bins = [0] * 64, 0
    for times, pattern in patterns(demand, 64):
        assert sum(size * number for size, number in pattern.items()) <= 64
        bins += times
        for size, number in pattern.items():
            made[size - 1] += times * number
    assert made == demand
    assert bins <= 1.02 * sum((i + 1) * n for i, n in enumerate(demand)) / 64 + 1
    assert patterns([0, 0], 4) == []


def test_alignment_and_notices():
    assert aligned(list("abcxde"), list("abyde")) == [(0, 0), (1, 1), (4, 3), (5, 4)]
    text = "one two three " * 50 + "\nReleased under the very MIT License. " + "All rights reserved. " * 2
    found = {name: (coverage, words) for name, coverage, _, words in notices(text)}
    assert found["MIT"] == (1.0, 6) and found["all-rights-reserved"][0] == 1.0
    assert notices(None) == notices("") == notices("the license of the city") == []


def test_a_changed_word_of_a_notice_costs_only_itself():
    words = "This work is licensed under the GNU General Public License, version 3.".split()
    for i in range(6):
        changed = " ".join(["Some text."] * 30 + words[:i] + ["other"] + words[i + 1:] + ["More text."] * 30)
        assert [(name, round(12 * share)) for name, share, _, _ in notices(changed)] == [("GPL-3.0", 11)]


def test_every_notice_of_a_licence_is_found():
    text = "Released under the MIT License. " * 3 + "Some text. " * 20 + "All rights reserved. Distributed under the MIT License."
    assert notices(text) == [("MIT", 1.0, 0, 5), ("MIT", 1.0, 5, 5), ("MIT", 1.0, 10, 5),
                             ("all-rights-reserved", 1.0, 55, 3), ("MIT", 0.8, 59, 4)]
    assert len(notices("Licensed under CC BY 4.0. All rights reserved. " * 500)) == 1000


@pytest.mark.parametrize("text, name", [
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("Licensed under the Apache License v2.0", "Apache-2.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under the GNU General Public License, version 2. See section 3.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 9.", None),
    *[(f"You can redistribute it and/or modify it under the terms of the GNU {title}General Public License as published "
       f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later "
       "version.", name) for title, version, name in [
           ("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Affero ", "3", "AGPL-3.0")]],
    *[("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
       "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
       "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
       f"materials provided with the distribution. {rest}", name) for rest, name in [
           ("THIS SOFTWARE IS PROVIDED BY THE AUTHORS", "BSD-2-Clause"),
           ("3. Neither the name of Some Company nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission.", "BSD-3-Clause")]],
])
def test_sibling_licences_are_told_apart(text, name):
    assert [found[0] for found in notices(f"Some text. {text} More text.")] == [name] * (name is not None)


def test_pages_keep_the_article_only():
    model = trained(300)
    fresh = list(layouts(150, seed=77))
    want = ["\n".join(t for _, t, _ in Page(h).blocks if t.isupper()) for h in fresh]
    assert sum(g == w for g, w in zip(main_texts(fresh, model), want)) >= 0.95 * len(fresh)
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp;  B</h1><p>First\n line, long enough to be read "
            "as the text of an article.<p>Second <b>line</b>, also long enough.</article><footer>Contact</footer>")
    assert main_texts([None, "", "<<<", page], model)[3] == (
        "A & B\nFirst line, long enough to be read as the text of an article.\nSecond line, also long enough.")
    # An article node under a removed one can't come back.
    assert decoded([-1, 0, 1, 2], np.array([-9.0, 9.0, -9.0, 1.0])) == [False, True, False, False]


def test_pages_keep_text_that_has_no_element_of_its_own():
    model = trained()
    text = "Some made-up words, long enough to be read as the text of an article."
    pages = ["<body><h1>T</h1>First part<br><br>Second part</body>", f"<p>{text}</p>",
             f"<body><nav><a href=/>Home</a></nav><h1>T</h1>{text}<hr>{text}<footer>Contact</footer></body>",
             f"<div class=content>{text}<p>{text}</p>{text}</div>"]
    assert main_texts(pages, model) == [
        "T\nFirst part Second part", text, f"T\n{text}\n{text}", f"{text}\n{text}\n{text}"]
    # Only text beside block elements is a node of its own.
    assert Page("<div>a<p>b<p>c</div>").tokens == [["html"], ["<div>"], ["#text"], ["<p>"], ["<p>"]]


def test_pages_without_head_end_and_with_formulas():
    text = "Some made-up words, long enough to be read as the text of an article."
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x{=}2</annotation></math>"
    pages = [f"<head><title>T</title><p>{text}", f"<head><meta charset=utf-8><title>T</title>{text}",
             f"<html><head><title>T</title><style>p{{}}</style></head><p>{text}", f"<article><p>{text} So {formula} holds.</p></article>"]
    assert main_texts(pages, trained()) == [text, text, text, f"{text} So x=2 holds."]


def test_word_hashes_fold_case_and_keep_texts_apart():
    texts = pa.array(["The cat", "", " \t", "the  CAT thecat É"], pa.large_string())
    hashes, bounds = word_hashes(texts)
    assert bounds.tolist() == [0, 2, 2, 2, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4


def test_text_stats_and_binomial_bound():
    assert text_stats(None) == text_stats("") == (0,) * 6
    assert text_stats("a b c a b c\n#x\n \na b c") == (10, 11, 1, 0, 9, 3)
    assert surely_within(0, 500, 0.01, 0.05) and not surely_within(0, 200, 0.01, 0.05)
    assert not surely_within(10, 1000, 0.01, 0.05)


def test_targets_and_quotas(spark):
    def targets(sizes):
        totals = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        return {r["source"]: r["target"] for r in source_mix.targets(totals).collect()}

    # Weights 1, 2, 3; the third source has room for three times its size only.
    assert targets({"a": 60, "b": 50, None: 10}) == pytest.approx({"a": 30, "b": 60, None: 30})
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0}
    dealt = split_quotas({"a": 500, "b": 1100}, 16)
    assert sum(d["a"] for d in dealt) == 500 and {sum(d.values()) for d in dealt} == {100}
    assert dealt == split_quotas({"a": 500, "b": 1100}, 16)
    large = split_quotas({"a": 3 * 10**9, "b": 10**9, "c": 0}, 4)
    assert sum(d["a"] for d in large) == 3 * 10**9 and {sum(d.values()) for d in large} == {10**9}
    assert all(d["b"] == pytest.approx(10**9 / 4, rel=0.001) and d["c"] == 0 for d in large)
