"""Finds licence notices in texts by patience alignment.

A notice is compared with its template word by word: words that stand once
in both anchor the alignment, the longest increasing run of anchors is kept,
and the gaps between anchors are aligned in the same way, where more words
have become unique. Coverage is the share of template words found in order,
so changed, missing or added words cost only themselves. Only the words that
tell a licence from its siblings, such as its version, have to be there.

Only stretches of a text where enough different words of a template lie close
together are aligned, which keeps very long texts cheap and lets one text hold
several notices. No single word has to be there for that.

Defined results: a NULL or empty text has no notice; of equal coverage, the
first template in order wins; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources.tables import read_table

# Share of a template's words that makes a notice.
COVERAGE = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_CLAUSES = (_BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions "
                "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
                "this list of conditions and the following disclaimer in the documentation and/or other materials "
                "provided with the distribution. ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted")

# Notices as they are commonly written, by SPDX name. "BSD" is the opening that
# all BSD licences share, where the clauses that tell them apart don't follow.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", _MIT],
    "MIT-0": [_MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
              "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
              "to do so. The software is provided as is"],
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD_CLAUSES + "This software is provided"],
    "BSD-3-Clause": [_BSD_CLAUSES + "Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission."],
    "BSD-4-Clause": [_BSD_CLAUSES + "All advertising materials mentioning features or use of this software must display "
                     "the following acknowledgement"],
    "ISC": [_ISC, _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [_ISC + ". The software is provided as is"],
    "all-rights-reserved": ["All rights reserved."],
}
# What a notice must say, word for word, to be told from its siblings.
_SAYS = {
    "MIT": "mit|person obtaining|deal in|without restriction",
    "MIT-0": "do so the software is provided",
    "BSD-2-Clause": "with the distribution this software is provided",
    "BSD-3-Clause": r"with the distribution (?:\w )?(?:neither the|the) names? of",
    "BSD-4-Clause": "all advertising materials",
    "0BSD": "hereby granted the software is provided",
}


def _add(name: str, title: str, version: str, *texts: str) -> None:
    """Templates of a licence that its title and version tell from others."""
    TEMPLATES[name] = [text.format(title=title, version=version) for text in texts]
    title, number = re.escape(title.lower()), re.escape(version.removesuffix(".0"))
    _SAYS[name] = (rf"(?=.*(?<!\S){title}(?!\S))"
                   rf".*(?<!\S)(?:version|v|license|{title}) v?{number}(?:\.0)?")


for _version in ("1.0", "1.1", "2.0"):
    _add(f"Apache-{_version}", "Apache License", _version, "Licensed under the {title}, Version {version}.",
         "Licensed under the {title} {version}.",
         "Licensed under the {title}, Version {version} (the License); you may not use this file "
         "except in compliance with the License.")
    _add(f"MPL-{_version}", "Mozilla Public License", _version,
         "This Source Code Form is subject to the terms of the {title}, v. {version}.",
         "The contents of this file are subject to the {title} Version {version} (the License); you may not use "
         "this file except in compliance with the License.")
for _name, _title, _version in [
        ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _add(_name, f"GNU {_title} Public License", _version,
         "This work is licensed under the {title}, version {version}.",
         "This work is licensed under version {version} of the {title}.",
         "under the terms of the {title} version {version} as published by the Free Software Foundation",
         "under the terms of the {title} as published by the Free Software Foundation, version {version} of the License.",
         "under the terms of the {title} as published by the Free Software Foundation, "
         "either version {version} of the License, or (at your option) any later version.")
for _title in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _add(f"CC-{_title}-{_version}", f"CC {_title}", _version, "Licensed under {title} {version}.")

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


_NOTICES = [(name, _words(text)) for name, texts in TEMPLATES.items() for text in texts]
_SURE = {name: re.compile(rf"(?<!\S)(?:{says})(?!\S)") for name, says in _SAYS.items()}
_KNOWN = {word for _, words in _NOTICES for word in words}


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending in both lists."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if w in place]
        # Patience sorting: the top of each pile, and each card's left neighbour.
        tops, cards, left = [], [], {}
        for card in anchors:
            pile = bisect_left(tops, card[1])
            left[card] = cards[pile - 1] if pile else None
            tops[pile:pile + 1], cards[pile:pile + 1] = [card[1]], [card]
        card, run = cards[-1] if cards else None, []
        while card:
            run.append(card)
            card = left[card]
        pairs += run
        ends = [(a0 - 1, b0 - 1), *reversed(run), (a1, b1)]
        if run:
            todo += [(x0 + 1, x1, y0 + 1, y1) for (x0, y0), (x1, y1) in zip(ends, ends[1:])
                     if x1 - x0 > 1 and y1 - y0 > 1]
    return sorted(pairs)


def _stretches(words: list[str], places: dict[str, list[int]], template: list[str]):
    """Stretches that cover enough of a template, from left to right: first
    word, word after the last, and number of template words found."""
    least = ceil(COVERAGE * len(template))
    # Each template word that is missing takes away one different word at most.
    different = set(template)
    enough = len(different) - (len(template) - least)
    if sum(w in places for w in different) < enough:
        return
    hits = sorted(i for w in different for i in places.get(w, ()))
    width, begin = 2 * len(template) + 10, 0
    while begin < len(hits):
        near, left, best, until = Counter(), begin, None, len(words)
        for at in range(begin, len(hits)):
            i = hits[at]
            if i > until:
                break
            near[words[i]] += 1
            while hits[left] <= i - width:
                near[words[hits[left]]] -= 1
                if not near[words[hits[left]]]:
                    del near[words[hits[left]]]
                left += 1
            if len(near) < enough:
                continue
            start = hits[left]
            pairs = aligned(words[start:i + 1], template)
            if len(pairs) < least or best and (len(pairs) <= best[2] or start + pairs[0][0] >= best[1]):
                continue
            best = start + pairs[0][0], start + pairs[-1][0] + 1, len(pairs)
            # The missing words may still follow, with a few others between.
            missing = len(template) - len(pairs)
            until = i + missing + 5 if missing else i
        if not best:
            return
        first, stop, n = best
        begin = bisect_left(hits, stop)
        # A word far before the notice may stand for its first one.
        for start in hits[bisect_left(hits, first) + 1:begin]:
            pairs = aligned(words[start:stop], template)
            if len(pairs) < n:
                break
            first = start + pairs[0][0]
        yield first, stop, n


def notices(text: str | None) -> list[tuple[str, float, int, int]]:
    """Every notice in a text, the best first: (licence, coverage, first word,
    number of words)."""
    words = _words(text) if text else []
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word in _KNOWN:
            places.setdefault(word, []).append(i)
    # A version may be written otherwise than in the template, just after the stretch.
    some = [(n, n / len(template), first, stop, name) for name, template in _NOTICES
            for first, stop, n in _stretches(words, places, template)
            if name not in _SURE or _SURE[name].search(" ".join(words[first:stop + 2]))]
    # Where notices overlap, the one with the most words found stays.
    kept: list[tuple[int, int, str, float]] = []
    for _, share, first, stop, name in sorted(some, key=lambda n: (-n[0], -n[1])):
        at = bisect_left(kept, (first,))
        if (at == 0 or kept[at - 1][1] <= first) and (at == len(kept) or stop <= kept[at][0]):
            kept.insert(at, (first, stop, name, share))
    return sorted(((name, share, first, stop - first) for first, stop, name, share in kept),
                  key=lambda n: (-n[1], -n[3], n[2]))


def scan(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` to ``docs`` (``text`` and any other columns): every
    notice found, best first."""
    @F.pandas_udf("array<struct<license string, coverage double, first_word int, n_words int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("license", "coverage", "first_word", "n_words"), n)) for n in notices(t)]
                          for t in texts], dtype="object")

    return docs.withColumn("licenses", found(F.col("text").cast("string")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document and the best covered one."""
    docs = scan(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return docs.select("doc_id", F.expr("try_element_at(licenses, 1).license").alias("license"),
                       F.expr("try_element_at(licenses, 1).coverage").alias("coverage"), "licenses")
