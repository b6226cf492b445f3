"""Main text of web pages by boosted trees over the nodes of a page.

A page becomes a tree of block elements; a run of text that stands beside
block elements is a node of its own. For each node, features describe its
subtree (length, text and link density, punctuation), its place (depth,
siblings) and its tag and attribute tokens; boosted trees estimate whether it
belongs to the article. A decoder then picks the likeliest consistent
reading: on the way from the root down, nodes are outside, then article, then
removed from the article, and never turn back. So a kept menu inside a
dropped sidebar, or the like, can't occur.

The model is trained on page layouts drawn by :func:`layouts`, which come
labelled. Defined results: a NULL or empty page has an empty text; broken
markup is read as far as it goes; repeated rows give repeated results.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.boosted_trees import BoostedTrees
from relata.sources.tables import read_table

# Layouts drawn to train the model: a fixed number, whatever the input.
TRAINING_PAGES = 600

# Elements that run on inside a block, those without an end tag, and those
# whose text is never shown as text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br "
             "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow "
             "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style title noscript template textarea select option button iframe svg object "
             "canvas audio video datalist annotation annotation-xml mphantom".split())
# Their tags may be left out, so they are no nodes. What a head holds is unseen
# by itself, and anything else belongs to the body.
OUTER = {"html", "head", "body"}
# A new one of these ends an open one.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}}


class Page(HTMLParser):
    """Nodes in page order (``parents`` and attribute ``tokens``) and the text
    ``blocks`` with the node that holds each: the element, or a node of its
    own for text directly in the page or beside block elements."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.tokens, self.blocks = [-1], [["html"]], []
        self.open, self.unseen, self.links = [("html", 0)], [], 0
        self.texts, self.linked = [], 0
        if html:
            self.feed(html)
            self.close()
        self._end_block()

    def _end_block(self, beside: bool = False) -> None:
        """``beside``: the element that holds the text goes on after it."""
        text = " ".join("".join(self.texts).split())
        if text:
            node = self.open[-1][1]
            if beside or node == 0 or node < len(self.parents) - 1:
                self.parents.append(node)
                self.tokens.append(["#text"])
                node = len(self.parents) - 1
            self.blocks.append((node, text, min(len(text), self.linked)))
        self.texts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in UNSEEN:
            self.unseen.append(tag)
        if self.unseen:
            if tag == "body":
                self.unseen = []
            return
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            if tag in ("br", "mtd"):
                self.texts.append(" ")
            return
        ended = self.open[-1][0] in (CLOSED_BY_NEXT.get(tag) or ({"p"} if tag not in VOID else ()))
        self._end_block(beside=not ended)
        if ended:
            self.open.pop()
        if tag in VOID or tag in OUTER:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "aria-label"))
        self.open.append((tag, len(self.parents)))
        self.parents.append(self.open[-2][1])
        self.tokens.append([f"<{tag}>", *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())])

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == "head":
                self.unseen = []
            elif tag in self.unseen:
                while self.unseen.pop() != tag:
                    pass
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in OUTER:
            return
        ended = any(t == tag for t, _ in self.open[1:])
        self._end_block(beside=not ended)
        if ended:
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self.unseen:
            self.texts.append(data)
            self.linked += len(data) * self.links


def _features(page: Page, meaning: dict[str, float]) -> np.ndarray:
    """One row of features for each node; ``meaning`` has how often nodes
    with a token belong to an article."""
    n = len(page.parents)
    length, linked, marks, blocks, inside = (np.zeros(n) for _ in range(5))
    for node, text, links in page.blocks:
        length[node] += len(text)
        linked[node] += links
        marks[node] += text.count(".") + text.count(",")
        blocks[node] += 1
    depth, place, children = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        parent = page.parents[i]
        depth[i], place[i] = depth[parent] + 1, children[parent]
        children[parent] += 1
    for i in range(n - 1, 0, -1):
        for column in (length, linked, marks, blocks):
            column[page.parents[i]] += column[i]
        inside[page.parents[i]] += inside[i] + 1
    own = [[meaning.get(t, 0.5) for t in tokens] for tokens in page.tokens]
    low = np.array([min(v) for v in own])
    above, below = low.copy(), np.array([max(v) for v in own])
    for i in range(1, n):
        above[i] = min(above[i], above[page.parents[i]])
        below[i] = max(below[i], below[page.parents[i]] if page.parents[i] else 0)
    siblings = np.array([children[p] if p >= 0 else 1 for p in page.parents])
    return np.column_stack([
        low, [max(v) for v in own], [sum(v) / len(v) for v in own], above, below, np.log1p(length),
        length / max(1, length[0]), length / (inside + 1), length / np.maximum(blocks, 1),
        linked / np.maximum(length, 1), marks / np.maximum(length, 1), depth, children, siblings,
        np.array(place) / np.maximum(siblings, 1)])


def decoded(parents: list[int], odds: np.ndarray) -> list[bool]:
    """Whether each node is article text in the likeliest reading where nodes
    go from outside to article to removed, and never back."""
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    outside, article, removed = no.tolist(), yes.tolist(), no.tolist()
    for i in range(len(parents) - 1, 0, -1):
        parent = parents[i]
        outside[parent] += max(outside[i], article[i])
        article[parent] += max(article[i], removed[i])
        removed[parent] += removed[i]
    state = ["article" if article[0] > outside[0] else "outside"]
    for i in range(1, len(parents)):
        above = state[parents[i]]
        if above == "outside":
            state.append("article" if article[i] > outside[i] else "outside")
        else:
            state.append("article" if above == "article" and article[i] >= removed[i] else "removed")
    return [s == "article" for s in state]


# Markup that pages use around articles, and names for what isn't article.
_ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post-body">',
            '<section class="article">', '<div class="entry-content">', '<div class="story text">', "<div>"]
_OTHER = {"menu": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', '<div class="breadcrumb">'],
          "header": ["<header>", '<div class="header">', '<div id="masthead">'],
          "footer": ["<footer>", '<div class="footer">', '<div class="copyright">', '<div id="site-footer">'],
          "sidebar": ["<aside>", '<div class="sidebar">', '<div class="related links">', '<div id="widget">'],
          "notice": ['<div class="cookie notice">', '<div class="banner consent">', '<div role="alert">', '<div class="popup modal">'],
          "advert": ['<div class="ad">', '<div class="ads advert">', '<div class="sponsored promo">', '<div id="advertisement">'],
          "form": ["<form>", '<form class="newsletter subscribe">', '<div class="search form">', '<form class="login">'],
          "comments": ['<div class="comments">', '<section id="comments">', '<ul class="comment list">', '<div class="replies discussion">']}


def layouts(count: int, seed: int = 0):
    """Draw labelled pages with made-up words: article text is in capitals.
    Some articles have no element around them, and some text none of its own."""
    rng = random.Random(seed)

    def words(least, most, article=False):
        text = " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))
        text = re.sub(r"(\w+ \w+ \w+ \w+) ", lambda m: m[1] + rng.choice([", ", ". ", " "]), text) + rng.choice([".", ""])
        return text.upper() if article else text

    def other(kind):
        start = rng.choice(_OTHER[kind])
        end = f"</{re.match(r'<(.*?)[ >]', start)[1]}>"
        if kind in ("menu", "sidebar", "footer", "header") and rng.random() < 0.7:
            body = "<ul>" + "".join(f"<li><a href='/'>{words(1, 5)}</a></li>" for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "comments":
            body = "".join(f"<div class='comment'><p>{words(4, 60)}</p></div>" for _ in range(rng.randint(1, 6)))
        else:
            body = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(words(2, 40))
        return start + body + end

    def links():
        return rng.choice([" | ", " "]).join(f"<a href='/'>{words(1, 4)}</a>" for _ in range(rng.randint(2, 8)))

    for _ in range(count):
        start = rng.choice([*_ARTICLE, "", "", ""])
        bare = rng.choice([0, 0, 1, 8] if start else [0, 2, 8, 40])
        parts = [f"<h1>{words(2, 14, True)}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"] + ["br"] * bare)
            text = f"<{tag}>{words(3, 120, True)}</{tag}>"
            parts.append({"li": f"<ul>{text * 2}</ul>", "td": f"<table><tr>{text}</tr></table>",
                          "br": f"{text[4:-5]}<br><br>"}.get(tag, text))
            if rng.random() < 0.06:
                parts.append(other(rng.choice(["advert", "form", "notice", "sidebar"])))
        article = start + "".join(parts) + (start and f"</{re.match(r'<(.*?)[ >]', start)[1]}>")
        # Some pages hold nothing but their article.
        often = rng.choice([0, 0.2, 0.6, 0.6, 0.6, 0.6])
        before = [other(k) for k in ("notice", "header", "menu", "advert") if rng.random() < often]
        after = [other(k) for k in ("sidebar", "comments", "form", "advert", "footer") if rng.random() < often]
        # Links without an element of their own, kept apart from bare article text.
        if start or before:
            before.insert(0, links() * (rng.random() < often / 4))
        if start or after:
            after.append(links() * (rng.random() < often / 4))
        body = "".join([*before, article, *after])
        yield f"<html><body>{rng.choice(['{}', '<div class=page>{}</div>']).format(body)}</body></html>"


def trained(pages: int = TRAINING_PAGES) -> tuple[BoostedTrees, dict[str, float]]:
    """Train on drawn layouts: a node is article if most of its text is."""
    drawn, labels, times = [Page(html) for html in layouts(pages)], [], {}
    for page in drawn:
        article, total = np.zeros(len(page.parents)), np.full(len(page.parents), 1e-9)
        for node, text, _ in page.blocks:
            total[node] += len(text)
            article[node] += len(text) * text.isupper()
        for i in range(len(page.parents) - 1, 0, -1):
            total[page.parents[i]] += total[i]
            article[page.parents[i]] += article[i]
        labels.append(article / total > 0.85)
        labels[-1][0] = False
        for tokens, label in zip(page.tokens, labels[-1]):
            for token in tokens:
                seen = times.setdefault(token, [1, 2])
                seen[0] += int(label)
                seen[1] += 1
    meaning = {token: yes / seen for token, (yes, seen) in times.items()}
    features = np.vstack([_features(page, meaning) for page in drawn])
    return BoostedTrees().fit(features, np.concatenate(labels).astype(float)), meaning


def main_texts(pages: list[str | None], model: tuple[BoostedTrees, dict[str, float]]) -> list[str]:
    """The main text of each page: its article blocks, one on a line."""
    trees, meaning = model
    read = [Page(html) for html in pages]
    odds = trees.score(np.vstack([_features(page, meaning) for page in read])) if read else []
    out, start = [], 0
    for page in read:
        stop = start + len(page.parents)
        kept = decoded(page.parents, odds[start:stop])
        out.append("\n".join(text for node, text, _ in page.blocks if kept[node]))
        start = stop
    return out


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages`` (``html`` and any other columns)."""
    model = trained()

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        out: list[str] = []
        for at in range(0, len(html), 200):
            out += main_texts(html.iloc[at:at + 200].tolist(), model)
        return pd.Series(out, dtype="object")

    return pages.withColumn("text", text(F.col("html").cast("string")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
