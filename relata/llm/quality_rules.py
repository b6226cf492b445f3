"""Quality rules with risk-controlled cutoffs.

Two fixed rules reject texts that are very short or repeat themselves. More
rules compare a share measured on the text (symbols, repeated lines, ...)
with a cutoff. Cutoffs are not guessed: on labelled documents, an exact
binomial bound shows which cutoffs surely reject no more than ``RISK`` of the
good documents, for each language apart. They are tested from the mildest to
the strictest up to the first that fails, and the error level is divided by
the number of such series, so the promise holds for all rules together.
Among the safe cutoffs, the one that best tells poor from good is used.

Defined results: a NULL or empty text has no words and fails; documents with
a NULL language form a language of their own; labels that are NULL, repeated
or without a document are harmless (a document counts as good if any label
says so); without enough labels only the fixed rules reject.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.operators.storage import materialize
from relata.sources.tables import read_table

# Share of good documents of a language that the rules may reject, and the
# chance that this promise fails for any language.
RISK = 0.05
ERROR = 0.05

# Cutoffs tried for each measure: 0, 1 / STEPS, 2 / STEPS, ... 1.
STEPS = 50

# A rule must reject poor documents this many times as often as good ones.
GAIN = 10

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

# Each measure lies between 0 (good) and 1 (bad).
MEASURES = {
    "symbols": "least(1.0, n_symbols / word_chars)",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "least(1.0, word_chars / n_words / 50)",
}


def text_stats(text: str | None) -> tuple[int, ...]:
    """``STATS`` of one text. Words are runs without ASCII white space;
    ``n_repeat_words`` counts the words in any three-word window that occurs
    twice or more; lines count if they hold a word."""
    if not text:
        return (0,) * len(STATS)
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, marked = Counter(windows), bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                marked[i:i + 3] = b"\1\1\1"
        repeated = sum(marked)
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
            sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated, len(lines))


def with_stats(docs: DataFrame) -> DataFrame:
    """Add ``STATS`` to ``docs`` (columns of the same names are replaced)."""
    docs = docs.drop(*STATS)
    fields = ", ".join(f"{s} bigint" for s in STATS)

    @F.pandas_udf(f"struct<{fields}>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=STATS, dtype="int64")

    return docs.withColumn("_stats", measured(F.col("text").cast("string"))) \
               .select(*docs.columns, *[F.col(f"_stats.{s}").alias(s) for s in STATS])


def base_failed():
    """The fixed rules: under 50 words, or more than half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def surely_within(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` trials shows, but for a chance of
    ``error``, that the true rate is at most ``risk``: the exact binomial
    probability of so few rejections at that rate is at most ``error``."""
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(risk) + (good - k) * math.log1p(-risk) for k in range(rejected + 1)]
    return math.fsum(map(math.exp, logs)) <= error


def fit_cutoffs(stats: DataFrame, labels: DataFrame, risk: float = RISK,
                error: float = ERROR) -> list[tuple[str | None, str, float]]:
    """The best safe cutoff for each language and measure that has one:
    (language, measure, cutoff); values above the cutoff are rejected."""
    known = labels.where("quality is not null and doc_id is not null") \
                  .groupBy("doc_id").agg((F.max("quality") == 1).alias("_good"))
    bins = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 F.ceil(F.expr(rule) * STEPS).cast("int").alias("bin")) for name, rule in MEASURES.items()]))
    # At most STEPS + 1 rows for each language, measure and label.
    counts = stats.where(~base_failed()).join(known, "doc_id") \
                  .select("lang", "_good", bins.alias("b")) \
                  .groupBy("lang", "b.measure", "_good", "b.bin").count().collect()
    found: dict[tuple, dict[bool, Counter]] = {}
    for row in counts:
        both = found.setdefault((row["lang"], row["measure"]), {True: Counter(), False: Counter()})
        both[row["_good"]][row["bin"]] += row["count"]
    cutoffs = []
    for (lang, measure), both in sorted(found.items(), key=str):
        total = {label: max(1, sum(bins.values())) for label, bins in both.items()}
        above, best = {True: 0, False: 0}, (0.0, None)
        for step in range(STEPS - 1, -1, -1):
            for label in above:
                above[label] += both[label][step + 1]
            if not surely_within(above[True], total[True], risk / len(MEASURES), error / len(found)):
                break
            good, poor = above[True] / total[True], above[False] / total[False]
            if poor >= GAIN * good:
                best = max(best, (poor - good, step / STEPS), key=lambda b: b[0])
        if best[0] > 0:
            cutoffs.append((lang, measure, best[1]))
    return cutoffs


def rejected(cutoffs: list[tuple[str | None, str, float]]):
    """Condition that a document with stats fails one of its cutoffs."""
    fails = F.lit(False)
    for lang, measure, cutoff in cutoffs:
        fails = fails | (F.col("lang").eqNullSafe(F.lit(lang))
                         & (F.ceil(F.expr(MEASURES[measure]) * STEPS) > round(cutoff * STEPS)))
    return fails


def judge(stats: DataFrame, cutoffs: list[tuple[str | None, str, float]]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to stats."""
    return stats.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~rejected(cutoffs)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns.

    Texts are measured once for the cutoffs and again for the verdict, which
    costs less than a stored copy of all texts."""
    stats = materialize(with_stats(docs.select("doc_id", "lang", "text")).drop("text"), "quality")
    measured = with_stats(docs.withColumnsRenamed({s: f"own {s}" for s in STATS}))
    kept = judge(measured, fit_cutoffs(stats, labels)).where("kept").drop("base_failed", "kept", *STATS)
    return kept.withColumnsRenamed({f"own {s}": s for s in STATS}).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats and verdict for every document, with cutoffs from all labels."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "lang", "text"])
    stats = materialize(with_stats(docs).drop("text"), "quality")
    return judge(stats, fit_cutoffs(stats, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", *STATS[:5], "base_failed", "kept")
