"""Compares document versions by invertible Bloom lookup sketches.

A text is a set of passages (lines, cut at sentence ends), each hashed to a
digest. Digests are added into the cells of small tables, which hold a
count, the digests' xor and a check. Subtracting the cells of two versions
cancels what they share; peeling then takes out, one by one, the digests that
stand alone in a cell, and so recovers exactly the passages that differ.
Passages are spread over as many tables as a document needs, so the work
grows with its length; where peeling gets stuck, the document is tried again
with other hashes and twice the tables.

Everything is DataFrame operations. Defined results: a NULL text is empty;
two empty texts are alike; rows are compared one by one under a unique
``row``, so repeated or NULL ids do no harm; other columns pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.operators.storage import materialize

PASSAGE_END = r"\n|(?<=[.!?])\s+"

# Cells of a table: CHOICES groups of GROUP cells, one of each group for every
# digest. A table gets about PASSAGES passages of a comparison.
CHOICES = 4
GROUP = 12
PASSAGES = 20

# Cells of the short sketch that serves as a text's fingerprint.
SHORT = 8


def passages(text: Column) -> Column:
    """The distinct digests of a text's passages."""
    cut = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != "")
    return F.array_distinct(F.transform(cut, lambda p: F.xxhash64(p)))


def fingerprint(text: Column, digests: Column) -> Column:
    """A text's short sketch as a string: its own hash, then the count and
    the xor of the digests in each cell."""
    def cell(i):
        held = F.filter(digests, lambda d: F.pmod(d, F.lit(SHORT)) == i)
        folded = F.aggregate(held, F.lit(0).cast("bigint"), lambda x, d: x.bitwiseXOR(d))
        return F.concat(F.size(held).cast("string"), F.lit(":"), F.lower(F.hex(folded)))

    cells = F.transform(F.sequence(F.lit(0), F.lit(SHORT - 1)), cell)
    return F.concat_ws("-", F.lower(F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))), F.array_join(cells, "-"))


def _cells(digest: str, seed: int) -> str:
    """SQL for the cells of a digest in its table."""
    hashed = f"xxhash64({digest}, {seed}L)"
    return "array(" + ", ".join(
        f"cast({GROUP * i} + pmod(shiftrightunsigned({hashed}, {15 * i}), {GROUP}) as int)"
        for i in range(CHOICES)) + ")"


def _peeled(cells: str, steps: str, seed: int) -> str:
    """SQL that peels subtracted cells: what is left of them, and how many
    digests only the first (``more``) and only the second (``less``) had."""
    alone = "try_element_at(filter(s.cells, c -> abs(c.n) = 1 and c.check = xxhash64(c.x, 0L)), 1)"
    return f"""aggregate(sequence(0, {steps}), named_struct('cells', {cells}, 'more', 0, 'less', 0),
        (s, step) -> if(size(s.cells) = 0, s, transform(array({alone}), p -> if(p is null, s,
            transform(array({_cells('p.x', seed)}), at -> named_struct(
                'cells', filter(transform(s.cells, c -> if(array_contains(at, c.cell),
                    named_struct('cell', c.cell, 'n', c.n - p.n, 'x', c.x ^ p.x, 'check', c.check ^ p.check), c)),
                    c -> c.n <> 0 or c.x <> 0),
                'more', s.more + if(p.n = 1, 1, 0), 'less', s.less + if(p.n = 1, 0, 1)))[0]))[0]))"""


def _differences(texts: DataFrame, first: str, others: list[str], seed: int) -> DataFrame:
    """For each ``row``, ``<other>_diff``: what peeling gives for ``first``
    against each other array of digests (a NULL where it got stuck)."""
    def signed(name: str) -> Column:
        signs = [F.lit(1 if name == first else -int(name == o)).alias(o) for o in others]
        return F.transform(name, lambda d: F.struct(d.alias("digest"), *signs))

    longest = reduce(lambda a, b: F.greatest(a, b), [F.size(o) for o in others]) if len(others) > 1 else F.size(others[0])
    tables = F.ceil((F.size(first) + longest + 1) / F.lit(PASSAGES)) * (1 << seed)
    items = texts.select("row", tables.alias("tables"), F.explode_outer(F.concat(*[signed(c) for c in [first, *others]])).alias("i")) \
        .select("row", F.pmod(F.xxhash64("i.digest", F.lit(-1 - seed)), "tables").alias("table"), "i.*") \
        .withColumn("check", F.expr("xxhash64(digest, 0L)")) \
        .withColumn("cell", F.explode_outer(F.expr(f"if(digest is null, null, {_cells('digest', seed + 1)})")))
    sums = [c for o in others for c in (
        F.sum(o).cast("int").alias(f"{o}_n"),
        F.bit_xor(F.when(F.col(o) != 0, F.col("digest")).otherwise(0)).alias(f"{o}_x"),
        F.bit_xor(F.when(F.col(o) != 0, F.col("check")).otherwise(0)).alias(f"{o}_check"))]
    cells = items.groupBy("row", "table", "cell").agg(F.count(F.lit(1)).alias("held"), *sums)
    lists = [F.collect_list(F.when((F.col(f"{o}_n") != 0) | (F.col(f"{o}_x") != 0), F.struct(
        "cell", F.col(f"{o}_n").alias("n"), F.col(f"{o}_x").alias("x"), F.col(f"{o}_check").alias("check")))).alias(o)
        for o in others]
    tables_of = cells.groupBy("row", "table").agg((F.sum("held") / CHOICES).cast("int").alias("held"), *lists)
    peeled = tables_of.select("row", *[F.expr(_peeled(o, "held", seed + 1)).alias(o) for o in others])
    return peeled.groupBy("row").agg(*[
        F.when(F.max(F.size(f"{o}.cells")) == 0, F.struct(
            F.sum(f"{o}.more").alias("more"), F.sum(f"{o}.less").alias("less"))).alias(f"{o}_diff") for o in others])


def likeness(texts: DataFrame, first: str, others: dict[str, str]) -> DataFrame:
    """Compare the digests in column ``first`` with those in each column of
    ``others`` and put the likeness (shared passages over all passages, 0 to
    1) in the column named for it.

    ``texts`` has a unique ``row``. If it is partitioned by ``row``, nothing
    is shuffled. The first pass is stored, and only documents where peeling
    got stuck are compared again.
    """
    names, done, seed = list(others), None, 0
    kept = [c for c in texts.columns if c != first and c not in names]
    stuck = reduce(lambda a, b: a | b, [F.col(f"{o}_diff").isNull() for o in names])
    while True:
        found = texts.join(_differences(texts, first, names, seed), "row")
        ratios = [F.when(F.size(first) + F.col(f"{o}_diff.less") == 0, 1.0).otherwise(
            (F.size(first) - F.col(f"{o}_diff.more")) / (F.size(first) + F.col(f"{o}_diff.less"))).alias(others[o])
            for o in names]
        again = [F.when(stuck, F.col(c)).alias(c) for c in [first, *names]]
        stored = materialize(found.select(*kept, *ratios, *again), "version-sketches")
        settled = stored.where(F.col(first).isNull()).drop(first, *names)
        done = settled if done is None else done.union(settled)
        texts, seed = stored.where(F.col(first).isNotNull()).drop(*others.values()), seed + 1
        if texts.isEmpty():
            return done
