"""Exact duplicates found by sorting documents by their content.

Texts are equal when they are identical without white space. Sampled
splitters cut the order of contents into ranges, one for each task. Each
range is sorted outside memory, so equal texts become neighbours, and every
text is compared in full with the one before it. Within a group, the longest
original text comes first, then the smallest ``doc_id``; that row stays.

The order is that of a text's first ``HEAD`` characters, then of its hash,
so that splitters stay short however long the texts are. It goes on with
length and ``doc_id``: a text with a great many copies is spread over as many
ranges as its rows need. The pieces of such a group, at most two for each
range, are put together by their digests.

Defined results: NULL counts as an empty text, and all texts without a
character other than white space are equal; a NULL ``doc_id`` comes last in
its group; of repeated rows one stays; other columns pass through unless they
bear the name of a result column, which then holds the result; an empty table
gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.operators.storage import materialize
from relata.sources.tables import read_table

HEAD = 32
RESULTS = ["keep_id", "group_size", "kept", "text_sha256"]
_FOUND = T.StructType([T.StructField("keep_id", T.LongType()), T.StructField("group_size", T.LongType()),
                       T.StructField("first", T.BooleanType()), T.StructField("edge", T.BooleanType())])


def _with_runs(rows: pa.RecordBatch, starts: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
    """Add what the runs of equal texts beginning at ``starts`` say of their rows."""
    sizes = np.diff(np.append(starts, len(rows)))
    first = np.zeros(len(rows), bool)
    first[starts] = True
    found = [rows["doc_id"].take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
             pa.array(first), pa.array(np.repeat(edge, sizes))]
    return pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, *_FOUND.names])


def _compared(batches):
    """Find the runs of equal texts in one sorted range.

    Rows leave without their text once their run has ended; until then only
    their other columns are held. ``edge`` marks the range's first and last
    run, which may go on in a neighbouring range.
    """
    held, before, is_first = [], None, True

    def closed(edge):
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return _with_runs(rows, np.zeros(1, np.int64), np.array([edge]))

    for batch in batches:
        if not len(batch):
            continue
        texts, rows = batch["_text"].cast(pa.large_string()), batch.drop_columns(["_text"])
        new = np.ones(len(rows), bool)
        new[0] = not texts[0].equals(before) if before is not None else True
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts, before = np.flatnonzero(new), texts[-1]
        if not len(starts):
            held.append(rows)
            continue
        if held:
            held.append(rows.slice(0, starts[0]))
            yield closed(is_first)
            is_first = False
        if len(starts) > 1:
            ended = rows.slice(starts[0], starts[-1] - starts[0])
            edge = np.zeros(len(starts) - 1, bool)
            edge[0], is_first = is_first, False
            yield _with_runs(ended, starts[:-1] - starts[0], edge)
        held = [rows.slice(starts[-1])]
    if held:
        yield closed(True)


def grouped(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text``, ...) without their text,
    with the ``keep_id`` and ``group_size`` of their group of equal texts,
    whether they are ``kept``, and the digest of the compared text."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = [F.col("_head"), F.col("_hash"), F.col("_chars").desc(), F.col("doc_id").asc_nulls_last()]
    rest = [c for c in docs.columns if c not in {"doc_id", "text", *RESULTS}]
    ranged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *rest, F.length(text).alias("_chars"),
                         F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("_text")) \
                 .withColumns({"_head": F.substring("_text", 1, HEAD), "_hash": F.xxhash64("_text")}) \
                 .repartitionByRange(n, *order).sortWithinPartitions(*order) \
                 .select("doc_id", *rest, F.sha2("_text", 256).alias("text_sha256"),
                         F.spark_partition_id().alias("_range"), "_text")
    kept_columns = [f for f in ranged.schema.fields if f.name != "_text"]
    marked = materialize(ranged.mapInArrow(_compared, T.StructType([*kept_columns, *_FOUND.fields])), "content-sort")
    # At most two pieces for each range, and each range is a task.
    pieces = marked.where("edge").groupBy("text_sha256", "_range").agg(
        F.max("group_size").alias("n"), F.first("keep_id").alias("keep"))
    whole = pieces.groupBy("text_sha256").agg(F.sum("n").alias("_size"), F.min("_range").alias("_first"),
                                              F.min_by("keep", "_range").alias("_keep"))
    return marked.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id", *rest, F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("_range") == F.col("_first"), F.lit(True))).alias("kept"), "text_sha256")


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return grouped(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
