"""Token-id files: every document's ids in one concatenated array, with
Elias-Fano coded document ends.

A store is a Parquet folder that Spark writes and commits. Its rows are
segments: a run of documents in ascending ``doc_id`` order, their ids as one
binary array (two bytes an id where the ids allow it), and the coded end of
each document in that array. ``part`` and ``first_id`` place a segment in
the whole store, so a document's offset needs no table of 64-bit offsets.

Defined results: a NULL or empty text has the end id alone; a NULL
``doc_id`` sorts first; repeated rows are stored as often as they come;
other columns are ignored; an empty table gives an empty store.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm import elias_fano
from relata.llm.encoding import BATCH_BYTES, encoder, tokenizer_path
from relata.session import new_output_dir
from relata.sources.tables import read_table

SEGMENT_SCHEMA = ("part int, first_id bigint, n_ids bigint, doc_ids array<bigint>, id_bytes int, "
                  "ids binary, count int, low_bits int, low binary, high binary, "
                  "samples array<bigint>")
DOCUMENT_SCHEMA = "part int, doc_id bigint, start bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the ``text`` of ``docs`` with the tokenizer file, end each
    document with ``end_id`` and write the store to the new folder ``path``."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches):
        encode, written = encoder(tokenizer).encode, 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, int(sizes[-1]) + 1, BATCH_BYTES)))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(sizes)]):
                rows = batch.slice(a, b - a)
                texts = [ids + end for ids in encode(rows["text"])]
                ends = np.cumsum([len(t) // 4 for t in texts])
                ids = np.frombuffer(b"".join(texts), "<u4")
                width = 2 if ids.max() < 1 << 16 else 4
                row = {"part": rows["part"][0].as_py(), "first_id": written, "n_ids": len(ids),
                       "doc_ids": rows["doc_id"].to_pylist(), "id_bytes": width,
                       "ids": ids.astype(f"<u{width}").tobytes(), **elias_fano.encode(ends)}
                written += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=_SEGMENTS)

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
                  .repartitionByRange(n, F.col("doc_id").asc_nulls_first()) \
                  .withColumn("part", F.spark_partition_id()) \
                  .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.mode("errorifexists") \
           .option("compression", "zstd").parquet(path)


_SEGMENTS = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("id_bytes", pa.int32()), ("ids", pa.binary()),
    ("count", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
    ("samples", pa.list_(pa.int64()))])
_DOCUMENTS = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian unsigned 32-bit)."""
    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                ends = elias_fano.decode(row)
                starts = np.append(0, ends[:-1])
                for i in range(0, len(ends), 1000):
                    spans = list(zip(starts[i:i + 1000].tolist(), ends[i:i + 1000].tolist()))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(spans), pa.int32()),
                        pa.array(row["doc_ids"][i:i + 1000], pa.int64()),
                        pa.array([row["first_id"] + a for a, _ in spans], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())],
                        schema=_DOCUMENTS)

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each part (a write task), so its size is known to be small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")) \
                  .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.mapInArrow(documents, DOCUMENT_SCHEMA).join(F.broadcast(parts), "part") \
                 .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_offsets(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                     end_id: int = 2) -> DataFrame:
    """Write all documents as token-id files and read each document's place,
    length and checksum back from them."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path,
                      tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
