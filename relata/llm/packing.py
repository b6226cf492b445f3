"""Packing documents into fixed-length training sequences.

A document longer than a sequence is cut into whole sequences and a rest.
The lengths of all pieces, in classes of ``GRAIN`` tokens, form a histogram;
:mod:`cutting_stock` turns it into patterns; and the pieces of each class,
ranked, take the places that the patterns have for them. Only the histogram
and the patterns pass through the driver.

Defined results: a NULL or empty text is the end id alone; NULL and repeated
``doc_id`` values are packed row by row; an empty table gives no sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.llm.cutting_stock import patterns
from relata.llm.encoding import encoder, tokenizer_path
from relata.operators.storage import materialize
from relata.sources.tables import read_table

# Lengths are rounded up to this many tokens when patterns are formed.
GRAIN = 16

PIECE_SCHEMA = "doc_id bigint, start bigint, length int, doc_tokens bigint, ids binary"
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()),
                     ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document with the
    end id, cut into pieces of at most ``sequence`` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            encoded = list(zip(batch["doc_id"].to_pylist(), encode(batch["text"])))
            for at in range(0, len(encoded), 1000):
                rows = []
                for doc_id, ids in encoded[at:at + 1000]:
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, sequence):
                        piece = ids[4 * start:4 * (start + sequence)]
                        rows.append((doc_id, start, len(piece) // 4, total, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
               .mapInArrow(cut, PIECE_SCHEMA)


def _places(histogram: dict[int, int], classes: int) -> list[tuple[int, int, int, int, int]]:
    """For each class, runs of ranks and the sequences they go to: (class,
    first rank, ranks, pieces of the class in each sequence, first sequence)."""
    taken, sequence, out = dict.fromkeys(histogram, 0), 0, []
    for times, pattern in patterns([histogram.get(c, 0) for c in range(1, classes + 1)], classes):
        for size, number in pattern.items():
            out.append((size, taken[size], times * number, number, sequence))
            taken[size] += times * number
        sequence += times
    return out


def pack(pieces: DataFrame, sequence: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id``,
    ``start``, ``length`` up to ``sequence`` and any payload)."""
    spark, classes = pieces.sparkSession, sequence // GRAIN
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A class may hold a third of all pieces, so ranks are counted in parts.
    tagged = pieces.withColumn("_class", F.ceil(F.col("length") / GRAIN).cast("int")) \
                   .withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)).cast("int"))
    counts = tagged.groupBy("_class", "_salt").agg(F.count(F.lit(1)).alias("n")).cache()
    histogram = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("_class").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_class", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    places = spark.createDataFrame(_places(histogram, classes),
                                   "_of int, _first bigint, _ranks bigint, _each int, _sequence bigint")
    within = Window.partitionBy("_class", "_salt").orderBy("doc_id", "start")
    ranked = tagged.withColumn("_row", F.row_number().over(within)) \
                   .join(offsets, ["_class", "_salt"]) \
                   .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    # A few places for each of at most `classes` classes.
    here = (F.col("_class") == F.col("_of")) & (F.col("_rank") >= F.col("_first")) \
        & (F.col("_rank") < F.col("_first") + F.col("_ranks"))
    placed = ranked.join(F.broadcast(places), here).withColumn(
        "sequence_id", F.col("_sequence") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_rank") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))) \
                 .select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, sequence: int = 4096) -> DataFrame:
    """Tokenize ``docs``, store the pieces once and pack them. One row a
    piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``,
    ``sequence_id``, ``offset``."""
    pieces = materialize(tokenize_pieces(docs, tokenizer, end_id, sequence)
                         .withColumn("_piece", F.monotonically_increasing_id()), "packing")
    # Places are found without the ids, which then move only once.
    return pieces.select("_piece", "ids").join(pack(pieces.drop("ids"), sequence), "_piece") \
                 .select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; each piece with its place and the checksum of its
    ids instead of the ids."""
    pieces = materialize(tokenize_pieces(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                                         tokenizer or tokenizer_path("word_bpe_49k.json"), 2, 4096), "packing")
    checked = pieces.select("doc_id", "start", F.col("length").cast("bigint").alias("length"),
                            F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(checked, 4096)
