"""From raw documents to packed training sequences, in stored stages.

Each stage takes the documents that its predecessor kept and returns the
documents that go on, with the columns of ``documents``; the last returns
packed pieces of token ids. Every stage's result is written before the next
one reads it, so a failed run loses one stage at most. A stage may also run
alone, so each applies the session settings itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.llm import near_duplicates, packing, quality_rules, source_mix
from relata.llm.encoding import tokenizer_path
from relata.operators.storage import materialize
from relata.session import apply_settings
from relata.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    apply_settings(spark)
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    apply_settings(spark)
    return near_duplicates.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    apply_settings(spark)
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    apply_settings(spark)
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
