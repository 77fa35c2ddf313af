"""Corpus pipeline: from raw documents to token ids.

Toxic documents go, one document of each near-duplicate group stays, repeated passages are cut out,
sources are mixed to their target weights, and what is left is encoded. Each stage takes the session,
the documents its predecessor kept and the folder of input tables. All but the last return the columns
of ``documents``; the last adds ``token_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import byte_bpe, simhash, source_mixing, suffix_dedup, toxicity
from layerflow.llm.staging import staged
from layerflow.sources.tables import read_table

# Repeated passages are cut out from this length on, which 50 words reach in most texts.
PASSAGE_BYTES = 250


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose their repeated passages; ``n_chars`` follows the new text."""
    cut = suffix_dedup.remove_repeats(docs, match=PASSAGE_BYTES).withColumn("text", F.col("cut.text")).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encode_documents(docs, byte_bpe.rank_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
