"""Prepares a text corpus for training: five stages over ``documents``.

Every stage takes the documents that the one before it kept, and the folder of
tables for what else it needs. ``run`` writes each stage's result to the shared
folder and hands on what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.llm import bpe, lines, mixing, simhash, toxicity
from kassa.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity.read_labels(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites share; ``n_chars`` follows the text."""
    return lines.remove_boilerplate(docs, length="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their weights."""
    return mixing.mixed_documents(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in the mix, and the digest of the text
    they decode to."""
    return bpe.encode_and_decode(docs, bpe.read_ranks(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
