"""From raw documents to packed training sequences.

Each stage works on what the one before kept and is stored before the next
one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.llm import mixing, near_duplicates, packing, repeated_passages, repetition
from gravtab.llm.corpus import read_documents
from gravtab.session import store_table


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars, where there is such a column, follows the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_repetitive(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts that are too short or mostly repeat themselves go."""
    return repetition.unrepetitive_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.distinct_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Passages that occur more than once are cut out of the texts."""
    return _recounted(repeated_passages.without_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sources are taken to their target weights; some documents come twice."""
    return _recounted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents and their places in training sequences."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; the packed pieces."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
