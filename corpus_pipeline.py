"""Turn raw documents into training data, stage by stage.

Each stage takes (spark, docs, folder) and returns a frame; ``run`` writes
it as Parquet in the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.llm import exact_dedup, language, mixing, near_join, pieces
from tidewell.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those that share four fifths of their five-word shingles."""
    return near_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their source's weight, some of them repeatedly."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into piece ids."""
    return pieces.encode_texts(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
