"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a word boundary, and
runs of 2 and 3 characters are hashed into a fixed number of buckets. Tasks
count buckets per language, Spark adds the counts up, and the resulting
matrix of log probabilities (buckets x languages) is broadcast for scoring in
numpy. Every text is read whole, both for learning and for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import hash_share, steps, whole_text

BUCKET_BITS = 15
ORDERS = (2, 3)
UNKNOWN = "und"
# Code points below this are told apart as letters by a table; the rarer ones above count as letters.
TABLE = 1 << 16


def letter_table() -> np.ndarray:
    """For each code point below TABLE, itself if it is a letter, else 0 (a boundary)."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(TABLE)], np.uint32)


def ngram_buckets(texts: list[str], table: np.ndarray, bits: int = BUCKET_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the n-grams' buckets and where each text's begin.

    Every text stands between two boundaries of its own, and no n-gram reaches into the next text.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < TABLE, table[np.minimum(codes, TABLE - 1)], codes).astype(np.uint32)
    ends = np.cumsum(np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts)))
    starts, inside = np.r_[0, ends[:-1]], np.ones(len(codes), bool)
    hashed = codes.copy()
    for n in range(2, max(ORDERS) + 1):
        hashed = hashed[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        inside[ends - n + 1] = False
        if n in ORDERS:
            whole = hashed[inside[: len(hashed)]]
            yield ((whole * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int32), starts - (n - 1) * np.arange(len(texts))


def learn(labelled: DataFrame, bits: int = BUCKET_BITS) -> tuple[list[str], np.ndarray]:
    """Count n-grams per ``lang`` over all rows; return the languages and their log probabilities by bucket.

    The matrix has 2^bits rows and a column for each language, so its size
    doesn't depend on the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = letter_table(), {}
        for batch in steps(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs):
                held = totals.setdefault(lang, np.zeros(1 << bits, np.int64))
                for buckets, _ in ngram_buckets(list(texts[langs == lang]), table, bits):
                    held += np.bincount(buckets, minlength=1 << bits)
        for lang, held in totals.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(held[at])], ["lang", "bucket", "n"])

    counts = labelled.select("lang", whole_text().alias("text")).mapInArrow(count, "lang string, bucket int, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    matrix = np.full((1 << bits, len(langs)), 0.5)
    matrix[rows["bucket"], np.searchsorted(langs, rows["lang"].to_numpy(str)) if langs else []] += rows["n"]
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict_language(docs: DataFrame, langs: list[str], weights: np.ndarray) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score (the posterior probability).

    A null text, one without any letter, and every text if no language was
    learned, is ``und`` with score 0. Equal scores go to the language that
    sorts first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, matrix = letter_table(), shared.value
        for batch in steps(batches):
            texts = batch.column("text").to_pylist()
            total = np.zeros((len(texts), len(langs)))
            for buckets, starts in ngram_buckets(texts, table):
                for k in range(len(langs)):
                    total[:, k] += np.add.reduceat(matrix[:, k][buckets], starts, dtype=np.float64)
            best = total.argmax(axis=1)
            posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([langs[k] for k in best], pa.string()), pa.array(posterior)],
                ["doc_id", "lang_pred", "score"],
            )

    texts = docs.select("doc_id", whole_text().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.col("text").rlike(r"\p{L}") if langs else F.lit(False)
    silent = texts.where(~has_letter).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not langs:
        return silent
    return texts.where(has_letter).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double").unionByName(silent)


def languages(docs: DataFrame, held_out: int = 2, parts: int = 4) -> DataFrame:
    """Learn from the documents outside the held-out fold and predict the language of all."""
    fold = hash_share(F.col("doc_id"), parts) == held_out
    langs, weights = learn(docs.where(~fold & F.col("lang").isNotNull()))
    return predict_language(docs, langs, weights).withColumn("held_out", fold)


def known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is recognised: a letter in the text and a score of at least ``least``."""
    known = languages(docs).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(F.col("doc_id").alias("known_id")).distinct()
    return docs.join(known, docs["doc_id"].eqNullSafe(known["known_id"]), "left_semi")


def corpus_languages(spark, folder: str) -> DataFrame:
    """Languages of all documents."""
    return languages(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "held_out", "lang_pred", "score")
