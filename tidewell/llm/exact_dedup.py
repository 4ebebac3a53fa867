"""Exact duplicates by counting quotient filters.

Each task stores the 64-bit fingerprints of its texts in a counting quotient
filter: the leading bits (the quotient) pick a run, the run holds the sorted
remainders with their counts. Filters of different tasks merge without loss,
run by run, by merging sorted remainders and adding counts. Only texts whose
fingerprint has a merged count above one are verified, by the SHA-256 of all
their bytes; the rest are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import SPACES, whole_text
from tidewell.session import cut_lineage

# 4,096 runs: at 20 billion texts a run holds about 5 million fingerprints (60 MB).
QUOTIENT_BITS = 12


def add_counts(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort remainders and add up the counts of equal ones."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(remainders) else np.zeros(0, int)
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def build_filter(fingerprints: DataFrame, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """One filter per task over the ``fingerprint`` column, a row for each run that isn't empty."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            held, counts = add_counts(np.r_[held, new], np.r_[counts, np.ones(len(new), np.int64)])
        quotients = held >> shift
        starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(held) else np.zeros(0, int)
        remainders = held & ((np.uint64(1) << shift) - np.uint64(1))
        ends = np.r_[starts[1:], len(held)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(quotients[starts].astype(np.int32)),
                pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()),
            ],
            ["quotient", "remainders", "counts"],
        )

    return fingerprints.select("fingerprint").mapInArrow(build, "quotient int, remainders binary, counts binary")


def merge_filters(filters: DataFrame, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """Merge the tasks' filters run by run; return every ``fingerprint`` with its count ``n``."""
    shift = np.uint64(64 - quotient_bits)

    def merge(run: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(run["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(run["counts"].to_pylist()), np.int64)
        remainders, counts = add_counts(remainders, counts)
        quotient = np.uint64(run["quotient"][0].as_py())
        return pa.table({"fingerprint": ((quotient << shift) | remainders).view(np.int64), "n": counts})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are equal once each run of ASCII white space is one space.

    Returns a row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept and text_sha256 of the normalised text. A null
    text counts as empty, and empty texts are copies of each other. Rows that
    repeat a doc_id with the same text are all marked alike. Null ids never
    stay if the group has another; a group with null ids only keeps null.
    """
    text = F.regexp_replace(whole_text(), SPACES, " ")
    marks = cut_lineage(
        docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("digest"))
    )
    repeated = merge_filters(build_filter(marks)).where("n > 1").select("fingerprint")
    groups = (
        marks.join(repeated, "fingerprint", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    return marks.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one row for each different text."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")
    ).distinct()
    text = F.regexp_replace(whole_text(docs["text"]), SPACES, " ")
    match = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.sha2(text, 256) == kept["kept_sha256"])
    # The row is packed, so that its columns can have any names.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.join(kept, match, "left_semi").select(row, docs["doc_id"].alias("id"), F.sha2(text, 256).alias("digest")).dropDuplicates(["id", "digest"]).select("row.*")


def corpus_duplicates(spark, folder: str) -> DataFrame:
    """Exact duplicate groups over all documents."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
