"""Document fingerprints: bottom-k sketches of hashed word shingles.

A sketch is the sorted array of the k smallest distinct shingle hashes of a
text. Sketches of parts merge into the sketch of the whole, and estimate
resemblance, containment and the number of distinct shingles. All of it is
DataFrame functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import SPACES, whole_text
from tidewell.operators.ordering import sequence_ids
from tidewell.session import cut_lineage

WORDS = 5
SKETCH_SIZE = 64


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = WORDS) -> Column:
    """The ``k`` smallest hashes of the text's shingles of ``words`` words, lower-cased.

    A text with fewer words is one shingle; one without words has an empty sketch.
    """
    tokens = F.filter(F.split(F.lower(text), SPACES), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(
            F.size(h) < words, F.array(F.xxhash64(h))
        ).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]),
            )
        )

    # The one-element transform names the hashed words, which are then computed once.
    return F.slice(F.sort_array(F.array_distinct(F.transform(F.array(hashed), shingles)[0])), 1, k)


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two empty sketches are alike (1)."""
    both = merge_sketches(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both)).cast("double")


def shingle_count(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    top = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / top)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 if ``a`` has none."""
    union = shingle_count(merge_sketches(a, b, k), k)
    shared = resemblance(a, b, k) * union
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / shingle_count(a, k)))


def as_text(a: Column) -> Column:
    """A sketch written as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def neighbours(lengths: DataFrame) -> DataFrame:
    """For each distinct text key, in order, the one before it: key, prev_key, prev_half and prev_copies.

    ``lengths`` has a row per document: doc_id, key and half (half its length).
    The order is by descending doc_id, nulls last, then by key; the first key follows the last.
    """
    ranked = sequence_ids(lengths, [F.col("doc_id").desc_nulls_last(), F.col("key")], "place", 0)
    # Equal rows stand together.
    groups = cut_lineage(ranked.groupBy("key").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"), F.min("half").alias("half")))
    ends = groups.agg(F.max(F.col("place") + F.col("copies")).alias("end"))
    onward = groups.select(F.col("key").alias("prev_key"), F.col("half").alias("prev_half"), F.col("copies").alias("prev_copies"), (F.col("place") + F.col("copies")).alias("next"))
    before = onward.join(F.broadcast(ends)).withColumn("place", F.when(F.col("next") < F.col("end"), F.col("next")).otherwise(0)).drop("next", "end")
    return groups.select("key", "place").join(before, "place").drop("place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version whose second half comes from the next document.

    The edit replaces the last floor(n_chars / 2) code points by as many from
    the start of the next document in descending doc_id (after the last comes
    the first), or by all of it if it is shorter. It shows how the sketches
    follow a known change. Null texts count as empty. Each input row gives one
    row: null ids come last, and rows with the same id are ordered by a digest
    of their text.
    """
    id_text = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit(""))
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("key", F.unhex(F.md5(F.concat(F.md5("text"), id_text))))
    lengths = texts.select("doc_id", "key", F.floor(F.length("text") / 2).cast("int").alias("half"))
    # Equal rows are fingerprinted once and repeated at the end. Both sides of the join below read the same columns, so whole texts are shuffled once.
    distinct = texts.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"))
    lent = distinct.join(neighbours(lengths), "key").select(
        F.col("prev_key").alias("key"),
        F.col("doc_id").alias("next_id"),
        F.expr("substring(text, 1, prev_half)").alias("lent"),
        sketch(F.col("text")).alias("next_sketch"),
        F.col("prev_copies").alias("copies"),
    )
    n = F.length("text")
    head = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    start = F.expr("substring(text, 1, cast(floor(length(text) / 2) as int))")
    # All but the last of equal rows are followed by an equal one.
    followers = F.when(F.col("copies") > 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    both = distinct.join(lent, "key").select(
        "doc_id", "text", "next_id", "lent", "next_sketch", "copies", sketch(F.col("text")).alias("own"), F.explode(followers).alias("same")
    ).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.when(F.col("same"), F.col("doc_id")).otherwise(F.col("next_id")).alias("next_id"),
        "own",
        F.concat(head, F.when(F.col("same"), start).otherwise(F.col("lent"))).alias("edited"),
        F.when(F.col("same"), F.col("own")).otherwise(F.col("next_sketch")).alias("next_sketch"),
        F.when(F.col("same"), F.col("copies") - 1).otherwise(1).cast("int").alias("times"),
    )
    return both.select(
        "doc_id", "n_chars", "next_id", "own", "next_sketch", "times",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch(F.col("edited")).alias("changed"),
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
        shingle_count(F.col("own")).alias("n_shingles"),
        containment(F.col("own"), F.col("changed")).alias("kept_share"),
        "next_id",
        F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("_copy"),
    ).drop("_copy")


def corpus_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
