"""Text quality learned from trusted texts and unlabelled ones.

Only good texts are marked; what lies among the others is unknown. A first
classifier tells trusted from unlabelled texts. Where it ranks texts highest
the unlabelled ones are all good, which gives their share of good texts (the
class prior). The second classifier then minimises the non-negative unbiased
risk: the loss of trusted texts as good ones, plus the loss of unlabelled texts
as bad ones, less what the good ones among them add to it. That difference
can't be negative; where the fit drives it below zero, it is led back.

Texts are described by a few measures, each cut into ranges. The model adds up
a weight for each range, so it reads like a table. Rounds of the fit are Spark
jobs over all documents' ranges, a byte for each measure.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import hash_share, steps, whole_text
from tidewell.session import cut_lineage

MEASURES = (
    "words", "word length", "capitals", "digits", "marks", "exclamations", "other signs", "bars",
    "line breaks", "lone signs", "repeated words", "commonest word", "different words", "repeated lines",
)
# Ranges of a measure end at these shares of all texts; rare extremes get ranges of their own.
SHARES = (0.005, 0.01, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.99, 0.995)
# A round's tasks get this many texts at least, so that starting them doesn't outweigh their work.
LEAST_TEXTS = 20_000
# Most rounds of a fit, the most that a weight moves in a round, and the change at which the fit ends.
ROUNDS, STEP, STILL = 30, 2.0, 0.02
# The pull of weights towards 0, in trusted texts: for the class prior, whose estimate suffers from a close fit, and for the classifier.
PRIOR_RIDGE, RIDGE = 5.0, 0.5
# Score ranges in which the share of good texts is estimated, and the chance that its bound is wrong.
LEVELS, DOUBT = 200, 0.1
LOWER, UPPER, DIGIT, MARK, SHOUT, BAR, SPACE, LINE, OTHER = range(9)


def character_kinds() -> np.ndarray:
    """A kind for each code point below 2^16. Letters without case count as small ones, as do all rarer characters."""
    kinds = np.full(1 << 16, OTHER, np.uint8)
    for c in map(chr, range(1 << 16)):
        if c.isalpha():
            kinds[ord(c)] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            kinds[ord(c)] = DIGIT
        elif c.isspace():
            kinds[ord(c)] = SPACE
    for chars, kind in ((".,;:'\"()-’“”", MARK), ("!?", SHOUT), ("|", BAR), ("\n", LINE)):
        kinds[list(map(ord, chars))] = kind
    return kinds


def measure(texts: list[str], kinds: np.ndarray) -> np.ndarray:
    """The MEASURES of whole texts, a row for each. An empty text has zeros."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.where(codes < len(kinds), kinds[np.minimum(codes, len(kinds) - 1)], LOWER)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n = np.bincount(owner * 9 + found, minlength=9 * len(texts)).reshape(-1, 9).astype(float)
    by_word = np.zeros((len(texts), 6))
    for i, text in enumerate(texts):
        words, lines = text.split(), text.split("\n")
        if words:
            counts = Counter(words)
            lone = sum(k for w, k in counts.items() if len(w) == 1 and not w.isalnum())
            by_word[i] = len(words), lone, sum(map(eq, words, words[1:])), max(counts.values()), len(counts), len(lines) - len(set(lines))
    words, chars = np.maximum(by_word[:, 0], 1), np.maximum(n.sum(axis=1), 1)
    letters = np.maximum(n[:, LOWER] + n[:, UPPER], 1)
    return np.column_stack([
        by_word[:, 0], letters / words, n[:, UPPER] / letters, n[:, DIGIT] / chars, n[:, MARK] / words, n[:, SHOUT] / words, n[:, OTHER] / words, n[:, BAR] / words,
        n[:, LINE] / words, by_word[:, 1] / words, by_word[:, 2] / words, by_word[:, 3] / words, by_word[:, 4] / np.sqrt(words), by_word[:, 5] / (n[:, LINE] + 1),
    ])


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, the other columns but text, and ``measures`` of every whole text (null: empty)."""
    others = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others) + ", measures array<float>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = character_kinds()
        for batch in steps(batches):
            rows = measure(batch.column("text").to_pylist(), kinds).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(list(rows), pa.list_(pa.float32()))], [*others, "measures"])

    return docs.select(*others, whole_text().alias("text")).mapInArrow(run, schema)


def range_ends(measures: DataFrame) -> list[np.ndarray]:
    """For each measure, the values that part its ranges, from the shares of all texts."""
    ends = measures.agg(*[F.percentile_approx(F.col("measures")[i], list(SHARES), 10_000) for i in range(len(MEASURES))]).first()
    return [np.unique(np.array(e or [], np.float32)) for e in ends]


def places(batch: pa.RecordBatch, ends: list[np.ndarray]) -> np.ndarray:
    """Positions of each text's ranges in the list of weights, a column for each measure."""
    rows = batch.column("measures").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
    starts = np.cumsum([0] + [2 * len(e) + 1 for e in ends[:-1]])
    # A value that equals an end has a range of its own: many measures are exactly 0 for most texts.
    return np.column_stack([s + np.searchsorted(e, r, "left") + np.searchsorted(e, r, "right") for s, e, r in zip(starts, ends, rows.T, strict=True)])


def add_up(texts: DataFrame, ends: list[np.ndarray], weights: np.ndarray) -> dict[str, np.ndarray]:
    """Means over the trusted texts (row 0) and over all texts (row 1) at the given weights.

    ``loss`` is the loss of calling a text bad, ``slope`` its derivative by each
    weight, ``seen`` the share of texts in each range and ``levels`` the share
    at each score; ``n`` counts the texts. ``bend`` is the second derivative by
    each pair of weights, over all texts. Partial sums meet in a tree, so their
    number is no burden.
    """
    k = len(weights)
    parts = np.cumsum([1, 1, k, k])
    width = parts[-1] + LEVELS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bend = np.zeros((2, width)), np.zeros((k, k))
        for batch in batches:
            at = places(batch, ends)
            margin = weights[at].sum(axis=1)
            present = np.zeros((len(at), k), np.float32)
            np.put_along_axis(present, at, 1, axis=1)
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for kind, own in enumerate((trusted, slice(None))):
                x, p = present[own], 1 / (1 + np.exp(-margin[own]))
                levels = np.bincount(np.minimum(p * LEVELS, LEVELS - 1).astype(int), minlength=LEVELS)
                total[kind] += np.r_[len(x), np.logaddexp(0, margin[own]).sum(), p @ x, x.sum(axis=0), levels]
            bend += (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([np.r_[total.ravel(), bend.ravel()].tobytes()])], ["sums"])

    sums = texts.select("measures", "trusted").mapInArrow(run, "sums binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add, 3)
    n, loss, slope, seen, levels = np.split(sums[: 2 * width].reshape(2, -1), parts, axis=1)
    each = np.maximum(n, 1)
    return {"n": n[:, 0], "loss": (loss / each)[:, 0], "slope": slope / each, "seen": seen / each, "levels": levels / each, "bend": sums[2 * width :].reshape(k, k) / each[1]}


def fit(texts: DataFrame, ends: list[np.ndarray], prior: float | None = None) -> np.ndarray:
    """Weights that tell trusted texts from all texts or, given the class prior, good from bad ones."""
    weights = np.zeros(sum(2 * len(e) + 1 for e in ends))
    for _ in range(ROUNDS):
        at = add_up(texts, ends, weights)
        bend = at["bend"]
        if prior is None:
            slope = at["slope"].sum(axis=0) - at["seen"][0]
            bend = 2 * bend  # trusted texts bend much like all texts
        elif at["loss"][1] >= prior * at["loss"][0]:
            slope = at["slope"][1] - prior * at["seen"][0]
        else:  # the bad texts' loss can't be negative: climb back
            slope = prior * at["slope"][0] - at["slope"][1]
        ridge = (PRIOR_RIDGE if prior is None else RIDGE) / max(at["n"][0], 1)
        move = np.linalg.solve(bend + ridge * np.eye(len(weights)), slope + ridge * weights)
        weights = weights - move * min(1.0, STEP / max(np.abs(move).max(), 1e-9))
        if np.abs(move).max() < STILL:
            break
    return weights


def class_prior(trusted: np.ndarray, everything: np.ndarray, n: np.ndarray) -> float:
    """Share of good texts among all, from the shares of trusted and of all texts at each score level.

    Above any score, all texts hold at least the prior's share of what the
    trusted ones do, and just that where no bad text scores as high. The level
    with the lowest upper confidence bound is taken.
    """
    good, every = trusted[::-1].cumsum(), everything[::-1].cumsum()
    doubt = np.sqrt(np.log(4 / DOUBT) / (2 * n)).sum()
    ratio = every / np.maximum(good, 1e-9)
    best = np.where(good > 0, ratio + doubt / np.maximum(good, 1e-9), np.inf).argmin()
    return float(np.clip(ratio[best], 0.01, 0.99))


def quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, held_out: int = 0, parts: int = 5) -> DataFrame:
    """Probability that each whole text is a good one: doc_id, held_out, score and predicted (score of ``least`` or more).

    Trusted are the documents outside the held-out fold whose labels all give
    quality 1; other labels aren't used. Null labels and ids are left out. A null text
    counts as empty. Without trusted texts every score is one half. Repeated
    rows score alike, and a text's score doesn't depend on its neighbours.
    """
    fold = lambda: hash_share(F.col("doc_id"), parts) == held_out
    trusted = labels.where(F.col("doc_id").isNotNull() & ~fold()).groupBy("doc_id").agg(F.min("quality").alias("worst")).where("worst = 1")
    texts = cut_lineage(
        measured(docs.select("doc_id", "text")).join(trusted, "doc_id", "left").select("doc_id", "measures", F.col("worst").isNotNull().alias("trusted"))
    )
    if texts.where("trusted").isEmpty():
        return texts.select("doc_id", fold().alias("held_out"), F.lit(0.5).alias("score"), F.lit(int(least <= 0.5)).alias("predicted"))
    texts = texts.coalesce(texts.count() // LEAST_TEXTS + 1)
    ends = range_ends(texts.select("measures"))
    at = add_up(texts, ends, fit(texts, ends))
    weights = fit(texts, ends, class_prior(*at["levels"], at["n"]))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-weights[places(batch, ends)].sum(axis=1))))], ["doc_id", "score"])

    scored = texts.select("doc_id", "measures").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", fold().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def corpus_quality(spark, folder: str) -> DataFrame:
    """Quality of all documents."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
