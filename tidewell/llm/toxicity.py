"""Toxicity of texts that may hide their words.

Writers hide insults by look-alike digits, spaced letters and repeated
letters. A word that looks disturbed is read as a noisy copy of a clean one:
its characters span a lattice of letters they may stand for, and a Viterbi
search picks the likeliest reading under a character model of clean words and
a price for each kind of disturbance. The restored words and their beginnings
are the features of a sparse logistic model, learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import hash_share, steps, whole_text
from tidewell.session import cut_lineage

LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SIGN = r"[0134578@$!|+*9]"
ONE = rf"(?:[^\W\d_]|{SIGN})"
# Three or more letters or look-alikes one by one, with spaces, dots, dashes or underscores between.
BETWEEN = r"[ ._-]+"
ONE_BY_ONE = re.compile(rf"(?<![^\W_])(?:{ONE}{BETWEEN}){{2,}}{ONE}(?![^\W_])")
CLEAN = re.compile(r"[^\W\d_]+")
TRIPLED = re.compile(r"([^\W\d_])\1\1")
REPEATED = re.compile(r"(.)\1{3,}")
# A letter beside a look-alike.
DISTURBED = re.compile(rf"[^\W\d_]{SIGN}|{SIGN}[^\W\d_]")
SPACED = re.compile(rf"(?=.*[^\W\d_]){ONE}(?:{BETWEEN}{ONE}){{2,}}")
# Log prices of a substituted letter, a dropped repeat and a dropped sign.
SWAP, REPEAT, DROP = -1.0, -0.5, -4.0
LETTERS = 128
STEMS = (4, 5, 6)
# Bound of the fit: labelled texts.
MOST_TEXTS = 20_000
CONFIDENCE = 3.0


def letter(c: str) -> int:
    """A small number for a character: letters of the alphabet keep their own, others share the rest."""
    return ord(c) if ord(c) < LETTERS else LETTERS - 1 - ord(c) % 32


def read_lattice(word: str, model: np.ndarray) -> str:
    """The likeliest clean word behind ``word``: Viterbi over what each character may stand for.

    ``model`` holds log probabilities of a character after another; 0 opens
    and closes a word.
    """
    paths = {"": (0.0, None)}  # last letter -> best score and reading, which links back letter by letter
    for i, c in enumerate(word):
        following: dict[str, tuple[float, tuple | None]] = {}

        def offer(last: str, score: float, text: tuple | None) -> None:
            if last not in following or score > following[last][0]:
                following[last] = (score, text)

        options = [(c, 0.0)] if c.isalpha() else []
        options += [(o, SWAP) for o in LOOKALIKES.get(c, "")]
        for last, (score, text) in paths.items():
            for o, price in options:
                offer(o, score + price + model[letter(last) if last else 0, letter(o)], (text, o))
            if i and c == word[i - 1] and last:
                offer(last, score + REPEAT, text)
            elif not c.isalpha():
                offer(last, score + (DROP if c in LOOKALIKES else 0.0), text)
        paths = following
    *_, text = max((score + model[letter(last) if last else 0, 0], last, text) for last, (score, text) in paths.items())
    letters = []
    while text:
        text, o = text
        letters.append(o)
    return "".join(reversed(letters))


def restored_words(token: str, model: np.ndarray) -> list[str]:
    """The clean words of a lower-case token; only disturbed ones pay for the search.

    A spelt-out word is also read without its first letter, which may be a word of its own.
    """
    if SPACED.fullmatch(token):
        letters = re.sub(BETWEEN, "", token)
        return [read_lattice(word, model) for word in (letters, letters[1:])]
    token = REPEATED.sub(r"\1\1\1", token)
    if TRIPLED.search(token) or DISTURBED.search(token):
        return [read_lattice(token, model), *CLEAN.findall(token)]
    return CLEAN.findall(token)


def features(token: str, model: np.ndarray) -> list[str]:
    """The restored words of a token and the beginnings of the longer ones, marked by a star."""
    found = restored_words(token, model)
    return found + [w[:k] + "*" for w in found for k in STEMS if len(w) > k]


def tokens_of(text: str) -> set[str]:
    """The distinct lower-case tokens of a text, spelt-out words among them."""
    text = text.lower()
    return {*text.split(), *ONE_BY_ONE.findall(text)}


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after another in the undisturbed words of all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((LETTERS, LETTERS), np.int64)
        table = np.array([letter(chr(c)) if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint8)
        for batch in steps(batches):
            codes = np.frombuffer(("\n" + "\n".join(batch.column("text").to_pylist()) + "\n").lower().encode("utf-32-le"), np.uint32)
            codes = table[np.minimum(codes, (1 << 16) - 1)].astype(np.int64)
            pairs += np.bincount(codes[:-1] * LETTERS + codes[1:], minlength=LETTERS**2).reshape(LETTERS, LETTERS)
        a, b = np.nonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(pairs[a, b])], ["a", "b", "n"])

    total = np.full((LETTERS, LETTERS), 0.1)
    for a, b, n in texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n")).collect():  # at most LETTERS squared
        total[a, b] += n
    total[0, 0] = 0.1
    return np.log(total / total.sum(axis=1, keepdims=True))


def count_features(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """In how many texts and toxic texts each feature stands: feature, n and toxic. Tasks add up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            names = list(seen)
            columns = [pa.array(names, pa.string()), pa.array([seen[f] for f in names], pa.int64()), pa.array([toxic[f] for f in names], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["feature", "n", "toxic"])

        for batch in steps(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                own = {f for token in tokens_of(text) for f in features(token, model)}
                seen.update(own)
                if label:
                    toxic.update(own)
            if len(seen) > 500_000:
                yield flush()
                seen.clear(), toxic.clear()
        yield flush()

    counts = texts.select("text", "toxic").mapInArrow(count, "feature string, n long, toxic long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))


def find_features(docs: DataFrame, model: np.ndarray, wanted: dict[str, float], keep: str) -> DataFrame:
    """The distinct ``wanted`` features in each whole text, sorted, beside the column ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast((model, wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, worth = shared.value
        known: dict[str, tuple] = {}
        for batch in steps(batches):
            if len(known) > 500_000:
                known.clear()
            found = []
            for text in batch.column("text").to_pylist():
                own = set()
                for token in tokens_of(text):
                    if (here := known.get(token)) is None:
                        here = known[token] = tuple(f for f in features(token, characters) if f in worth)
                    if here:
                        own.update(here)
                found.append(sorted(own))
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(found, pa.list_(pa.string()))], [keep, "features"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, whole_text().alias("text")).mapInArrow(find, f"{keep} {kind}, features array<string>")


def learn(labelled: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Fit on rows of text and toxic (0 or 1), read by the character model: weights of features, and intercept.

    Candidates are the features whose share of toxic texts is surely above
    the average (a lower confidence bound). The sparse model then keeps those
    that explain the labels together.
    """
    rows, toxic = labelled.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = min(max((toxic + 0.5) / (rows + 1), 1e-4), 1 - 1e-4)
    prior = float(np.log(base / (1 - base)))
    if not 0 < toxic < rows:
        return {}, prior
    counted = count_features(labelled, model).where("n >= 3").withColumn("p", F.col("toxic") / F.col("n"))
    z2 = CONFIDENCE**2
    low = (F.col("p") + z2 / (2 * F.col("n")) - CONFIDENCE * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n") + z2 / (4 * F.col("n") ** 2))) / (1 + z2 / F.col("n"))
    best = counted.withColumn("low", low).where(F.col("low") > base)
    names = sorted(r[0] for r in best.select("feature").collect())  # as many as MOST_TEXTS texts hold at most
    if not names:
        return {}, prior
    held = find_features(labelled, model, dict.fromkeys(names, 1.0), "toxic")
    vectors = CountVectorizerModel.from_vocabulary(names, "features", "vector", minTF=1.0)
    points = cut_lineage(vectors.transform(held).select(F.col("toxic").cast("double").alias("label"), F.col("vector").alias("features")))
    fitted = LogisticRegression(regParam=0.001, elasticNetParam=1.0, maxIter=50, standardization=False).fit(points)
    weights = fitted.coefficients.toArray()
    return {f: float(w) for f, w in zip(names, weights, strict=True) if w}, float(fitted.intercept)


def score_texts(docs: DataFrame, model: np.ndarray, weights: dict[str, float], intercept: float) -> DataFrame:
    """Probability that each whole text is toxic: doc_id and score. A null text is scored as an empty one."""
    worth = F.create_map(*[F.lit(x) for f in weights.items() for x in f]) if weights else None
    total = F.aggregate("features", F.lit(intercept), lambda t, f: t + worth[f]) if weights else F.lit(intercept)
    return find_features(docs, model, weights, "doc_id").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.3, held_out: int = 2, parts: int = 4) -> DataFrame:
    """Score all documents, learning from labelled ones outside the held-out fold.

    Characters are counted over all documents. The classifier learns from at
    most MOST_TEXTS labelled texts, drawn by a hash of their id.
    A document with several labels counts as toxic if one says so; null
    labels are left out. Without labels of both kinds the score is the share
    of toxic texts (one half without any).
    """
    fold = lambda: hash_share(F.col("doc_id"), parts) == held_out
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~fold()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TEXTS)
    labelled = cut_lineage(docs.select("doc_id", whole_text().alias("text")).join(drawn, "doc_id").select("toxic", "text"))
    model = character_model(docs.select(whole_text().alias("text")))
    scored = score_texts(docs, model, *learn(labelled, model))
    return scored.select("doc_id", fold().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def corpus_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
