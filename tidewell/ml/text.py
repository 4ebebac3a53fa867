"""TF-IDF text features and the sentiment classifier.

Tokens are maximal runs of two or more Unicode letters, digits or
underscores in the lower-cased text. The vocabulary is the top terms by
total count (ties by term), the IDF is smoothed with one added, and each
review's weights have unit Euclidean length.

Two forms share these rules:

* ``term_weights`` gives (review_id, term, weight) rows.
* ``tfidf_pipeline`` gives an MLlib ``PipelineModel`` that maps text to a
  sparse vector; it is saved with the classifier so a stream scorer can load
  tokenizer, vocabulary, weights and model together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A token: two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
VOCABULARY_SIZE = 5000


def tokens(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """The tokens of the lower-cased text, stop words removed; NULL text gives no tokens."""
    c = F.col(text) if isinstance(text, str) else text
    found = F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
    if stop_words:
        found = F.filter(found, lambda t: ~t.isin(*stop_words))
    return found


def term_counts(docs: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None) -> DataFrame:
    """(doc, terms): each document's distinct terms with their occurrences (``term``, ``tf``).

    Equal tokens stand together once sorted, so terms are counted within the
    row and no pair of document and term is ever shuffled.
    """

    def counted(words: Column) -> Column:
        starts = F.filter(F.transform(words, lambda w, i: F.when(~w.eqNullSafe(F.get(words, i - 1)), i)), lambda i: i.isNotNull())
        size = lambda at, p, k: F.coalesce(F.get(at, k + 1), F.size(words)) - p
        return F.transform(F.array(starts), lambda at: F.transform(at, lambda p, k: F.struct(F.get(words, p).alias("term"), size(at, p, k).alias("tf"))))[0]

    # The one-element transforms name the sorted words and the starts, which are then computed once.
    terms = F.transform(F.array(F.sort_array(tokens(text_col, stop_words))), counted)[0]
    return docs.select(F.col(id_col).alias("doc"), terms.alias("terms"))


def vocabulary(tf: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms of ``term_counts`` with the highest total count, ties by term: rank, term, count, doc_freq.

    The top-k runs as a distributed take-ordered; the ranking window then sees
    at most ``size`` rows.
    """
    totals = tf.select(F.inline("terms")).groupBy("term").agg(
        F.sum("tf").cast("long").alias("count"), F.count(F.lit(1)).alias("doc_freq")
    )
    top = totals.orderBy(F.col("count").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("count").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "count", "doc_freq")


def smooth_idf(n_docs: int, doc_freq: int) -> float:
    """Smoothed IDF plus one: ln((1 + n) / (1 + df)) + 1."""
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1.0


def term_weights(tf: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """(doc, term, weight): tf * idf over the vocabulary, scaled to unit length per document.

    ``tf`` comes from ``term_counts``. The vocabulary is gathered, as its size
    is bounded, and tasks weigh whole batches of documents, without a shuffle.
    """
    known = vocab.select("term", "doc_freq").collect()
    names = pa.array([r["term"] for r in known], pa.string())
    idf = np.array([smooth_idf(n_docs, r["doc_freq"]) for r in known] + [0.0])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("terms")
            doc, flat = pc.list_parent_indices(terms).to_numpy(), terms.flatten()
            at = pc.fill_null(pc.index_in(flat.field("term"), value_set=names), len(names)).to_numpy()
            raw = flat.field("tf").to_numpy() * idf[at]
            kept = np.flatnonzero(raw)
            norm = np.sqrt(np.bincount(doc, raw**2, minlength=len(batch)))
            columns = [batch.column("doc").take(pa.array(doc[kept])), flat.field("term").take(pa.array(kept)), pa.array(raw[kept] / norm[doc[kept]])]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "term", "weight"])

    return tf.mapInArrow(weigh, f"doc {tf.schema['doc'].dataType.simpleString()}, term string, weight double")


def tfidf_pipeline(vocab: DataFrame, n_docs: int, text_col: str = "text", stop_words: list[str] | None = None) -> PipelineModel:
    """A fitted pipeline text -> ``features`` (sparse TF-IDF vector of unit length).

    The vocabulary and its document frequencies are gathered to build the
    model; they are bounded by the vocabulary size.
    """
    rows = vocab.orderBy("rank").select("term", "doc_freq").collect()
    terms = [r["term"] for r in rows]
    weights = [smooth_idf(n_docs, r["doc_freq"]) for r in rows]
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in (stop_words or []))
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    token_sql = f"coalesce(regexp_extract_all(lower({text_col}), '{pattern}', 0), array())"
    if stop_words:
        token_sql = f"filter({token_sql}, t -> NOT array_contains(array({stop}), t))"
    tokenize = SQLTransformer(statement=f"SELECT *, {token_sql} AS _tokens FROM __THIS__")
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="_tf", outputCol="_raw")
    norm = Normalizer(p=2.0, inputCol="_raw", outputCol="features")
    drop = SQLTransformer(statement="SELECT * EXCEPT (_tokens, _tf, _raw) FROM __THIS__")
    return PipelineModel(stages=[tokenize, counts, scale, norm, drop])


def fit_sentiment(
    labelled: DataFrame,
    features: PipelineModel,
    label_col: str = "label",
    c: float = 1.0,
    max_iter: int = 1000,
) -> PipelineModel:
    """Logistic regression of ``label_col`` on the TF-IDF features, L2 penalty with C = ``c``.

    A penalty of C on the summed log-loss equals Spark's mean log-loss with
    ``regParam = 1 / (C * n)`` and no standardization.
    """
    n = labelled.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        maxIter=max_iter,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    model = Pipeline(stages=[lr]).fit(features.transform(labelled))
    return PipelineModel(stages=list(features.stages) + list(model.stages))


def sentiment_columns(scored: DataFrame) -> DataFrame:
    """Add ``sentiment`` ('positive' at a positive probability of at least 0.5) and ``confidence``."""
    p = vector_to_array("probability")[1]
    return scored.withColumns(
        {
            "sentiment": F.when(p >= 0.5, "positive").otherwise("negative"),
            "confidence": F.greatest(p, F.lit(1.0) - p),
        }
    )


def predict_sentiment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``df`` (with a ``text`` column) and keep its columns plus sentiment and confidence."""
    cols = df.columns
    return sentiment_columns(model.transform(df)).select(*cols, "sentiment", "confidence")
