"""Review jobs: labelled review file -> review table -> TF-IDF -> sentiment model -> messages.

The labelled file has a polarity label, a title and a body per line. The
review table numbers the lines, joins title and body and derives a star
rating from the label; the remaining fields (user, category, event time) are
drawn reproducibly from a hash of the line number, so reruns give the same
table on any partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import join_text, polarity_rating
from tidewell.ml import text as text_ml
from tidewell.operators.ordering import sequence_ids
from tidewell.session import cut_lineage, ddl_names, held, new_work_dir
from tidewell.sources.files import read_text_csv, write_text_csv

LABELLED_SCHEMA = (
    "line_no BIGINT, label INT, title STRING, content STRING")
REVIEW_SCHEMA = (
    "review_id BIGINT, user_id BIGINT, product_category STRING, text STRING, rating INT, timestamp TIMESTAMP"
)
# Product categories a review is assigned to.
CATEGORIES = ["music", "movies", "books", "electronics"]
# Event times are whole seconds in [2024-01-01 00:00:00, 2024-07-01 00:00:00) UTC.
EVENT_START_EPOCH = 1_704_067_200
EVENT_SPAN_SECONDS = 182 * 86_400
USER_ID_MIN, USER_ID_MAX = 10_000, 499_999
# Label of positive reviews in the polarity corpus (1 = negative, 2 = positive).
POSITIVE_LABEL = 2
# Ratings at or above this count as positive.
POSITIVE_RATING = 4


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labelled_reviews.parquet")


def _draw(key, salt: str, modulus: int):
    """A reproducible draw in [0, modulus) from a hash of ``key`` and ``salt``."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(modulus))


def review_table(labelled: DataFrame, positive_label: int = POSITIVE_LABEL, order_col: str = "line_no") -> DataFrame:
    """Labelled lines -> review rows: gap-free ids in line order, joined text, rating, user, category, time.

    Raises when the label, title or content column is missing.
    """
    missing = [c for c in ("label", "title", "content", order_col) if c not in labelled.columns]
    if missing:
        raise ValueError(f"labelled reviews lack required columns {missing}; found {labelled.columns}")
    numbered = sequence_ids(labelled.select(order_col, "label", "title", "content"), [order_col], "review_id")
    key = F.col(order_col)
    categories = F.array(*[F.lit(c) for c in CATEGORIES])
    return numbered.select(
        F.col("review_id").cast("long"),
        (F.lit(USER_ID_MIN) + _draw(key, "user", USER_ID_MAX - USER_ID_MIN + 1)).cast("long").alias("user_id"),
        F.element_at(categories, (_draw(key, "category", len(CATEGORIES)) + 1).cast("int")).alias("product_category"),
        join_text("title", "content").alias("text"),
        polarity_rating("label", positive_label, _draw(key, "rating", 2)).alias("rating"),
        F.timestamp_seconds(F.lit(EVENT_START_EPOCH) + _draw(key, "time", EVENT_SPAN_SECONDS)).alias("timestamp"),
    )


def prepared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_table(labelled_reviews(spark, data_dir))


def prepare_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table written as CSV with a header and read back."""
    path = new_work_dir(spark, "reviews-csv")
    write_text_csv(prepared_reviews(spark, data_dir), path, header=True)
    return read_text_csv(spark, path, REVIEW_SCHEMA, header=True)


def review_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free ids 1..n in line order, computed without gathering the table."""
    return sequence_ids(labelled_reviews(spark, data_dir).select("line_no"), ["line_no"], "review_id")


def review_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews written to headerless CSV and read back with their names and types."""
    path = new_work_dir(spark, "labelled-csv")
    write_text_csv(labelled_reviews(spark, data_dir).select(*ddl_names(LABELLED_SCHEMA)), path)
    return read_text_csv(spark, path, LABELLED_SCHEMA)


# ---------------------------------------------------------------- text features


def review_term_counts(reviews: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return text_ml.term_counts(reviews, "review_id", "text", stop_words)


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent terms of the review texts, no stop words removed."""
    return text_ml.vocabulary(review_term_counts(prepared_reviews(spark, data_dir)))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term, weight) for every vocabulary term of every review."""
    reviews = prepared_reviews(spark, data_dir)
    tf = cut_lineage(review_term_counts(reviews))
    weights = text_ml.term_weights(tf, text_ml.vocabulary(tf), tf.count())
    return weights.select(F.col("doc").alias("review_id"), "term", "weight")


def sentiment_training_set(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "text", F.when(F.col("rating") >= POSITIVE_RATING, 1.0).otherwise(0.0).alias("label")
    )


def train_sentiment(reviews: DataFrame, stop_words: list[str] | None = None) -> PipelineModel:
    """Fit tokenizer, vocabulary, weights and classifier on the review table; one model."""
    tf = review_term_counts(reviews, stop_words)
    vocab = text_ml.vocabulary(tf)
    features = text_ml.tfidf_pipeline(vocab, reviews.count(), "text", stop_words)
    labelled = sentiment_training_set(reviews)
    with held(labelled):
        return text_ml.fit_sentiment(labelled, features)


def save_sentiment_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Train the sentiment model on the review table and save it; returns its path."""
    path = path or new_work_dir(spark, "sentiment-model")
    train_sentiment(prepared_reviews(spark, data_dir)).write().overwrite().save(path)
    return path


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's predicted sentiment and confidence from the saved, reloaded model."""
    path = save_sentiment_model(spark, data_dir)
    model = PipelineModel.load(path)
    scored = text_ml.predict_sentiment(model, prepared_reviews(spark, data_dir).select("review_id", "text"))
    return scored.select("review_id", "sentiment", "confidence")


# ---------------------------------------------------------------- messages

MESSAGE_FIELDS = ["review_id", "text", "rating", "timestamp"]


def review_messages(reviews: DataFrame) -> DataFrame:
    """One keyless JSON message per review: seq = review_id, value = {review_id, text, rating, timestamp}.

    NULL text is written as ``null``; the time is ``yyyy-MM-dd HH:mm:ss`` UTC.
    Raises when a message field is missing.
    """
    missing = [c for c in MESSAGE_FIELDS if c not in reviews.columns]
    if missing:
        raise ValueError(f"reviews lack message fields {missing}; found {reviews.columns}")
    stamp = F.date_format(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    body = F.struct(
        F.col("review_id").cast("long").alias("review_id"),
        F.col("text").alias("text"),
        F.col("rating").cast("int").alias("rating"),
        stamp.alias("timestamp"),
    )
    return reviews.select(
        F.col("review_id").cast("long").alias("seq"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_messages(messages: DataFrame, topic_dir: str) -> None:
    """Append messages to a message folder (``seq``, ``value``), the file form of a topic."""
    messages.write.mode("append").parquet(topic_dir)


def publish_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table published to a fresh message folder and read back."""
    topic = new_work_dir(spark, "raw-reviews-topic")
    publish_messages(review_messages(prepared_reviews(spark, data_dir)), topic)
    return spark.read.parquet(topic)
