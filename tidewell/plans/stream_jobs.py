"""Review stream jobs over the raw review topic.

The topic is the ``review_messages`` table read as a file stream. Each job
writes under a fresh folder in the shared work area, with its checkpoint
beside its output, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.ml import metrics
from tidewell.ml.text import predict_sentiment
from tidewell.plans.reviews import POSITIVE_RATING, prepared_reviews, publish_review_messages, save_sentiment_model, train_sentiment
from tidewell.session import cut_lineage, new_work_dir
from tidewell.streaming import jobs
from tidewell.streaming.decode import decode_fields, decode_messages, decoded
from tidewell.streaming.review_table import review_table, run_review_table

TOPIC_FILE = "review_messages.parquet"
SCORED_SCHEMA = (
    "seq BIGINT, arrived_at TIMESTAMP, review_id BIGINT, text STRING, rating INT, event_time TIMESTAMP, "
    "sentiment STRING, confidence DOUBLE"
)


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review topic as a stream from its earliest record."""
    return jobs.message_stream(spark, f"{data_dir}/{TOPIC_FILE}")


def topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review topic as a static table."""
    return spark.read.parquet(f"{data_dir}/{TOPIC_FILE}")


def _read_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def decoded_stream_output(spark: SparkSession, data_dir: str) -> str:
    out = new_work_dir(spark, "decode-stream")
    jobs.run_decode(topic_stream(spark, data_dir), out)
    return out


def decode_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of the topic stream, decoded into typed fields."""
    return _read_output(spark, f"{decoded_stream_output(spark, data_dir)}/decoded")


def bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the topic stream that cannot be decoded, with raw value and reason."""
    return _read_output(spark, f"{decoded_stream_output(spark, data_dir)}/quarantine")


def review_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews of the topic, each once with its latest delivery."""
    out = new_work_dir(spark, "review-table")
    run_review_table(topic_stream(spark, data_dir), out)
    return review_table(spark, out)


def score_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages scored by the saved sentiment model, as published to the processed topic."""
    model_path = save_sentiment_model(spark, data_dir)
    out = new_work_dir(spark, "score-stream")
    jobs.run_scoring(topic_stream(spark, data_dir), model_path, out)
    return spark.read.schema(SCORED_SCHEMA).json(f"{out}/processed").drop("batch_id")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of the topic table, decoded (batch form of the stream decoder)."""
    return decode_messages(topic_table(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per rating among the 500 most recently arrived valid messages."""
    return jobs.rating_counts(jobs.recent(decoded_messages(spark, data_dir)))


def review_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count and mean rating per product category and five-minute event-time bucket."""
    fields = decode_fields(topic_table(spark, data_dir), extra=True)
    return jobs.category_rating_trend(decoded(fields, extra=True))


def sentiment_quality(scored: DataFrame) -> DataFrame:
    """How well scored messages agree with their ratings: messages, positives, accuracy, f1 and auc. Unrated ones don't count."""
    positive = F.col("sentiment") == "positive"
    rows = scored.where("rating is not null").select(
        (F.col("rating") >= POSITIVE_RATING).cast("double").alias("label"),
        positive.cast("double").alias("prediction"),
        F.when(positive, F.col("confidence")).otherwise(1 - F.col("confidence")).alias("score"),
    )
    rows = cut_lineage(rows)
    counts = rows.agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("label") == 1).alias("positives"))
    # Each side has one row.
    agreement = metrics.classification_metrics(rows).select("accuracy", "f1")
    return counts.crossJoin(agreement).crossJoin(metrics.roc_auc(rows).select("auc"))


def sentiment_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment model, trained on labelled reviews only, measured on the messages of the topic."""
    model = train_sentiment(prepared_reviews(spark, data_dir))
    return sentiment_quality(predict_sentiment(model, decoded_messages(spark, data_dir)))


def retrain_sentiment(labelled: DataFrame, streamed: DataFrame, since: str, model_path: str) -> DataFrame:
    """Retrain the sentiment model with streamed reviews and keep it at ``model_path`` if it beats the current one.

    ``labelled`` trained the current model. ``streamed`` holds rated reviews
    with their ``arrived_at``: those before ``since`` (UTC) join the training,
    newer ones only test both models. Stream scorers load ``model_path``.
    Returns a row per model: train_reviews, test_reviews, accuracy, f1, auc and deployed.
    """
    spark = labelled.sparkSession
    columns = ["review_id", "text", "rating"]
    fresh = F.col("arrived_at") >= F.to_timestamp(F.lit(f"{since} 00:00:00 +0000"), "yyyy-MM-dd HH:mm:ss Z")
    known = cut_lineage(labelled.select(*columns))
    more, test = (cut_lineage(streamed.where(side).select(*columns)) for side in (~fresh, fresh))
    models, rows = {}, []
    for name, reviews in (("current", known), ("candidate", known.unionByName(more))):
        models[name] = train_sentiment(reviews)
        found = sentiment_quality(predict_sentiment(models[name], test)).first()
        rows.append((name, reviews.count(), found.messages, *((found.accuracy, found.f1, found.auc) if found.messages else (None,) * 3)))
    aucs = [row[-1] for row in rows]
    better = None not in aucs and aucs[1] > aucs[0]
    models["candidate" if better else "current"].write().overwrite().save(model_path)
    schema = "model string, train_reviews long, test_reviews long, accuracy double, f1 double, auc double, deployed boolean"
    return spark.createDataFrame([(*row, (row[0] == "candidate") == better) for row in rows], schema)


def sentiment_model_retrain(spark: SparkSession, data_dir: str, since: str = "2024-07-21") -> DataFrame:
    """The sentiment model retrained with the topic's older reviews and compared on its newer ones."""
    first = topic_table(spark, data_dir).select(F.col("seq").alias("first_seq"), "arrived_at")
    streamed = review_table_from_topic(spark, data_dir).where("rating is not null").join(first, "first_seq")
    return retrain_sentiment(prepared_reviews(spark, data_dir), streamed, since, new_work_dir(spark, "deployed-model"))


def run_review_chain(messages: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score a stream of raw messages, republish it, and keep rolling statistics and the dashboard over it.

    Each step is a stream with a checkpoint of its own under ``out_dir``, so a
    stopped chain goes on where it was. Returns every scored message with the
    sentiment counts over it and the 199 before it.
    """
    spark = messages.sparkSession
    jobs.run_scoring(messages, model_path, out_dir)
    scored = lambda: spark.readStream.schema(SCORED_SCHEMA).json(f"{out_dir}/processed")
    jobs.run_rolling_window(scored().withColumn("positive_flag", F.col("sentiment") == "positive"), f"{out_dir}/rolling")
    jobs.run_recent_dashboard(scored(), f"{out_dir}/dashboard")
    published = spark.read.schema(SCORED_SCHEMA).json(f"{out_dir}/processed")
    statistics = spark.read.parquet(f"{out_dir}/rolling/stats")
    return published.join(statistics, "seq").select("review_id", "rating", "sentiment", "confidence", "window", "positive", "negative", "positive_pct")


def review_stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole review chain, from labelled reviews to published scores and rolling statistics."""
    out = new_work_dir(spark, "review-chain")
    topic = publish_review_messages(spark, data_dir).withColumn("arrived_at", F.current_timestamp())
    topic.repartitionByRange("seq").write.parquet(f"{out}/topic")
    return run_review_chain(jobs.message_stream(spark, f"{out}/topic"), save_sentiment_model(spark, data_dir), out)
