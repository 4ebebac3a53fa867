"""Structured Streaming jobs over a message topic (a folder of (seq, arrived_at, value) files).

Every job runs with a checkpoint, so a restart resumes after the last
committed micro-batch: no message is lost or processed twice. Jobs that keep
state between micro-batches (the count window, the recent-message tail) do it
in ``foreachBatch`` with a small state table keyed by micro-batch id: batch N
reads the state that batch N - 1 wrote and writes its own, and every output of
batch N goes to a folder named for N. A replayed batch therefore overwrites
exactly what it wrote before. All per-batch work is ordinary distributed
DataFrame work; only the state (at most the window or tail size) is carried.

Micro-batches must arrive in ``seq`` order (file sources take files in
modification order), which is how a topic delivers them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import bucket_start, percent
from tidewell.ml.text import predict_sentiment
from tidewell.operators.ordering import sequence_ids, trailing_counts
from tidewell.streaming.decode import decode_fields, decoded, quarantined

MESSAGE_SCHEMA = (
    "seq BIGINT, arrived_at TIMESTAMP, value STRING")
WINDOW_SIZE = 200
RECENT_SIZE = 500


def message_stream(spark: SparkSession, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """The messages of ``topic``, a Parquet file, a folder of them or a pattern, as a stream from the earliest file.

    Raises if there is no such topic.
    """
    topic = topic.rstrip("/")
    spark.read.schema(MESSAGE_SCHEMA).parquet(topic)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streams take a single file only by a pattern; this one matches nothing but the topic.
    return reader.parquet(topic if set(topic) & set("*?[{") else f"{topic[:-1]}[{topic[-1]}]")


def run_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    df.write.mode("overwrite").options(**options).format(fmt).save(f"{folder}/batch_id={batch_id}")


def _previous_state(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The state that the micro-batch before ``batch_id`` wrote, or None at the start. Every micro-batch writes one."""
    return spark.read.parquet(f"{folder}/batch_id={batch_id - 1}") if batch_id else None


# ---------------------------------------------------------------- decode and score


def run_decode(stream: DataFrame, out_dir: str) -> None:
    """Decode a message stream into ``out_dir/decoded`` and ``out_dir/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = decode_fields(batch).persist()
        write_batch(decoded(fields), f"{out_dir}/decoded", batch_id)
        write_batch(quarantined(fields), f"{out_dir}/quarantine", batch_id)
        fields.unpersist()

    run_batches(stream, f"{out_dir}/_checkpoints/decode", handle, "decode_reviews")


def run_scoring(stream: DataFrame, model_path: str, out_dir: str) -> None:
    """Decode, score with the saved sentiment model and publish JSON to ``out_dir/processed``.

    The model is loaded once for the whole run. Published records keep NULL
    fields as ``null``; rejected messages go to ``out_dir/quarantine``.
    """
    model = PipelineModel.load(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = decode_fields(batch).persist()
        scored = predict_sentiment(model, decoded(fields))
        write_batch(
            scored,
            f"{out_dir}/processed",
            batch_id,
            fmt="json",
            ignoreNullFields="false",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
        write_batch(quarantined(fields), f"{out_dir}/quarantine", batch_id)
        fields.unpersist()

    run_batches(stream, f"{out_dir}/_checkpoints/score", handle, "score_reviews")


# ---------------------------------------------------------------- count window

STATS_SCHEMA = "seq BIGINT, window INT, positive INT, negative INT, positive_pct DOUBLE"


def window_stats(counted: DataFrame) -> DataFrame:
    return counted.select(
        "seq",
        "window",
        "positive",
        (F.col("window") - F.col("positive")).cast("int").alias("negative"),
        percent("positive", "window").alias("positive_pct"),
    )


def rolling_window(flags: DataFrame, size: int = WINDOW_SIZE, block: int = 200_000) -> DataFrame:
    """For each message (by ``seq``), counts over it and the ``size - 1`` messages before it.

    ``flags`` has ``seq`` and a boolean ``positive_flag``. Positions are
    numbered without gathering the table, and the window runs per block of
    ``block`` rows with the previous block's last ``size - 1`` rows copied in.
    """
    numbered = sequence_ids(flags.select("seq", "positive_flag"), ["seq"], "_pos")
    counted = trailing_counts(numbered, "_pos", "positive_flag", size, max(block, size))
    return window_stats(counted)


def run_rolling_window(stream: DataFrame, out_dir: str, size: int = WINDOW_SIZE) -> None:
    """Emit window statistics for every message of a (seq, positive_flag) stream.

    State: the last ``size - 1`` (position, seq, flag) rows. Outputs:
    ``out_dir/stats`` (one row per message) and ``out_dir/latest`` (a single
    JSON record with the newest statistics, replaced by every non-empty batch).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "positive_flag")
        tail = _previous_state(spark, f"{out_dir}/_state", batch_id)
        if rows.isEmpty():
            write_batch(rows.withColumn("_pos", F.col("seq")) if tail is None else tail, f"{out_dir}/_state", batch_id)
            return
        start = 0 if tail is None else (tail.agg(F.max("_pos")).first()[0] or 0)
        new = sequence_ids(rows, ["seq"], "_local").select(
            "seq", "positive_flag", (F.col("_local") + F.lit(start)).alias("_pos"), F.lit(False).alias("_carried")
        )
        both = new if tail is None else new.unionByName(tail.withColumn("_carried", F.lit(True)))
        counted = trailing_counts(both, "_pos", "positive_flag", size, max(200_000, size))
        stats = window_stats(counted.where(~F.col("_carried")))
        write_batch(stats, f"{out_dir}/stats", batch_id)
        written = spark.read.parquet(f"{out_dir}/stats/batch_id={batch_id}")
        end = start + written.count()
        newest = written.orderBy(F.col("seq").desc()).limit(1).drop("seq")
        newest.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/latest")
        keep = both.where(F.col("_pos") > end - (size - 1)).select("seq", "positive_flag", "_pos")
        write_batch(keep, f"{out_dir}/_state", batch_id)

    run_batches(stream, f"{out_dir}/_checkpoints/rolling", handle, "rolling_sentiment")


# ---------------------------------------------------------------- recent messages dashboard


def recent(df: DataFrame, n: int = RECENT_SIZE) -> DataFrame:
    """The ``n`` messages with the highest ``seq`` (a distributed top-k)."""
    return df.orderBy(F.col("seq").desc()).limit(n)


def summary(df: DataFrame) -> DataFrame:
    """Message count and percent positive (ties to even, two places)."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        percent(F.count_if(F.col("sentiment") == "positive"), F.count(F.lit(1))).alias("positive_pct"),
    )


def sentiment_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def rating_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def trend(df: DataFrame, minutes: int = 5) -> DataFrame:
    """Share of positive messages per ``minutes`` event-time bucket; empty buckets are absent."""
    timed = df.where(F.col("event_time").isNotNull())
    return timed.groupBy(bucket_start("event_time", minutes).alias("time_group")).agg(
        F.avg(F.when(F.col("sentiment") == "positive", 1.0).otherwise(0.0)).alias("share"),
        F.count(F.lit(1)).alias("messages"),
    )


def category_summary(df: DataFrame) -> DataFrame:
    """Message count and percent positive per product category, for messages that carry one."""
    carried = df.where(F.col("product_category").isNotNull())
    return carried.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("messages"),
        percent(F.count_if(F.col("sentiment") == "positive"), F.count(F.lit(1))).alias("positive_pct"),
    )


def category_rating_trend(df: DataFrame, minutes: int = 5) -> DataFrame:
    """Per product category and ``minutes`` event-time bucket: messages, rated messages and mean rating.

    Only messages that carry both a category and an event time count; the
    mean is over the messages with a rating (NULL when none has one). Keyed
    on (category, bucket), so a hot category is spread over its buckets and
    reduced per task before the shuffle.
    """
    carried = df.where(F.col("product_category").isNotNull() & F.col("event_time").isNotNull())
    return carried.groupBy("product_category", bucket_start("event_time", minutes).alias("time_group")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rating").alias("rated_messages"),
        F.avg("rating").alias("avg_rating"),
    )


DASHBOARD_COLUMNS = ["seq", "rating", "sentiment", "event_time"]


def run_recent_dashboard(stream: DataFrame, out_dir: str, n: int = RECENT_SIZE) -> None:
    """Keep the ``n`` newest scored messages and refresh the dashboard tables per micro-batch.

    State: the previous ``n`` messages. Tables (each overwritten per batch):
    ``summary``, ``sentiment_counts``, ``rating_counts`` and ``trend``; the
    retained messages are the latest ``_state`` partition.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*DASHBOARD_COLUMNS)
        tail = _previous_state(spark, f"{out_dir}/_state", batch_id)
        pool = rows if tail is None else rows.unionByName(tail)
        write_batch(recent(pool, n), f"{out_dir}/_state", batch_id)
        kept = spark.read.parquet(f"{out_dir}/_state/batch_id={batch_id}").persist()
        for name, table in (
            ("summary", summary(kept)),
            ("sentiment_counts", sentiment_counts(kept)),
            ("rating_counts", rating_counts(kept)),
            ("trend", trend(kept)),
        ):
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        kept.unpersist()

    run_batches(stream, f"{out_dir}/_checkpoints/dashboard", handle, "recent_dashboard")


def retained_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages the dashboard holds after its last micro-batch."""
    state = spark.read.parquet(f"{out_dir}/_state")
    last = state.agg(F.max("batch_id")).first()[0]
    return state.where(F.col("batch_id") == last).select(*DASHBOARD_COLUMNS)


# ---------------------------------------------------------------- trend over the whole stream


def run_trend(stream: DataFrame, out_dir: str, minutes: int = 5) -> None:
    """Positive share per event-time bucket over the whole stream, late events included.

    A streaming aggregation with no watermark in complete mode: each
    micro-batch rewrites the whole (bounded) bucket table at ``out_dir/trend``.
    """
    grouped = trend(stream, minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/trend")

    run_batches(grouped, f"{out_dir}/_checkpoints/trend", handle, "sentiment_trend", "complete")


# ---------------------------------------------------------------- sentiment by category and month


def month_of(moment: Column) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int")), "month")


def run_category_months(stream: DataFrame, catalogue: DataFrame, out_dir: str) -> None:
    """Sentiment per product category and month over the whole stream, at ``out_dir/months``.

    ``stream`` holds review_id, event_time and positive_flag, ``catalogue``
    review_id and product_category. A message without a listed review or
    without a time counts under NULL. A review listed twice has the category
    that sorts first, so no message is doubled. The state has a row for each
    category and month.
    """
    listed = catalogue.where("review_id is not null").groupBy("review_id").agg(F.min("product_category").alias("product_category"))
    placed = stream.select("review_id", "event_time", "positive_flag").join(listed, "review_id", "left")
    counted = placed.groupBy("product_category", month_of(F.col("event_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("positive_flag").alias("positive")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("positive_pct", percent("positive", "messages")).write.mode("overwrite").parquet(f"{out_dir}/months")

    run_batches(counted, f"{out_dir}/_checkpoints/months", handle, "category_months", "complete")
