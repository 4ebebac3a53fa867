"""A table of reviews kept current from the message topic, one row per review.

Messages may be delivered repeatedly, any time apart. Each micro-batch writes
what it says about its reviews to a folder of its own, so that a repeated
micro-batch replaces its own account and counts nothing twice. Every so many
micro-batches the accounts are merged into a new base, so reading the table
never takes more than a base and a few accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.streaming.decode import decode_fields, decoded, quarantined
from tidewell.streaming.jobs import run_batches, write_batch

CONTENT = ["text", "rating", "event_time"]
COLUMNS = ["seq", "review_id", *CONTENT, "first_seq", "deliveries"]
# Micro-batches from one base to the next.
BASE_EVERY = 20


def merge_reviews(accounts: DataFrame) -> DataFrame:
    """One row per review: its latest delivery, the first one's seq and the number of deliveries.

    Messages without a review_id stay rows of their own.
    """
    own = F.when(F.col("review_id").isNull(), F.col("seq")).alias("own")
    merged = accounts.groupBy("review_id", own).agg(
        F.max(F.struct("seq", *CONTENT)).alias("latest"), F.min("first_seq").alias("first_seq"), F.sum("deliveries").alias("deliveries")
    )
    return merged.select("review_id", "latest.*", "first_seq", "deliveries").select(*COLUMNS)


def accounts_upto(spark: SparkSession, out_dir: str, last: int, base: int) -> DataFrame:
    """The base written by micro-batch ``base`` (none if negative) and the accounts after it up to ``last``."""
    paths = [f"{out_dir}/base/batch_id={base}"] if base >= 0 else []
    return spark.read.parquet(*paths, *[f"{out_dir}/accounts/batch_id={i}" for i in range(base + 1, last + 1)])


def run_review_table(messages: DataFrame, out_dir: str, base_every: int = BASE_EVERY) -> None:
    """Keep the review table at ``out_dir`` current from a stream of raw messages; malformed ones go to ``quarantine``.

    ``base_every`` must stay the same over the life of a table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = decode_fields(batch).persist()
        write_batch(quarantined(fields), f"{out_dir}/quarantine", batch_id)
        deliveries = decoded(fields).withColumns({"first_seq": F.col("seq"), "deliveries": F.lit(1).cast("long")})
        write_batch(merge_reviews(deliveries), f"{out_dir}/accounts", batch_id)
        fields.unpersist()
        if (batch_id + 1) % base_every == 0:
            write_batch(merge_reviews(accounts_upto(batch.sparkSession, out_dir, batch_id, batch_id - base_every)), f"{out_dir}/base", batch_id)

    run_batches(messages, f"{out_dir}/_checkpoints/reviews", handle, "review_table")


def review_table(spark: SparkSession, out_dir: str, base_every: int = BASE_EVERY) -> DataFrame:
    """The table as its last micro-batch left it."""
    last = spark.read.parquet(f"{out_dir}/accounts").agg(F.max("batch_id")).first()[0]
    if last is None:  # no micro-batch had a message
        return spark.read.parquet(f"{out_dir}/accounts").select(*COLUMNS)
    return merge_reviews(accounts_upto(spark, out_dir, last, (last + 1) // base_every * base_every - 1))
