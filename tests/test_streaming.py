"""Stream jobs equal their batch forms for any cut into micro-batches and across a restart."""

import glob
import json
import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewell.streaming import jobs
from tidewell.streaming.decode import decode_fields, decode_messages, decoded, quarantined
from tidewell.streaming.review_table import review_table, run_review_table


def flagged(df):
    positive = F.coalesce(F.col("rating") >= 4, F.lit(False))
    return df.withColumns({"positive_flag": positive, "sentiment": F.when(positive, "positive").otherwise("negative")})


def split_topic(spark, source, folder, parts, first=0, last=None):
    """Write the topic's messages as ``parts`` files in seq order, files ``first``..``last`` only."""
    msgs = spark.read.parquet(source)
    cuts = msgs.selectExpr(f"percentile_approx(seq, array({', '.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    bounds = [None] + list(cuts) + [None]
    for i in range(first, parts if last is None else last):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        msgs.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def parts(folder):
    """Glob over the part folders written by ``split_topic``."""
    return os.path.join(folder, "part-*")


def stream(spark, folder):
    return flagged(decode_messages(jobs.message_stream(spark, parts(folder), files_per_batch=1)))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_decode_stream_equals_batch(spark, sf001, tmp_path):
    source = f"{sf001}/review_messages.parquet"
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    split_topic(spark, source, topic, 4)
    jobs.run_decode(jobs.message_stream(spark, parts(topic), files_per_batch=1), out)
    fields = decode_fields(spark.read.parquet(source))
    assert rows(spark.read.parquet(f"{out}/decoded").drop("batch_id"), "*") == rows(decoded(fields), "*")
    bad = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert rows(bad, "*") == rows(quarantined(fields), "*")
    seqs = spark.read.parquet(source).count()
    assert spark.read.parquet(f"{out}/decoded").count() + bad.count() == seqs


def test_rolling_window_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    source = f"{sf001}/review_messages.parquet"
    batch = jobs.rolling_window(flagged(decode_messages(spark.read.parquet(source))))
    want = rows(batch, "*")
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    split_topic(spark, source, topic, 5, 0, 2)
    jobs.run_rolling_window(stream(spark, topic), out)
    split_topic(spark, source, topic, 5, 2, 5)
    jobs.run_rolling_window(stream(spark, topic), out)
    got = spark.read.parquet(f"{out}/stats").drop("batch_id")
    assert rows(got, *batch.columns) == want
    latest = spark.read.json(f"{out}/latest").first()
    last = batch.orderBy(F.col("seq").desc()).first()
    assert (latest["window"], latest["positive"], latest["negative"]) == (last["window"], last["positive"], last["negative"])


def test_dashboard_keeps_the_newest_messages(spark, sf001, tmp_path):
    source = f"{sf001}/review_messages.parquet"
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    split_topic(spark, source, topic, 3)
    jobs.run_recent_dashboard(stream(spark, topic), out, n=100)
    want = jobs.recent(flagged(decode_messages(spark.read.parquet(source))), 100)
    assert rows(jobs.retained_messages(spark, out), *jobs.DASHBOARD_COLUMNS) == rows(want, *jobs.DASHBOARD_COLUMNS)
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary.total == 100
    assert rows(spark.read.parquet(f"{out}/trend"), "*") == rows(jobs.trend(want), "*")


def test_trend_stream_counts_late_events(spark, sf001, tmp_path):
    source = f"{sf001}/review_messages.parquet"
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    split_topic(spark, source, topic, 3)
    jobs.run_trend(stream(spark, topic), out)
    want = jobs.trend(flagged(decode_messages(spark.read.parquet(source))))
    assert rows(spark.read.parquet(f"{out}/trend"), "*") == rows(want, "*")


def test_decoder_boundary_messages(spark):
    # Made-up messages covering each decoding rule.
    values = [
        (1, '{"review_id": 7, "text": "ok", "rating": "4", "timestamp": "2024-01-02T03:04:05"}'),
        (2, '{"review_id": 8, "text": "ok", "rating": 5, "timestamp": 1704067200}'),
        (3, '{"review_id": 9, "text": 5}'),
        (4, '{"text": null}'),
        (5, '{"review_id": 1, "text": "cut'),
        (6, "[1, 2]"),
        (7, None),
        (8, '{"review_id": "x", "text": "caf\\u00e9", "timestamp": "soon"}'),
    ]
    df = spark.createDataFrame([(s, None, v) for s, v in values], "seq long, arrived_at timestamp, value string")
    fields = {r.seq: r for r in decode_fields(df).collect()}
    assert fields[1].rating == 4 and str(fields[1].event_time) == "2024-01-02 03:04:05"
    assert fields[2].rating == 5 and str(fields[2].event_time) == "2024-01-01 00:00:00"
    assert [fields[s].reason for s in range(1, 9)] == [None, None, "no_text", "no_text", "not_json", "not_json", "not_json", None]
    assert fields[8].text == "café" and fields[8].review_id is None and fields[8].event_time is None


def test_text_around_a_json_value_is_no_message(spark):
    values = ['{"text":"a"}', ' {"text":"a"} ', *(f'{{"text":"a"}}{x}' for x in (" xyz", ",", ', "b"', '}', ']', '] x', '} x', ', "b": 1', '{"text":"b"}')), "", None]
    raw = spark.createDataFrame(list(enumerate(values)), "seq long, value string").selectExpr("seq", "timestamp '2024-01-01' arrived_at", "value")
    assert [r.seq for r in decode_messages(raw).orderBy("seq").collect()] == [0, 1]


def test_a_repeated_field_counts_by_its_last_value(spark):
    raw = spark.createDataFrame([(1, '{"text": "a", "rating": 1, "text": "b"}')], "seq long, value string").selectExpr("seq", "timestamp '2024-01-01' arrived_at", "value")
    assert decode_messages(raw).first().text == "b"


def test_a_missing_topic_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.message_stream(spark, str(tmp_path / "none"))


def forget_last_commit(out):
    """The stream then processes its last micro-batch again, as after a crash."""
    folder, = glob.glob(f"{out}/_checkpoints/*/commits")
    last = max((f for f in os.listdir(folder) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")


def test_review_table_for_any_cut_restart_and_repetition(spark, tmp_path):
    rng = random.Random(11)
    values = [json.dumps({"review_id": rng.choice([None, *range(12)]), "text": rng.choice(["good", "bad"]), "rating": rng.choice([1, 5, None])}) for _ in range(60)]
    values[7], values[21] = "cut {", None
    want = {}
    for seq, value in enumerate(values):
        if value and value != "cut {":
            found = json.loads(value)
            key = seq if found["review_id"] is None else ("id", found["review_id"])
            _, first, n = want.get(key, (None, seq, 0))
            want[key] = ((seq, found["review_id"], found["text"], found["rating"]), first, n + 1)
    schema = "seq long, arrived_at timestamp, value string"
    for cuts, base_every in (((0, 60), 20), ((0, 5, 6, 30, 44, 60), 2)):
        topic, out = str(tmp_path / f"topic{len(cuts)}"), str(tmp_path / f"out{len(cuts)}")
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            spark.createDataFrame([(s, None, values[s]) for s in range(start, end)], schema).coalesce(1).write.parquet(f"{topic}/part-{i}")
            if i in (1, 3, 4) or i == len(cuts) - 2:
                run_review_table(jobs.message_stream(spark, f"{topic}/part-*", files_per_batch=1), out, base_every)
                forget_last_commit(out)
        run_review_table(jobs.message_stream(spark, f"{topic}/part-*", files_per_batch=1), out, base_every)
        got = review_table(spark, out, base_every).collect()
        assert sorted(((r.seq, r.review_id, r.text, r.rating), r.first_seq, r.deliveries) for r in got) == sorted(want.values(), key=lambda w: w[0][0])


def test_category_months_for_any_cut(spark, tmp_path):
    rows = [(i, f"2024-0{1 + i % 3}-01 00:00:0{i % 10}" if i % 7 else None, i % 2 == 0) for i in range(40)]
    catalogue = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(30)] + [(4, "z"), (None, "n")], "review_id int, product_category string")
    want = {}
    for i, moment, positive in rows:
        key = ("a" if i % 3 else "b") if i < 30 else None, moment and moment[:7]
        n, good = want.get(key, (0, 0))
        want[key] = n + 1, good + positive
    schema = "review_id int, event_time timestamp, positive_flag boolean"
    for cut in (1, 4):
        topic, out = str(tmp_path / f"topic{cut}"), str(tmp_path / f"out{cut}")
        for i in range(cut):
            part = spark.createDataFrame(rows[i::cut], "review_id int, event_time string, positive_flag boolean").withColumn("event_time", F.col("event_time").cast("timestamp"))
            part.coalesce(1).write.parquet(f"{topic}/part-{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{topic}/part-*")
        jobs.run_category_months(stream, catalogue, out)
        got = spark.read.parquet(f"{out}/months").collect()
        assert {(r.product_category, r.month and f"{r.month:%Y-%m}"): (r.messages, r.positive) for r in got} == want and len(got) == len(want)
