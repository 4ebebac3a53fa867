"""What must hold for the results of jobs whose rows no SQL can state: trained models, features, drawn values."""

import json
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

import helpers
from tidewell.ml.text import predict_sentiment
from tidewell.plans import employees, flights, models, reviews, runs, stream_jobs
from tidewell.plans.flights_sql import CONFORMED_SQL
from tidewell.session import new_work_dir
from tidewell.streaming.decode import decode_messages


@pytest.mark.parametrize("job, years", [(flights.bronze_load_year, "= 2022"), (flights.bronze_load_years, "BETWEEN 2018 AND 2024")])
def test_bronze_holds_the_conformed_rows_of_its_years(spark, sf0001, job, years):
    bronze = job(spark, sf0001)
    assert bronze.where("batch_id != year or ingestion_timestamp is null").isEmpty()
    helpers.assert_same_rows(bronze.drop("batch_id", "ingestion_timestamp"), sf0001, f"SELECT * FROM ({CONFORMED_SQL}) c WHERE year {years}")


@pytest.mark.parametrize("job, first_years", [(models.flight_feature_table, 9999), (models.feature_table_train_fit, models.TEST_YEAR)])
def test_features_follow_from_the_row_and_the_numbering(spark, sf0001, job, first_years):
    columns = ["airline", "origin_airport", "dest_airport", "season"]
    silver = flights.silver_frame(spark, sf0001).collect()
    numbers = {}
    for c in columns:
        counts = Counter(r[c] for r in silver if r[c] is not None and r.year < first_years)
        numbers[c] = {v: i for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    rows = job(spark, sf0001).collect()
    assert len(rows) == len(silver)
    for r in rows:
        want = [r.hour, r.day_of_week, r.is_weekend, r.is_rush_hour, r.month, r.dep_delay]
        for c in columns:
            at = numbers[c].get(r[c], len(numbers[c]))
            assert r[f"{c}_index"] == at
            want += [float(i == at) for i in range(len(numbers[c]) + 1)]
        assert r.features == want and r.is_delayed == (r.arr_delay > 15)


def test_split_by_year_and_by_chance(spark, sf0001):
    years = Counter(r.year for r in flights.silver_frame(spark, sf0001).select("year").collect())
    sides = models.temporal_split_job(spark, sf0001).collect()
    assert {(r.side, r.year): r["rows"] for r in sides} == {("test" if y == 2024 else "train", y): n for y, n in years.items() if y <= 2024}
    rows = spark.range(1000).selectExpr("id", "id features_vector", "id arr_delay", "id is_delayed", "2020 year")
    train, test = (set(r.id for r in side.collect()) for side in models.temporal_split(rows))
    assert not train & test and len(train | test) == 1000 and 720 < len(train) < 880


def test_delay_regressors_beat_the_mean(spark, sf0001):
    spread = flights.silver_frame(spark, sf0001).where("year = 2024").agg(F.stddev_pop("arr_delay")).first()[0]
    rows = models.delay_regression_training(spark, sf0001).collect()
    assert [r.model for r in rows] == ["linear_regression", "random_forest", "gbt"]
    assert all(0 <= r.mae <= r.rmse < spread and r.r2 >= 0.5 for r in rows)
    top = models.top_feature_importances(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and top[0].feature == "idx_5" and len({r.feature for r in top}) == 10
    assert all(a.importance >= b.importance >= 0 for a, b in zip(top, top[1:]))


def test_run_records_hold_every_figure_once(spark, sf0001):
    late = flights.silver_frame(spark, sf0001).where("year = 2024").agg(F.avg((F.col("arr_delay") > 15).cast("int"))).first()[0]
    records = models.flight_end_to_end(spark, sf0001).collect()
    figures = {(r.task, r.model, r.name): r.value for r in records}
    assert len(figures) == len(records) and len({r.run_id for r in records}) == 1 and {r.data_version for r in records} == {2024}
    names = {"regression": {"rmse", "r2", "mae", "train_rows", "test_rows"}, "classification": {"accuracy", "f1", "auc", "train_rows", "test_rows"}}
    for task, model in {(t, m) for t, m, _ in figures}:
        extra = {"reg_param", "elastic_net_param"} if model == "logistic_regression" else set()
        assert {n for t, m, n in figures if (t, m) == (task, model)} == names[task] | extra
        if task == "classification":
            assert figures[task, model, "auc"] >= 0.8 and figures[task, model, "accuracy"] >= max(late, 1 - late) - 1e-9
    assert len({(t, m) for t, m, _ in figures}) == 5


def test_grid_search_takes_the_first_best_point(spark, sf0001):
    rows = models.logistic_grid_search(spark, sf0001).collect()
    assert [(r.reg_param, r.elastic_net_param) for r in rows] == [(0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]
    best = max(r.mean_accuracy for r in rows)
    assert [r.chosen for r in rows].index(True) == [r.mean_accuracy for r in rows].index(best) and sum(r.chosen for r in rows) == 1 and 0 <= best <= 1


def test_reloaded_models_score_alike_and_score_raw_rows(spark, sf0001):
    rows = {r.model: r for r in models.model_save_reload(spark, sf0001).collect()}
    assert all(r.mismatches == 0 < r["rows"] for r in rows.values()) and set(rows) == {"linear_regression", "sentiment"}
    scored = models.score_new_flights(spark, sf0001)
    late = flights.silver_frame(spark, sf0001).where("year = 2024")
    assert scored.count() == late.count() == rows["linear_regression"]["rows"]
    assert scored.agg(F.corr("arr_delay", "prediction")).first()[0] > 0.7


def test_reviews_are_prepared_and_published(spark, sf0001):
    raw = sorted(spark.read.parquet(f"{sf0001}/labelled_reviews.parquet").collect(), key=lambda r: r.line_no)
    rows = sorted(reviews.prepare_review_table(spark, sf0001).collect(), key=lambda r: r.review_id)
    assert [r.review_id for r in rows] == list(range(1, len(raw) + 1))
    for r, source in zip(rows, raw, strict=True):
        parts = [x for x in (source.title, source.content) if x is not None]
        assert r.text == (". ".join(parts) if parts else None)
        assert r.rating in ((4, 5) if source.label == 2 else (1, 2)) and 10_000 <= r.user_id < 500_000
        assert r.product_category in ("music", "movies", "books", "electronics") and "2024-01-01" <= str(r.timestamp) < "2024-07-01"
    sent = {r.seq: json.loads(r.value) for r in reviews.publish_review_messages(spark, sf0001).collect()}
    assert sent == {r.review_id: {"review_id": r.review_id, "text": r.text, "rating": r.rating, "timestamp": str(r.timestamp)} for r in rows}


def test_sentiment_matches_most_labels_and_every_message_is_scored(spark, sf0001):
    rating = {r.review_id: r.rating for r in reviews.prepare_review_table(spark, sf0001).collect()}
    rows = reviews.train_sentiment_model(spark, sf0001).collect()
    assert {r.review_id for r in rows} == set(rating) and all(0.5 <= r.confidence <= 1 for r in rows)
    assert sum((r.sentiment == "positive") == (rating[r.review_id] >= 4) for r in rows) >= 0.8 * len(rows)
    scored = stream_jobs.score_review_stream(spark, sf0001)
    decoded = decode_messages(stream_jobs.topic_table(spark, sf0001))
    assert sorted(map(tuple, scored.select(decoded.columns).fillna("").collect()), key=str) == sorted(map(tuple, decoded.fillna("").collect()), key=str)
    assert scored.where("confidence not between 0.5 and 1 or sentiment not in ('positive', 'negative')").isEmpty()


def test_sentiment_holds_on_unseen_messages(spark, sf0001):
    r = stream_jobs.sentiment_model_holdout(spark, sf0001).first()
    rated = decode_messages(stream_jobs.topic_table(spark, sf0001)).where("rating is not null")
    assert (r.messages, r.positives) == (rated.count(), rated.where("rating >= 4").count())
    assert 0.6 <= r.auc <= 1 and 0 <= r.f1 <= 1 and 0.5 < r.accuracy <= 1


def test_review_chain_scores_every_review_and_counts_the_last_200(spark, sf0001):
    rows = sorted(stream_jobs.review_stream_end_to_end(spark, sf0001).collect(), key=lambda r: r.review_id)
    direct = {r.review_id: r for r in reviews.train_sentiment_model(spark, sf0001).collect()}
    assert [r.review_id for r in rows] == sorted(r.review_id for r in reviews.prepare_review_table(spark, sf0001).where("text is not null").collect())
    for i, r in enumerate(rows):
        last = rows[max(0, i - 199) : i + 1]
        positive = sum(x.sentiment == "positive" for x in last)
        assert (r.window, r.positive, r.negative) == (len(last), positive, len(last) - positive)
        assert r.sentiment == direct[r.review_id].sentiment and r.confidence == pytest.approx(direct[r.review_id].confidence)


def test_timed_reports_are_added_to_the_log(spark, sf0001):
    before = {tuple(r) for r in runs.run_log_jsonl_roundtrip(spark, sf0001).collect()}
    after = employees.department_report_benchmark(spark, sf0001).collect()
    new = sorted((r for r in after if tuple(r) not in before), key=lambda r: r.line_no)
    last = max(r[0] for r in before)
    assert len(after) == len(before) + 2
    assert [(r.line_no, r.experiment, r.optimize, r.shuffle_partitions, r.repartition) for r in new] == [(last + 1, "base", False, 10, None), (last + 2, "opt", True, 10, 6)]
    assert new[0].result_rows == new[1].result_rows == employees.department_report(spark, sf0001).count() and all(r.duration_sec > 0 for r in new)


def test_the_better_sentiment_model_is_deployed(spark, sf0001):
    known = reviews.prepared_reviews(spark, sf0001)
    rated = stream_jobs.review_table_from_topic(spark, sf0001).where("rating is not null")
    arrived = rated.withColumn("arrived_at", F.when(F.crc32(F.col("seq").cast("string").cast("binary")) % 2 == 0, F.lit("2024-07-21 00:00:00")).otherwise("2024-07-20 23:59:59").cast("timestamp"))
    path = new_work_dir(spark, "deployed")
    current, candidate = stream_jobs.retrain_sentiment(known, arrived, "2024-07-21", path).collect()
    newer = arrived.where("arrived_at >= '2024-07-21'")
    assert current.test_reviews == candidate.test_reviews == newer.count() > 0
    assert (current.train_reviews, candidate.train_reviews) == (known.count(), known.count() + rated.count() - newer.count())
    assert candidate.deployed == (candidate.auc > current.auc) != current.deployed
    won = candidate if candidate.deployed else current
    scored = stream_jobs.sentiment_quality(predict_sentiment(PipelineModel.load(path), newer)).first()
    assert (scored.accuracy, scored.auc) == pytest.approx((won.accuracy, won.auc))
    untested = stream_jobs.retrain_sentiment(known, arrived.where("false"), "2024-07-21", path).collect()
    assert [(r.test_reviews, r.auc, r.deployed) for r in untested] == [(0, None, True), (0, None, False)]
