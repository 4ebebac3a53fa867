"""Run records side by side."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from tidewell.plans import flights, models
from tidewell.plans.models import COMPARISON_FIELDS, backtest, category_index, compare_models, dealt, forecast_delays, forest_importances, prepared_split, run_records
from tidewell.session import cut_lineage, new_work_dir


def test_compare_models_round_trips_run_records(spark):
    # Made-up metric rows of one run: two regressors (one with a missing MAE) and a classifier.
    reg = spark.createDataFrame(
        [("linear", 15.5, 0.8, 10.0, 80, 20), ("forest", 20.0, 0.7, None, 80, 20)],
        "model STRING, rmse DOUBLE, r2 DOUBLE, mae DOUBLE, train_rows BIGINT, test_rows BIGINT",
    )
    cls = spark.createDataFrame(
        [("logistic", 0.9, 0.88, 0.93, 80, 20, 0.01, 0.5)],
        "model STRING, accuracy DOUBLE, f1 DOUBLE, auc DOUBLE, train_rows BIGINT, test_rows BIGINT, "
        "reg_param DOUBLE, elastic_net_param DOUBLE",
    )
    records = run_records(reg, "regression", ["rmse", "r2", "mae", "train_rows", "test_rows"], "r1", 7).unionByName(
        run_records(cls, "classification", [c for c in cls.columns if c != "model"], "r1", 7)
    )
    got = {(r.task, r.model): r.asDict() for r in compare_models(records).collect()}
    assert set(got) == {("regression", "linear"), ("regression", "forest"), ("classification", "logistic")}
    linear = got[("regression", "linear")]
    assert (linear["rmse"], linear["r2"], linear["mae"], linear["test_rows"]) == (15.5, 0.8, 10.0, 20.0)
    assert linear["accuracy"] is None and linear["run_id"] == "r1" and linear["data_version"] == 7
    assert got[("regression", "forest")]["mae"] is None
    logistic = got[("classification", "logistic")]
    assert (logistic["accuracy"], logistic["auc"], logistic["reg_param"]) == (0.9, 0.93, 0.01)
    assert logistic["rmse"] is None
    assert compare_models(records).columns == ["run_id", "data_version", "task", "model", *COMPARISON_FIELDS]


def test_later_years_change_no_earlier_backtest(spark, sf001):
    silver = cut_lineage(flights.silver_frame(spark, sf001))
    whole = {r.test_year: r for r in backtest(silver, range(2021, 2024)).collect()}
    short = {r.test_year: r for r in backtest(silver.where("year < 2023"), range(2021, 2024)).collect()}
    assert set(whole) == {2021, 2022, 2023} and set(short) == {2021, 2022}
    for year, r in short.items():
        assert tuple(r) == pytest.approx(tuple(whole[year]), rel=1e-6)
    for r in whole.values():
        assert 0 <= r.mae <= r.rmse < r.baseline_rmse


def test_forest_importances_are_named_and_recorded(spark, sf0001):
    out = new_work_dir(spark, "forests")
    rows = forest_importances(spark, sf0001, out).collect()
    assert [(r.task, r["rank"]) for r in rows] == [(t, k) for t in ("regression", "classification") for k in range(1, 11)]
    assert (rows[0].slot, rows[0].column_name, rows[0].category) == (5, "dep_delay", None)
    numbered = {(r.column_name, r.value): r.idx for r in category_index(spark, sf0001).collect()}
    starts, at = {}, 6
    for c in ("airline", "origin_airport", "dest_airport", "season"):
        starts[c] = at
        at += numbered[c, None] + 1
    for r in rows:
        if r.slot >= 6:
            assert r.slot == starts[r.column_name] + numbered[r.column_name, r.category]
    records = spark.read.parquet(f"{out}/runs").where("name like 'idx_%'").collect()
    assert {(r.task, r.name, r.value) for r in records} == {(r.task, f"idx_{r.slot}", r.importance) for r in rows}


def test_forecasts_never_look_ahead(spark, sf001):
    silver = cut_lineage(flights.silver_frame(spark, sf001))
    day = "2024-06-15"
    changed = silver.withColumn("arr_delay", F.when(F.col("fl_date") == day, 300.0).otherwise(F.col("arr_delay")))
    before, after = (forecast_delays(rows, new_work_dir(spark, "forecast")).drop("arr_delay").collect() for rows in (silver, changed))
    assert len(before) == silver.where("year = 2024").count() and all(r.prediction is not None for r in before)
    key = lambda rows: {tuple(r)[:6]: r.prediction for r in rows}
    old, new = key(before), key(after)
    moved = {k[0] for k, p in new.items() if abs(p - old[k]) > 1e-6}
    assert moved and min(moved) > day
    errors = forecast_delays(silver, new_work_dir(spark, "forecast")).selectExpr("sqrt(avg(pow(arr_delay - prediction, 2))) model", "sqrt(avg(pow(arr_delay - baseline, 2))) mean").first()
    assert errors.model <= 1.2 * errors["mean"]


def test_feature_rows_are_computed_once(spark, sf0001):
    _, train, test = prepared_split(spark, sf0001)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (train, test)]
    assert not any("Exchange" in plan or "flight_records" in plan for plan in plans)


def test_counting_split_rows_encodes_none(spark, sf0001):
    for side in prepared_split(spark, sf0001)[1:]:
        plan = side.groupBy().count()._jdf.queryExecution().optimizedPlan().toString()
        assert "UDF" in side._jdf.queryExecution().optimizedPlan().toString() and "UDF" not in plan


def test_counting_the_rows_of_a_run_encodes_none(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "record_runs", lambda spark, train, test, *_: train.unionByName(test))
    rows = models.model_run_records(spark, sf0001).groupBy().count()
    assert "UDF" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_training_rows_are_dealt_evenly(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000 * cores, 1, 7 * cores).where("id % 7 != 3")
    few = dealt(rows)
    assert few.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in few.collect()) == sorted(r.id for r in rows.collect())
    monkeypatch.setattr(models, "TASK_ROWS", 300)
    sizes = dealt(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 3 * cores and max(sizes) <= 300


def test_classifier_rows_are_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def probability(i):
        scored.add(1)
        return Vectors.dense(1 - i / 100, i / 100)

    rows = spark.range(100).select(
        (F.col("id") >= 40).cast("double").alias("is_delayed"), (F.col("id") >= 50).cast("double").alias("prediction"),
        F.udf(probability, VectorUDT())("id").alias("probability"),
    )
    got = models._classifier_metrics(rows).first()
    assert (got.accuracy, got.auc, scored.value) == (0.9, 1.0, 100)


def test_grid_points_are_trained_two_at_a_time(spark, monkeypatch):
    both = Barrier(2)

    class Meeting(MulticlassClassificationEvaluator):
        def evaluate(self, *args):
            both.wait(60)
            return super().evaluate(*args)

    monkeypatch.setattr(models, "MulticlassClassificationEvaluator", Meeting)
    rows = [(Vectors.dense(i % 10, i % 3), int(i % 10 > 4)) for i in range(200)]
    _, scores = models.tuned_logistic(spark.createDataFrame(rows, ["features_vector", "is_delayed"]))
    assert [(r.reg_param, r.elastic_net_param) for r in scores.collect()] == models.GRID
