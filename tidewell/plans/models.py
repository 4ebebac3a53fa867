"""Flight models: feature table, temporal split, five models, metrics and run records.

The feature table is built from silver rows. Regression models predict the
arrival delay and classifiers predict ``is_delayed``; each is fitted on the
training years, scored on the test year, and saved together with the
encoders it needs, so a saved model scores raw rows end to end.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.ml import features as feat
from tidewell.ml import metrics
from tidewell.ml.text import predict_sentiment
from tidewell.operators.clean import SILVER_KEY, clean_flights
from tidewell.operators.conform import conform_flights
from tidewell.operators.history import HISTORY_KEYS, delay_history
from tidewell.plans import flights
from tidewell.plans.reviews import prepared_reviews, train_sentiment
from tidewell.session import cut_lineage, held, new_work_dir, stored
from tidewell.sources.tables import latest_batch

TEST_YEAR = 2024
SPLIT_SEED = 42
MODEL_SEED = 42
FOREST_TREES = 100
BOOSTING_ROUNDS = 50
GRID = [(0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]
GRID_FOLDS = 3
# Grid points trained at a time, each with its own cached copy of the rows.
GRID_AT_ONCE = 2
# Training rows in one task, at most.
TASK_ROWS = 250_000
REQUIRED = ["features_vector", "arr_delay", "is_delayed", "year"]
RUN_SCHEMA = (
    "run_id STRING, task STRING, model STRING, name STRING, value DOUBLE, data_version BIGINT"
)


# ---------------------------------------------------------------- feature table


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.labelled_rows(flights.silver_frame(spark, data_dir))


def build_features(rows: DataFrame, fit_on: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoders on ``fit_on`` (all rows by default) and encode ``rows``."""
    encoders = feat.fit_encoders(rows if fit_on is None else fit_on)
    return encoders, feat.encode(encoders, rows)


def write_feature_table(encoded: DataFrame, path: str) -> DataFrame:
    """Write the encoded rows partitioned by year, replacing the table, and read it back.

    Rows are dealt out by year and then by a hash, so a large year is written by several tasks.
    """
    encoded.repartitionByRange("year", F.xxhash64(*encoded.columns)).write.mode("overwrite").partitionBy("year").parquet(path)
    return encoded.sparkSession.read.parquet(path)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency numbering of airline, origin, destination and season over silver."""
    return feat.category_numbering(silver_rows(spark, data_dir))


def flight_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with encoders fitted on all rows; encoders and table are saved."""
    out = new_work_dir(spark, "features")
    encoders, encoded = build_features(silver_rows(spark, data_dir))
    encoders.write().overwrite().save(f"{out}/encoders")
    return feat.as_feature_table(write_feature_table(encoded, f"{out}/table"))


def feature_table_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with encoders fitted on the training years only; encoders saved."""
    out = new_work_dir(spark, "features-train-fit")
    rows = silver_rows(spark, data_dir)
    encoders, encoded = build_features(rows, rows.where(F.col("year") < TEST_YEAR))
    encoders.write().overwrite().save(f"{out}/encoders")
    return feat.as_feature_table(write_feature_table(encoded, f"{out}/table"))


# ---------------------------------------------------------------- split


def temporal_split(features: DataFrame, test_year: int = TEST_YEAR, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train on years before ``test_year`` and test on it; a seeded 80/20 split if a side is empty.

    The rows may be encoded or not; those without a label, a year or (if encoded) a vector are left out.
    """
    kept = features.na.drop(subset=[c for c in REQUIRED if c in features.columns])
    train = kept.where(F.col("year") < test_year)
    test = kept.where(F.col("year") == test_year)
    if train.isEmpty() or test.isEmpty():
        train, test = cut_lineage(kept).randomSplit([0.8, 0.2], seed)  # both sides are drawn from the same stored rows
    return train, test


def split_sizes(train: DataFrame, test: DataFrame) -> DataFrame:
    return (
        train.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("train"))
        .unionByName(test.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("test")))
        .select("side", "year", "rows")
    )


def prepared_split(spark: SparkSession, data_dir: str, train_fit: bool = False) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Encoders and the (train, test) split of the silver feature rows, which are computed once and stored."""
    return encoded_split(stored(silver_rows(spark, data_dir), "feature-rows"), train_fit)


def encoded_split(rows: DataFrame, train_fit: bool = False) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Encoders and the (train, test) split of ``rows``, which are read several times.

    Encoding costs more than all else here, so rows are split first: a filter on the vector would encode each row once more.
    """
    encoders = feat.fit_encoders(rows.where(F.col("year") < TEST_YEAR) if train_fit else rows)
    train, test = (feat.encode(encoders, side).select(*REQUIRED, *feat.FEATURE_SOURCE_COLUMNS[:1]) for side in temporal_split(rows))
    return encoders, train, test


def dealt(train: DataFrame) -> DataFrame:
    """Training rows in few, even partitions, as many for each core.

    Models read them hundreds of times, and every task of such a pass has a fixed cost.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(cores * max(1, -(-train.count() // (cores * TASK_ROWS))))


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, test = prepared_split(spark, data_dir)
    return split_sizes(train, test)


# ---------------------------------------------------------------- regression


def regressors(trees: int = FOREST_TREES, rounds: int = BOOSTING_ROUNDS, seed: int = MODEL_SEED) -> dict:
    common = {"featuresCol": "features_vector", "labelCol": "arr_delay"}
    return {
        "linear_regression": LinearRegression(**common, regParam=0.0),
        "random_forest": RandomForestRegressor(**common, numTrees=trees, seed=seed),
        "gbt": GBTRegressor(**common, maxIter=rounds, seed=seed),
    }


def train_regressors(train: DataFrame, test: DataFrame, out_dir: str | None = None, only: list[str] | None = None) -> tuple[dict, DataFrame]:
    """Fit each regressor on ``train``, score ``test``; returns models and one metrics row per model."""
    n_train, n_test = train.count(), test.count()
    fitted, rows = {}, []
    for name, est in regressors().items():
        if only and name not in only:
            continue
        model = est.fit(train)
        fitted[name] = model
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/{name}")
        m = metrics.regression_metrics(model.transform(test), "arr_delay", "prediction")
        rows.append(m.select(F.lit(name).alias("model"), "rmse", "r2", "mae"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return fitted, result.withColumns({"train_rows": F.lit(n_train), "test_rows": F.lit(n_test)})


def delay_regression_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE, R2 and MAE of the linear, forest and boosted delay regressors."""
    out = new_work_dir(spark, "regression-models")
    _, train, test = prepared_split(spark, data_dir)
    train = dealt(train)
    with held(train, test):
        _, result = train_regressors(train, test, out)
        return spark.createDataFrame(result.collect(), result.schema)


def backtest(silver: DataFrame, test_years: range) -> DataFrame:
    """Test the linear delay model on each year, trained on all years before it.

    The categories of every training span are numbered from one small table of
    yearly counts, so a row never depends on later years. Years without rows
    on both sides are left out.
    """
    rows = cut_lineage(silver.select("year", "arr_delay", *feat.NUMERIC_FEATURES, *feat.CATEGORY_COLUMNS))
    counts = feat.yearly_counts(rows).collect()
    found = []
    for year in test_years:
        totals = Counter()
        for r in counts:
            if r["year"] is not None and r["year"] < year:
                totals[r["column_name"], r["value"]] += r["rows"]
        numbering = [sorted((v for name, v in totals if name == c), key=lambda v, c=c: (-totals[c, v], v)) for c in feat.CATEGORY_COLUMNS]
        train, test = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg("arr_delay")).first()
        n_test, baseline = test.agg(F.count(F.lit(1)), F.sqrt(F.avg((F.col("arr_delay") - F.lit(mean)) ** 2))).first()
        if not n_train or not n_test:
            continue
        encoders = feat.encoder_pipeline(numbering=numbering).fit(train)
        model = regressors()["linear_regression"].fit(feat.encode(encoders, train))
        scored = metrics.regression_metrics(model.transform(feat.encode(encoders, test)), "arr_delay", "prediction").first()
        found.append((year, n_train, n_test, baseline, scored["rmse"], scored["r2"], scored["mae"]))
    schema = "test_year int, train_rows long, test_rows long, baseline_rmse double, rmse double, r2 double, mae double"
    return silver.sparkSession.createDataFrame(found, schema)


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the delay model holds up over time: each year from 2020 to 2024 tested by the years before."""
    return backtest(flights.silver_frame(spark, data_dir), range(2020, TEST_YEAR + 1))


def forecast_model(train: DataFrame) -> PipelineModel:
    """A linear model of arrival delay from what is known before the day of departure, with all its encoders.

    ``train`` comes from ``delay_history``. Flights without a history get the mean delay of the others'.
    """
    delays = [f"{name}_delay" for name in HISTORY_KEYS]
    known = [f"{c}_known" for c in delays]
    schedule = [c for c in feat.NUMERIC_FEATURES if c != "dep_delay"]
    encoders = feat.encoder_pipeline(numeric=schedule + [f"{name}_flights" for name in HISTORY_KEYS] + known)
    return Pipeline(stages=[Imputer(inputCols=delays, outputCols=known), *encoders.getStages(), regressors()["linear_regression"]]).fit(train)


def forecast_delays(silver: DataFrame, out_dir: str, year: int = TEST_YEAR) -> DataFrame:
    """Forecast the delays of one year's flights by a model of the years before; model and forecasts are stored.

    A flight's forecast depends on its schedule and on flights of earlier days only.
    """
    columns = [c for c in [*feat.NUMERIC_FEATURES, *feat.CATEGORY_COLUMNS] if c not in (*SILVER_KEY, "dep_delay")]
    rows = cut_lineage(delay_history(silver, keep=columns))
    train = rows.where(F.col("year") < year)
    forecast_model(train).write().overwrite().save(f"{out_dir}/model")
    scored = PipelineModel.load(f"{out_dir}/model").transform(rows.where(F.col("year") == year))
    baseline = train.agg(F.avg("arr_delay")).first()[0]
    scored.select(*SILVER_KEY, "arr_delay", F.lit(baseline).cast("double").alias("baseline"), "prediction").write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    return silver.sparkSession.read.parquet(f"{out_dir}/forecasts")


def predeparture_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of 2024's flights, forecast before their day of departure."""
    return forecast_delays(cut_lineage(flights.silver_frame(spark, data_dir)), new_work_dir(spark, "forecast"))


def top_importances(model, k: int = 10) -> list[tuple[int, str, float]]:
    """The ``k`` highest feature importances of a tree ensemble as (rank, idx_i, importance)."""
    imp = model.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:k]
    return [(r + 1, f"idx_{i}", float(imp[i])) for r, i in enumerate(order)]


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important feature slots of the 100-tree delay forest."""
    _, train, _ = prepared_split(spark, data_dir)
    train = dealt(train)
    with held(train):
        forest = regressors()["random_forest"].fit(train)
    return spark.createDataFrame(top_importances(forest), "rank int, feature string, importance double")


# ---------------------------------------------------------------- classification


def tuned_logistic(train: DataFrame, grid=GRID, folds: int = GRID_FOLDS, seed: int = SPLIT_SEED) -> tuple[LogisticRegressionModel, DataFrame]:
    """The logistic regression of the best grid point, fitted on all rows, and the grid's scores.

    The scores are each point's mean held-out accuracy over ``folds`` folds; the best (first on ties) is chosen.
    """
    est = LogisticRegression(featuresCol="features_vector", labelCol="is_delayed")
    maps = [{est.regParam: r, est.elasticNetParam: e} for r, e in grid]
    evaluator = MulticlassClassificationEvaluator(labelCol="is_delayed", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=evaluator, numFolds=folds, seed=seed, parallelism=GRID_AT_ONCE)
    tuned = cv.fit(train.withColumn("is_delayed", F.col("is_delayed").cast("double")))
    best = max(range(len(grid)), key=lambda i: (tuned.avgMetrics[i], -i))
    rows = [(float(r), float(e), float(s), i == best) for i, ((r, e), s) in enumerate(zip(grid, tuned.avgMetrics, strict=True))]
    return tuned.bestModel, train.sparkSession.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_accuracy double, chosen boolean")


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train, _ = prepared_split(spark, data_dir)
    train = dealt(train)
    with held(train):
        return tuned_logistic(train)[1]


def _classifier_metrics(scored: DataFrame) -> DataFrame:
    # The metrics read the rows several times, so each row is scored once and stored.
    scored = stored(scored.select("is_delayed", "prediction", vector_to_array("probability")[1].alias("_score")), "scored")
    base = metrics.classification_metrics(scored, "is_delayed", "prediction")
    auc = metrics.roc_auc(scored, "is_delayed", "_score").select("auc")
    return base.crossJoin(auc).select("accuracy", "f1", "auc")


def train_classifiers(train: DataFrame, test: DataFrame, out_dir: str | None = None, only: list[str] | None = None) -> tuple[dict, DataFrame]:
    """Grid-searched logistic regression and an untuned forest, or ``only`` some of them."""
    train = train.withColumn("is_delayed", F.col("is_delayed").cast("double"))
    test = test.withColumn("is_delayed", F.col("is_delayed").cast("double"))
    n_train, n_test = train.count(), test.count()
    fitted, chosen, rows = {}, {}, []
    if not only or "logistic_regression" in only:
        fitted["logistic_regression"], scores = tuned_logistic(train)
        chosen["logistic_regression"] = scores.where("chosen").first()
    if not only or "random_forest" in only:
        forest = RandomForestClassifier(featuresCol="features_vector", labelCol="is_delayed", numTrees=FOREST_TREES, seed=MODEL_SEED)
        fitted["random_forest"] = forest.fit(train)
    for name, model in fitted.items():
        params = chosen.get(name)
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/{name}")
        row = _classifier_metrics(model.transform(test)).select(
            F.lit(name).alias("model"), "accuracy", "f1", "auc",
            F.lit(params["reg_param"] if params else None).cast("double").alias("reg_param"),
            F.lit(params["elastic_net_param"] if params else None).cast("double").alias("elastic_net_param"),
        )
        rows.append(row)
    result = reduce(DataFrame.unionByName, rows)
    return fitted, result.withColumns({"train_rows": F.lit(n_train), "test_rows": F.lit(n_test)})


def delay_classification_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy, weighted F1 and AUC of the tuned logistic regression and the forest."""
    out = new_work_dir(spark, "classification-models")
    _, train, test = prepared_split(spark, data_dir)
    train = dealt(train)
    with held(train, test):
        _, result = train_classifiers(train, test, out)
        return spark.createDataFrame(result.collect(), result.schema)


# ---------------------------------------------------------------- run records

REGRESSION_FIELDS = ["rmse", "r2", "mae", "train_rows", "test_rows"]
CLASSIFICATION_FIELDS = ["accuracy", "f1", "auc", "train_rows", "test_rows", "reg_param", "elastic_net_param"]


def run_records(results: DataFrame, task: str, fields: list[str], run_id: str, data_version: int) -> DataFrame:
    """Metric rows -> (run_id, task, model, name, value, data_version) records; NULL values skipped."""
    pairs = F.array(*[F.struct(F.lit(f).alias("name"), F.col(f).cast("double").alias("value")) for f in fields])
    return (
        results.select("model", F.explode(pairs).alias("_kv"))
        .where(F.col("_kv.value").isNotNull())
        .select(
            F.lit(run_id).alias("run_id"), F.lit(task).alias("task"), "model",
            F.col("_kv.name").alias("name"), F.col("_kv.value").alias("value"),
            F.lit(data_version).cast("long").alias("data_version"),
        )
    )


def record_runs(spark: SparkSession, train: DataFrame, test: DataFrame, data_version: int, out_dir: str) -> DataFrame:
    """Train all five models, append their records to ``out_dir/runs`` and return this run's rows."""
    run_id = uuid.uuid4().hex
    train, test = dealt(train.select(*REQUIRED)), test.select(*REQUIRED)
    with held(train, test):
        _, reg = train_regressors(train, test, f"{out_dir}/models")
        _, cls = train_classifiers(train, test, f"{out_dir}/models")
        records = run_records(reg, "regression", REGRESSION_FIELDS, run_id, data_version).unionByName(
            run_records(cls, "classification", CLASSIFICATION_FIELDS, run_id, data_version)
        )
        records.write.mode("append").parquet(f"{out_dir}/runs")
    return spark.read.parquet(f"{out_dir}/runs").where(F.col("run_id") == run_id)


def model_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of one training run over features from the bronze -> silver chain."""
    out = new_work_dir(spark, "model-runs")
    bronze = flights.build_bronze(spark, data_dir)
    silver = f"{out}/silver"
    flights.refresh_silver(spark, bronze, silver)
    rows = feat.labelled_rows(flights.silver_table(spark, silver))
    _, train, test = encoded_split(rows)
    return record_runs(spark, train, test, latest_batch(spark, bronze), out)


def forest_importances(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train both random forests, record their ten most important slots with the run, and name them."""
    encoders, train, test = prepared_split(spark, data_dir)
    run_id, slots, named = uuid.uuid4().hex, feat.slot_names(encoders), []
    train = dealt(train)
    with held(train, test):
        version = train.unionByName(test).agg(F.max("year")).first()[0]
        trained = {
            "regression": (train_regressors(train, test, f"{out_dir}/regression", ["random_forest"]), REGRESSION_FIELDS),
            "classification": (train_classifiers(train, test, f"{out_dir}/classification", ["random_forest"]), CLASSIFICATION_FIELDS),
        }
        for task, ((models, results), fields) in trained.items():
            top = top_importances(models["random_forest"])
            records = [(run_id, task, "random_forest", name, value, version) for _, name, value in top]
            run_records(results, task, fields, run_id, version).unionByName(spark.createDataFrame(records, RUN_SCHEMA)).write.mode("append").parquet(f"{out_dir}/runs")
            for rank, name, value in top:
                slot = int(name.removeprefix("idx_"))
                named.append((task, rank, slot, *slots[slot], value))
    return spark.createDataFrame(named, "task string, rank int, slot int, column_name string, category string, importance double")


def delay_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important features of the delay regression and classification forests."""
    return forest_importances(spark, data_dir, new_work_dir(spark, "forests"))


# Metric columns of the comparison report, in report order.
COMPARISON_FIELDS = ["rmse", "r2", "mae", "accuracy", "f1", "auc", "train_rows", "test_rows", "reg_param", "elastic_net_param"]


def compare_models(records: DataFrame) -> DataFrame:
    """Run records side by side: one row per run, task and model with a column per metric.

    Metrics a task does not report (accuracy for a regressor, say) are NULL.
    The metric names are fixed, so the pivot needs no pass to find them, and
    the grouping is partially aggregated per task before the shuffle.
    """
    return records.groupBy("run_id", "data_version", "task", "model").pivot("name", COMPARISON_FIELDS).agg(
        F.max("value")
    )


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five models of one training run with their test metrics side by side."""
    return compare_models(model_run_records(spark, data_dir))


# ---------------------------------------------------------------- saved models


def delay_model(encoders: PipelineModel, regressor) -> PipelineModel:
    """Encoders and a fitted regressor as one model that scores silver rows."""
    return PipelineModel(stages=list(encoders.stages) + [regressor])


def fit_delay_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Train-year encoders and the linear delay regressor as one model over silver rows."""
    encoders, train, _ = prepared_split(spark, data_dir, train_fit=True)
    linear = regressors()["linear_regression"].fit(train)
    return delay_model(encoders, linear)


def score_flights(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Raw export rows -> one row per flight key with its arrival delay and predicted delay."""
    silver = flights.silver_rows(clean_flights(conform_flights(raw)))
    return model.transform(silver).select(*SILVER_KEY, "arr_delay", "prediction")


def score_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 raw rows scored end to end by the saved encoders and linear delay model."""
    path = new_work_dir(spark, "delay-model")
    fit_delay_model(spark, data_dir).write().overwrite().save(path)
    raw = flights.raw_flights(spark, data_dir).where(F.col("year") == TEST_YEAR)
    return score_flights(PipelineModel.load(path), raw)


def reload(spark: SparkSession, path: str) -> PipelineModel:
    """A saved model as a new session finds it."""
    return PipelineModel.read().session(spark.newSession()).load(path)


def _mismatches(name: str, scored: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    same = F.lit(True)
    for a, b in pairs:
        same = same & F.col(a).eqNullSafe(F.col(b))
    return scored.agg(
        F.lit(name).alias("model"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~same).alias("mismatches"),
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the delay and sentiment models, reload them from storage and count differing predictions."""
    out = new_work_dir(spark, "save-reload")
    flown = stored(silver_rows(spark, data_dir), "feature-rows")
    encoders, train, _ = encoded_split(flown)
    delay = delay_model(encoders, regressors()["linear_regression"].fit(train))
    delay.write().overwrite().save(f"{out}/delay")
    test_rows = flown.where(F.col("year") == TEST_YEAR)
    first = delay.transform(test_rows).select(*test_rows.columns, F.col("prediction").alias("_p1"))
    again = reload(spark, f"{out}/delay").transform(first)
    delay_check = _mismatches("linear_regression", again, [("_p1", "prediction")])

    reviews = stored(prepared_reviews(spark, data_dir).select("review_id", "text", "rating"), "reviews")
    sentiment = train_sentiment(reviews)
    sentiment.write().overwrite().save(f"{out}/sentiment")
    original = predict_sentiment(sentiment, reviews.select("review_id", "text")).select(
        "review_id", "text", F.col("sentiment").alias("_s1"), F.col("confidence").alias("_c1")
    )
    reloaded = predict_sentiment(reload(spark, f"{out}/sentiment"), original)
    sentiment_check = _mismatches("sentiment", reloaded, [("_s1", "sentiment"), ("_c1", "confidence")])
    return delay_check.unionByName(sentiment_check)


# ---------------------------------------------------------------- whole chain


def flight_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze load, silver upsert, marts, feature table and five models; returns the run records."""
    out = new_work_dir(spark, "flight-chain")
    bronze = flights.build_bronze(spark, data_dir)
    silver = f"{out}/silver"
    flights.refresh_silver(spark, bronze, silver)
    flights.refresh_marts(spark, silver, f"{out}/gold")
    rows = feat.labelled_rows(flights.silver_table(spark, silver))
    encoders, encoded = build_features(rows)
    encoders.write().overwrite().save(f"{out}/encoders")
    table = write_feature_table(encoded, f"{out}/features")
    train, test = temporal_split(table)
    return record_runs(spark, train, test, latest_batch(spark, bronze), out)
