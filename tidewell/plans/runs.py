"""The run log of timed report runs: JSON lines in, latest record per label out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import default_label
from tidewell.operators.ordering import order_by_list
from tidewell.session import ddl_names, new_work_dir
from tidewell.sources.files import append_jsonl, read_jsonl

RUN_LOG_SCHEMA = (
    "line_no BIGINT, experiment STRING, optimize BOOLEAN, hdfs_url STRING, shuffle_partitions BIGINT, "
    "repartition BIGINT, duration_sec DOUBLE, driver_ram_delta_mb DOUBLE, result_rows BIGINT, ts_utc STRING"
)
# Order of the configurations in the comparison chart.
CHART_ORDER = ["single_node_plain", "single_node_tuned", "three_node_plain", "three_node_tuned", "base"]
RECORD_FIELDS = ["duration_sec", "driver_ram_delta_mb", "result_rows", "ts_utc", "line_no"]


def latest_per_label(log: DataFrame, order_col: str = "line_no") -> DataFrame:
    """The last written record of each run label (NULL or empty labels named by the optimize flag).

    A grouped ``max_by`` with a map-side partial step: a label that fills most
    of the log is reduced per task before the shuffle.
    """
    labelled = log.withColumn("label", default_label("experiment", "optimize"))
    packed = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    best = labelled.groupBy("label").agg(F.max_by(packed, F.col(order_col)).alias("_rec"))
    return best.select(F.col("label").alias("experiment"), *[F.col(f"_rec.{c}").alias(c) for c in RECORD_FIELDS])


def run_history(log: DataFrame, labels: list[str] = CHART_ORDER) -> DataFrame:
    """Latest record of each listed label, numbered in list order; unlisted labels are left out."""
    latest = latest_per_label(log)
    ordered = order_by_list(latest, "experiment", labels, "position")
    return ordered.select("position", "experiment", *RECORD_FIELDS)


def speedup_by_dataset(log: DataFrame) -> DataFrame:
    """Per input path: the latest plain and latest optimised run times and their ratio.

    Latest means the highest ``line_no`` among that path's plain (or
    optimised) runs. ``speedup`` is plain over optimised time, so a value
    above 1 means the optimised run was faster; it is NULL when either side
    has no run or the optimised time is 0. One grouped aggregate with a
    map-side partial step, so a path that fills most of the log is reduced
    per task before the shuffle.
    """
    plain = ~F.col("optimize")
    tuned = F.col("optimize")
    per_path = log.groupBy("hdfs_url").agg(
        F.count_if(plain).alias("plain_runs"),
        F.count_if(tuned).alias("optimized_runs"),
        F.max_by("duration_sec", F.when(plain, F.col("line_no"))).alias("plain_duration_sec"),
        F.max_by("duration_sec", F.when(tuned, F.col("line_no"))).alias("optimized_duration_sec"),
    )
    ratio = F.when(
        F.col("optimized_duration_sec") != 0, F.col("plain_duration_sec") / F.col("optimized_duration_sec")
    )
    return per_path.withColumn("speedup", ratio)


def run_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart's rows from the run log table."""
    return run_history(spark.read.parquet(f"{data_dir}/run_log.parquet"))


def run_log_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log appended to a JSON-lines log in two appends and read back with its schema."""
    log = spark.read.parquet(f"{data_dir}/run_log.parquet").select(*ddl_names(RUN_LOG_SCHEMA))
    cut = log.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    path = new_work_dir(spark, "run-log")
    append_jsonl(log.where(F.col("line_no") < cut), path)
    append_jsonl(log.where(~(F.col("line_no") < cut)), path)
    return read_jsonl(spark, path, RUN_LOG_SCHEMA)


def run_log_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain against optimised report time per input path, from the run log table."""
    return speedup_by_dataset(spark.read.parquet(f"{data_dir}/run_log.parquet"))


FIGURES = ["train_rows", "test_rows", "rmse", "r2", "mae", "accuracy", "f1", "auc", "reg_param", "elastic_net_param"]


def latest_models(records: DataFrame) -> DataFrame:
    """The latest run of each task and model, with the figures it recorded side by side.

    Records may reach the history in any order: ``recorded_at`` decides, then
    ``record_no``. Figures are gathered per run and runs compared afterwards,
    both with a partial step before the shuffle.
    """
    when = F.struct("recorded_at", "record_no")
    figure = lambda name: F.max_by("value", F.when(F.col("name") == name, when)).alias(name)
    runs = records.groupBy("task", "model", "run_id").agg(F.max(F.struct("recorded_at", "record_no", "data_version")).alias("last"), *map(figure, FIGURES))
    latest = runs.groupBy("task", "model").agg(F.max_by(F.struct("run_id", "last", *FIGURES), F.struct("last.recorded_at", "last.record_no")).alias("run"))
    return latest.select("task", "model", "run.run_id", "run.last.recorded_at", "run.last.data_version", *[f"run.{f}" for f in FIGURES])


def model_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recorded run of every model in the training history."""
    return latest_models(spark.read.parquet(f"{data_dir}/training_records.parquet"))
