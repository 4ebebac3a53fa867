"""Employee report: department salary, score and age statistics.

The report groups the roster by department, keeps departments whose mean
salary exceeds a threshold and ranks them by their best performance score.
One grouped aggregate with a map-side partial step; the ranking runs over the
per-department rows only. Every run appends a record of its timing to a
JSON-lines run log.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.ordering import with_position
from tidewell.plans.runs import RUN_LOG_SCHEMA
from tidewell.session import literal_row, new_work_dir, shared_dir
from tidewell.sources.files import append_jsonl, read_csv, read_jsonl, read_text_csv, write_text_csv

ROSTER_SCHEMA = (
    "emp_id BIGINT, age INT, salary DOUBLE, department STRING, join_date DATE, performance_score DOUBLE"
)
# Departments whose mean salary is above this are reported.
SALARY_THRESHOLD = 70_000.0
# Partitions of the cached roster and shuffle width of the cached report.
CACHED_PARTITIONS = 6
CACHED_SHUFFLE_PARTITIONS = 10


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The roster at ``path``: Parquet, or CSV with a header row read with the roster schema.

    Any Hadoop URI works; a missing path raises.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(spark, path, ROSTER_SCHEMA)


def department_aggregates(roster: DataFrame) -> DataFrame:
    """Per department as written (NULL is a group): mean salary, best score, mean age, rows."""
    return roster.groupBy("department").agg(
        F.avg("salary").alias("avg_salary"),
        F.max("performance_score").alias("max_score"),
        F.avg("age").cast("double").alias("avg_age"),
        F.count(F.lit(1)).alias("employees"),
    )


def report_order() -> list:
    """Report order: best score descending, then department ascending, NULLs last in both."""
    return [F.col("max_score").desc_nulls_last(), F.col("department").asc_nulls_last()]


def high_salary_departments(roster: DataFrame, threshold: float = SALARY_THRESHOLD) -> DataFrame:
    """Departments with mean salary above ``threshold`` (a NULL mean fails), unordered."""
    high = department_aggregates(roster).where(F.col("avg_salary") > threshold)
    return high.select("department", "avg_salary", "max_score", "avg_age")


def _rss_mb() -> float:
    """Memory that this process holds now, as Linux reports it; 0 on other systems."""
    if not os.path.exists("/proc/self/statm"):
        return 0.0
    with open("/proc/self/statm") as pages:
        return int(pages.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def standing_log(spark: SparkSession) -> str:
    """The run log that all report runs of this cluster share."""
    return f"{shared_dir(spark)}/tidewell/department-run-log"


def next_line(spark: SparkSession, log: str) -> int:
    """The number of the next record: one above the highest in the log."""
    try:
        records = read_jsonl(spark, log, RUN_LOG_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1
    return (records.agg(F.max("line_no")).first()[0] or 0) + 1


def run_report(
    spark: SparkSession,
    roster_path: str,
    out_dir: str,
    experiment: str | None = None,
    optimize: bool = False,
    partitions: int = CACHED_PARTITIONS,
    shuffle_partitions: int | None = None,
    log: str | None = None,
) -> DataFrame:
    """Run the report once, store its rows and append a run record to ``log`` (else ``out_dir/run_log``).

    With ``optimize`` the roster is hash-partitioned by department into
    ``partitions`` parts, cached and warmed with a count before the query, and
    the cache is released at the end. The session's shuffle width is set to
    ``shuffle_partitions`` for the run and restored afterwards. The timer
    covers the read, any caching and the query: the report rows are written
    once to ``out_dir/report`` and counted from the stored files, which are
    numbered in report order when read.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return _timed_report(spark, roster_path, out_dir, experiment, optimize, partitions, log or f"{out_dir}/run_log")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _timed_report(
    spark: SparkSession, roster_path: str, out_dir: str, experiment: str | None, optimize: bool, partitions: int, log: str
) -> DataFrame:
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rss0 = _rss_mb()
    start = time.perf_counter()
    roster = read_roster(spark, roster_path)
    cached = None
    if optimize:
        cached = roster.repartition(partitions, "department").persist(StorageLevel.MEMORY_AND_DISK)
        warm = cached.count()
        roster = cached
    else:
        warm = None
    # One pass: scan, partial aggregate per task, shuffle of one row per department per task.
    high_salary_departments(roster).write.mode("overwrite").parquet(f"{out_dir}/report")
    stored = spark.read.parquet(f"{out_dir}/report")
    rows = stored.count()
    duration = time.perf_counter() - start
    if cached is not None:
        cached.unpersist()
    record = literal_row(
        spark,
        RUN_LOG_SCHEMA,
        [
            next_line(spark, log),
            experiment,
            optimize,
            roster_path,
            width,
            partitions if optimize else None,
            round(duration, 4),
            round(_rss_mb() - rss0, 2),
            rows,
            dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"),
        ],
    ).withColumn("warmup_rows", F.lit(warm).cast("long"))
    append_jsonl(record, log)
    return with_position(stored, report_order())


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary, best score, mean age and head count for every department."""
    return department_aggregates(read_roster(spark, f"{data_dir}/employee_roster.parquet"))


def department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-salary department report, run plain, with a run record appended."""
    out = new_work_dir(spark, "department-report")
    return run_report(spark, f"{data_dir}/employee_roster.parquet", out, experiment="plain", log=standing_log(spark))


def department_report_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report over the roster partitioned by department into six cached parts."""
    out = new_work_dir(spark, "department-report-cached")
    return run_report(
        spark,
        f"{data_dir}/employee_roster.parquet",
        out,
        experiment="cached",
        log=standing_log(spark),
        optimize=True,
        partitions=CACHED_PARTITIONS,
        shuffle_partitions=CACHED_SHUFFLE_PARTITIONS,
    )


def benchmark_reports(spark: SparkSession, roster_path: str, log: str, out_dir: str) -> DataFrame:
    """Time the report plain and cached, add both run records to ``log`` and return the whole log."""
    for experiment, optimize in (("base", False), ("opt", True)):
        run_report(spark, roster_path, f"{out_dir}/{experiment}", experiment, optimize, shuffle_partitions=CACHED_SHUFFLE_PARTITIONS, log=log)
    return read_jsonl(spark, log, RUN_LOG_SCHEMA)


def department_report_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after timing the department report both ways."""
    out = new_work_dir(spark, "report-benchmark")
    append_jsonl(spark.read.parquet(f"{data_dir}/run_log.parquet"), f"{out}/run_log")
    return benchmark_reports(spark, f"{data_dir}/employee_roster.parquet", f"{out}/run_log", out)


def employee_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster written as CSV with a header and read back with its schema."""
    roster = spark.read.parquet(f"{data_dir}/employee_roster.parquet")
    path = new_work_dir(spark, "roster-csv")
    write_text_csv(roster, path, header=True)
    return read_text_csv(spark, path, roster.schema, header=True)
