"""The department report run: its rows, its run record and its CSV input."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewell.plans import employees
from tidewell.plans.runs import RUN_LOG_SCHEMA
from tidewell.sources.files import read_jsonl, write_text_csv

# Made-up roster rows: a NULL department, a department differing only by case
# and spaces, a NULL salary, a department whose salaries are all NULL, and
# equal best scores that fall back to the department order.
ROSTER = [
    (1, 30, 90_000.0, "Sales", "2020-01-01", 4.0),
    (2, 40, 80_000.0, "Sales", "2020-01-02", 2.0),
    (3, 50, 75_000.0, " sales", "2020-01-03", 4.0),
    (4, 20, 71_000.0, None, "2020-01-04", 5.0),
    (5, 25, None, "Ops", "2020-01-05", 3.0),
    (6, 35, 72_000.0, "Ops", "2020-01-06", None),
    (7, 45, None, "Idle", "2020-01-07", 9.0),
    (8, 55, 10_000.0, "Low", "2020-01-08", 9.5),
    (9, 60, 70_000.0, "Edge", "2020-01-09", 1.0),
]


def expected_report():
    groups = {}
    for _, age, salary, dept, _, score in ROSTER:
        groups.setdefault(dept, []).append((age, salary, score))
    rows = []
    for dept, members in groups.items():
        salaries = [s for _, s, _ in members if s is not None]
        scores = [s for _, _, s in members if s is not None]
        mean = sum(salaries) / len(salaries) if salaries else None
        if mean is None or mean <= 70_000.0:
            continue
        rows.append((dept, mean, max(scores) if scores else None, sum(a for a, _, _ in members) / len(members)))
    # best score descending with NULL last, then department ascending with NULL last
    rows.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0] is None, r[0] or ""))
    return [(i + 1, *r) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def roster_csv(spark):
    df = spark.createDataFrame(ROSTER, employees.ROSTER_SCHEMA.replace("join_date DATE", "join_date STRING"))
    path = os.path.join(tempfile.mkdtemp(prefix="roster-"), "roster.csv")
    write_text_csv(df.withColumn("join_date", df["join_date"].cast("date")), path, header=True)
    return path


@pytest.mark.parametrize("optimize", [False, True])
def test_report_rows_and_run_record(spark, roster_csv, optimize):
    out = tempfile.mkdtemp(prefix="report-")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    result = employees.run_report(
        spark, roster_csv, out, experiment="trial", optimize=optimize, shuffle_partitions=10 if optimize else None
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == width
    got = [tuple(r) for r in result.orderBy("position").collect()]
    assert got == expected_report()
    log = read_jsonl(spark, f"{out}/run_log", RUN_LOG_SCHEMA + ", warmup_rows BIGINT").collect()
    assert len(log) == 1
    rec = log[0]
    assert rec.experiment == "trial"
    assert rec.optimize is optimize
    assert rec.result_rows == len(expected_report())
    assert rec.hdfs_url == roster_csv
    assert rec.duration_sec > 0
    assert rec.ts_utc.endswith("+00:00")
    if optimize:
        assert rec.repartition == employees.CACHED_PARTITIONS
        assert rec.shuffle_partitions == 10
        assert rec.warmup_rows == len(ROSTER)
    else:
        assert rec.repartition is None and rec.warmup_rows is None


def test_runs_share_one_log(spark, roster_csv):
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "runs")
    for label in ("plain", "again"):
        employees.run_report(spark, roster_csv, tempfile.mkdtemp(prefix="report-"), experiment=label, log=log)
    assert sorted((r.line_no, r.experiment) for r in read_jsonl(spark, log, RUN_LOG_SCHEMA).collect()) == [(1, "plain"), (2, "again")]


def test_missing_roster_raises(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="none-"), "absent.csv")
    with pytest.raises(Exception):
        employees.run_report(spark, missing, tempfile.mkdtemp(prefix="report-"))
