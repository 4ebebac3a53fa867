"""Shared test helpers: a local session, table folders and a row-multiset comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb

TABLES = ["flight_records", "labelled_reviews", "review_messages", "employee_roster", "run_log", "training_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_session():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tidewell-test-")
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalised(columns: list[str], rows, order: list[str], places: int = 6) -> list[tuple]:
    idx = [columns.index(c) for c in order]
    out = [tuple(_norm(r[i], places) for i in idx) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, places: int = 6) -> None:
    """The Spark frame and the DuckDB statement hold the same multiset of rows (floats rounded)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    left = normalised(s_cols, s_rows, s_cols, places)
    right = normalised(d_cols, d_rows, s_cols, places)
    assert len(left) == len(right), (len(left), len(right))
    if left != right:
        missing = sorted(set(right) - set(left), key=_key)[:3]
        extra = sorted(set(left) - set(right), key=_key)[:3]
        raise AssertionError(f"rows differ; oracle-only {missing}; spark-only {extra}")
