"""Plain against optimised run times per input path."""

from __future__ import annotations

from tidewell.plans.runs import speedup_by_dataset

# Made-up run records: (line_no, optimize, hdfs_url, duration_sec).
RUNS = [
    (1, False, "a", 4.0),
    (2, True, "a", 3.0),
    (3, False, "a", 2.0),   # the latest plain run of "a"
    (4, True, "a", 1.0),    # the latest optimised run of "a"
    (5, False, "b", 5.0),   # "b" has no optimised run
    (6, True, "c", 0.0),    # "c" has an optimised run of 0 seconds
    (7, False, "c", 1.5),
    (8, False, None, 2.5),  # a NULL path is one group
    (9, True, None, None),  # a missing duration is kept as the latest
]


def test_speedup_by_dataset(spark):
    log = spark.createDataFrame(RUNS, "line_no BIGINT, optimize BOOLEAN, hdfs_url STRING, duration_sec DOUBLE")
    got = {r.hdfs_url: tuple(r)[1:] for r in speedup_by_dataset(log).collect()}
    assert got == {
        "a": (2, 2, 2.0, 1.0, 2.0),
        "b": (1, 0, 5.0, None, None),
        "c": (1, 1, 1.5, 0.0, None),
        None: (1, 1, 2.5, None, None),
    }
