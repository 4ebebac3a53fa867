"""The clustering key against a bit-by-bit interleave computed in Python."""

import random

from pyspark.sql import functions as F

from tidewell.operators.cluster import CODE_BITS, interleave, range_bounds, range_number
from tidewell.operators.upsert import write_partitioned_table
from tidewell.session import new_work_dir


def brute_interleave(codes: list[int]) -> int:
    n = len(codes)
    bits = min(CODE_BITS, 63 // n)
    top = [c >> (CODE_BITS - bits) for c in codes]
    key = 0
    for bit in range(bits):
        for j, c in enumerate(top):
            key |= ((c >> bit) & 1) << (bit * n + (n - 1 - j))
    return key


def test_interleave_matches_brute_force(spark):
    rng = random.Random(7)
    top = (1 << CODE_BITS) - 1
    edge = [0, 1, top, top - 1, 1 << (CODE_BITS - 1)]
    rows = [tuple(rng.choice(edge + [rng.randrange(top + 1)]) for _ in range(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = df.select(
        "a", "b", "c",
        interleave([F.col("a"), F.col("b")]).alias("k2"),
        interleave([F.col("a"), F.col("b"), F.col("c")]).alias("k3"),
        interleave([F.col("c")]).alias("k1"),
    ).collect()
    for r in got:
        assert r["k2"] == brute_interleave([r["a"], r["b"]])
        assert r["k3"] == brute_interleave([r["a"], r["b"], r["c"]])
        assert r["k1"] == brute_interleave([r["c"]])


def test_interleave_keeps_order_of_each_column(spark):
    df = spark.createDataFrame([(5, 9), (6, 9), (5, 10)], "a long, b long")
    k = [r[0] for r in df.select(interleave([F.col("a"), F.col("b")])).collect()]
    assert k[0] < k[1] and k[0] < k[2]


def test_range_numbers_follow_the_values(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["Zürich", "ZZ", "zz", "a", "aaaab", "aaaac", None, ""]), rng.choice([-5.5, 0.0, 1e12, None]), rng.randrange(10**6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "s string, x double, n long")
    bounds = range_bounds(df, df.columns, ranges=8)
    for c in df.columns:
        got = sorted((r[0] is not None, r[0] or 0 if c != "s" else (r[0] or "").encode(), r[1]) for r in df.select(c, range_number(F.col(c), bounds[c])).collect())
        assert [n for *_, n in got] == sorted(n for *_, n in got)
        assert all((n == 0) == (not known) for known, _, n in got)
    sizes = [r[1] for r in df.groupBy(range_number(F.col("n"), bounds["n"])).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_clustered_files_hold_fewer_pairs(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(2), rng.choice("ABCDEFGHIJ"), rng.choice([None, *"KLMNOPQRST"])) for i in range(8000)]
    df = spark.createDataFrame(rows, "id long, part int, a string, b string").repartition(8)
    pairs = lambda path: sum(r[1] for r in spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.count_distinct(F.struct("a", "b"))).collect())
    df.write.partitionBy("part").parquet(scattered := new_work_dir(spark, "scattered"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or so little data makes one file
    write_partitioned_table(spark.read.parquet(scattered), laid := new_work_dir(spark, "laid"), ["part"], ["a", "b"], ["id"], zorder=True)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert pairs(laid) * 3 < pairs(scattered)
    assert sorted(tuple(r) for r in spark.read.parquet(laid).select("id", "part").collect()) == sorted((i, p) for i, p, *_ in rows)
