"""Order-dependent operators against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F

from tidewell.operators.ordering import order_by_list, prefix_sums, sequence_ids, trailing_counts, with_position


def test_sequence_ids_are_gap_free_and_partition_independent(spark):
    keys = random.Random(7).sample(range(10_000), 500)
    for parts in (1, 3, 17):
        df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
        got = sorted((r.k, r.id) for r in sequence_ids(df, ["k"], "id").collect())
        assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


def test_trailing_counts_match_brute_force(spark):
    flags = [random.Random(3).random() < 0.5 for _ in range(57)]
    rows = [(i + 1, f) for i, f in enumerate(flags)]
    df = spark.createDataFrame(rows, "pos long, flag boolean")
    for size, block in ((3, 3), (3, 4), (5, 11), (200, 200)):
        got = {r.pos: (r.window, r.positive) for r in trailing_counts(df, "pos", "flag", size, block).collect()}
        for i in range(1, len(flags) + 1):
            win = flags[max(0, i - size):i]
            assert got[i] == (len(win), sum(win)), (size, block, i)


def test_trailing_counts_example(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True), (4, True), (5, True)], "pos long, flag boolean")
    got = sorted((r.pos, r.window, r.positive) for r in trailing_counts(df, "pos", "flag", 3, 3).collect())
    assert got == [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 2), (5, 3, 3)]


def test_prefix_sums_match_brute_force(spark):
    vals = [(s, random.Random(s).randint(0, 5)) for s in random.Random(1).sample(range(1000), 200)]
    df = spark.createDataFrame(vals, "s long, v long").repartition(5)
    got = {r.s: (r.v_before, r.v_cum) for r in
           prefix_sums(prefix_sums(df, "s", ["v"], inclusive=False), "s", ["v"]).collect()}
    running = 0
    for s, v in sorted(vals):
        assert got[s] == (running, running + v)
        running += v


def test_with_position_and_list_order(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), (None, 5.0), ("c", None)], "k string, x double")
    ranked = with_position(df, [F.col("x").desc_nulls_last(), F.col("k").asc_nulls_last()])
    want = [(1, None), (2, "a"), (3, "b"), (4, "c")]
    assert sorted((r.position, r.k) for r in ranked.collect()) == want
    listed = order_by_list(spark.createDataFrame([("x",), ("z",), ("y",)], "label string"), "label", ["z", "w", "x"])
    assert sorted((r.position, r.label) for r in listed.collect()) == [(1, "z"), (2, "x")]
