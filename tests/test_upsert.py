"""Upserts of flights whose month changes, and tables kept current by deliveries in any order."""

import os
import random

import pytest
from pyspark.sql import functions as F

import helpers
from tidewell.operators.clean import SILVER_KEY
from tidewell.operators.upsert import current_rows, upsert
from tidewell.plans import flights
from tidewell.session import cut_lineage, new_work_dir


def stored_files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("expected", [True, False])
def test_a_key_has_one_row_wherever_it_moves(spark, expected):
    path = new_work_dir(spark, "moving")
    rng, want, files = random.Random(3), {}, {}
    home = {"part": F.col("k") % 4} if expected else None
    for turn in range(5):
        rows = {k: (k, turn - rng.randrange(2), rng.choice([k % 4, k % 4, 4, None])) for k in rng.sample(range(40), 12)}
        if turn == 4:  # everything leaves a partition, and only one other is new
            rows = {k: (k, turn, 9) for k, row in want.items() if row[2] == 1}
        source = spark.createDataFrame(list(rows.values()), "k int, at int, part int")
        touched = {r[0] for r in upsert(spark, source, path, ["k"], ["at"], ["part"], ["k", "part"], ["k"], home).collect()}
        new_place = lambda row: (row[1], row[2] is not None, row[2] or 0)
        want |= {k: max(row, want.get(k, row), key=new_place) for k, row in rows.items()}
        assert {r.k: (r.k, r["at"], r.part) for r in current_rows(spark, path).collect()} == want
        assert current_rows(spark, path).count() == len(want)
        before, files = files, stored_files(path)
        kept = {f for f in before if f in files and before[f] == files[f]}
        assert {f for f in before if not any(f"part={p}/" in f for p in ("__HIVE_DEFAULT_PARTITION__" if p is None else p for p in touched))} == kept
    assert touched >= {1, 9}


def rows(df):
    return helpers.normalised(df.columns, [tuple(r) for r in df.collect()], sorted(df.columns))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_deliveries_in_any_order_give_the_same_tables(spark, folder, request):
    data = request.getfixturevalue(folder)
    whole = flights.silver_refresh(spark, data)
    marts = new_work_dir(spark, "gold")
    flights.refresh_marts(spark, flights.build_silver(spark, data), marts)
    deliveries = flights.arrivals(flights.raw_flights(spark, data))
    for order in ((0, 1, 2), (2, 1, 0, 1)):
        out = new_work_dir(spark, "flights")
        total = 0
        for i in order:
            run = flights.refresh_flights(spark, deliveries[i], i + 1, out).first()
            total += run.inserted
            assert run.silver_rows == total and run.inserted >= 0 and run.matched >= 0
        assert total == whole.count() == whole.select(SILVER_KEY).distinct().count()
        assert rows(flights.silver_table(spark, f"{out}/silver")) == rows(whole)
        for name in flights.MARTS:
            assert rows(flights.mart_table(spark, f"{out}/gold", name)) == rows(flights.mart_table(spark, marts, name)), name


def test_only_touched_years_are_written_again(spark, sf0001):
    out = new_work_dir(spark, "flights")
    raw = flights.raw_flights(spark, sf0001)
    flights.refresh_flights(spark, raw, 1, out)
    before = stored_files(out)
    again = flights.refresh_flights(spark, raw.where("year = 2021 and month = 3"), 2, out).first()
    assert again.inserted == 0 < again.matched
    after = stored_files(out)
    gone = {f for f in before if f not in after}
    assert gone and all("year=2021" in f for f in gone)
    assert all("month=3/" in f for f in gone if "/silver/" in f)
    empty = flights.refresh_flights(spark, raw.where("false"), 3, out).first()
    assert tuple(empty) == (3, 0, 0, 0, again.silver_rows) and stored_files(out) == after


def test_percentiles_stay_current_by_month(spark, sf001):
    raw = flights.raw_flights(spark, sf001)
    bronze, silver, sketches = (new_work_dir(spark, n) for n in ("bronze", "silver", "sketches"))
    for batch, part in enumerate((raw.where("year < 2023 or month < 3"), raw.where("year >= 2023 and month >= 3"))):
        flights.load_bronze(spark, part, bronze, batch=batch)
        touched = flights.refresh_silver(spark, bronze, silver, (batch, batch))
        before = stored_files(sketches)
        flights.refresh_sketches(spark, silver, sketches, touched if batch else None)
    kept = stored_files(sketches)
    assert all(f in kept for f in before if "year=2022" in f) and any(f not in kept for f in before) is False
    delays = {}
    for r in flights.silver_frame(spark, sf001).select("airline", "year", "month", "arr_delay").collect():
        for key in ((r.airline, r.year, r.month), (r.airline, r.year, None), (r.airline, None, None)):
            delays.setdefault(key, []).append(r.arr_delay)
    got = flights.percentile_table(spark, sketches).collect()
    assert {(r.airline, r.year, r.month): r.flight_count for r in got} == {k: len(v) for k, v in delays.items()} and len(got) == len(delays)
    for r in got:
        values = sorted(delays[r.airline, r.year, r.month])
        n = len(values)
        for percent, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
            exact = -(-percent * n // 100)
            assert value in values[max(0, exact - 1 - n // 100) : exact + n // 100], (r, percent)


def test_version_history_takes_exports_in_any_order(spark, odd):
    raw = flights.raw_flights(spark, odd)
    whole = rows(flights.flight_version_history(spark, odd))
    deliveries = flights.arrivals(raw)
    path = new_work_dir(spark, "versions")
    for i in (2, 0, 1, 2):
        flights.refresh_versions(spark, deliveries[i], path)
    assert rows(flights.version_table(spark, path)) == whole
    before = stored_files(path)
    flights.refresh_versions(spark, raw.where("flight_date like '2021-03%'"), path)
    assert rows(flights.version_table(spark, path)) == whole
    gone = set(before) - set(stored_files(path))
    assert gone and all("flight_month=2021-03/" in f for f in gone)


def test_a_state_that_lands_late_comes_between_equal_ones(spark, sf0001):
    flight = flights.raw_flights(spark, sf0001).where("cancelled = '0' and arr_delay = '5'").limit(1)
    landed = lambda day, delay: cut_lineage(flight).withColumns({"landed_at": F.lit(f"2030-01-0{day}").cast("timestamp"), "arr_delay": F.lit(delay)})
    path = new_work_dir(spark, "versions")
    history = lambda: [(r.version, r.arr_delay, r.valid_from.day, r.valid_to and r.valid_to.day) for r in flights.version_table(spark, path).orderBy("version").collect()]
    flights.refresh_versions(spark, landed(1, "5").unionByName(landed(3, "5")), path)
    assert history() == [(1, 5.0, 1, None)]
    flights.refresh_versions(spark, landed(2, "9"), path)
    assert history() == [(1, 5.0, 1, 2), (2, 9.0, 2, 3), (3, 5.0, 3, None)]
