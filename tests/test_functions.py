"""Boundary rows for the column helpers."""


from tidewell.functions import (
    calendar_parts,
    default_label,
    hhmm_hour,
    is_rush_hour,
    is_weekend,
    iso_date,
    join_text,
    key_sentinel,
    lenient_double,
    lenient_int,
    percent,
    polarity_rating,
    route,
    season,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_lenient_numbers(spark):
    cases = {"1230.0": 1230, "1230": 1230, "1230.00": 1230, "12.9": 12, "-12.9": -12, " 7 ": 7,
             "NA": None, "": None, None: None, "1e3": None, "99999999999": None}
    for text, want in cases.items():
        assert one(spark, lenient_int("v"), text) == want, text
    assert one(spark, lenient_double("v"), "-3.50") == -3.5
    assert one(spark, lenient_double("v"), "abc") is None
    assert one(spark, key_sentinel("v"), None) == -1


def test_iso_date(spark):
    assert one(spark, iso_date("v"), "2021-03-04 00:00:00") == "2021-03-04"
    assert one(spark, iso_date("v"), "2021-03-04") == "2021-03-04"
    assert one(spark, iso_date("v"), "2021-13-04") is None
    assert one(spark, iso_date("v"), "junk") is None


def test_clock_and_calendar(spark):
    assert one(spark, hhmm_hour("v"), 759, "v int") == 7
    assert one(spark, hhmm_hour("v"), 2400, "v int") == 24
    for m, s in [(3, "spring"), (5, "spring"), (6, "summer"), (8, "summer"), (9, "fall"), (11, "fall"),
                 (12, "winter"), (1, "winter"), (None, "winter"), (13, "winter")]:
        assert one(spark, season("v"), m, "v int") == s
    assert [one(spark, is_weekend("v"), d, "v int") for d in (5, 6, 7, None)] == [0, 1, 1, 0]
    assert [one(spark, is_rush_hour("v"), h, "v int") for h in (6, 7, 9, 10, 16, 17, 19, 20, None)] == [
        0, 1, 1, 0, 0, 1, 1, 0, 0]
    parts = spark.createDataFrame([("2024-01-01",), ("2023-12-31",)], "d string").select(
        *[v.alias(k) for k, v in calendar_parts("d").items()]).collect()
    assert (parts[0].year, parts[0].month, parts[0].day_of_month, parts[0].day_of_week) == (2024, 1, 1, 1)
    assert parts[1].day_of_week == 7


def test_route_and_text(spark):
    df = spark.createDataFrame([("JFK", "LAX"), (None, "LAX"), ("JFK", None)], "a string, b string")
    assert [r[0] for r in df.select(route("a", "b")).collect()] == ["JFK_LAX", "LAX", "JFK"]
    t = spark.createDataFrame([("T", "B"), (None, "B"), ("T", None), (None, None), ("", " ")], "a string, b string")
    assert [r[0] for r in t.select(join_text("a", "b")).collect()] == ["T. B", "B", "T", None, ".  "]


def test_percent_rounds_half_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 160), (2, 3), (0, 0), (1, 8)], "p int, n int")
    assert [r[0] for r in df.select(percent("p", "n")).collect()] == [3.12, 0.62, 66.67, None, 12.5]


def test_rating_and_labels(spark):
    df = spark.createDataFrame([(2, 0), (2, 1), (1, 0), (1, 1)], "label int, k long")
    assert [r[0] for r in df.select(polarity_rating("label", 2, "k")).collect()] == [4, 5, 1, 2]
    lab = spark.createDataFrame([(None, True), ("", False), ("x", True)], "e string, o boolean")
    assert [r[0] for r in lab.select(default_label("e", "o")).collect()] == ["opt", "base", "x"]
