"""Raw flight exports as delivered: which delay column counts, headers, CSV; and topics as files or folders."""

import pytest
from pyspark.errors import AnalysisException

from tidewell.operators.conform import conform_flights
from tidewell.plans.flights import bronze_table, flight_row_accounting, load_bronze
from tidewell.session import new_work_dir
from tidewell.streaming import jobs

# Made up for the test, under the headers of the monthly exports.
EXPORT = {
    "Year": "2021", "Month": "3", "DayofMonth": "4", "DayOfWeek": "4", "FlightDate": "2021-03-04", "IATA_Code_Marketing_Airline": "aa",
    "Origin": "AAA", "Dest": "BBB", "Flight_Number_Marketing_Airline": "12", "CRSDepTime": "900", "DepTime": "905", "CRSArrTime": "1000",
    "ArrTime": "1001", "Cancelled": "0", "Diverted": "0", "DepDelay": None, "ArrDelay": None, "DepDelayMinutes": "7", "ArrDelayMinutes": "8",
}


def export(spark, *changes):
    rows = [tuple({**EXPORT, "source_path": "a.csv", **c}.values()) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in {**EXPORT, "source_path": "", **changes[0]}))


def test_minutes_count_only_where_the_plain_column_is_null_throughout(spark):
    raw = export(spark, {}, {"source_path": "b.csv"}, {"source_path": "b.csv", "DepDelay": "NA"}, {"source_path": "c.csv", "DepDelay": "-3"})
    got = {(r.source_file, r.dep_delay) for r in conform_flights(raw).collect()}
    assert got == {("a.csv", 7.0), ("b.csv", None), ("c.csv", -3.0)}


def test_the_first_of_headers_that_differ_in_case_counts(spark):
    raw = export(spark, {})
    names = [*raw.columns, "ORIGIN"]
    twice = spark.createDataFrame([(*raw.first(), "ZZZ")], ", ".join(f"`c{i}` string" for i in range(len(names)))).toDF(*names)
    assert conform_flights(twice).first().origin_airport == "AAA"


def test_csv_export_without_lineage_loads(spark):
    path = new_work_dir(spark, "export")
    export(spark, {}, {"Year": "?"}).drop("source_path").write.option("header", True).csv(path)
    load_bronze(spark, path, bronze := new_work_dir(spark, "bronze"), file_format="csv")
    rows = bronze_table(spark, bronze).collect()
    assert sorted(r.batch_id for r in rows) == [0, 2021]
    assert all(r.source_file.endswith(".csv") and r.landed_at for r in rows)


def test_csv_exports_with_different_columns_load_together(spark):
    path = new_work_dir(spark, "exports")
    plain = {"DepDelay": "-3", "ArrDelay": "NA", "Origin": " CCC ", "Dest": "  "}
    export(spark, plain).drop("source_path").write.option("header", True).csv(f"{path}/a")
    export(spark, {}).drop("source_path", "DepDelay", "ArrDelay").write.option("header", True).csv(f"{path}/b")
    swapped = export(spark, {"CRSDepTime": "1100"}).select("ArrTime", "CRSDepTime", *[c for c in EXPORT if c not in ("ArrTime", "CRSDepTime", "ArrDelay")])
    swapped.write.option("header", True).csv(f"{path}/c")
    bronze = new_work_dir(spark, "bronze")
    for _ in range(2):  # loading again adds no rows
        load_bronze(spark, f"{path}/*", bronze, file_format="csv")
        got = sorted((r.crs_dep_time, r.arr_time, r.dep_delay or 0.0, r.arr_delay or 0.0, r.origin_airport, r.dest_airport) for r in bronze_table(spark, bronze).collect())
        assert got == [(900, 1001, -3.0, 0.0, "CCC", None), (900, 1001, 7.0, 8.0, "AAA", "BBB"), (1100, 1001, 0.0, 8.0, "AAA", "BBB")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_bronze(spark, f"{path}/missing", bronze, file_format="csv")


def test_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="origin_airport"):
        conform_flights(export(spark, {}).drop("Origin"))


def test_a_topic_is_a_file_or_a_folder(spark, sf0001):
    whole = spark.read.parquet(f"{sf0001}/review_messages.parquet")
    whole.repartition(3).write.parquet(folder := new_work_dir(spark, "topic"))
    for topic in (f"{sf0001}/review_messages.parquet", folder):
        jobs.run_decode(jobs.message_stream(spark, topic), out := new_work_dir(spark, "decoded"))
        rows = sum(spark.read.parquet(f"{out}/{part}").count() for part in ("decoded", "quarantine"))
        assert rows == whole.count()


def test_every_raw_flight_row_is_accounted_for(spark):
    late = {"landed_at": "2021-05-01"}
    rows = [{}, {}, {"ArrDelayMinutes": "9"}, {"Cancelled": "1"}, {"Cancelled": None}, {"DepDelayMinutes": "361"}, {"Origin": "CCC"}, {"Year": "2022", "FlightDate": "2022-03-04", "Cancelled": "1"}]
    folder = new_work_dir(spark, "flights")
    export(spark, *[late | r for r in rows]).write.parquet(f"{folder}/flight_records.parquet")
    assert sorted(map(tuple, flight_row_accounting(spark, folder).collect())) == [(2021, 7, 2, 1, 2, 2), (2022, 1, 1, 0, 0, 0)]
