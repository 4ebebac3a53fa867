"""Flight jobs: raw exports -> bronze batches -> silver table -> delay marts.

Each public job takes the SparkSession and the folder holding the raw
``flight_records`` table (Parquet) and returns a DataFrame. Jobs that persist
tables write them under a fresh folder inside the cluster's shared checkpoint
folder, or under an explicit ``out_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions import calendar_parts
from tidewell.operators import marts
from tidewell.operators.clean import DATE_PARTS, MEASURES, SILVER_COLUMNS, SILVER_KEY, add_derived, clean_flights, plausible
from tidewell.operators.cluster import clustered
from tidewell.operators.conform import CONFORMED_COLUMNS, conform_flights
from tidewell.operators.export_quality import export_quality
from tidewell.operators.history import delay_history, flight_versions
from tidewell.operators.ordering import with_position
from tidewell.operators.upsert import current_rows, latest_per_key, upsert, write_partitioned_table
from tidewell.session import cut_lineage, literal_row, new_work_dir
from tidewell.sources.files import read_csv_exports
from tidewell.sources.tables import compact, load_history, read_as_of, read_table, table_exists, write_batches

SILVER_PARTITIONS = ["year", "month"]
SILVER_CLUSTER = ["airline", "origin_airport"]
BRONZE_CLUSTER = ["year", "origin_airport"]
# Batch of flights whose year can't be read; only a load of all years takes them.
NO_YEAR = 0
BRONZE_COLUMNS = CONFORMED_COLUMNS + ["batch_id", "ingestion_timestamp"]


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw on-time export rows as landed."""
    return spark.read.parquet(f"{data_dir}/flight_records.parquet")


def conformed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows conformed to the 17 canonical columns plus lineage."""
    return conform_flights(raw_flights(spark, data_dir))


def cleaned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows cleaned and derived, copies kept."""
    return clean_flights(conformed_flights(spark, data_dir))


def silver_rows(clean: DataFrame) -> DataFrame:
    """One row per flight key (NULL equals NULL): the latest-landed cleaned row.

    Only the key, the date parts and the measures are shuffled; the rest is
    derived afterwards. Raw date parts may contradict the flight date, so they
    are no part of the key.
    """
    latest = latest_per_key(clean, SILVER_KEY, ["landed_at"], SILVER_KEY + DATE_PARTS + MEASURES)
    return add_derived(latest).select(*SILVER_COLUMNS)


def silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed straight from the raw table, without writing any table."""
    return silver_rows(cleaned_flights(spark, data_dir))


# ---------------------------------------------------------------- bronze


def raw_exports(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Conformed rows of the exports at ``path``: Parquet, or CSV files with a header each (``csv``).

    CSV exports may have different columns, in any order.
    """
    if file_format == "csv":
        return reduce(DataFrame.unionByName, [conform_flights(export, one_header=True) for export in read_csv_exports(spark, path)])
    return conform_flights(spark.read.format(file_format).load(path))


def load_bronze(
    spark: SparkSession,
    source: str | DataFrame,
    bronze_path: str,
    start_year: int | None = None,
    end_year: int | None = None,
    batch: int | None = None,
    file_format: str = "parquet",
) -> None:
    """Load raw exports into bronze, one replaceable batch per flight year.

    The source is a frame or a path. Only years in [start_year, end_year] are
    loaded; every loaded row is stamped with its ``batch_id`` (the year, or
    ``batch`` if it is given), the load time and its source file. Loading a
    batch again replaces it. Rows are laid out by (year, origin) inside each
    batch so origin filters skip files.
    """
    conformed = raw_exports(spark, source, file_format) if isinstance(source, str) else conform_flights(source)
    if start_year is not None:
        conformed = conformed.where(F.col("year") >= start_year)
    if end_year is not None:
        conformed = conformed.where(F.col("year") <= end_year)
    number = F.coalesce(F.col("year").cast("int"), F.lit(NO_YEAR)) if batch is None else F.lit(batch)
    stamped = conformed.withColumns({"batch_id": number, "ingestion_timestamp": F.current_timestamp()})
    write_batches(clustered(stamped, ["batch_id"], BRONZE_CLUSTER, ["fl_date", "crs_dep_time", "flight_num"]), bronze_path)


def bronze_table(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_table(spark, bronze_path).select(*BRONZE_COLUMNS)


def build_bronze(spark: SparkSession, data_dir: str, start_year: int = 2018, end_year: int = 2024, out_dir: str | None = None) -> str:
    """Load the inclusive year range into a new bronze table and return its path."""
    path = out_dir or new_work_dir(spark, "bronze")
    load_bronze(spark, f"{data_dir}/flight_records.parquet", path, start_year=start_year, end_year=end_year)
    return path


def bronze_load_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after loading 2018-2024 as one batch per year."""
    return bronze_table(spark, build_bronze(spark, data_dir))


def bronze_load_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """The rows one load of a single year adds to an empty bronze table."""
    return bronze_table(spark, build_bronze(spark, data_dir, year, year))


def bronze_snapshot_as_of(spark: SparkSession, data_dir: str, batch: int = 2021) -> DataFrame:
    """Bronze as it stood after ``batch``, having loaded 2018-2024 one year at a time."""
    path = new_work_dir(spark, "bronze-asof")
    source = spark.read.parquet(f"{data_dir}/flight_records.parquet")
    for y in range(2018, 2025):
        load_bronze(spark, source, path, y, y)
    return read_as_of(spark, path, batch).select(*CONFORMED_COLUMNS, "batch_id")


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches in bronze with their sizes, the latest marked."""
    path = build_bronze(spark, data_dir)
    return load_history(spark, path)


def compact_bronze(spark: SparkSession, data_dir: str, target_rows: int = 1_000_000) -> DataFrame:
    """Bronze rewritten into at most ceil(rows / target) files per batch, read back."""
    path = build_bronze(spark, data_dir)
    out = new_work_dir(spark, "bronze-compact")
    return compact(spark, path, out, target_rows).select(*CONFORMED_COLUMNS, "batch_id")


# ---------------------------------------------------------------- silver


def refresh_silver(spark: SparkSession, bronze_path: str, silver_path: str, batches: tuple[int, int] | None = None) -> DataFrame:
    """Upsert the cleaned rows of bronze (or of a batch range) into silver.

    Of a flight's rows the one landed last stays, in whatever order batches
    come. Only year/month partitions that hold such flights are rewritten; they
    are returned. A flight is expected in the month of its date, but raw date
    parts can say otherwise, and change with a later export.
    """
    bronze = read_table(spark, bronze_path)
    if batches is not None:
        bronze = bronze.where(F.col("batch_id").between(*batches))
    dated = lambda start, size: F.substring("fl_date", start, size).try_cast("int")
    return upsert(
        spark,
        clean_flights(bronze.select(*CONFORMED_COLUMNS)),
        silver_path,
        key=SILVER_KEY,
        order=["landed_at"],
        partition_cols=SILVER_PARTITIONS,
        columns=SILVER_COLUMNS,
        cluster_cols=SILVER_CLUSTER,
        home={"year": dated(1, 4), "month": dated(6, 2)},
    )


def silver_table(spark: SparkSession, silver_path: str) -> DataFrame:
    return current_rows(spark, silver_path).select(*SILVER_COLUMNS)


def build_silver(spark: SparkSession, data_dir: str) -> str:
    """Bronze load of all years followed by a silver refresh; returns the silver path."""
    bronze = build_bronze(spark, data_dir)
    silver = new_work_dir(spark, "silver")
    refresh_silver(spark, bronze, silver)
    return silver


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table built from all of bronze, read back."""
    return silver_table(spark, build_silver(spark, data_dir))


def silver_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by upserts of batches 2018-2021, then 2021-2024 twice."""
    bronze = build_bronze(spark, data_dir)
    silver = new_work_dir(spark, "silver-upsert")
    refresh_silver(spark, bronze, silver, (2018, 2021))
    refresh_silver(spark, bronze, silver, (2021, 2024))
    refresh_silver(spark, bronze, silver, (2021, 2024))
    return silver_table(spark, silver)


def zorder_table(spark: SparkSession, path: str, out_path: str, partition_cols: list[str], cluster_cols: list[str], tiebreak: list[str] | None = None) -> DataFrame:
    """Re-lay a partitioned table so its files cluster on all ``cluster_cols`` alike; rows and partitions unchanged."""
    write_partitioned_table(read_table(spark, path), out_path, partition_cols, cluster_cols, tiebreak, zorder=True)
    return read_table(spark, out_path)


def zorder_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver re-laid by an interleaving of airline and origin airport, read back."""
    silver = build_silver(spark, data_dir)
    out = new_work_dir(spark, "silver-zorder")
    zorder_table(spark, silver, out, SILVER_PARTITIONS, SILVER_CLUSTER, SILVER_KEY)
    return silver_table(spark, out)


# ---------------------------------------------------------------- marts


def airport_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.airport_delays(silver_frame(spark, data_dir))


def airline_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.airline_delays(silver_frame(spark, data_dir))


def hourly_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_delays(silver_frame(spark, data_dir))


def seasonal_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.seasonal_delays(silver_frame(spark, data_dir))


def route_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics per route and year, for ranking the most delay-prone routes."""
    return marts.route_delays(silver_frame(spark, data_dir))


def weekday_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per weekday, weekend flag and year."""
    return marts.weekday_delays(silver_frame(spark, data_dir))


def rush_hour_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay inside and outside the rush hours, per airline and year."""
    return marts.rush_hour_delays(silver_frame(spark, data_dir))


# Each mart's column with its number of flights.
MARTS = {"airport_delays": "total_flights", "airline_delays": "flight_count", "hourly_delays": "flights_count", "seasonal_delays": "flights_count"}


def refresh_marts(spark: SparkSession, silver_path: str, out_dir: str, years: list[int | None] | None = None) -> None:
    """Rebuild the four delay marts from one read of silver.

    All of each mart is replaced, or only the given ``years``, whose silver
    partitions are then the only ones read. A year without flights any more
    gets a row without a count, which ``mart_table`` leaves out.
    """
    silver = silver_table(spark, silver_path)
    if years is not None:
        listed = F.col("year").isin([y for y in years if y is not None])
        silver = silver.where(listed | F.col("year").isNull() if None in years else listed)
    for name, mart in marts.delay_marts(silver).items():
        if years:
            asked = spark.createDataFrame([(y,) for y in years], "asked int")
            held = mart.select(F.col("year").alias("held")).distinct()
            gone = asked.join(held, asked["asked"].eqNullSafe(held["held"]), "left_anti")
            mart = mart.unionByName(gone.select(F.col("asked").alias("year")), allowMissingColumns=True)
        mode = "static" if years is None else "dynamic"
        mart.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year").parquet(f"{out_dir}/{name}")


def mart_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}").where(F.col(MARTS[name]).isNotNull())


def mart_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per mart with its group count and the sum of its flight counts."""
    rows = [
        mart_table(spark, out_dir, name).agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("group_rows"), F.sum(count).cast("long").alias("flights"))
        for name, count in MARTS.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def gold_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the four marts from it, and sum them up."""
    out = new_work_dir(spark, "gold")
    refresh_marts(spark, build_silver(spark, data_dir), out)
    return mart_summary(spark, out)


# ---------------------------------------------------------------- incremental refresh


def refresh_flights(spark: SparkSession, exports: DataFrame, run: int, out_dir: str) -> DataFrame:
    """Bring bronze, silver and the marts under ``out_dir`` up to date with newly arrived exports.

    ``run`` numbers the bronze batch: repeating a run replaces its own load and
    changes no table. Silver keeps the version of a flight that landed last,
    and marts are renewed only for years whose silver rows may have changed.

    Returns one row: run, input_rows (cleaned rows, copies included), the
    distinct flights inserted into silver and matched there, and silver_rows
    after the run.
    """
    bronze, silver = f"{out_dir}/bronze", f"{out_dir}/silver"
    held = lambda: silver_table(spark, silver).count() if table_exists(spark, silver) else 0
    before, rows, flights = held(), 0, 0
    if not exports.isEmpty():
        load_bronze(spark, exports, bronze, batch=run)
        clean = clean_flights(read_table(spark, bronze).where(F.col("batch_id") == run).select(*CONFORMED_COLUMNS))
        per_flight = clean.groupBy(*SILVER_KEY).agg(F.count(F.lit(1)).alias("rows"))
        rows, flights = per_flight.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first()
    if flights:
        touched = refresh_silver(spark, bronze, silver, (run, run))
        years = [r[0] for r in touched.select("year").distinct().collect()]
        refresh_marts(spark, silver, f"{out_dir}/gold", years)
    after = held()
    return literal_row(
        spark, "run int, input_rows long, inserted long, matched long, silver_rows long", [run, rows, after - before, flights - (after - before), after]
    )


def arrivals(raw: DataFrame) -> list[DataFrame]:
    """Raw exports in the order they are delivered: monthly files, late ones, revised ones."""
    name = F.coalesce("source_path", F.lit(""))
    late, revised = name.endswith("_late.csv"), name.endswith("_rev.csv")
    return [raw.where(~late & ~revised), raw.where(late), raw.where(revised)]


def flight_incremental_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flight tables brought up to date by three deliveries, with an account of each."""
    out = out_dir or new_work_dir(spark, "flights")
    runs = [refresh_flights(spark, exports, run, out) for run, exports in enumerate(arrivals(raw_flights(spark, data_dir)), 1)]
    return reduce(DataFrame.unionByName, runs)


def refresh_sketches(spark: SparkSession, silver_path: str, path: str, months: DataFrame | None = None) -> None:
    """Store the delay sketches of all months, or renew only those of ``months`` (year and month, as an upsert returns them).

    A month without flights any more gets a row without flights.
    """
    silver = silver_table(spark, silver_path)
    if months is not None:
        asked = months.select(F.col("year").alias("asked_year"), F.col("month").alias("asked_month"))
        same = lambda df: df["year"].eqNullSafe(asked["asked_year"]) & df["month"].eqNullSafe(asked["asked_month"])
        silver = silver.join(F.broadcast(asked), same(silver), "left_semi")
    sketches = marts.delay_sketches(silver)
    if months is not None:
        sketches = cut_lineage(sketches)
        held = sketches.select("year", "month").distinct()
        gone = asked.join(held, same(held), "left_anti").select(F.col("asked_year").alias("year"), F.col("asked_month").alias("month"))
        sketches = sketches.unionByName(gone.withColumn("flight_count", F.lit(0).cast("long")), allowMissingColumns=True)
    mode = "static" if months is None else "dynamic"
    sketches.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("year", "month").parquet(path)


def airline_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme arrival delays per airline by month, year and overall, from stored sketches."""
    out = new_work_dir(spark, "delay-sketches")
    refresh_sketches(spark, build_silver(spark, data_dir), out)
    return percentile_table(spark, out)


def percentile_table(spark: SparkSession, path: str) -> DataFrame:
    return marts.delay_percentiles(spark.read.parquet(path).where("flight_count > 0"))


def late_flights_report(spark: SparkSession, silver_path: str, year: int = 2024) -> DataFrame:
    """Late flights of one year per airline and season, read from that year's partitions only.

    Sorted airline ascending (NULL first), mean delay descending, then season.
    """
    silver = silver_table(spark, silver_path).where(F.col("year") == year).select(
        "airline", "season", "arr_delay", "year"
    )
    grouped = marts.late_by_airline_season(silver, year)
    return with_position(
        grouped,
        [F.col("airline").asc_nulls_first(), F.col("avg_delay").desc(), F.col("season").asc()],
    )


def late_flights_by_airline_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_flights_report(spark, build_silver(spark, data_dir))


# ---------------------------------------------------------------- row-level views


def conform_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformed_flights(spark, data_dir)


def clean_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_flights(spark, data_dir)


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and Monday-first weekday of each distinct flight date."""
    dates = conformed_flights(spark, data_dir).select("fl_date").where(F.col("fl_date").isNotNull()).distinct()
    parts = calendar_parts("fl_date")
    return dates.select("fl_date", *[v.alias(k) for k, v in parts.items()])


def delay_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of arrival on departure delay over silver, with r2 and row count."""
    silver = silver_frame(spark, data_dir)
    return silver.agg(
        F.regr_slope("arr_delay", "dep_delay").alias("slope"),
        F.regr_intercept("arr_delay", "dep_delay").alias("intercept"),
        F.pow(F.corr("arr_delay", "dep_delay"), 2).alias("r2"),
        F.count(F.lit(1)).alias("rows"),
    )


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values in every column of every delivered export."""
    return export_quality(raw_flights(spark, data_dir))


def refresh_versions(spark: SparkSession, exports: DataFrame, path: str) -> None:
    """Add newly delivered exports to the stored version history at ``path``.

    Exports can come in any order and repeatedly. The history is stored by the
    month of the flight date, which is part of a flight's key, so all states of
    a flight lie together and only months with delivered flights are rewritten.
    """
    month = F.substring("fl_date", 1, 7)
    states = clean_flights(conform_flights(exports)).select(*SILVER_KEY, *DATE_PARTS, *MEASURES, "landed_at")
    if table_exists(spark, path):
        states = cut_lineage(states)
        months = states.select(month.alias("delivered")).distinct()  # a row for each month
        stored = read_table(spark, path, merge_schema=False)
        states = states.unionByName(stored.join(F.broadcast(months), F.col("flight_month").eqNullSafe(F.col("delivered")), "left_semi").select(*states.columns))
    write_partitioned_table(flight_versions(states).withColumn("flight_month", month), path, ["flight_month"], SILVER_CLUSTER, SILVER_KEY, dynamic=True)


def version_table(spark: SparkSession, path: str) -> DataFrame:
    """The versions in a stored history: silver's columns, version, valid_from and valid_to (NULL for the current one)."""
    versions = read_table(spark, path, merge_schema=False).where(F.col("version").isNotNull())
    return versions.select(*SILVER_COLUMNS, "version", F.col("landed_at").alias("valid_from"), "valid_to")


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each flight as exports revised it, stored by month."""
    out = new_work_dir(spark, "flight-versions")
    refresh_versions(spark, raw_flights(spark, data_dir), out)
    return version_table(spark, out)


def delay_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent delays of each flight's airline, origin and route, stored by year."""
    out = new_work_dir(spark, "delay-history")
    features = delay_history(cut_lineage(silver_frame(spark, data_dir)))
    write_partitioned_table(features, out, ["year"], tiebreak=SILVER_KEY)
    return spark.read.parquet(out).select(*features.columns)


def flight_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every raw flight row, per year: cancelled, outlier, superseded or in silver.

    Fails if a year has more silver rows than clean ones, as its counts then can't add up.
    """
    conformed = conformed_flights(spark, data_dir)
    flown = F.coalesce(F.col("cancelled") == 0, F.lit(False))
    raw = conformed.groupBy("year").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(flown).alias("flown"), F.count_if(flown & plausible()).alias("clean")
    )
    silver = silver_rows(clean_flights(conformed)).groupBy("year").agg(F.count(F.lit(1)).alias("silver_rows"))
    counts = ("raw_rows", "flown", "clean", "silver_rows")
    total = raw.unionByName(silver, allowMissingColumns=True).groupBy("year").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    superseded = F.col("clean") - F.col("silver_rows")
    wrong = F.raise_error(F.concat_ws(" ", F.lit("more silver than clean flights in"), "year")).cast("long")
    return total.select(
        "year",
        "raw_rows",
        (F.col("raw_rows") - F.col("flown")).alias("cancelled_rows"),
        (F.col("flown") - F.col("clean")).alias("outlier_rows"),
        F.when(superseded >= 0, superseded).otherwise(wrong).alias("superseded_rows"),
        "silver_rows",
    )
