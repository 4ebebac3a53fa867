"""Reference SQL of the flight jobs, in DuckDB dialect over the raw ``flight_records`` table.

The statements say what each flight job returns; tests run them next to the
Spark jobs and compare the rows. They are composed from the shared
conform -> clean -> silver steps below.
"""

from __future__ import annotations


def _decimal(c: str) -> str:
    """Text read as a double when it is a plain decimal number, else NULL."""
    t = f"trim(CAST({c} AS VARCHAR))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"TRY_CAST(trunc({_decimal(c)}) AS INTEGER)"


CONFORMED_SQL = f"""
WITH file_flags AS (
    SELECT source_path,
           bool_or(dep_delay IS NOT NULL) AS has_dep,
           bool_or(arr_delay IS NOT NULL) AS has_arr
    FROM flight_records GROUP BY source_path
)
SELECT r.year, r.month, r.day_of_month, r.day_of_week,
       strftime(try_strptime(regexp_extract(trim(r.flight_date), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d'), '%Y-%m-%d') AS fl_date,
       trim(r.marketing_airline) AS airline,
       trim(r.origin) AS origin_airport,
       trim(r.dest) AS dest_airport,
       {_int('r.flight_number')} AS flight_num,
       r.crs_dep_time,
       {_int('r.dep_time')} AS dep_time,
       CASE WHEN f.has_dep THEN {_decimal('r.dep_delay')} ELSE {_decimal('r.dep_delay_minutes')} END AS dep_delay,
       r.crs_arr_time,
       {_int('r.arr_time')} AS arr_time,
       CASE WHEN f.has_arr THEN {_decimal('r.arr_delay')} ELSE {_decimal('r.arr_delay_minutes')} END AS arr_delay,
       {_int('r.cancelled')} AS cancelled,
       {_int('r.diverted')} AS diverted,
       r.source_path AS source_file,
       r.landed_at
FROM flight_records r LEFT JOIN file_flags f ON r.source_path IS NOT DISTINCT FROM f.source_path
"""

CLEAN_SQL = f"""
SELECT fl_date, year, month, day_of_month, upper(airline) AS airline,
       coalesce(flight_num, -1) AS flight_num, origin_airport, dest_airport,
       concat_ws('_', origin_airport, dest_airport) AS route,
       crs_dep_time, CAST(floor(crs_dep_time / 100) AS INTEGER) AS hour, day_of_week,
       CASE WHEN month BETWEEN 3 AND 5 THEN 'spring' WHEN month BETWEEN 6 AND 8 THEN 'summer'
            WHEN month BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END AS season,
       CASE WHEN day_of_week IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN floor(crs_dep_time / 100) BETWEEN 7 AND 9 OR floor(crs_dep_time / 100) BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
       coalesce(dep_delay, 0.0) AS dep_delay, coalesce(arr_delay, 0.0) AS arr_delay, diverted,
       source_file, landed_at
FROM ({CONFORMED_SQL}) c
WHERE cancelled = 0
  AND (dep_delay IS NULL OR dep_delay <= 360)
  AND (arr_delay IS NULL OR arr_delay <= 360)
"""

SILVER_COLUMNS_SQL = (
    "fl_date, year, month, day_of_month, airline, flight_num, origin_airport, dest_airport, route, "
    "crs_dep_time, hour, day_of_week, season, is_weekend, is_rush_hour, dep_delay, arr_delay, diverted"
)

SILVER_SQL = f"""
SELECT {SILVER_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fl_date, crs_dep_time, origin_airport, dest_airport, airline, flight_num
        ORDER BY landed_at DESC, year DESC, month DESC, day_of_month DESC, route DESC, hour DESC,
                 day_of_week DESC, season DESC, is_weekend DESC, is_rush_hour DESC,
                 dep_delay DESC, arr_delay DESC, diverted DESC NULLS LAST
    ) AS rn
    FROM ({CLEAN_SQL}) k
) WHERE rn = 1
"""

CONFORM_FLIGHTS_SQL = CONFORMED_SQL
CLEAN_FLIGHTS_SQL = CLEAN_SQL
SILVER_REFRESH_SQL = SILVER_SQL

CALENDAR_PARTS_SQL = f"""
SELECT fl_date,
       CAST(year(CAST(fl_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(fl_date AS DATE)) AS INTEGER) AS month,
       CAST(day(CAST(fl_date AS DATE)) AS INTEGER) AS day_of_month,
       CAST(isodow(CAST(fl_date AS DATE)) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT fl_date FROM ({CONFORMED_SQL}) c WHERE fl_date IS NOT NULL) d
"""

AIRPORT_DELAY_MART_SQL = f"""
SELECT origin_airport, year, avg(arr_delay) AS avg_arrival_delay, avg(dep_delay) AS avg_departure_delay,
       CAST(count(*) AS BIGINT) AS total_flights,
       CAST(count(*) FILTER (WHERE arr_delay > 15) AS BIGINT) AS delayed_flights,
       stddev_samp(arr_delay) AS delay_stddev
FROM ({SILVER_SQL}) s GROUP BY origin_airport, year
"""

AIRLINE_DELAY_MART_SQL = f"""
SELECT airline, year, season, avg(arr_delay) AS avg_delay,
       quantile_disc(arr_delay, 0.5) AS median_delay, CAST(count(*) AS BIGINT) AS flight_count
FROM ({SILVER_SQL}) s GROUP BY airline, year, season
"""

HOURLY_DELAY_MART_SQL = f"""
SELECT hour, year, avg(arr_delay) AS avg_delay, CAST(count(*) AS BIGINT) AS flights_count
FROM ({SILVER_SQL}) s GROUP BY hour, year
"""

SEASONAL_DELAY_MART_SQL = f"""
SELECT season, airline, year, avg(arr_delay) AS avg_delay, CAST(count(*) AS BIGINT) AS flights_count
FROM ({SILVER_SQL}) s GROUP BY season, airline, year
"""

ROUTE_DELAY_MART_SQL = f"""
SELECT route, year, avg(arr_delay) AS avg_delay, CAST(count(*) AS BIGINT) AS flights_count,
       CAST(count(*) FILTER (WHERE arr_delay > 15) AS BIGINT) AS delayed_flights,
       count(*) FILTER (WHERE arr_delay > 15) / count(*) AS delayed_share
FROM ({SILVER_SQL}) s GROUP BY route, year
"""

WEEKDAY_DELAY_MART_SQL = f"""
SELECT day_of_week, is_weekend, year, avg(arr_delay) AS avg_delay, CAST(count(*) AS BIGINT) AS flights_count
FROM ({SILVER_SQL}) s GROUP BY day_of_week, is_weekend, year
"""

RUSH_HOUR_DELAY_MART_SQL = f"""
SELECT is_rush_hour, airline, year, avg(arr_delay) AS avg_delay, CAST(count(*) AS BIGINT) AS flights_count
FROM ({SILVER_SQL}) s GROUP BY is_rush_hour, airline, year
"""

LATE_FLIGHTS_BY_AIRLINE_SEASON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airline ASC NULLS FIRST, avg_delay DESC, season ASC) AS INTEGER) AS position,
       airline, season, avg_delay, flight_count
FROM (
    SELECT airline, season, avg(arr_delay) AS avg_delay, CAST(count(arr_delay) AS BIGINT) AS flight_count
    FROM ({SILVER_SQL}) s WHERE arr_delay > 0 AND year = 2024 GROUP BY airline, season
) g
"""

GOLD_MARTS_REFRESH_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT 'airport_delays' AS mart, CAST(count(*) AS BIGINT) AS group_rows, CAST(sum(n) AS BIGINT) AS flights
FROM (SELECT count(*) AS n FROM s GROUP BY origin_airport, year)
UNION ALL
SELECT 'airline_delays', count(*), sum(n) FROM (SELECT count(*) AS n FROM s GROUP BY airline, year, season)
UNION ALL
SELECT 'hourly_delays', count(*), sum(n) FROM (SELECT count(*) AS n FROM s GROUP BY hour, year)
UNION ALL
SELECT 'seasonal_delays', count(*), sum(n) FROM (SELECT count(*) AS n FROM s GROUP BY season, airline, year)
"""

DELAY_LINEAR_FIT_SQL = f"""
SELECT regr_slope(arr_delay, dep_delay) AS slope, regr_intercept(arr_delay, dep_delay) AS intercept,
       power(corr(arr_delay, dep_delay), 2) AS r2, CAST(count(*) AS BIGINT) AS rows
FROM ({SILVER_SQL}) s
"""

BRONZE_SQL = f"SELECT *, CAST(year AS INTEGER) AS batch_id FROM ({CONFORMED_SQL}) c WHERE year BETWEEN 2018 AND 2024"

BRONZE_SNAPSHOT_AS_OF_SQL = f"SELECT * FROM ({BRONZE_SQL}) b WHERE batch_id <= 2021"

BRONZE_LOAD_HISTORY_SQL = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count, batch_id = max(batch_id) OVER () AS is_latest
FROM ({BRONZE_SQL}) b GROUP BY batch_id
"""

COMPACT_BRONZE_SQL = BRONZE_SNAPSHOT_AS_OF_SQL.replace("WHERE batch_id <= 2021", "")

CATEGORY_INDEX_SQL = f"""
WITH s AS ({SILVER_SQL}),
stacked AS (
    SELECT 'airline' AS column_name, airline AS value FROM s
    UNION ALL SELECT 'origin_airport', origin_airport FROM s
    UNION ALL SELECT 'dest_airport', dest_airport FROM s
    UNION ALL SELECT 'season', season FROM s
),
counts AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM stacked GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx, rows
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT n.column_name, NULL, CAST(coalesce(k.k, 0) AS INTEGER), coalesce(z.rows, 0)
FROM (SELECT DISTINCT column_name FROM stacked) n
LEFT JOIN (SELECT column_name, count(*) AS k FROM counts WHERE value IS NOT NULL GROUP BY ALL) k USING (column_name)
LEFT JOIN (SELECT column_name, rows FROM counts WHERE value IS NULL) z USING (column_name)
"""

FLIGHT_VERSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY fl_date, crs_dep_time, origin_airport, dest_airport, airline, flight_num, landed_at
        ORDER BY year DESC, month DESC, day_of_month DESC, route DESC, hour DESC, day_of_week DESC, season DESC, is_weekend DESC,
                 is_rush_hour DESC, dep_delay DESC, arr_delay DESC, diverted DESC NULLS LAST) AS rn
    FROM ({CLEAN_SQL}) c
),
compared AS (
    SELECT *, struct_pack(year, month, day_of_month, day_of_week, dep_delay, arr_delay, diverted) AS state,
           lag(struct_pack(year, month, day_of_month, day_of_week, dep_delay, arr_delay, diverted)) OVER w AS before
    FROM states WHERE rn = 1
    WINDOW w AS (PARTITION BY fl_date, crs_dep_time, origin_airport, dest_airport, airline, flight_num ORDER BY landed_at)
)
SELECT {SILVER_COLUMNS_SQL}, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM compared WHERE before IS NULL OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY fl_date, crs_dep_time, origin_airport, dest_airport, airline, flight_num ORDER BY landed_at)
"""

_PAST = "(SELECT {what} FROM silver p WHERE p.{key} IS NOT DISTINCT FROM s.{key} AND CAST(p.fl_date AS DATE) BETWEEN CAST(s.fl_date AS DATE) - 30 AND CAST(s.fl_date AS DATE) - 1)"
DELAY_HISTORY_FEATURES_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT fl_date, crs_dep_time, origin_airport, dest_airport, airline, flight_num, year, arr_delay,
       {', '.join(f"{_PAST.format(what='count(*)', key=k)} AS {n}_flights, {_PAST.format(what='avg(arr_delay)', key=k)} AS {n}_delay"
                  for n, k in (('airline', 'airline'), ('origin', 'origin_airport'), ('route', 'route')))}
FROM silver s
"""

_DATE = "try_strptime(regexp_extract(trim({c}), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d')"


def _quality(column: str, substitute: str | None = None) -> str:
    """One column's part of the export quality report."""
    lacks = f"count({column}) OVER (PARTITION BY source_path) = 0" if substitute else "false"
    text = f"CASE WHEN {lacks} THEN {substitute} ELSE {column} END" if substitute else column
    read = _DATE.format(c="v") if column == "flight_date" else _decimal("v") if substitute else _int("v")
    return f"""
    SELECT source_path, '{column}' AS column_name, count(*) AS rows, count(*) FILTER (trim(coalesce(v, '')) = '') AS missing,
           count(*) FILTER (trim(coalesce(v, '')) <> '' AND {read} IS NULL) AS unreadable,
           count(*) FILTER (trim(coalesce(v, '')) <> '' AND {read} IS NOT NULL) AS usable,
           any_value(lacks) AS substituted, min(v) FILTER (trim(coalesce(v, '')) <> '' AND {read} IS NULL) AS example
    FROM (SELECT source_path, {text} AS v, {lacks} AS lacks FROM flight_records) GROUP BY source_path"""


EXPORT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_quality(c) for c in ("flight_date", "flight_number", "dep_time", "arr_time", "cancelled", "diverted")]
    + [_quality(c, f"{c}_minutes") for c in ("dep_delay", "arr_delay")]
)

FLIGHT_SQL = {
    "export_quality_report": EXPORT_QUALITY_REPORT_SQL,
    "flight_version_history": FLIGHT_VERSION_HISTORY_SQL,
    "delay_history_features": DELAY_HISTORY_FEATURES_SQL,
    "conform_flights": CONFORM_FLIGHTS_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "silver_refresh": SILVER_REFRESH_SQL,
    "silver_upsert_batches": SILVER_REFRESH_SQL,
    "zorder_silver": SILVER_REFRESH_SQL,
    "airport_delay_mart": AIRPORT_DELAY_MART_SQL,
    "airline_delay_mart": AIRLINE_DELAY_MART_SQL,
    "hourly_delay_mart": HOURLY_DELAY_MART_SQL,
    "seasonal_delay_mart": SEASONAL_DELAY_MART_SQL,
    "route_delay_mart": ROUTE_DELAY_MART_SQL,
    "weekday_delay_mart": WEEKDAY_DELAY_MART_SQL,
    "rush_hour_delay_mart": RUSH_HOUR_DELAY_MART_SQL,
    "late_flights_by_airline_season": LATE_FLIGHTS_BY_AIRLINE_SEASON_SQL,
    "gold_marts_refresh": GOLD_MARTS_REFRESH_SQL,
    "delay_linear_fit": DELAY_LINEAR_FIT_SQL,
    "bronze_snapshot_as_of": BRONZE_SNAPSHOT_AS_OF_SQL,
    "bronze_load_history": BRONZE_LOAD_HISTORY_SQL,
    "compact_bronze": COMPACT_BRONZE_SQL,
    "category_index": CATEGORY_INDEX_SQL,
}
