"""Conform raw on-time export rows into the canonical flight columns.

Raw exports name their columns in varying case and padding, write numbers as
text and, in some files, lack the plain delay columns (only the ``..._minutes``
variants are filled). ``conform_flights`` maps any such export onto 17 typed
columns plus lineage in a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewell.functions import iso_date, lenient_double, lenient_int, trimmed

CANONICAL_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "fl_date", "airline",
    "origin_airport", "dest_airport", "flight_num", "crs_dep_time", "dep_time",
    "dep_delay", "crs_arr_time", "arr_time", "arr_delay", "cancelled", "diverted",
]
LINEAGE_COLUMNS = ["source_file", "landed_at"]
CONFORMED_COLUMNS = CANONICAL_COLUMNS + LINEAGE_COLUMNS


def _passthrough_int(c: Column, dtype) -> Column:
    return lenient_int(c) if isinstance(dtype, StringType) else c.try_cast("int")


def _double(c: Column, dtype) -> Column:
    return lenient_double(c) if isinstance(dtype, StringType) else c.try_cast("double")


def _int(c: Column, dtype) -> Column:
    return lenient_int(c) if isinstance(dtype, StringType) else c.try_cast("double").try_cast("int")


def _code(c: Column, dtype) -> Column:
    return trimmed(c.cast("string"))


def _date(c: Column, dtype) -> Column:
    return iso_date(c)


def _same(c: Column, dtype) -> Column:
    return c


@dataclass(frozen=True)
class Target:
    """One canonical column: its name, accepted source headers (in priority order) and reader."""

    name: str
    candidates: tuple[str, ...]
    read: Callable[[Column, object], Column]


SOURCE_HEADERS = ("SourcePath", "source_path", "source_file")
LANDED_HEADERS = ("LandedAt", "landed_at")

# Accepted source headers per canonical column, first match wins. Both the
# monthly on-time export headers and the snake-case landing names are accepted.
FLIGHT_TARGETS: tuple[Target, ...] = (
    Target("year", ("Year", "year"), _passthrough_int),
    Target("month", ("Month", "month"), _passthrough_int),
    Target("day_of_month", ("DayofMonth", "day_of_month"), _passthrough_int),
    Target("day_of_week", ("DayOfWeek", "day_of_week"), _passthrough_int),
    Target("fl_date", ("FlightDate", "flight_date", "fl_date"), _date),
    Target("airline", ("IATA_Code_Marketing_Airline", "marketing_airline", "airline"), _code),
    Target("origin_airport", ("Origin", "origin", "origin_airport"), _code),
    Target("dest_airport", ("Dest", "dest", "dest_airport"), _code),
    Target("flight_num", ("Flight_Number_Marketing_Airline", "flight_number", "flight_num"), _int),
    Target("crs_dep_time", ("CRSDepTime", "crs_dep_time"), _passthrough_int),
    Target("dep_time", ("DepTime", "dep_time"), _int),
    Target("crs_arr_time", ("CRSArrTime", "crs_arr_time"), _passthrough_int),
    Target("arr_time", ("ArrTime", "arr_time"), _int),
    Target("cancelled", ("Cancelled", "cancelled"), _int),
    Target("diverted", ("Diverted", "diverted"), _int),
    Target("source_file", SOURCE_HEADERS, _same),
    Target("landed_at", LANDED_HEADERS, _same),
)

# Delay columns: the plain (signed) delay, and the fallback with early times as 0.
DELAY_TARGETS = {
    "dep_delay": (("DepDelay", "dep_delay"), ("DepDelayMinutes", "dep_delay_minutes")),
    "arr_delay": (("ArrDelay", "arr_delay"), ("ArrDelayMinutes", "arr_delay_minutes")),
}


def _norm(name: str) -> str:
    return name.strip().lower()


def find_column(df: DataFrame, *candidates: str) -> str | None:
    """The first column of ``df`` matching the first matching candidate, or None.

    Names match when equal after trimming outer spaces and lower-casing. For
    each candidate in order, the first matching column in column order wins;
    columns with an empty name are ignored.
    """
    columns = [c for c in df.columns if c.strip()]
    for cand in candidates:
        want = _norm(cand)
        for c in columns:
            if _norm(c) == want:
                return c
    return None


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def conform_flights(raw: DataFrame, one_header: bool = False) -> DataFrame:
    """Map raw export rows onto the canonical flight columns plus lineage.

    One output row per input row; copies are kept. A frame that already has the
    canonical ``fl_date`` column is returned unchanged. A plain delay column
    that is NULL in every row of a source file means that file lacks it, and
    the ``..._minutes`` column is read instead for that file; one with text,
    even junk such as ``NA``, is the file's own. If all rows come from files
    with ``one_header``, that header tells which columns they have, and no rows
    are searched. An export without lineage
    columns gets the path of each row's file and the load time. Headers may
    differ only in case or outer spaces; the first match counts.
    """
    if "fl_date" in raw.columns and "source_path" not in raw.columns:
        return raw

    if find_column(raw, *SOURCE_HEADERS) is None:
        raw = raw.withColumn("source_path", F.input_file_name())
    if find_column(raw, *LANDED_HEADERS) is None:
        raw = raw.withColumn("landed_at", F.current_timestamp())
    # Names that differ only in case are ambiguous to Spark: later ones make way by position.
    seen = [_norm(c) for c in raw.columns]
    if len(set(seen)) < len(seen):
        raw = raw.toDF(*[c if n not in seen[:i] else f"_repeated_{i}" for i, (c, n) in enumerate(zip(raw.columns, seen, strict=True))])

    exprs: dict[str, Column] = {}
    for t in FLIGHT_TARGETS:
        name = find_column(raw, *t.candidates)
        if name is None:
            raise ValueError(
                f"required column {t.name!r} missing: none of {list(t.candidates)} in {raw.columns}"
            )
        exprs[t.name] = t.read(F.col(f"`{name}`"), _dtype(raw, name)).alias(t.name)

    source_col = find_column(raw, *SOURCE_HEADERS)
    flag_exprs = []
    delay_inputs = {}
    for target, (plain, minutes) in DELAY_TARGETS.items():
        p = find_column(raw, *plain)
        m = find_column(raw, *minutes)
        if p is None and m is None:
            raise ValueError(f"required column {target!r} missing: none of {list(plain + minutes)}")
        delay_inputs[target] = (p, None if p and one_header else m)
        if p is not None and m is not None and not one_header:
            flag_exprs.append(F.max(F.col(f"`{p}`").isNotNull()).alias(f"_has_{target}"))

    df = raw
    if flag_exprs:
        flags = raw.groupBy(F.col(f"`{source_col}`").alias("_src")).agg(*flag_exprs)
        df = raw.join(flags, F.col(f"`{source_col}`").eqNullSafe(F.col("_src")), "left")

    for target, (p, m) in delay_inputs.items():
        if p is not None and m is not None:
            plain_v = _double(F.col(f"`{p}`"), _dtype(raw, p))
            minutes_v = _double(F.col(f"`{m}`"), _dtype(raw, m))
            exprs[target] = F.when(F.col(f"_has_{target}"), plain_v).otherwise(minutes_v).alias(target)
        else:
            name = p or m
            exprs[target] = _double(F.col(f"`{name}`"), _dtype(raw, name)).alias(target)

    return df.select(*[exprs[c] for c in CONFORMED_COLUMNS])
