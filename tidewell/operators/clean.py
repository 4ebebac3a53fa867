"""Cleaning and derived columns that turn conformed flights into silver rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions import (
    hhmm_hour,
    is_rush_hour,
    is_weekend,
    key_sentinel,
    normalize_carrier,
    route,
    season,
)

# Delays above this many minutes are treated as outliers and dropped.
OUTLIER_MINUTES = 360

SILVER_KEY = ["fl_date", "crs_dep_time", "origin_airport", "dest_airport", "airline", "flight_num"]

SILVER_COLUMNS = [
    "fl_date", "year", "month", "day_of_month", "airline", "flight_num",
    "origin_airport", "dest_airport", "route", "crs_dep_time", "hour",
    "day_of_week", "season", "is_weekend", "is_rush_hour", "dep_delay",
    "arr_delay", "diverted",
]
# Besides the key, all that the other silver columns are derived from or can differ in.
DATE_PARTS = ["year", "month", "day_of_month", "day_of_week"]
MEASURES = ["dep_delay", "arr_delay", "diverted"]
CLEAN_COLUMNS = SILVER_COLUMNS + ["source_file", "landed_at"]


def drop_cancelled(df: DataFrame, col: str = "cancelled") -> DataFrame:
    """Keep flights whose cancelled flag is 0; a NULL flag is dropped too."""
    return df.filter(F.col(col) == 0)


def plausible(cols=("dep_delay", "arr_delay"), limit: float = OUTLIER_MINUTES) -> Column:
    """Whether none of ``cols`` exceeds ``limit``; NULL and exactly ``limit`` don't."""
    return reduce(and_, [F.col(c).isNull() | (F.col(c) <= limit) for c in cols])


def drop_outliers(df: DataFrame, cols=("dep_delay", "arr_delay"), limit: float = OUTLIER_MINUTES) -> DataFrame:
    """Keep rows with plausible delays."""
    return df.filter(plausible(cols, limit))


def fill_defaults(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Replace NULLs by defaults; missing delays and actual times become 0."""
    mapping = mapping or {"dep_delay": 0.0, "arr_delay": 0.0, "dep_time": 0, "arr_time": 0}
    return df.fillna({k: v for k, v in mapping.items() if k in df.columns})


def add_silver_columns(df: DataFrame) -> DataFrame:
    """Normalise the carrier and key, and derive hour, season, route and flags."""
    return add_derived(df.withColumns({"airline": normalize_carrier("airline"), "flight_num": key_sentinel("flight_num")}))


def add_derived(df: DataFrame) -> DataFrame:
    """Hour, season, route and flags, which follow from the key and the date."""
    return df.withColumns(
        {
            "hour": hhmm_hour("crs_dep_time"),
            "season": season("month"),
            "route": route("origin_airport", "dest_airport"),
            "is_weekend": is_weekend("day_of_week"),
        }
    ).withColumn("is_rush_hour", is_rush_hour("hour"))


def clean_flights(conformed: DataFrame) -> DataFrame:
    """Conformed flights -> cleaned rows with the silver columns plus lineage.

    Cancelled and outlier flights are dropped, missing delays become 0, and the
    derived columns are added. Copies are kept; deduplication is the upsert's job.
    """
    df = drop_cancelled(conformed)
    df = drop_outliers(df)
    df = fill_defaults(df)
    df = add_silver_columns(df)
    return df.select(*CLEAN_COLUMNS)
