"""Calendar and clock-time columns of flights and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_hour(c: Column | str) -> Column:
    """Hour of an ``HHMM`` clock time packed in an integer: 759 -> 7, 2400 -> 24."""
    return F.floor(_col(c) / 100).cast("int")


def season(month: Column | str) -> Column:
    """Meteorological season: 3-5 spring, 6-8 summer, 9-11 fall, anything else winter."""
    m = _col(month)
    return (
        F.when(m.between(3, 5), "spring")
        .when(m.between(6, 8), "summer")
        .when(m.between(9, 11), "fall")
        .otherwise("winter")
    )


def is_weekend(day_of_week: Column | str) -> Column:
    """1 for Saturday (6) and Sunday (7) with Monday = 1, else 0 (NULL too)."""
    return F.when(_col(day_of_week).isin(6, 7), 1).otherwise(0)


def is_rush_hour(hour: Column | str) -> Column:
    """1 when the hour is 7-9 or 17-19 inclusive, else 0 (NULL too)."""
    h = _col(hour)
    return F.when(h.between(7, 9) | h.between(17, 19), 1).otherwise(0)


def route(origin: Column | str, dest: Column | str) -> Column:
    """``ORIGIN_DEST``; a NULL side is left out together with its separator."""
    return F.concat_ws("_", _col(origin), _col(dest))


def calendar_parts(date_text: Column | str) -> dict[str, Column]:
    """Year, month, day and Monday-first weekday (1..7) of a ``yyyy-MM-dd`` text."""
    d = F.try_to_date(_col(date_text), "yyyy-MM-dd")
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": (F.weekday(d) + 1).cast("int"),
    }


def bucket_start(ts: Column | str, minutes: int = 5) -> Column:
    """A timestamp floored to a multiple of ``minutes`` since the epoch (UTC)."""
    step = minutes * 60
    secs = F.unix_seconds(_col(ts).cast("timestamp"))
    return F.timestamp_seconds(F.floor(secs / step) * step)
