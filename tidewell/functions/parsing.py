"""Lenient readers for the text columns of raw exports.

Raw exports write numbers as ``1230``, ``1230.0`` or ``1230.00`` and mix in
junk such as ``NA`` or empty strings. These helpers read such text without
failing under ANSI mode: anything that is not a plain decimal number is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Text read as a double; empty, non-numeric (``NA``, ``NaN``, ``1e3``) or NULL gives NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text read as a decimal number with the fraction truncated toward zero.

    ``'1230.0'`` gives 1230, ``'12.9'`` gives 12, ``'-12.9'`` gives -12; values
    outside the int range and unreadable text give NULL.
    """
    return lenient_double(c).try_cast("int")


def key_sentinel(c: Column | str, missing: int = -1) -> Column:
    """A lenient integer where a missing value becomes ``missing`` so it can be part of a key."""
    return F.coalesce(lenient_int(c), F.lit(missing))


def iso_date(c: Column | str) -> Column:
    """A date text as ``yyyy-MM-dd``; a trailing time part is ignored; unreadable gives NULL."""
    day = F.regexp_extract(F.trim(_col(c).cast("string")), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.date_format(F.try_to_date(day, "yyyy-MM-dd"), "yyyy-MM-dd")


def trimmed(c: Column | str) -> Column:
    """A code with outer spaces removed, case kept."""
    return F.trim(_col(c))


def normalize_carrier(c: Column | str) -> Column:
    """A carrier code trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))
