"""What lenient reading hides: missing and unreadable values in each delivered flight export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions import iso_date, lenient_double, lenient_int

READERS = {
    "flight_date": iso_date, "flight_number": lenient_int, "dep_time": lenient_int, "arr_time": lenient_int,
    "dep_delay": lenient_double, "arr_delay": lenient_double, "cancelled": lenient_int, "diverted": lenient_int,
}
# Read instead of a column that an export lacks.
SUBSTITUTES = {"dep_delay": "dep_delay_minutes", "arr_delay": "arr_delay_minutes"}


def export_quality(raw: DataFrame) -> DataFrame:
    """Per export and text column: rows, missing, unreadable and usable ones, and an unreadable value as an example.

    Missing values are NULL, empty or only spaces; unreadable ones are others
    that reading turns into NULL. An export whose plain delay column is NULL
    throughout lacks it: ``substituted`` is true then, and the figures are
    those of the minutes column. All columns are counted in one grouped pass.
    """

    def figures(column: str, reader) -> Column:
        blank = F.coalesce(F.trim(column) == "", F.lit(True))
        bad = ~blank & reader(F.col(column)).isNull()
        return F.struct(F.count_if(blank).alias("missing"), F.count_if(bad).alias("unreadable"), F.min(F.when(bad, F.col(column))).alias("example"))

    counted = raw.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[figures(c, reader).alias(f"own_{c}") for c, reader in READERS.items()],
        *[figures(other, READERS[c]).alias(f"other_{c}") for c, other in SUBSTITUTES.items()],
        *[(F.count(c) == 0).alias(f"lacks_{c}") for c in SUBSTITUTES],
    )

    def row(c: str) -> Column:
        lacks = F.col(f"lacks_{c}") if c in SUBSTITUTES else F.lit(False)
        found = F.when(lacks, F.col(f"other_{c}")).otherwise(F.col(f"own_{c}")) if c in SUBSTITUTES else F.col(f"own_{c}")
        return F.struct(F.lit(c).alias("column_name"), found.alias("found"), lacks.alias("substituted"))

    rows = counted.select("source_path", "rows", F.inline(F.array(*map(row, READERS))))
    usable = F.col("rows") - F.col("found.missing") - F.col("found.unreadable")
    return rows.select("source_path", "column_name", "rows", "found.missing", "found.unreadable", usable.alias("usable"), "substituted", "found.example")
