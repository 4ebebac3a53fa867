"""Column expressions: every helper maps Columns to a Column and stays JVM-side."""

from tidewell.functions.calendar import (
    bucket_start,
    calendar_parts,
    hhmm_hour,
    is_rush_hour,
    is_weekend,
    route,
    season,
)
from tidewell.functions.parsing import (
    iso_date,
    key_sentinel,
    lenient_double,
    lenient_int,
    normalize_carrier,
    trimmed,
)
from tidewell.functions.text import (
    default_label,
    join_text,
    percent,
    polarity_rating,
    threshold_flag,
)

__all__ = [
    "bucket_start",
    "calendar_parts",
    "default_label",
    "hhmm_hour",
    "is_rush_hour",
    "is_weekend",
    "iso_date",
    "join_text",
    "key_sentinel",
    "lenient_double",
    "lenient_int",
    "normalize_carrier",
    "percent",
    "polarity_rating",
    "route",
    "season",
    "threshold_flag",
    "trimmed",
]
