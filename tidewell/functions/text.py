"""Small text and number helpers shared by the review and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_text(title: Column | str, body: Column | str, sep: str = ". ") -> Column:
    """``title + sep + body``; a NULL part is left out with its separator, both NULL give NULL."""
    t, b = _col(title), _col(body)
    return F.when(t.isNull() & b.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(sep, t, b)
    )


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half-to-even; NULL when ``whole`` is 0 or NULL.

    The product is taken before the division, so the rounding sees the
    correctly rounded quotient (1 of 32 gives 3.12, 1 of 160 gives 0.62).
    """
    return F.bround(F.try_divide(_col(part).cast("double") * 100.0, _col(whole).cast("double")), places)


def threshold_flag(c: Column | str, threshold: float, inclusive: bool = False) -> Column:
    """1 when the value exceeds ``threshold`` (or reaches it when ``inclusive``), else 0."""
    v = _col(c)
    test = v >= threshold if inclusive else v > threshold
    return F.when(test, 1).otherwise(0)


def polarity_rating(label: Column | str, positive_label: int, spread: Column | str) -> Column:
    """A star rating drawn from a polarity label: 4 or 5 for positive, 1 or 2 otherwise.

    ``spread`` is any integer column; its parity picks the higher of the two
    ratings, so the draw is reproducible instead of random.
    """
    base = F.when(_col(label) == positive_label, 4).otherwise(1)
    return (base + F.pmod(_col(spread), F.lit(2))).cast("int")


def default_label(label: Column | str, flag: Column | str, on: str = "opt", off: str = "base") -> Column:
    """A run label; NULL or empty becomes ``on`` when ``flag`` is true, else ``off``."""
    return F.coalesce(
        F.nullif(_col(label), F.lit("")),
        F.when(_col(flag), F.lit(on)).otherwise(F.lit(off)),
    )
