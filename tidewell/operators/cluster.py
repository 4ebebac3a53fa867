"""Clustering of table files, by one column after another or by several at once (Z-order).

For a Z-order each column's values are numbered by ranges of about equal size,
whose bounds come from a sample of the rows, and the numbers' bits are
interleaved into one key. Range-partitioning on that key places rows with
similar values of *all* columns in the same files, which narrows per-file value
ranges for every column instead of only the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits kept per column: two columns interleave into a 60-bit key.
CODE_BITS = 30
# Value ranges per column, and the rows drawn to find their bounds.
RANGES, SAMPLE_ROWS = 64, 6_400


def range_bounds(df: DataFrame, columns: list[str], ranges: int = RANGES, rows: int = SAMPLE_ROWS) -> dict[str, list]:
    """For each column the values that part its rows into about equal ranges, from ``rows`` rows drawn at random."""
    drawn = df.select(*columns).orderBy(F.rand(7)).limit(rows).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in drawn if r[c] is not None)
        bounds[c] = sorted({values[i * len(values) // ranges] for i in range(1, ranges)}) if values else []
    return bounds


def range_number(c: Column, bounds: list) -> Column:
    """The number of ``bounds`` that ``c`` reaches, plus 1; 0 for NULL. Found by halving, so it costs few comparisons."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low + 1).cast("long")
        middle = (low + high) // 2
        return F.when(c < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(search(0, len(bounds)))


# Masks of the binary "spread" that moves bit i of a 32-bit value to bit 2i,
# one halving step at a time (the classic Morton-code construction).
_SPREAD2 = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _spread2(code: Column) -> Column:
    """The bits of ``code`` moved to the even bit positions, in five shift-and-mask steps."""
    x = code.bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    for shift, mask in _SPREAD2:
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def interleave(codes: list[Column]) -> Column:
    """Interleave the codes' bits, most significant bit first, the first code leading each group.

    Two codes use the five-step bit spread; any other count places bits one by
    one, keeping the top ``63 // n`` bits of each code so the key fits a long.
    """
    n = len(codes)
    if n == 2:
        return F.shiftleft(_spread2(codes[0]), 1).bitwiseOR(_spread2(codes[1]))
    bits = min(CODE_BITS, 63 // n)
    top = [F.shiftright(code, CODE_BITS - bits) for code in codes]
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for j, code in enumerate(top):
            src = F.shiftright(code, bit).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(src, bit * n + (n - 1 - j)))
    return key


def zorder_key(df: DataFrame, columns: list[str]) -> Column:
    """The interleaved clustering key of ``columns`` for rows of ``df``."""
    bounds = range_bounds(df, columns)
    return interleave([range_number(F.col(c), bounds[c]) for c in columns])


def clustered(df: DataFrame, partition_cols: list[str], cluster_cols: list[str], tiebreak: list[str] | None = None, zorder: bool = False) -> DataFrame:
    """Range-partition and sort rows so that files follow the partition columns, then the cluster columns.

    With ``zorder`` the cluster columns count alike, else the first one leads.
    The optional ``tiebreak`` columns come last, so that even a single hot
    value is spread over several tasks.
    """
    key = [zorder_key(df, cluster_cols)] if zorder else [F.col(c) for c in cluster_cols]
    named = {f"_key{i}": c for i, c in enumerate(key)}
    order = [*partition_cols, *named, *([F.xxhash64(*tiebreak)] if tiebreak else [])]
    return df.withColumns(named).repartitionByRange(*order).sortWithinPartitions(*order).drop(*named)
