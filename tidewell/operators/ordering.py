"""Order-dependent operators that never gather a table on one worker.

* ``sequence_ids`` numbers rows 1..n in a total order. Rows are range-partitioned
  and sorted on the order, each row gets its position inside its partition, and
  a tiny table of per-partition counts (one row per partition) turns those into
  global numbers through prefix sums.
* ``trailing_counts`` computes count windows over the previous N rows by cutting
  the numbered rows into fixed-size blocks, copying the last N - 1 rows of each
  block into the next one, windowing per block and dropping the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _as_sort(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def sequence_ids(df: DataFrame, order: list[Column | str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in the given total order, gap-free.

    ``order`` must be a total order (unique); ties would be numbered in an
    arbitrary but fixed way. The sorted, partitioned rows are checkpointed so
    the per-partition counts and the final numbering see the same layout.
    """
    sort = [_as_sort(c) for c in order]
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition of ``ranged``: a size bound that does not grow with rows per partition.
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return numbered.withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast("long")).drop(
        "_mid", "_part", "_offset"
    )


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` column for a sorted report; positions are distinct and gap-free."""
    return sequence_ids(df, order, name).select(F.col(name).cast("int").alias(name), *df.columns)


def trailing_counts(
    df: DataFrame,
    pos_col: str,
    flag_col: str,
    size: int = 200,
    block: int = 200_000,
) -> DataFrame:
    """For each row (numbered 1..n by ``pos_col``), count rows and flags over it and the ``size - 1`` before.

    Adds ``window`` (rows in the window, ``min(size, pos)``) and ``positive``
    (rows with a true flag). ``block`` rows form one window partition; it must
    be at least ``size``.
    """
    if block < size:
        raise ValueError("block must be at least the window size")
    carry = size - 1
    b = F.floor((F.col(pos_col) - 1) / block).cast("long")
    in_block = F.pmod(F.col(pos_col) - 1, F.lit(block))
    own = df.withColumn("_blk", b).withColumn("_copy", F.lit(False))
    copied = (
        df.where(in_block >= block - carry)
        .withColumn("_blk", b + 1)
        .withColumn("_copy", F.lit(True))
    )
    w = Window.partitionBy("_blk").orderBy(pos_col).rowsBetween(-carry, 0)
    both = own.unionByName(copied)
    flag = F.when(F.col(flag_col), 1).otherwise(0)
    counted = both.withColumns(
        {
            "window": F.count(F.lit(1)).over(w).cast("int"),
            "positive": F.sum(flag).over(w).cast("int"),
        }
    )
    return counted.where(~F.col("_copy")).drop("_blk", "_copy")


def order_by_list(df: DataFrame, key: str, labels: list[str], name: str = "position") -> DataFrame:
    """Keep rows whose ``key`` is listed and number them in list order, skipping absent labels.

    ``df`` holds at most one row per label (for example the latest record of
    each), so the result has at most ``len(labels)`` rows.
    """
    listed = F.array(*[F.lit(x) for x in labels])
    ranked = df.withColumn("_slot", F.array_position(listed, F.col(key))).where(F.col("_slot") > 0)
    w = Window.orderBy("_slot")
    return ranked.withColumn(name, F.row_number().over(w).cast("int")).drop("_slot")


def prefix_sums(df: DataFrame, order_col: str, value_cols: list[str], inclusive: bool = True) -> DataFrame:
    """Add running totals of ``value_cols`` in ascending ``order_col`` (unique) order.

    Adds ``<c>_cum`` (through the row) or, with ``inclusive=False``,
    ``<c>_before`` (strictly before it). Rows are range-partitioned on the
    order, totals run inside each partition, and one offset row per
    partition (a bound set by the partition count, not the data) is
    broadcast to shift them into global totals.
    """
    ranged = cut_lineage(df.repartitionByRange(F.col(order_col)).withColumn("_part", F.spark_partition_id()))
    upto = 0 if inclusive else -1
    w = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upto)
    suffix = "cum" if inclusive else "before"
    local = ranged.withColumns({f"_{c}_local": F.coalesce(F.sum(c).over(w), F.lit(0)) for c in value_cols})
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}_total") for c in value_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_{c}_total").over(before), F.lit(0)).alias(f"_{c}_offset") for c in value_cols]
    )
    joined = local.join(F.broadcast(offsets), "_part")
    out = joined.withColumns({f"{c}_{suffix}": F.col(f"_{c}_local") + F.col(f"_{c}_offset") for c in value_cols})
    return out.drop("_part", *[f"_{c}_local" for c in value_cols], *[f"_{c}_offset" for c in value_cols])
