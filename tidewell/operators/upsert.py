"""Keyed deduplication and upserts into partitioned Parquet tables.

``latest_per_key`` keeps one row per key by a maximum over a packed struct, so
it runs as a grouped aggregate with a map-side partial step: a hot key is
reduced to one row per map task before the shuffle.

``upsert`` merges new rows into a partitioned table. Only the partitions that
the new rows belong to, or that hold their keys so far, are read, merged and
rewritten by dynamic partition overwrite. Spark writes the new files aside and
moves them in place once all are written, so the merge can read what it
replaces. A row whose key moved leaves a mark in its old partition, which
would otherwise keep the row if nothing else is left there.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.cluster import clustered
from tidewell.session import cut_lineage
from tidewell.sources.tables import read_table, table_exists

# True for the marks of rows that went to another partition.
MOVED = "moved_away"


def latest_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` value (NULL equals NULL): the row with the greatest ``order``.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic; identical rows count once.
    """
    columns = columns or [c for c in df.columns]
    rest = [c for c in columns if c not in key]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in columns])


def write_partitioned_table(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    cluster_cols: list[str] | None = None,
    tiebreak: list[str] | None = None,
    dynamic: bool = False,
    zorder: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, files clustered on ``cluster_cols``.

    Each task covers a narrow slice of one or a few partitions, so the table
    gets few files per partition and a hot partition is still spread over many
    tasks. With ``dynamic`` only the partitions in ``df`` are replaced.
    """
    writer = clustered(df, partition_cols, cluster_cols or [], tiebreak, zorder).write.mode("overwrite").partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table kept by ``upsert``, without the marks of moved ones."""
    return read_table(spark, path, merge_schema=False).where(~F.col(MOVED)).drop(MOVED)


def all_same(pairs: list[tuple[Column, Column]]) -> Column:
    """Whether the two columns of every pair are equal; NULL equals NULL."""
    return reduce(and_, [a.eqNullSafe(b) for a, b in pairs])


def touched_partitions(fresh: DataFrame, stored: DataFrame, key: list[str], partition_cols: list[str], home: dict[str, Column]) -> DataFrame:
    """Partitions that the rows of ``fresh`` belong to, or that hold a row with one of their keys.

    ``home`` says in which partition a key is expected. Stored rows elsewhere
    are few, and only they are searched for the new keys; without it, the key
    columns of the whole table are.
    """
    places = fresh.select(*partition_cols)
    strays = stored.select(*{*key, *partition_cols})
    if home:
        places = places.unionByName(fresh.select(*[c.alias(name) for name, c in home.items()]))
        strays = strays.where(~all_same([(F.col(name), c) for name, c in home.items()]))
    strays = strays.select(*[F.col(c).alias(f"at_{c}") for c in partition_cols], *[F.col(c).alias(f"key_{c}") for c in key])
    found = fresh.join(strays, all_same([(fresh[c], strays[f"key_{c}"]) for c in key])).select(*[F.col(f"at_{c}").alias(c) for c in partition_cols])
    return places.distinct().unionByName(found).distinct()


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    key: list[str],
    order: list[str],
    partition_cols: list[str],
    columns: list[str],
    cluster_cols: list[str] | None = None,
    home: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into the table at ``path``: one row per key, the one with the greatest ``order``.

    New keys are inserted, and a stored row stays if it outranks the new one,
    so rows can come in any order and repeatedly. ``order`` is stored beside
    ``columns``. ``home`` gives for each partition column the value expected
    from the key; a key whose rows disagree with it moves along. A first run
    is a plain partitioned write. Returns the partitions that were written.
    """
    kept = columns + [c for c in order if c not in columns]
    fresh = source.select(*kept)
    if not table_exists(spark, path):
        merged = latest_per_key(fresh, key, order, kept).withColumn(MOVED, F.lit(False))
        write_partitioned_table(merged, path, partition_cols, cluster_cols, key)
        return read_table(spark, path, merge_schema=False).select(*partition_cols).distinct()

    stored = current_rows(spark, path).select(*kept)
    touched = cut_lineage(touched_partitions(fresh, stored, key, partition_cols, home or {}))
    here = F.struct(*partition_cols)
    # The touched partitions are a small table: a row for each.
    old = stored.join(F.broadcast(touched.select(*[F.col(c).alias(f"at_{c}") for c in partition_cols])), all_same([(F.col(c), F.col(f"at_{c}")) for c in partition_cols]), "left_semi")
    both = old.withColumn("was", here).unionByName(fresh.withColumn("was", F.lit(None).cast(old.select(here).schema[0].dataType)))
    rest = [c for c in kept if c not in key]
    packed = F.struct(*[F.col(c).alias(f"by_{c}") for c in order], *rest)
    best = both.groupBy(*key).agg(F.max(packed).alias("best"), F.max("was").alias("was"))
    rows = best.select(*[F.col(c) if c in key else F.col(f"best.{c}").alias(c) for c in kept], "was")
    stays = F.struct(here.alias("place"), F.lit(False).alias(MOVED))
    left = F.struct(F.col("was").alias("place"), F.lit(True).alias(MOVED))
    placed = rows.select("*", F.inline(F.when(F.col("was").isNotNull() & ~F.col("was").eqNullSafe(here), F.array(stays, left)).otherwise(F.array(stays))))
    merged = placed.select(*[F.col(f"place.{c}").alias(c) if c in partition_cols else F.col(c) for c in kept], MOVED)
    write_partitioned_table(merged, path, partition_cols, cluster_cols, key, dynamic=True)
    return touched
