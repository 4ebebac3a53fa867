"""Partitioned Parquet tables: batch appends, snapshots, history, compaction.

Tables are plain Parquet folders partitioned by a batch column. A batch is a
partition, so re-writing a batch with dynamic partition overwrite replaces
exactly that batch, reading "as of" a batch is a partition filter, and the
load history is a grouped count. There is one writer at a time and no
transaction log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Current contents of a table; schemas of batches written with new columns are merged."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def _align_to_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Cast columns shared with the stored table to the table's types."""
    if not table_exists(spark, path):
        return df
    stored = {f.name: f.dataType for f in read_table(spark, path).schema.fields}
    return df.select(
        *[
            F.col(c).cast(stored[c]).alias(c) if c in stored and stored[c] != df.schema[c].dataType else F.col(c)
            for c in df.columns
        ]
    )


def write_batches(df: DataFrame, path: str, batch_col: str = "batch_id", extra_partitions: list[str] | None = None) -> None:
    """Write the batches present in ``df``; each replaces only its own earlier copy.

    Dynamic partition overwrite rewrites only the ``batch_col`` partitions that
    appear in ``df``. New columns are allowed; shared columns are cast to the
    stored types so the table's schema only ever widens.
    """
    spark = df.sparkSession
    df = _align_to_table(spark, df, path)
    parts = [batch_col] + (extra_partitions or [])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_as_of(spark: SparkSession, path: str, batch: int, batch_col: str = "batch_id") -> DataFrame:
    """The table as it stood after ``batch`` was loaded: all batches up to it.

    Served by partition pruning. A batch that was never loaded raises.
    """
    table = read_table(spark, path)
    if table.where(F.col(batch_col) == batch).limit(1).isEmpty():
        raise ValueError(f"batch {batch} was never loaded into {path}")
    return table.where(F.col(batch_col) <= batch)


def load_history(spark: SparkSession, path: str, batch_col: str = "batch_id") -> DataFrame:
    """One row per loaded batch: its id, row count and whether it is the latest.

    Raises when the table holds no batch instead of reporting a default.
    """
    counts = read_table(spark, path).groupBy(batch_col).agg(F.count(F.lit(1)).alias("row_count"))
    latest = counts.agg(F.max(batch_col).alias("_latest"))
    if latest.first()["_latest"] is None:
        raise ValueError(f"no batch has been loaded into {path}")
    return counts.crossJoin(F.broadcast(latest)).select(
        F.col(batch_col).cast("int").alias(batch_col),
        "row_count",
        (F.col(batch_col) == F.col("_latest")).alias("is_latest"),
    )


def latest_batch(spark: SparkSession, path: str, batch_col: str = "batch_id") -> int:
    """The highest batch id in a table; raises when it holds none."""
    value = read_table(spark, path).agg(F.max(batch_col)).first()[0]
    if value is None:
        raise ValueError(f"no batch has been loaded into {path}")
    return int(value)


def compact(spark: SparkSession, path: str, out_path: str, target_rows: int = 1_000_000, batch_col: str = "batch_id") -> DataFrame:
    """Rewrite a batch-partitioned table into fewer, larger files at ``out_path``.

    Each batch is cut into ceil(rows / target_rows) buckets and each bucket is
    written by one task, so a batch ends with at most that many files and a
    large batch is spread evenly over many tasks. The source is never
    overwritten by the plan that reads it.
    """
    table = read_table(spark, path)
    sizes = table.groupBy(batch_col).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(target_rows))).cast("int").alias("_buckets")
    )
    bucketed = table.join(sizes, batch_col).withColumn(
        "_bucket", F.floor(F.rand(17) * F.col("_buckets")).cast("int")
    )
    (
        bucketed.repartition(batch_col, "_bucket")
        .drop("_buckets", "_bucket")
        .write.mode("overwrite")
        .partitionBy(batch_col)
        .parquet(out_path)
    )
    return read_table(spark, out_path)
