"""Session-level helpers: shared work folders, stored copies and literal rows."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job-written tables.

    The folder is the one named by ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh temporary folder of its own,
    because on a cluster a machine-local folder would not be visible to the
    executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder on the cluster"
            )
        path = tempfile.mkdtemp(prefix="tidewell-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidewell/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the stored copy.

    Used where a result is read by several later steps or must not be
    recomputed differently after an executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and read it back, for steps that read it repeatedly and by few columns.

    This takes a fraction of the disk that ``cut_lineage`` does.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(*frames: DataFrame) -> Iterator[None]:
    """Cache ``frames`` for the steps of a block, which read them repeatedly, and release them after it."""
    for df in frames:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def literal_row(spark: SparkSession, ddl: str, values: list) -> DataFrame:
    """A one-row frame of ``values`` typed by the flat schema ``ddl``, built from literals on the JVM.

    Unlike ``createDataFrame`` over a Python list, this starts no Python worker.
    """
    names = ddl_names(ddl)
    types = [part.split(None, 1)[1].strip() for part in ddl.split(",") if part.strip()]
    return spark.range(1).select(
        *[F.lit(v).cast(t).alias(n) for n, t, v in zip(names, types, values, strict=True)]
    )


def ddl_names(ddl: str) -> list[str]:
    """Column names of a flat ``name TYPE, ...`` schema string."""
    return [part.split()[0] for part in ddl.split(",") if part.strip()]
