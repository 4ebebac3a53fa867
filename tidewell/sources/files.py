"""File sources and sinks: CSV with a header, free-text CSV, JSON lines.

All readers accept any Hadoop-supported URI (``file:``, ``hdfs:``, ``s3a:`` ...)
and fail when the path does not exist; nothing is substituted for missing input.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Options that make CSV a lossless carrier of free text: RFC 4180 quoting
# (a quote inside a value is doubled), no trimming, embedded newlines allowed,
# and NULL kept apart from the empty string: NULL is written as an unquoted
# empty field and the empty string as a quoted one (``""``).
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# On read, an unquoted empty field becomes this marker (then NULL) while a
# quoted empty field stays the empty string.
NULL_MARKER = "\ue000null\ue000"
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True) -> DataFrame:
    """Read CSV files with a header row; with no schema the types are inferred (one extra pass)."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def header_groups(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files at ``path`` by their header line.

    A file's header is the first line of its first part. Tasks keep one line
    for each of their files, so the result has a row per file.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")
    )
    groups: dict[str, list[str]] = {}
    for file, header in lines.groupBy("file").agg(F.min_by("value", "at")).orderBy("file").collect():
        groups.setdefault(header, []).append(unquote(file))  # Spark escapes paths in the metadata
    return groups


def read_csv_exports(spark: SparkSession, path: str) -> list[DataFrame]:
    """CSV files whose headers differ, as text: a frame for each header, so that values never shift between columns.

    ``path`` is a file, a folder or a pattern. Empty and blank fields are NULL.
    """
    frames = []
    for files in header_groups(spark, path).values():
        names = [name or "" for name in spark.read.csv(files[0]).first()]
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        rows = spark.read.option("header", True).schema(schema).csv(files)
        filled = [F.when(F.trim(c) != "", F.col(c)).alias(c) for c in rows.columns]
        frames.append(rows.select(*filled, F.col("_metadata.file_path").alias("file")).toDF(*names, "source_file"))
    return frames


def write_text_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write CSV that round-trips free text exactly (quotes, commas, newlines, padding, NULL vs '')."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", header).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Read CSV written by ``write_text_csv`` with caller-given names and types."""
    return spark.read.options(**CSV_READ_OPTIONS).option("header", header).schema(schema).csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON-lines log with a fixed schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def append_jsonl(df: DataFrame, path: str) -> None:
    """Append records to a JSON-lines log as new files; earlier lines are never rewritten.

    Every field is written, NULL as ``null``, so a reader sees the full record shape.
    """
    (
        df.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
