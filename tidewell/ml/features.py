"""Flight feature encoding: delay label, category indexes, one-hot blocks, assembled vector.

The encoders are one MLlib pipeline (multi-column ``StringIndexer`` ->
``OneHotEncoder`` -> ``VectorAssembler``) fitted with a single aggregation
pass over the training rows. Categories are numbered by descending
frequency, ties by value; NULL and values unseen in training get the extra
last index k, which sets the last slot of its k + 1 slot block.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ["airline", "origin_airport", "dest_airport", "season"]
NUMERIC_FEATURES = ["hour", "day_of_week", "is_weekend", "is_rush_hour", "month", "dep_delay"]
FEATURE_SOURCE_COLUMNS = [
    "fl_date", "year", "month", "day_of_month", "hour", "day_of_week", "airline",
    "origin_airport", "dest_airport", "route", "is_weekend", "is_rush_hour", "season",
    "dep_delay", "arr_delay",
]
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORY_COLUMNS]
FEATURE_TABLE_COLUMNS = FEATURE_SOURCE_COLUMNS + ["is_delayed"] + INDEX_COLUMNS + ["features"]
# Arrival delays above this many minutes are labelled delayed.
DELAY_THRESHOLD = 15.0


def labelled_rows(silver: DataFrame) -> DataFrame:
    """Silver rows projected to the feature inputs, with the ``is_delayed`` label."""
    return silver.select(
        *FEATURE_SOURCE_COLUMNS,
        F.when(F.col("arr_delay") > DELAY_THRESHOLD, 1).otherwise(0).alias("is_delayed"),
    )


def encoder_pipeline(categories: list[str] = CATEGORY_COLUMNS, numeric: list[str] = NUMERIC_FEATURES, numbering: list[list[str]] | None = None) -> Pipeline:
    """The encoders to fit. With ``numbering`` (the values of each category in order) no row is read to number them."""
    indexes = [f"{c}_index" for c in categories]
    if numbering is None:
        indexers = [StringIndexer(inputCols=categories, outputCols=indexes, handleInvalid="keep", stringOrderType="frequencyDesc")]
    else:
        indexers = [StringIndexerModel.from_labels(values, c, i, "keep") for c, i, values in zip(categories, indexes, numbering, strict=True)]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in categories],
        outputCols=[f"{c}_encoded" for c in categories],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(numeric) + [f"{c}_encoded" for c in categories], outputCol="features_vector"
    )
    return Pipeline(stages=[*indexers, encoder, assembler])


def fit_encoders(train_rows: DataFrame) -> PipelineModel:
    """Fit the category numbering and one-hot blocks on ``train_rows``."""
    return encoder_pipeline().fit(train_rows)


def yearly_counts(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per year, column_name and value: small enough to number the categories of any span of years."""
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return rows.select("year", F.inline(stacked)).where("value is not null").groupBy("year", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def slot_names(encoders: PipelineModel) -> list[tuple[str, str | None]]:
    """For each slot of the features vector its column and, within a category's block, the value (None for unknown ones)."""
    blocks = zip(CATEGORY_COLUMNS, encoders.stages[0].labelsArray, strict=True)
    return [(c, None) for c in NUMERIC_FEATURES] + [(c, value) for c, values in blocks for value in [*values, None]]


def encode(encoders: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with their indexes and the assembled ``features_vector``; encodings dropped."""
    return encoders.transform(rows).drop(*[f"{c}_encoded" for c in CATEGORY_COLUMNS])


def as_feature_table(encoded: DataFrame) -> DataFrame:
    """The feature table's columns, the vector given as ``array<double>``."""
    return encoded.select(
        *FEATURE_SOURCE_COLUMNS, "is_delayed", *INDEX_COLUMNS,
        vector_to_array("features_vector").alias("features"),
    )


def category_numbering(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, idx, rows): every category numbered by frequency, plus the unknown row.

    All columns are counted in one shuffle by unpivoting them to
    (column_name, value). Values are numbered within their column, which holds
    one row per distinct value; the unknown row (value NULL) gets idx k and
    the NULL count.
    """
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    numbered = known.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    k = known.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("idx"))
    nulls = counts.where(F.col("value").isNull()).select("column_name", "rows")
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    unknown = (
        names.join(k, "column_name", "left")
        .join(nulls, "column_name", "left")
        .select(
            "column_name",
            F.lit(None).cast("string").alias("value"),
            F.coalesce("idx", F.lit(0)).alias("idx"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )
    return numbered.select("column_name", "value", "idx", "rows").unionByName(unknown)
