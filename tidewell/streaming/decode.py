"""Decoding of raw review messages, for batch and streaming frames alike.

A message is a JSON object carrying at least a string ``text``. It is parsed
once, each field into a VARIANT, so that a field's JSON type can be checked: a
number where text is expected is rejected instead of being turned into its
digits. Messages that fail are kept with their raw value and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECODED_COLUMNS = ["seq", "arrived_at", "review_id", "text", "rating", "event_time"]
QUARANTINE_COLUMNS = ["seq", "value", "reason"]
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


FIELDS = ["review_id", "text", "rating", "timestamp"]
EXTRA_FIELDS = ["product_category", "user_id"]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def event_time(field: Column) -> Column:
    """A time field as UTC: ``yyyy-MM-dd HH:mm:ss`` text (space or ``T``) or epoch seconds."""
    kind = _kind(field)
    text = F.regexp_replace(F.try_variant_get(field, "$", "string"), "T", " ")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    numeric = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")
    seconds = F.timestamp_seconds(F.try_variant_get(field, "$", "double"))
    return F.when(kind == "STRING", parsed).when(numeric, seconds)


def json_object(text: str, fields: list[str]) -> Column:
    """The ``fields`` of the JSON object that ``text`` holds, as a struct; NULL if it holds anything else.

    Spark's parser ignores what comes after a value. So the text is parsed as
    the first item of a list, whose second item is only found if the text is
    one whole value. Of a repeated field the last one counts.
    """
    end = F.xxhash64(text)
    items = F.concat(F.lit("["), F.col(text), F.lit(',{"end":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(items, f"array<struct<{', '.join(f'{f}: variant' for f in [*fields, 'end'])}>>")
    return F.when(F.try_variant_get(F.get(parsed, 1)["end"], "$", "bigint") == end, F.get(parsed, 0))


def decode_fields(raw: DataFrame, extra: bool = False) -> DataFrame:
    """All messages with their decoded fields and a ``reason`` (NULL for valid messages).

    ``reason`` is ``not_json`` for NULL, malformed or non-object values and
    ``no_text`` for objects without a string ``text``. With ``extra``,
    ``product_category`` and ``user_id`` are decoded too.
    """
    parsed = raw.withColumn("_v", json_object("value", FIELDS + (EXTRA_FIELDS if extra else [])))
    field = lambda name: F.col(f"_v.{name}")
    is_kind = lambda name, *kinds: F.coalesce(_kind(field(name)).isin(*kinds), F.lit(False))
    get = lambda name, kind: F.try_variant_get(field(name), "$", kind)
    cols = {
        "review_id": F.when(is_kind("review_id", *_INTEGER_TYPES), get("review_id", "bigint")),
        "text": F.when(is_kind("text", "STRING"), get("text", "string")),
        "rating": get("rating", "string").try_cast("int"),
        "event_time": event_time(field("timestamp")),
        "reason": F.when(F.col("_v").isNull(), F.lit("not_json")).when(~is_kind("text", "STRING"), F.lit("no_text")),
    }
    if extra:
        cols["product_category"] = F.when(is_kind("product_category", "STRING"), get("product_category", "string"))
        cols["user_id"] = get("user_id", "bigint")
    return parsed.withColumns(cols).drop("_v")


def decoded(fields: DataFrame, extra: bool = False) -> DataFrame:
    """The valid messages of ``decode_fields`` output with the decoded columns."""
    keep = DECODED_COLUMNS + (["product_category", "user_id"] if extra else [])
    return fields.where(F.col("reason").isNull()).select(*keep)


def quarantined(fields: DataFrame) -> DataFrame:
    """The rejected messages of ``decode_fields`` output with raw value and reason."""
    return fields.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Valid messages of a (seq, arrived_at, value) frame, decoded."""
    return decoded(decode_fields(raw))
