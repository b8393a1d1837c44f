"""Decoding and validating fare messages.

A message payload is UTF-8 JSON holding one fare record. Decoding never drops
a message: it yields the 12 fields, a ``malformed`` flag and, for messages that
cannot be scored, a reject ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.payload import bytes_to_text, is_json_object, json_to_record, record_to_json, text_to_bytes
from farelens.functions.payload import usable_number
from farelens.functions.rows import keep_where
from farelens.schema import CORRUPT_COLUMN, MESSAGE_RECORD_SCHEMA, NUMERIC_COLUMNS, RECORD_COLUMNS

# Reject reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
NOT_JSON = "not_json"
BAD_TYPE = "bad_type"
MISSING_FEATURE = "missing_feature"
REJECT_REASONS = (NULL_PAYLOAD, NOT_JSON, BAD_TYPE, MISSING_FEATURE)


def encode_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``json``: each row as one JSON object keyed by column name."""
    cols = list(columns or RECORD_COLUMNS)
    return df.withColumn("json", record_to_json(cols))


def to_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows as unkeyed messages: ``key`` (null) and ``value`` (UTF-8 JSON bytes)."""
    cols = list(columns or RECORD_COLUMNS)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        text_to_bytes(record_to_json(cols)).alias("value"),
    )


def parse_payload(df: DataFrame, value_col: str = "value", schema: T.StructType = MESSAGE_RECORD_SCHEMA,
                  record_col: str = "record") -> DataFrame:
    """Add ``payload_text`` and the parsed struct ``record`` (with ``_corrupt_record``)."""
    text = bytes_to_text(F.col(value_col))
    return df.withColumn("payload_text", text).withColumn(record_col, json_to_record(F.col("payload_text"), schema))


def reject_reason(text: Column, record: Column) -> Column:
    """The first reason a message cannot be scored, or null when it can."""
    corrupt = record.getField(CORRUPT_COLUMN)
    features_ok = F.lit(True)
    for c in NUMERIC_COLUMNS:
        features_ok = features_ok & usable_number(record.getField(c))
    return (
        F.when(text.isNull() | (text == ""), F.lit(NULL_PAYLOAD))
        .when(corrupt.isNotNull() & ~is_json_object(text), F.lit(NOT_JSON))
        .when(corrupt.isNotNull(), F.lit(BAD_TYPE))
        .when(~features_ok, F.lit(MISSING_FEATURE))
    )


def decode_messages(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                    schema: T.StructType = MESSAGE_RECORD_SCHEMA, with_reason: bool = True) -> DataFrame:
    """Messages to typed records: ``keep`` columns, the record fields, ``malformed`` and ``reason``.

    ``malformed`` is true for null or empty payloads, text that is not one JSON
    object, and any value of the wrong JSON type.
    """
    keep = list(keep if keep is not None else ["message_id"])
    parsed = parse_payload(df, value_col, schema)
    text = F.col("payload_text")
    rec = F.col("record")
    malformed = text.isNull() | (text == "") | rec.getField(CORRUPT_COLUMN).isNotNull()
    cols = [F.col(k) for k in keep] + [rec.getField(f.name).alias(f.name) for f in schema.fields]
    cols.append(F.coalesce(malformed, F.lit(True)).alias("malformed"))
    if with_reason:
        cols.append(reject_reason(text, rec).alias("reason"))
    return parsed.select(*cols)


def flatten_record(df: DataFrame, struct_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Expand a record struct into top-level columns; a null struct gives nulls.

    The parser's ``_corrupt_record`` field is not a record field and is left out.
    """
    keep = list(keep if keep is not None else ["message_id"])
    struct_type = df.schema[struct_col].dataType
    fields = [f.name for f in struct_type.fields if f.name != CORRUPT_COLUMN]
    return df.select(*keep, *[F.col(struct_col).getField(f).alias(f) for f in fields])


def keep_accepted(decoded: DataFrame) -> DataFrame:
    """Decoded messages that can be scored (``reason`` is null); the JSON is parsed once per message."""
    return keep_where(decoded, F.col("reason").isNull())


def first_copies(messages: DataFrame, order: str = "message_id") -> DataFrame:
    """``messages`` with one row for each distinct payload: the one with the smallest ``order``.

    Payloads are equal only byte for byte; null payloads count as one. Copies
    are dropped in each task before the shuffle.
    """
    rest = [c for c in messages.columns if c != order]
    first = F.min(F.struct(order, *rest)).alias("first")
    return messages.groupBy(F.sha2("value", 256).alias("digest")).agg(first).select(*(f"first.{c}" for c in messages.columns))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages with a payload, and redelivered copies.

    Messages carry no key, so a copy may land in any partition. Payloads are
    compared by SHA-256 digest; the first copy of a payload is the one with the
    smallest message_id on the topic, every later one is a redelivery. Counts
    per (digest, partition) are combined map-side, so a payload repeated many
    times stays one row per task, and the join involves digests only.
    """
    keyed = messages.where(F.col("value").isNotNull()).select(
        "topic", "topic_partition", "message_id", F.sha2(F.col("value"), 256).alias("digest"))
    per_partition = keyed.groupBy("topic", "digest", "topic_partition").agg(
        F.count(F.lit(1)).alias("copies"), F.min("message_id").alias("first_here"))
    first = per_partition.groupBy("topic", "digest").agg(F.min("first_here").alias("first_anywhere"))
    holds_first = F.when(F.col("first_here") == F.col("first_anywhere"), 1).otherwise(0)
    return per_partition.join(first, ["topic", "digest"]).groupBy("topic", "topic_partition").agg(
        F.sum("copies").alias("messages"),
        F.sum(F.col("copies") - holds_first).alias("redelivered"),
    )
