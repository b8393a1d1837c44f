"""Table access shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.messages import decode_messages, keep_accepted
from farelens.schema import MESSAGE_SCHEMA, QUOTE_SCHEMA
from farelens.sources.tables import read_table

QUOTES = "fare_quotes"
MESSAGES = "fare_messages"
CSV_LINES = "fare_csv_lines"


def add_counts(spark: SparkSession, folder: str, **counts: int) -> None:
    """Append the row counts of one run to the table in ``folder``: ``name``, ``rows`` and ``counted_at``."""
    rows = spark.createDataFrame([*counts.items()], "name string, rows long").coalesce(1)
    rows.withColumn("counted_at", F.current_timestamp()).write.mode("append").parquet(folder)


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw quote table, read with its one declared schema."""
    return read_table(spark, base_dir, QUOTES, QUOTE_SCHEMA)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MESSAGES, MESSAGE_SCHEMA)


def decoded_messages(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every stored message decoded, with ``malformed`` and reject ``reason``."""
    return decode_messages(messages(spark, base_dir), keep=keep or ["message_id"])


def accepted_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages that can be scored: one JSON object, right types, usable numbers."""
    return keep_accepted(decoded_messages(spark, base_dir))
