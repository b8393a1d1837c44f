"""Message transports: a Kafka topic, or a folder standing in for one.

Both transports carry the same columns: ``topic``, ``topic_partition``,
``partition_offset``, ``sent_at`` and ``value`` (UTF-8 JSON bytes). The folder
transport holds message rows as Parquet files (landing whole, through Spark's
commit protocol), or plain JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelens.operators.messages import to_messages
from farelens.schema import MESSAGE_SCHEMA, RECORD_COLUMNS
from farelens.functions.payload import record_to_json

# Kafka source columns renamed to the message record's names.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "topic_partition",
    "offset": "partition_offset",
    "timestamp": "sent_at",
    "value": "value",
}


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, columns: list[str] | None = None,
                  **options) -> int:
    """Write each row as one unkeyed JSON message to a Kafka topic; returns the count sent.

    Needs the ``spark-sql-kafka-0-10`` connector matching the Spark build.
    """
    obs = Observation("published")
    msgs = to_messages(df, columns).observe(obs, F.count(F.lit(1)).alias("messages"))
    writer = msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
    return int(obs.get["messages"])


def publish_to_folder(df: DataFrame, folder: str, topic: str, columns: list[str] | None = None) -> int:
    """Append each row as one unkeyed JSON message to a topic folder; returns the count written."""
    obs = Observation("published")
    msgs = to_messages(df, columns).withColumn("topic", F.lit(topic)).observe(
        obs, F.count(F.lit(1)).alias("messages"))
    msgs.write.mode("append").parquet(folder)
    return int(obs.get["messages"])


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a topic folder holds: ``key``, ``value``, ``topic``."""
    return spark.read.parquet(folder)


def publish_json_lines(df: DataFrame, folder: str, columns: list[str] | None = None, compression: str = "none") -> int:
    """Append each row as one JSON object per line to text files in ``folder``; returns the count.

    ``compression`` is one that Spark's text reader knows by the file name, such as ``gzip``.
    """
    cols = list(columns or RECORD_COLUMNS)
    obs = Observation("published")
    lines = df.select(record_to_json(cols).alias("value")).observe(obs, F.count(F.lit(1)).alias("messages"))
    lines.write.mode("append").text(folder, compression=compression)
    return int(obs.get["messages"])


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None, **options) -> DataFrame:
    """Subscribe to a Kafka topic; offsets are tracked in the query's checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(*[F.col(k).alias(v) for k, v in _KAFKA_COLUMNS.items()])


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                  schema=MESSAGE_SCHEMA, recursive: bool = True) -> DataFrame:
    """Stream message rows from Parquet files landing in ``folder`` (and its subfolders).

    Files are taken oldest first; those already processed are remembered in
    the query's checkpoint, so a restarted query reads each file once.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", int(max_files_per_trigger))
            .option("recursiveFileLookup", str(bool(recursive)).lower())
            .parquet(folder))


def json_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                      recursive: bool = True) -> DataFrame:
    """Stream the lines of text files landing in ``folder``: ``file`` and ``value``."""
    lines = (spark.readStream.format("text")
             .option("maxFilesPerTrigger", int(max_files_per_trigger))
             .option("recursiveFileLookup", str(bool(recursive)).lower())
             .load(folder))
    return lines.select(F.col("_metadata.file_name").alias("file"), F.col("value"))
