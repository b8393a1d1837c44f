"""Replay-safe micro-batch output.

``foreachBatch`` runs a batch at least once: after a failure Spark replays it
with the same data. Each batch therefore writes to its own folder
``{root}/batch_id={N}`` with overwrite, so a replay replaces the first attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MERGE_SCHEMA = "first long, last long, folder string"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def has_batches(spark: SparkSession, root: str) -> bool:
    """Whether a batch has been written under ``root``."""
    try:
        return bool(spark.read.parquet(root).columns)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches written under ``root``, with ``batch_id`` as a column; merged ones are read from their merged files."""
    df = spark.read.parquet(root)
    df = df.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    merges = finished_merges(spark, root)
    if merges:
        merged = spark.read.schema(df.schema).parquet(*(f"{root}-merged/{m.folder}" for m in merges))
        df = df.where(F.col("batch_id") > merges[-1].last).unionByName(merged)
    return df


def finished_merges(spark: SparkSession, root: str) -> list:
    """``first`` and ``last`` batch and ``folder`` of each merge that counts, in order. Of two that overlap, the earlier and longer counts."""
    try:
        listed = spark.read.schema(MERGE_SCHEMA).parquet(f"{root}-merged/list").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found = []
    for merge in sorted(listed, key=lambda m: (m.first, -m.last, m.folder)):
        if not found or merge.first == found[-1].last + 1:
            found.append(merge)
    return found


def merge_batches(spark: SparkSession, root: str, last: int, file_rows: int = 1_000_000) -> int:
    """Copy the batches up to ``last`` that aren't merged yet into few large files; gives their number of rows.

    A long stream leaves several small files for each batch, which slow down
    every reader. Choose ``last`` below the newest batch, which may run again.
    A merge counts once its files are whole and listed: a reader takes a batch
    either from its own folder or from the merged files. The small files stay;
    delete them once no reader that started before the merge is left.
    """
    merges = finished_merges(spark, root)
    first = merges[-1].last + 1 if merges else 0
    rows = spark.read.parquet(root).where(F.col("batch_id").between(first, last))
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    n = rows.count()
    if n:
        folder = f"merge-{uuid.uuid4().hex}"
        rows.repartitionByRange(-(-n // file_rows), "batch_id").write.parquet(f"{root}-merged/{folder}")
        listed = spark.createDataFrame([(first, last, folder)], MERGE_SCHEMA).coalesce(1)
        listed.write.mode("append").parquet(f"{root}-merged/list")
    return n


class MergeRegularly:
    """A ``foreachBatch`` handler that merges the batches under ``root`` after every ``every`` of them, then calls ``handler``.

    Spark starts a batch once those before it are finished for good, so only
    they are merged. If a merge is cut off, the batch that began with it runs
    again and repeats it; what was merged already isn't merged twice.
    """

    def __init__(self, handler: Callable[[DataFrame, int], None], root: str, every: int = 100):
        self.handler = handler
        self.root = root
        self.every = every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.every == 0:
            merge_batches(batch.sparkSession, self.root, batch_id - 1)
        self.handler(batch, batch_id)


class BatchFolderSink:
    """A ``foreachBatch`` handler writing ``select(batch)`` under its batch id."""

    def __init__(self, root: str, select: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root
        self.select = select

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        out = self.select(batch_df) if self.select else batch_df
        write_batch(out, self.root, batch_id)


def run_stream(stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = False, processing_time: str | None = None,
               block: bool = True, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``stream_df`` into ``handler`` in append mode with a checkpoint.

    ``available_now`` processes what has arrived (respecting per-trigger limits)
    and stops; otherwise the query runs until stopped. With ``block`` the call
    waits for termination and re-raises a failure of the query.
    """
    writer = (stream_df.writeStream.foreachBatch(handler).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if block:
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query
