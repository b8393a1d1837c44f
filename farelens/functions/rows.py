"""Row selection that keeps an expensive projection evaluated once, ranks in groups of any size, and dates of instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import checkpoint_root


def keep_where(df: DataFrame, condition: Column, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, as ``columns``.

    Catalyst pushes a filter below the projection that computes its inputs,
    so a filter on a parsed column (``from_json``, ``from_csv``) re-runs the
    parser once for each use of the parsed column. Selecting through a zero-or-one element array
    keeps the filter above the projection: the parser runs once per row.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def utc_day(instant: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based ``rank`` within each ``group`` by ``order`` (which must make rows unique).

    The rows are range-partitioned by (group, order) and sorted within each
    partition; a row's rank is its place in its partition plus the rows of its
    group in earlier partitions. Only a (partitions x groups) count table is
    combined and broadcast, so no group, however large, has to fit in one task.
    The sorted rows are checkpointed first, so partition numbers and positions
    are fixed once and every later read agrees on them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(group), *order]
    parts = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return (ordered.join(F.broadcast(offsets), ["_part", group])
            .withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first"))
            .drop("_part", "_pos", "_first", "_before"))
