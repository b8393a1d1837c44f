"""Helpers shared by the document operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelens.session import scratch_path
from farelens.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True where CRC32 of the id, written as text, leaves ``fold`` modulo ``folds``; false for a null id."""
    digest = F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8"))
    return F.coalesce(digest % folds == fold, F.lit(False))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, limit: int, column: str = "n") -> DataFrame:
    """Rows with the highest ``column``, at most ``limit``; of equal rows all or none.

    The driver sees how many rows have each count, not the rows. ``counts`` is
    read twice, so pass a stored table.
    """
    sizes = counts.groupBy(column).agg(F.count("*").alias("rows")).orderBy(F.desc(column)).limit(limit)
    least, rows = None, 0
    for count, more in sizes.collect():
        rows += more
        if rows > limit:
            break
        least = count
    return counts.filter(F.lit(False) if least is None else F.col(column) >= least)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch; it gives dicts of equally long columns."""
    types = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for f in arrow for c in [columns[f.name]]],
                    schema=arrow,
                )

    return df.mapInArrow(run, types)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
