"""The feature encoding as tables: labels with their ranks, and the layout of the vector.

Labels find their slot by a join, so no vocabulary has to fit on one machine,
however many one-off labels the training rows hold.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.features import Block, fit_rows, label_counts, layout_frame, ranked_entries, table_layout
from farelens.operators.versions import newest_version, save_version
from farelens.schema import DEFAULT_SPEC, MESSAGE_RECORD_SCHEMA, FeatureSpec


@dataclass(frozen=True)
class TableEncoding:
    """A learned encoding. ``ranks`` is the stored table of all labels; ``record`` and ``spec`` say which columns it is for."""

    ranks: DataFrame
    layout: list[Block]
    spec: FeatureSpec
    record: T.StructType

    @staticmethod
    def fit(rows: DataFrame, path: str, spec: FeatureSpec = DEFAULT_SPEC, record: T.StructType = MESSAGE_RECORD_SCHEMA,
            overwrite: bool = False) -> TableEncoding:
        """Learn from the usable rows of ``rows`` and save under ``path``; an encoding there is replaced only with ``overwrite``."""
        spark, usable = rows.sparkSession, fit_rows(rows, spec)

        def write(folder: str) -> None:
            label_counts(usable, spec.text_features()).write.parquet(f"{folder}/ranks")
            layout = table_layout(usable, spark.read.parquet(f"{folder}/ranks"), spec)
            layout_frame(spark, layout).coalesce(1).write.parquet(f"{folder}/layout")
            columns = [(json.dumps(spec.to_dict()), record.json())]
            spark.createDataFrame(columns, "spec string, record string").coalesce(1).write.parquet(f"{folder}/columns")

        return TableEncoding._read(spark, save_version(spark, path, write, overwrite))

    @staticmethod
    def load(spark: SparkSession, path: str) -> TableEncoding:
        """The newest whole encoding under ``path``."""
        return TableEncoding._read(spark, newest_version(spark, path))

    @staticmethod
    def _read(spark: SparkSession, folder: str) -> TableEncoding:
        spec, record = spark.read.parquet(f"{folder}/columns").first()
        layout = [Block(*row) for row in spark.read.parquet(f"{folder}/layout").orderBy("offset").collect()]
        return TableEncoding(
            spark.read.parquet(f"{folder}/ranks"), layout, FeatureSpec.from_dict(json.loads(spec)), T.StructType.fromJson(json.loads(record)))

    def entries(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """The non-zero entries of each row's vector: ``keys``, ``position`` and ``value``. Null and new labels share a slot."""
        return ranked_entries(df, self.ranks, self.layout, keys).where(F.col("value") != 0).select(*keys, "position", "value")
