"""Cleaning a fare table: one spelling for each name, no repeats, no contradictions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.payload import usable_number
from farelens.operators.features import label_frequencies
from farelens.schema import LABEL, NUMERIC_COLUMNS
from farelens.session import scratch_path

# Why a row is set aside, in the order tested.
MISSING = "missing"
PRICE = "price"
CONFLICT = "conflict"


def same_name(value: str) -> str:
    """Equal for spellings that differ only in case, edge spaces or Unicode form."""
    folded = unicodedata.normalize("NFD", value.strip(" ")).casefold()
    return unicodedata.normalize("NFD", folded)


def other_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``label`` and ``spelling`` for each value that has a more usual spelling.

    The most frequent spelling of a column wins, ties go to the first in code
    point order. Names are compared once for each distinct value, not for each row.
    """
    def names(labels: pd.Series) -> pd.Series:
        return labels.map(same_name)

    counts = label_frequencies(df, columns).withColumn("name", F.pandas_udf(names, "string")("label"))
    usual = counts.groupBy("column_name", "name").agg(
        F.min(F.struct((-F.col("n")).alias("rare"), "label")).getField("label").alias("spelling"), F.count("*").alias("spellings"))
    return (counts.join(usual.where("spellings > 1"), ["column_name", "name"])
            .where("label <> spelling").select("column_name", "label", "spelling"))


def respell(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each value of ``columns`` in its usual spelling.

    Pass ``spellings`` as a stored table: its size is then known, and Spark
    sends it to every task only if it is small.
    """
    for c in columns:
        usual = spellings.where(F.col("column_name") == c).select(F.col("label").alias(c), "spelling")
        df = df.join(usual, c, "left").withColumn(c, F.coalesce("spelling", c)).drop("spelling")
    return df


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """The values of ``key`` that several rows of ``df`` have, as ``repeated_key``.

    They are stored: if they are few, Spark knows it, and leaves the rows that
    are compared with them where they are.
    """
    stored = scratch_path(df.sparkSession, "repeated-keys")
    counts = df.groupBy(F.col(key).alias("repeated_key")).agg(F.count("*").alias("rows"))
    counts.where("rows > 1").select("repeated_key").write.parquet(stored)
    return df.sparkSession.read.parquet(stored)


def distinct_rows(df: DataFrame, repeated: DataFrame, key: str = "id") -> DataFrame:
    """``df.distinct()``, moving only the rows whose ``key`` is among the ``repeated_keys``."""
    same = F.col(key).eqNullSafe(F.col("repeated_key"))
    return df.join(repeated, same, "left_anti").union(df.join(repeated, same, "left_semi").distinct())


def set_aside_reasons(df: DataFrame, key: str = "id") -> DataFrame:
    """Distinct rows with ``reason``: why a row can't be trained on, or null.

    ``df`` is read twice, so pass a stored table. Keys are counted before they
    are joined, so a key with many rows costs one row for each task.
    """
    usable = usable_number(F.col(LABEL).cast("double"))
    for c in NUMERIC_COLUMNS:
        usable = usable & usable_number(F.col(c).cast("double"))
    checked = df.withColumn("reason", F.when(~usable, MISSING).when(F.col(LABEL) <= 0, PRICE))
    repeated = repeated_keys(checked.where("reason IS NULL"), key)
    joined = checked.join(repeated.withColumn("conflict", F.lit(True)), F.col(key).eqNullSafe(F.col("repeated_key")), "left")
    return joined.withColumn("reason", F.coalesce("reason", F.when(F.col("conflict"), CONFLICT))).drop("repeated_key", "conflict")
