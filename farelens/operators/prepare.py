"""Preparing a fare table: label cap and cast, validation and train/test split.

The split is a pure function of each row's content and a seed, so it does
not depend on partitioning or row order and needs no shuffle. The exact mode
adds one histogram pass to find the cut-off hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.payload import usable_number
from farelens.functions.rows import rank_within
from farelens.schema import LABEL, NUMERIC_COLUMNS

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.30
DEFAULT_CAP = 100000.0

# A 53-bit hash keeps the unit-interval value exact in a double.
_HASH_BITS = 53
# Histogram buckets used to locate the exact cut-off: the top bits of the hash.
_BUCKET_BITS = 20


def cast_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The label as a 64-bit float. Under ANSI mode, non-numeric text raises."""
    return df.withColumn(label, F.col(label).cast("double"))


def cap_label(df: DataFrame, cap: float = DEFAULT_CAP, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is at most ``cap`` (inclusive); null and NaN labels are dropped.

    For a whole-number label the bound is compared in the column's own type
    (``y <= floor(cap)``), so the predicate reaches the Parquet reader.
    """
    dtype = df.schema[label].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return df.where(F.col(label).isNotNull() & (F.col(label) <= F.lit(int(math.floor(cap)))))
    y = F.col(label).cast("double")
    return df.where(usable_number(y) & (y <= F.lit(float(cap))))


def features_usable(numeric: tuple[str, ...] | list[str] = NUMERIC_COLUMNS) -> Column:
    """True when every numeric feature is non-null and not NaN."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & usable_number(F.col(c).cast("double"))
    return cond


def label_usable(label: str = LABEL) -> Column:
    return usable_number(F.col(label).cast("double"))


def validate_records(df: DataFrame, key: str = "id", numeric=NUMERIC_COLUMNS, label: str = LABEL) -> DataFrame:
    """Per row: ``scorable`` (numeric features usable), ``labelled`` and the first failing feature."""
    reason = None
    for c in numeric:
        bad = ~usable_number(F.col(c).cast("double"))
        reason = F.when(bad, F.lit(c)) if reason is None else reason.when(bad, F.lit(c))
    return df.select(
        F.col(key),
        features_usable(numeric).alias("scorable"),
        F.col(label).isNotNull().alias("labelled"),
        reason.alias("reason"),
    )


#: Rows that one task ranks at most; more are ranked by all tasks together.
EDGE_ROWS = 1_000_000


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 53-bit non-negative hash of the seed and every column of the row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns]), 64 - _HASH_BITS)


def split_flag(df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED,
               flag: str = "is_test") -> DataFrame:
    """Mark about ``test_share`` of rows as test, by hashing each row with the seed.

    Identical rows land in the same part, so repeats never leak across parts.
    """
    threshold = int(round(test_share * (1 << _HASH_BITS)))
    return df.withColumn(flag, row_hash(df, seed) < F.lit(threshold))


def split_flag_exact(df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED,
                     flag: str = "is_test") -> DataFrame:
    """Mark exactly ``ceil(test_share * n)`` rows as test: those with the smallest hashes.

    One pass builds a histogram over the top hash bits (at most 2^20 rows) and
    finds the bucket holding the cut-off. Only that bucket's rows are ranked;
    every other row is decided by comparing its bucket with the cut-off one.
    Exact repeats hash alike and may fall on both sides of the cut-off.
    """
    cols = list(df.columns)
    h = "_split_hash"
    b = "_split_bucket"
    hashed = df.withColumn(h, row_hash(df, seed)).withColumn(b, F.shiftright(F.col(h), _HASH_BITS - _BUCKET_BITS))
    # The histogram has at most 2^20 rows whatever the table size; keep it for the two lookups.
    hist = hashed.groupBy(b).agg(F.count(F.lit(1)).alias("rows")).persist()
    try:
        n = int(hist.agg(F.sum("rows").alias("n")).collect()[0]["n"] or 0)
        k = int(math.ceil(test_share * n - 1e-9)) if n else 0
        if k == 0:
            return df.withColumn(flag, F.lit(False))
        upto = F.sum("rows").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, 0))
        cut = (hist.withColumn("upto", upto).where(F.col("upto") >= k)
               .orderBy(b).select(b, "rows", "upto").first())
    finally:
        hist.unpersist()
    cut_bucket = int(cut[b])
    need = k - (int(cut["upto"]) - int(cut["rows"]))
    rest = hashed.where(F.col(b) != cut_bucket).select(*cols, (F.col(b) < cut_bucket).alias(flag))
    edge = hashed.where(F.col(b) == cut_bucket)
    order = [F.col(h), *[F.col(c).asc_nulls_first() for c in cols]]
    if int(cut["rows"]) <= EDGE_ROWS:
        edge = edge.withColumn("_edge_rank", F.row_number().over(Window.orderBy(*order)) - 1)
    else:  # the random key deals the copies of a repeated row over all tasks
        edge = rank_within(edge.withColumn("_tie", F.rand(seed)), b, [*order, F.col("_tie")], "_edge_rank")
    return rest.unionByName(edge.select(*cols, (F.col("_edge_rank") < need).alias(flag)))


def split_parts(df: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED,
                exact: bool = False) -> DataFrame:
    """Add ``part`` = 'train' or 'test'."""
    flagged = (split_flag_exact if exact else split_flag)(df, test_share, seed, "_is_test")
    return flagged.withColumn("part", F.when(F.col("_is_test"), "test").otherwise("train")).drop("_is_test")
