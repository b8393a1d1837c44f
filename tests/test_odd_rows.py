"""Laws that must hold on tables with nulls, repeated rows and repeated keys."""

import math
import os

from pyspark.sql import functions as F

from farelens.plans import encoding
from tests.conftest import DATA_DIR

ODD = os.path.join(DATA_DIR, "odd")


def test_label_ranks_have_no_gaps(spark):
    ranks = encoding.string_index(spark, ODD)
    per_column = ranks.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"), F.max("idx").alias("top"))
    for r in per_column.collect():
        assert r.top == r.k - 1
    assert ranks.where(F.col("label").isNull()).count() == 0
