"""Jobs that store large tables write and move no more than they need to."""

from farelens.operators.cleaning import distinct_rows, repeated_keys
from farelens.schema import QUOTE_SCHEMA


def _quotes(spark, ids):
    return spark.createDataFrame([tuple({"id": i, "price": 100 + i}.get(c) for c in QUOTE_SCHEMA.names) for i in ids], QUOTE_SCHEMA)


def test_distinct_rows_with_repeated_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "a")]
    df = spark.createDataFrame(rows, "id long, name string")
    repeated = repeated_keys(df)
    assert {r.repeated_key for r in repeated.collect()} == {1, None}
    assert sorted(map(repr, map(tuple, distinct_rows(df, repeated).collect()))) == sorted(map(repr, {*rows}))
