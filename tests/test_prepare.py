import math

from pyspark.sql import functions as F

from farelens.operators import prepare
from farelens.operators.prepare import cap_label, cast_label, split_flag, split_flag_exact
from tests.conftest import SMALL, as_multiset


def test_cap_is_inclusive_and_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1, 100000.0), (2, 100000.01), (3, None), (4, float("nan")), (5, -1.0)],
                               "id int, price double")
    kept = sorted(r.id for r in cap_label(df).collect())
    assert kept == [1, 5]


def test_cast_label_keeps_values_and_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1), (4, 0)], "id int, price bigint")
    out = {r.id: r.price for r in cast_label(df).collect()}
    assert out == {1: 5.0, 2: None, 3: -1.0, 4: 0.0}
    assert dict(cast_label(df).dtypes)["price"] == "double"


def test_cast_label_rejects_text(spark):
    df = spark.createDataFrame([(1, "12.5"), (2, "abc")], "id int, price string")
    try:
        cast_label(df).collect()
    except Exception as e:
        assert "abc" in str(e) or "CAST" in str(e).upper()
    else:
        raise AssertionError("non-numeric label text must raise")


def test_split_is_complete_disjoint_and_stable(spark):
    q = spark.read.parquet(f"{SMALL}/fare_quotes.parquet")
    a = split_flag(q, 0.3, 42)
    b = split_flag(q.repartition(5).orderBy(F.rand(7)), 0.3, 42)
    rows_a = a.collect()
    assert len(rows_a) == q.count()
    assert as_multiset(rows_a) == as_multiset(b.collect())
    n = len(rows_a)
    share = sum(r.is_test for r in rows_a) / n
    assert abs(share - 0.3) <= max(0.01, 3 * math.sqrt(0.21 / n))
    other = split_flag(q, 0.3, 7).collect()
    assert as_multiset(other) != as_multiset(rows_a)


def test_exact_split_has_exact_count_and_ignores_partitioning(spark):
    q = spark.read.parquet(f"{SMALL}/fare_quotes.parquet")
    n = q.count()
    a = split_flag_exact(q, 0.3, 42).collect()
    b = split_flag_exact(q.repartition(3).orderBy(F.rand(3)), 0.3, 42).collect()
    assert len(a) == n
    assert sum(r.is_test for r in a) == math.ceil(0.3 * n)
    assert as_multiset(a) == as_multiset(b)


def test_exact_split_with_repeated_rows(spark):
    # Made-up rows: ten identical copies straddle the cut-off.
    df = spark.createDataFrame([(1, "x")] * 10 + [(i, "y") for i in range(2, 12)], "id int, k string")
    out = split_flag_exact(df, 0.35, 1).collect()
    assert len(out) == 20 and sum(r.is_test for r in out) == 7


def test_scratch_folders_are_fresh(spark):
    from farelens.session import checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root)


def test_exact_split_ranks_a_crowded_bucket_over_all_tasks(spark, monkeypatch):
    df = spark.createDataFrame([(1, "same")] * 900 + [(i, None) for i in range(100)], "id long, airline string")
    at_once = split_flag_exact(df, 0.35, 1).groupBy("id", "airline", "is_test").count().collect()
    monkeypatch.setattr(prepare, "EDGE_ROWS", 0)
    assert sorted(split_flag_exact(df, 0.35, 1).groupBy("id", "airline", "is_test").count().collect(), key=str) == sorted(at_once, key=str)
    assert sum(r["count"] for r in at_once if r.is_test) == 350
