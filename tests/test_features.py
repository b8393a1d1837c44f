import pytest
from pyspark.ml.feature import StringIndexer

from farelens.operators.features import (
    FEATURES,
    encoding_layout,
    feature_width,
    fit_encoding,
    fit_rows,
    label_counts,
    vector_entries,
)
from farelens.operators.table_encoding import TableEncoding
from farelens.plans import encoding
from farelens.plans.common import accepted_messages, quotes
from farelens.schema import FeatureSpec
from tests.conftest import SMALL, as_multiset

EDGE_SPEC = FeatureSpec(categorical=("k",), numeric=("x", "z"), label="y")


def _edge_model(spark):
    # Made-up training rows: ties, a null label value, and a constant column.
    train = spark.createDataFrame(
        [("b", 2.0, 5, 1.0), ("b", 4.0, 5, 1.0), ("c", 6.0, 5, 1.0), ("a", 10.0, 5, 1.0), (None, 2.0, 5, 1.0)],
        "k string, x double, z int, y double",
    )
    return fit_encoding(train, EDGE_SPEC)


def test_edge_case_encoding(spark):
    model = _edge_model(spark)
    layout = encoding_layout(model, EDGE_SPEC)
    assert [(b.name, b.offset, b.width) for b in layout] == [("k", 0, 4), ("x", 4, 1), ("z", 5, 1)]
    assert feature_width(layout) == 6
    test = spark.createDataFrame(
        [(1, "b", 2.0, 5), (2, "a", 6.0, 5), (3, "c", 10.0, 9), (4, "new", 14.0, 5), (5, None, 0.0, 5)],
        "id int, k string, x double, z int",
    )
    out = {r.id: r for r in model.transform(test).collect()}
    expect = {1: (0, 0.0, 0.5), 2: (1, 0.5, 0.5), 3: (2, 1.0, 0.5), 4: (3, 1.5, 0.5), 5: (3, -0.25, 0.5)}
    for i, (slot, xs, zs) in expect.items():
        v = out[i][FEATURES].toArray()
        assert len(v) == 6
        assert list(v[:4]).index(1.0) == slot and sum(v[:4]) == 1.0
        assert abs(v[4] - xs) < 1e-12 and v[5] == zs
    entries = vector_entries(model.transform(test), layout, EDGE_SPEC, ["id"]).collect()
    got = {(r.id, r.position): r.value for r in entries}
    assert got[(4, 3)] == 1.0 and got[(4, 4)] == 1.5 and (1, 4) not in got


def test_null_number_fails_the_assembler(spark):
    model = _edge_model(spark)
    bad = spark.createDataFrame([(1, "b", None, 5)], "id int, k string, x double, z int")
    try:
        model.transform(bad).collect()
    except Exception:
        pass
    else:
        raise AssertionError("a null number must not be encoded")


def test_label_ranks_match_indexer_and_sql(spark, duck_small):
    rows = encoding.string_index(spark, SMALL).collect()
    assert as_multiset(rows) == as_multiset(duck_small.execute(encoding.LABEL_RANKS_SQL).fetchall())
    fit = spark.read.parquet(f"{SMALL}/fare_quotes.parquet").where(
        "price IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL")
    cols = list(FeatureSpec().text_features())
    indexer = StringIndexer(inputCols=cols, outputCols=[c + "_i" for c in cols], handleInvalid="keep").fit(fit)
    ours = {}
    for r in rows:
        ours.setdefault(r.column_name, {})[int(r.idx)] = r.label
    for c, labels in zip(cols, indexer.labelsArray):
        assert [ours[c][i] for i in range(len(labels))] == list(labels)
    counts = label_counts(fit, cols).where("column_name = 'airline'").collect()
    assert sorted(int(r.idx) for r in counts) == list(range(len(counts)))


def test_encoding_queries_match_sql(spark, duck_small):
    cases = {
        encoding.one_hot_encode: encoding.ONE_HOT_SLOTS_SQL,
        encoding.min_max_scale: encoding.SCALED_NUMBERS_SQL,
        encoding.numeric_assemble: encoding.NUMERIC_PAIRS_SQL,
        encoding.encoding_fit: encoding.ENCODING_LAYOUT_SQL,
        encoding.categorical_discovery: encoding.TEXT_COLUMN_POSITIONS_SQL,
        encoding.feature_assemble: encoding.FEATURE_ENTRIES_SQL,
    }
    for fn, sql in cases.items():
        ours = fn(spark, SMALL).collect()
        theirs = duck_small.execute(sql).fetchall()
        assert as_multiset(ours, 12) == as_multiset(theirs, 12), fn.__name__


def test_feature_entries_equal_the_assembled_vector(spark):
    rows = quotes(spark, SMALL)
    model, rows = fit_encoding(rows), fit_rows(rows)
    layout = encoding_layout(model, FeatureSpec())
    encoded = model.transform(rows.limit(200))
    entries = {}
    for r in vector_entries(encoded, layout, FeatureSpec(), ["id"]).collect():
        entries.setdefault(r.id, {})[r.position] = r.value
    for r in encoded.select("id", FEATURES).collect():
        v = r[FEATURES]
        assert v.size == feature_width(layout)
        nz = {int(i): float(v[int(i)]) for i in v.toArray().nonzero()[0]}
        assert set(nz) == set(entries[r.id])
        for pos, val in nz.items():
            assert abs(val - entries[r.id][pos]) < 1e-12


def test_unseen_share_counts_every_accepted_message(spark):
    out = {r.column_name: r for r in encoding.unseen_category_share(spark, SMALL).collect()}
    assert len(out) == 8
    rows = {r.rows for r in out.values()}
    assert len(rows) == 1
    for r in out.values():
        assert r.share == (r.unseen + r.nulls) / r.rows
    assert out["flight"].unseen > 0


def test_saved_encoding_encodes_alike(spark, tmp_dir):
    first = encoding.encoding_apply(spark, SMALL).collect()
    again = encoding.encoding_save_load(spark, SMALL, path=f"{tmp_dir}/enc").collect()
    assert as_multiset(first, 15) == as_multiset(again, 15)
    with pytest.raises(FileExistsError):
        encoding.encoding_fit(spark, SMALL, f"{tmp_dir}/enc")
    train = spark.createDataFrame([("b", 1.0, 5, 1.0), ("b", 3.0, 5, 1.0), ("a", 2.0, 5, 1.0)], "k string, x double, z int, y double")
    TableEncoding.fit(train, f"{tmp_dir}/enc", EDGE_SPEC, overwrite=True)
    loaded = TableEncoding.load(spark, f"{tmp_dir}/enc")
    assert loaded.spec.to_dict() == EDGE_SPEC.to_dict() and [b.width for b in loaded.layout] == [3, 1, 1]


def test_distributed_rank_spans_partitions(spark):
    from pyspark.sql import functions as F

    from farelens.functions.rows import rank_within

    # Made-up counts: one large group with many ties on n, and one small group.
    rows = [("big", f"v{i:05d}", 1 + (i % 7)) for i in range(6000)] + [("small", "x", 3), ("small", "y", 3)]
    df = spark.createDataFrame(rows, "g string, label string, n long")
    got = {(r.g, r.label): r.rank for r in
           rank_within(df, "g", [F.col("n").desc(), F.col("label").asc()]).collect()}
    for g in ("big", "small"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[(g, r[1])] for r in ordered] == list(range(len(ordered)))


def test_joined_entries_equal_the_fitted_pipeline(spark):
    """Messages with labels unseen in training take the same slots by join as in Spark ML's pipeline."""
    model = fit_encoding(quotes(spark, SMALL))
    fitted = vector_entries(model.transform(accepted_messages(spark, SMALL)), encoding_layout(model), keys=["message_id"])
    assert as_multiset(encoding.encoding_apply(spark, SMALL).collect()) == as_multiset(fitted.collect())
