"""Inputs that the stored tables don't hold; all payloads here are made up."""

import os

import pytest
from pyspark.sql import functions as F

from farelens.operators.messages import decode_messages
from farelens.operators.metrics import regression_metrics
from farelens.operators.model import ModelBundle, train_bundle
from farelens.operators.table_encoding import TableEncoding
from farelens.operators.versions import newest_version, save_version
from farelens.plans import encoding, modeling
from farelens.plans.common import quotes
from farelens.schema import FeatureSpec
from farelens.streaming.sinks import merge_batches, read_batches, write_batch

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
WHOLE = '{"airline": "A", "duration": 2.17, "days_left": 3, "price": 5.0}'
TINY = {"numTrees": 2, "maxDepth": 2}

PAYLOADS = {
    WHOLE: (None, "A", 2.17),
    "  " + WHOLE + "\n": (None, "A", 2.17),
    WHOLE.replace('"A"', "null"): (None, None, 2.17),
    WHOLE.replace('"A"', '"5"'): (None, "5", 2.17),
    WHOLE + " xyz": ("not_json", None, None),
    WHOLE + WHOLE: ("not_json", None, None),
    WHOLE + "] [": ("not_json", None, None),
    WHOLE + ", 1": ("not_json", None, None),
    "[" + WHOLE + "]": ("not_json", None, None),
    WHOLE.replace('"', "'"): ("not_json", None, None),
    "   ": ("not_json", None, None),
    "": ("null_payload", None, None),
    WHOLE.replace('"A"', "5"): ("bad_type", None, 2.17),
    WHOLE.replace('"A"', '{"a": 1}'): ("bad_type", None, 2.17),
    WHOLE.replace("2.17", '"NaN"'): ("bad_type", "A", None),
    WHOLE.replace("2.17", "null"): ("missing_feature", "A", None),
}


def test_decoder_takes_only_one_object_of_the_right_types(spark):
    rows = [(i, bytearray(p.encode())) for i, p in enumerate(PAYLOADS)]
    got = decode_messages(spark.createDataFrame(rows, "message_id long, value binary")).orderBy("message_id").collect()
    for row, (payload, (reason, airline, duration)) in zip(got, PAYLOADS.items(), strict=True):
        assert (row.reason, row.airline, row.duration) == (reason, airline, duration), payload
        assert row.malformed == (reason not in (None, "missing_feature")), payload


def test_cut_utf8_sequence_becomes_one_replacement_character(spark):
    value = bytearray(b'{"airline": "A\xe2\x82", "duration": 1.0, "days_left": 1}')
    row = decode_messages(spark.createDataFrame([(1, value)], "message_id long, value binary")).first()
    assert row.airline == "A�" and row.reason is None


def test_group_without_usable_pairs_keeps_its_row(spark):
    pairs = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 2.0), ("b", None, 1.0), ("b", float("nan"), 1.0)], "k string, y double, p double")
    got = {r.k: (r.n, r.r2, r.rmse, r.mae) for r in regression_metrics(pairs, "y", "p", by=["k"]).collect()}
    assert got == {"a": (2, 0.0, 1.0, 1.0), "b": (0, None, None, None)}


def test_discovery_follows_the_stored_schema(spark, tmp_dir):
    table = quotes(spark, SMALL).drop("airline").withColumn("cabin", F.lit("x"))
    table.write.parquet(f"{tmp_dir}/fare_quotes.parquet")
    found = {r.column_name: r.position for r in encoding.categorical_discovery(spark, tmp_dir).collect()}
    assert "airline" not in found and found["cabin"] == 11 and found["flight"] == 1


def test_training_takes_its_text_columns_from_the_table(spark, tmp_dir):
    table = quotes(spark, SMALL).drop("flight").withColumn("cabin", F.col("class"))
    row = modeling.train_discovered_columns(spark, table, f"{tmp_dir}/model").first()
    assert row.text_columns[-1] == "cabin" and "flight" not in row.text_columns and row.train_r2 > 0.8
    assert list(ModelBundle.load(f"{tmp_dir}/model").spec.categorical) == row.text_columns


def test_encoding_fit_saves_an_encoding_that_loads(spark, tmp_dir):
    layout = encoding.encoding_fit(spark, SMALL, f"{tmp_dir}/encoding").collect()
    loaded = TableEncoding.load(spark, f"{tmp_dir}/encoding")
    assert [(b.name, b.offset, b.width, b.min_value, b.max_value) for b in loaded.layout] == [tuple(r) for r in layout]
    one = loaded.entries(quotes(spark, SMALL).where("duration > 1 AND days_left > 1").limit(1), ["id"])
    assert one.count() == 10 and loaded.record.names[0] == "id"


def test_layout_of_training_rows_ignores_the_input_partitions(spark):
    spec = FeatureSpec(categorical=("class", "stops"))
    table = modeling.forest_training_rows(spark, SMALL)
    models = [train_bundle(table.repartition(n), spec, **TINY) for n in (1, 7, 30)]
    assert len({m.forest.toDebugString.split("\n", 1)[1] for m in models}) == 1


def test_unfinished_save_leaves_the_old_model(spark, tmp_dir):
    spec, table, path = FeatureSpec(categorical=("class",)), modeling.forest_training_rows(spark, SMALL), f"{tmp_dir}/model"
    first, second = (train_bundle(table, spec, seed, **TINY) for seed in (1, 2))
    first.save(path)
    second.pipeline.write().save(f"{path}/version-unlisted")
    assert ModelBundle.load(path).forest.uid == first.forest.uid
    with pytest.raises(FileExistsError):
        second.save(path)
    second.save(path, overwrite=True)
    assert ModelBundle.load(path).forest.uid == second.forest.uid


def test_of_two_savers_at_once_one_is_told(spark, tmp_dir):
    def slow_write(folder):
        spark.range(1).write.parquet(folder)
        save_version(spark, tmp_dir, spark.range(2).write.parquet, overwrite=True)  # another saver is faster

    with pytest.raises(FileExistsError, match="same time"):
        save_version(spark, tmp_dir, slow_write)
    assert spark.read.parquet(newest_version(spark, tmp_dir)).count() == 2
    last = save_version(spark, tmp_dir, spark.range(3).write.parquet, overwrite=True)
    assert newest_version(spark, tmp_dir) == last


def test_merged_batches_are_read_once(spark, tmp_dir):
    root = f"{tmp_dir}/out"
    for k in range(6):
        write_batch(spark.range(k * 10, k * 10 + 10).repartition(3), root, k)
    want = sorted((i, i // 10) for i in range(60))
    for last, moved in ((2, 30), (2, 0), (4, 20)):
        assert merge_batches(spark, root, last) == moved
        assert sorted(map(tuple, read_batches(spark, root).select("id", "batch_id").collect())) == want
    write_batch(spark.range(50, 60), root, 5)  # the newest batch runs again
    assert sorted(map(tuple, read_batches(spark, root).select("id", "batch_id").collect())) == want
    files = read_batches(spark, root).where("batch_id < 5").select(F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == 2 and all("merge-" in r.file for r in files)


def test_train_and_evaluate_jobs_report_their_stored_parts(spark, tmp_dir):
    row = modeling.evaluate_job(spark, SMALL, tmp_dir).first()
    stored = spark.read.parquet(f"{tmp_dir}/prepared/tables")
    test = stored.where("part = 'test'").toPandas()
    usable = test[test.duration.notna() & test.days_left.notna()]
    assert (row.n, row.rejected) == (len(usable), len(test) - len(usable))
    scored = ModelBundle.load(f"{tmp_dir}/model").score(stored.where("part = 'test'"), keep=["price"]).toPandas()
    error = scored.prediction - scored.price
    assert row.rmse == pytest.approx((error**2).mean() ** 0.5) and row.mae == pytest.approx(error.abs().mean())
    assert row.r2 == pytest.approx(1 - (error**2).sum() / ((scored.price - scored.price.mean()) ** 2).sum())
    trained = modeling.train_job(spark, SMALL, f"{tmp_dir}/again").first()
    train = stored.where("part = 'train'").toPandas()
    fit = train[train.duration.notna() & train.days_left.notna()]
    assert (trained.train_rows, trained.skipped_rows, trained.num_trees) == (len(fit), len(train) - len(fit), 20)
    assert trained.feature_width == sum(fit[c].nunique() + 1 for c in FeatureSpec().text_features()) + 2


def test_preview_shows_the_first_accepted_messages(spark):
    shown = modeling.prediction_preview(spark, SMALL, rows=5).collect()
    accepted = decode_messages(spark.read.parquet(f"{SMALL}/fare_messages.parquet")).where("reason IS NULL")
    first = accepted.orderBy("message_id").limit(5).collect()
    assert sorted((r.message_id, r.price or -1) for r in shown) == [(r.message_id, r.price or -1) for r in first]
    assert all(r.prediction > 0 for r in shown)
