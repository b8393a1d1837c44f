import math

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from farelens.operators.model import ModelBundle, train_bundle
from farelens.plans import modeling
from farelens.schema import FeatureSpec
from tests.conftest import SMALL, as_multiset

STOPS_ONLY = FeatureSpec(categorical=("stops",), numeric=(), label="price")


def _capped(spark):
    return spark.read.parquet(f"{SMALL}/fare_quotes.parquet").where(
        "price IS NOT NULL AND price <= 100000 AND duration IS NOT NULL AND NOT isnan(duration) "
        "AND days_left IS NOT NULL")


def test_stops_only_forest_predicts_category_means(spark, duck_small):
    # Trees that see only `stops`, every row and every feature split on stops alone,
    # so each leaf holds one category and predicts its training mean.
    rows = _capped(spark)
    bundle = train_bundle(rows, STOPS_ONLY, seed=1, numTrees=3, bootstrap=False, featureSubsetStrategy="all")
    preds = {r.stops: r.prediction for r in bundle.transform(rows).select("stops", "prediction").distinct().collect()}
    means = dict(duck_small.execute(
        "SELECT stops, avg(price) FROM fare_quotes WHERE price IS NOT NULL AND price <= 100000 "
        "AND duration IS NOT NULL AND NOT isnan(duration) AND days_left IS NOT NULL GROUP BY stops").fetchall())
    assert set(preds) == set(means)
    for k, v in means.items():
        assert math.isclose(preds[k], v, rel_tol=1e-9), k


def test_default_forest_learns(spark):
    row = modeling.holdout_evaluation_job(spark, SMALL).first()
    assert row.r2 >= 0.9 and row.mae <= row.rmse
    assert row.train_rows > 0 and 0.25 < row.test_rows / (row.train_rows + row.test_rows) < 0.35
    again = modeling.holdout_evaluation_job(spark, SMALL).first()
    assert row == again


def test_bundle_and_forest_save_load(spark, tmp_dir):
    bundle = modeling.train_forest_bundle(spark, SMALL)
    summary = modeling.model_summary(bundle, modeling.forest_training_rows(spark, SMALL)).first()
    assert summary.num_trees == 20 and summary.max_depth <= 5 and summary.train_r2 >= 0.9
    before = modeling.predict_messages(spark, SMALL, bundle).collect()
    lo, hi = _capped(spark).agg(F.min("price"), F.max("price")).first()
    assert all(lo <= r.prediction <= hi for r in before)
    path = f"{tmp_dir}/bundle"
    bundle.save(path)
    try:
        bundle.save(path)
    except Exception:
        pass
    else:
        raise AssertionError("saving over a model must fail without overwrite")
    loaded = ModelBundle.load(path)
    assert loaded.spec == bundle.spec and loaded.record_schema == bundle.record_schema
    after = modeling.predict_messages(spark, SMALL, loaded).collect()
    assert as_multiset(before, 17) == as_multiset(after, 17)
    bundle.forest.write().save(f"{tmp_dir}/forest")
    forest = RandomForestRegressionModel.load(f"{tmp_dir}/forest")
    enc = bundle.encode(spark.createDataFrame(
        [r.asDict() for r in _capped(spark).limit(30).collect()]).withColumn("price", F.col("price").cast("double")))
    a = [r.prediction for r in bundle.forest.transform(enc).collect()]
    b = [r.prediction for r in forest.transform(enc).collect()]
    assert a == b


def test_overwritten_bundle_is_never_mixed(spark, tmp_dir):
    path = f"{tmp_dir}/bundle"
    rows = _capped(spark)
    first = train_bundle(rows, seed=1)
    first.save(path)
    second = train_bundle(rows, seed=2)
    second.save(path, overwrite=True)
    loaded = ModelBundle.load(path)
    assert loaded.forest.uid == second.forest.uid
    a = modeling.predict_messages(spark, SMALL, second).collect()
    b = modeling.predict_messages(spark, SMALL, loaded).collect()
    assert as_multiset(a, 17) == as_multiset(b, 17)


def test_batch_scoring_writes_predictions_and_rejects(spark, tmp_dir):
    out = modeling.batch_score_job(spark, SMALL, out_dir=tmp_dir)
    n = spark.read.parquet(f"{SMALL}/fare_quotes.parquet").count()
    rejects = spark.read.parquet(f"{tmp_dir}/rejects").count()
    assert out.count() + rejects == n
    assert rejects > 0 and math.isfinite(out.agg(F.sum("prediction")).first()[0])
    again = modeling.batch_score_job(spark, SMALL, out_dir=f"{tmp_dir}/again")
    assert out.exceptAll(again).count() == again.exceptAll(out).count() == 0


def test_route_report_and_importance(spark):
    report = modeling.route_error_report(spark, SMALL).collect()
    holdout = modeling.holdout_evaluation_job(spark, SMALL).first()
    assert sum(r.n for r in report) == holdout.test_rows
    assert all(r.mae <= r.rmse + 1e-9 for r in report if r.n)
    imp = modeling.forest_feature_importance(spark, SMALL).collect()
    assert imp and all(r.importance > 0 for r in imp)
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    assert any(r.block == "class" for r in imp)
