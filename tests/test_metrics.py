import math

from pyspark.ml.evaluation import RegressionEvaluator

from farelens.operators.metrics import regression_metrics


def _metrics(spark, rows):
    df = spark.createDataFrame(rows, "price double, prediction double")
    return regression_metrics(df).first()


def test_basic_metrics_match_the_evaluator(spark):
    rows = [(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)]
    m = _metrics(spark, rows)
    df = spark.createDataFrame(rows, "price double, prediction double")
    for name in ("r2", "rmse", "mae"):
        ev = RegressionEvaluator(labelCol="price", predictionCol="prediction", metricName=name).evaluate(df)
        assert math.isclose(m[name], ev, rel_tol=1e-12)
    assert m.n == 4 and math.isclose(m.r2, 0.964) and m.mae <= m.rmse


def test_degenerate_inputs(spark):
    one = _metrics(spark, [(10.0, 12.0)])
    assert one.n == 1 and one.r2 is None and one.rmse == 2.0 and one.mae == 2.0
    exact = _metrics(spark, [(10.0, 10.0)])
    assert exact.r2 is None and exact.rmse == 0.0
    flat = _metrics(spark, [(10.0, 12.0), (10.0, 8.0)])
    assert flat.r2 is None and flat.rmse == 2.0
    with_null = _metrics(spark, [(10.0, 10.0), (None, 3.0)])
    assert with_null.n == 1
    empty = _metrics(spark, [])
    assert empty.n == 0 and empty.r2 is None and empty.rmse is None and empty.mae is None


def test_grouped_metrics(spark):
    df = spark.createDataFrame([("a", 1.0, 1.5), ("a", 3.0, 2.0), ("b", 5.0, 5.0)], "g string, price double, prediction double")
    out = {r.g: r for r in regression_metrics(df, by=["g"]).collect()}
    assert out["a"].n == 2 and out["b"].n == 1 and out["b"].r2 is None
