"""Encoding and scoring whole columns, compared with the fitted Spark ML stages."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from farelens.operators.entry_blocks import read_blocks
from farelens.operators.model import PREDICTION, bundle_encoding, train_bundle, training_blocks, training_layout
from farelens.schema import MESSAGE_RECORD_SCHEMA, TEXT_COLUMNS


def _quotes(spark, n=300):
    """Made up for the test: null labels, equal rows and a price that follows three columns."""
    rows = []
    for k in range(n):
        text = [None if (k + j) % 11 == 0 else f"{c}-{k * (j + 3) % (j + 2)}" for j, c in enumerate(TEXT_COLUMNS)]
        rows.append((k // 2, *text, 1.5 + k % 7, k % 2, float(1000 * (k % 3) + 100 * (k % 7) + k % 2)))
    return spark.createDataFrame(rows, MESSAGE_RECORD_SCHEMA)


def test_predictions_are_those_of_the_saved_pipeline(spark):
    rows = _quotes(spark)
    bundle = train_bundle(rows, numTrees=4)
    unseen = rows.withColumn("airline", F.lit("never seen")).withColumn("stops", F.lit(None).cast("string"))
    table = rows.union(unseen).withColumn("duration", F.col("duration") * 1.7)
    found = table.transform(bundle.transform).select(PREDICTION).collect()
    assert found == bundle.pipeline.transform(table).select(PREDICTION).collect()
    assert len({*found}) > 5


def test_blocks_hold_the_encoded_vectors_in_layout_order(spark):
    rows = _quotes(spark)
    encoding = Pipeline(stages=bundle_encoding()).fit(rows)
    blocks, n = training_blocks(rows, encoding)
    laid_out, _ = training_layout(rows)
    vectors = [(r.features.toArray().tolist(), r.price) for r in encoding.transform(laid_out).select("features", "price").collect()]
    found = []
    for block in read_blocks(iter(blocks.toArrow().to_batches())):
        size = len(vectors[0][0])
        found += [([float(v) for v in values], label) for *values, label in zip(*map(block.values_of, range(size)), block.labels, strict=True)]
    assert n == 300 and found == vectors
