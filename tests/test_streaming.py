import json
from pyspark.sql import functions as F
from farelens.plans import modeling
from farelens.schema import MESSAGE_SCHEMA
from farelens.sources.messages import json_lines_stream
from farelens.streaming.sinks import BatchFolderSink, read_batches, run_stream
from tests.conftest import SMALL


def _land(spark, landing, first, last, chunks=4):
    """Land the stored messages as chunk folders, in message_id order."""
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{SMALL}/fare_messages.parquet")
    n = msgs.count()
    width = -(-n // chunks)
    for k in range(first, last + 1):
        (msgs.where((F.col("message_id") >= k * width) & (F.col("message_id") < (k + 1) * width))
         .orderBy("message_id").coalesce(1).write.parquet(f"{landing}/chunk-{k:05d}"))


def _model(spark, path):
    modeling.train_forest_bundle(spark, SMALL).save(path)
    return path


def test_json_lines_source_reads_each_line_once(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    # Made-up payload lines, including an empty line and a line that is not JSON.
    spark.createDataFrame([(json.dumps({"id": 1}),), ("",), ("not json",)], "value string") \
        .coalesce(1).write.text(f"{landing}/a")
    sink = BatchFolderSink(f"{tmp_dir}/out")
    run_stream(json_lines_stream(spark, landing), sink, f"{tmp_dir}/cp", available_now=True)
    spark.createDataFrame([("second",)], "value string").coalesce(1).write.text(f"{landing}/b")
    run_stream(json_lines_stream(spark, landing), sink, f"{tmp_dir}/cp", available_now=True)
    values = sorted(r.value for r in read_batches(spark, f"{tmp_dir}/out").collect())
    assert values == sorted(['{"id": 1}', "", "not json", "second"])
