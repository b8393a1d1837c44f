"""The whole flow in one run: CSV exports to a trained model and live scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.metrics import regression_metrics
from farelens.operators.model import PREDICTION
from farelens.operators.prepare import DEFAULT_CAP, DEFAULT_SEED, DEFAULT_TEST_SHARE, cap_label
from farelens.plans.modeling import train_model
from farelens.plans.preparation import prepare_tables
from farelens.schema import FARE_SCHEMA, LABEL
from farelens.sources.csv import read_csv
from farelens.sources.messages import json_lines_stream, publish_json_lines
from farelens.streaming.scoring import StreamScorer, decode_stream
from farelens.streaming.sinks import read_batches, run_stream

FILES_PER_BATCH = 32


def csv_to_live_scores(spark: SparkSession, exports: str, out_dir: str, cap: float = DEFAULT_CAP,
                       test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on part of the CSV exports, publish the rest as messages and score them as a stream.

    Everything stays under ``out_dir``: the two ``tables``, the ``model``, the
    ``topic``, ``scored`` with predictions and quarantined messages, and the
    stream's ``checkpoint``. Returns one row: rows kept under the price cap,
    messages published, scored and rejected, and R2, RMSE and MAE over all scored ones.
    """
    cap_label(read_csv(spark, exports, FARE_SCHEMA, recursive=True).rows, cap).write.parquet(f"{out_dir}/kept")
    kept = spark.read.parquet(f"{out_dir}/kept")
    parts = prepare_tables(kept, out_dir, test_share, seed, exact=True)
    train_model(spark, spark.read.parquet(parts["train"]), f"{out_dir}/model", seed)
    published = publish_json_lines(spark.read.parquet(parts["test"]), f"{out_dir}/topic")
    topic = json_lines_stream(spark, f"{out_dir}/topic", FILES_PER_BATCH)
    scorer = StreamScorer(f"{out_dir}/model", f"{out_dir}/scored", keys=("file",))
    run_stream(decode_stream(topic, ["file"], FARE_SCHEMA), scorer, f"{out_dir}/checkpoint", available_now=True)
    counts = read_batches(spark, scorer.batches).agg(F.sum("scored").alias("scored"), F.sum("rejected").alias("rejected"))
    metrics = regression_metrics(read_batches(spark, scorer.predictions), LABEL, PREDICTION)
    return counts.join(metrics).select(
        F.lit(kept.count()).cast("long").alias("kept"), F.lit(published).cast("long").alias("published"),
        "scored", "rejected", "r2", "rmse", "mae")
