"""Model jobs: train, evaluate, batch scoring, forest and bundle persistence."""

from __future__ import annotations

import bisect

from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.features import discover_categorical, feature_width, fit_rows, labels_by_column
from farelens.operators.metrics import regression_metrics
from farelens.operators.model import PREDICTION, ModelBundle, max_tree_depth, train_bundle
from farelens.operators.prepare import (
    DEFAULT_CAP,
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    cap_label,
    cast_label,
    features_usable,
    split_flag,
    validate_records,
)
from farelens.plans.common import accepted_messages, add_counts, quotes
from farelens.plans.preparation import prepare_capped
from farelens.schema import DEFAULT_SPEC, LABEL, FeatureSpec
from farelens.session import scratch_path


def forest_training_rows(spark: SparkSession, base_dir: str, cap: float = DEFAULT_CAP) -> DataFrame:
    """All quotes priced at most ``cap`` with usable numbers."""
    return fit_rows(cap_label(quotes(spark, base_dir), cap), DEFAULT_SPEC)


def train_forest_bundle(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> ModelBundle:
    """Encoding and forest fitted on every capped, usable quote."""
    return train_bundle(forest_training_rows(spark, base_dir), DEFAULT_SPEC, seed)


def model_summary(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """One row: trees, deepest tree, vector width, training rows and R2 on them."""
    forest = bundle.forest
    metrics = regression_metrics(bundle.transform(rows), LABEL, PREDICTION)
    return metrics.select(
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(max_tree_depth(forest)).cast("int").alias("max_depth"),
        F.lit(feature_width(bundle.layout())).cast("int").alias("feature_width"),
        F.col("n").cast("bigint").alias("train_rows"),
        F.col("r2").alias("train_r2"),
    )


def forest_fit(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the default forest on capped quotes and describe it."""
    bundle = train_forest_bundle(spark, base_dir, seed)
    return model_summary(bundle, forest_training_rows(spark, base_dir))


def train_discovered_columns(spark: SparkSession, table: DataFrame, model_path: str, cap: float = DEFAULT_CAP,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on every text column that ``table`` has, so a further column needs no list of names.

    The column names are saved with the model. Returns them with the vector
    width, the training rows and R2 on them.
    """
    found = tuple(name for _, name in discover_categorical(table.schema))
    spec = FeatureSpec(categorical=found)
    rows = fit_rows(cap_label(table, cap), spec)
    record = T.StructType([T.StructField(f.name, f.dataType) for f in table.schema])
    bundle = train_bundle(rows, spec, seed, record)
    bundle.save(model_path)
    return model_summary(bundle, rows).select(
        F.array(*map(F.lit, bundle.spec.text_features())).alias("text_columns"), "feature_width", "train_rows", "train_r2")


def predict_messages(spark: SparkSession, base_dir: str, bundle: ModelBundle) -> DataFrame:
    """message_id, price and prediction for every accepted message."""
    return bundle.transform(accepted_messages(spark, base_dir)).select("message_id", LABEL, PREDICTION)


def forest_predict(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predicted price of each accepted message: the mean of the trees' outputs."""
    return predict_messages(spark, base_dir, train_forest_bundle(spark, base_dir, seed))


def prediction_preview(spark: SparkSession, base_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` accepted messages by message_id with prediction and label."""
    first = accepted_messages(spark, base_dir).orderBy("message_id").limit(rows)
    return train_forest_bundle(spark, base_dir).transform(first).select("message_id", PREDICTION, LABEL)


def forest_save_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Predictions of a forest saved, then loaded in a separate session."""
    bundle = train_forest_bundle(spark, base_dir)
    path = path or scratch_path(spark, "forest")
    bundle.forest.write().save(path)
    other = spark.newSession()
    loaded = RandomForestRegressionModel.load(path)
    encoded = bundle.encode(accepted_messages(other, base_dir))
    return loaded.transform(encoded).select("message_id", PREDICTION)


def model_bundle_save_load(spark: SparkSession, base_dir: str, path: str | None = None,
                           first_seed: int = DEFAULT_SEED, second_seed: int = DEFAULT_SEED + 1) -> DataFrame:
    """Save a bundle, overwrite it with a retrained one, and score from the reloaded bundle."""
    path = path or scratch_path(spark, "bundle")
    train_forest_bundle(spark, base_dir, first_seed).save(path)
    second = train_forest_bundle(spark, base_dir, second_seed)
    second.save(path, overwrite=True)
    loaded = ModelBundle.load(path)
    if loaded.spec != second.spec or loaded.record_schema != second.record_schema:
        raise RuntimeError("reloaded bundle does not carry the saved schema and column lists")
    return predict_messages(spark.newSession(), base_dir, loaded).select("message_id", PREDICTION)


def train_model(spark: SparkSession, train: DataFrame, model_path: str, seed: int = DEFAULT_SEED,
                overwrite: bool = False) -> tuple[ModelBundle, int, int]:
    """Fit and save a bundle; returns it with the usable and skipped row counts.

    The counts are also added to the table ``{model_path}-counts``.
    """
    usable = features_usable(DEFAULT_SPEC.numeric_features()) & F.col(LABEL).isNotNull() & ~F.isnan(F.col(LABEL))
    counts = train.agg(F.count(F.lit(1)).alias("total"),
                       F.sum(F.when(usable, 1).otherwise(0)).alias("usable")).first()
    total, used = int(counts["total"]), int(counts["usable"] or 0)
    bundle = train_bundle(train, DEFAULT_SPEC, seed)
    bundle.save(model_path, overwrite=overwrite)
    add_counts(spark, f"{model_path}-counts", used=used, skipped=total - used)
    return bundle, used, total - used


def train_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED,
              overwrite: bool = False) -> DataFrame:
    """Prepare (capped), fit encoding and forest on the training part, save them as one model."""
    out_dir = out_dir or scratch_path(spark, "train")
    parts = prepare_capped(spark, base_dir, f"{out_dir}/prepared", seed=seed)
    train = spark.read.parquet(parts["train"])
    bundle, used, skipped = train_model(spark, train, f"{out_dir}/model", seed, overwrite)
    summary = model_summary(bundle, fit_rows(train, DEFAULT_SPEC))
    return summary.select(
        "train_rows",
        F.lit(skipped).cast("bigint").alias("skipped_rows"),
        "feature_width",
        "num_trees",
        "train_r2",
    )


def evaluate_stored(spark: SparkSession, test: DataFrame, model_path: str, out_dir: str,
                    preview_rows: int = 20) -> DataFrame:
    """Score a stored test table with a saved model (loaded once); write metrics and a preview."""
    bundle = ModelBundle.load(model_path)
    scorable = features_usable(DEFAULT_SPEC.numeric_features())
    rejected = test.where(~scorable).count()
    scored = bundle.score(test, keep=["id", LABEL])
    metrics = regression_metrics(scored, LABEL, PREDICTION).select(
        "n", F.lit(rejected).cast("bigint").alias("rejected"), "r2", "rmse", "mae")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    scored.select(PREDICTION, LABEL).limit(preview_rows).write.mode("overwrite").parquet(f"{out_dir}/preview")
    return spark.read.parquet(f"{out_dir}/metrics")


def evaluate_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Prepare, train, then score the stored test part: n, rejected, R2, RMSE, MAE."""
    out_dir = out_dir or scratch_path(spark, "evaluate")
    parts = prepare_capped(spark, base_dir, f"{out_dir}/prepared", seed=seed)
    train = spark.read.parquet(parts["train"])
    train_model(spark, train, f"{out_dir}/model", seed)
    test = spark.read.parquet(parts["test"])
    return evaluate_stored(spark, test, f"{out_dir}/model", f"{out_dir}/report")


def holdout_evaluation_job(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                           seed: int = DEFAULT_SEED, cap: float = DEFAULT_CAP) -> DataFrame:
    """Cap, split, fit on the training rows, score the held-out rows: one metrics row."""
    bundle, scored = holdout_scores(spark, base_dir, test_share, seed, cap)
    return regression_metrics(scored, LABEL, PREDICTION).select(
        F.lit(bundle.train_rows).cast("bigint").alias("train_rows"),
        F.col("n").alias("test_rows"), "r2", "rmse", "mae")


def batch_score_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every stored quote with the trained model; unscorable rows go to a reject table."""
    out_dir = out_dir or scratch_path(spark, "batch-score")
    parts = prepare_capped(spark, base_dir, f"{out_dir}/prepared", seed=seed)
    train_model(spark, spark.read.parquet(parts["train"]), f"{out_dir}/model", seed)
    return score_table(spark, quotes(spark, base_dir), f"{out_dir}/model", out_dir)


def score_table(spark: SparkSession, table: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Write predictions (id, price, prediction) and rejects (id, reason), replacing earlier output."""
    bundle = ModelBundle.load(model_path)
    rows = cast_label(table)
    bundle.score(rows, keep=["id", LABEL]).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    (validate_records(rows).where(~F.col("scorable")).select("id", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/rejects"))
    return spark.read.parquet(f"{out_dir}/predictions")


def holdout_scores(spark: SparkSession, base_dir: str, test_share: float = DEFAULT_TEST_SHARE,
                   seed: int = DEFAULT_SEED, cap: float = DEFAULT_CAP, keep: list[str] | None = None):
    """The holdout flow's bundle and its scored test rows (``keep`` columns, label, prediction)."""
    capped = cast_label(cap_label(quotes(spark, base_dir), cap))
    flagged = split_flag(capped, test_share, seed)
    bundle = train_bundle(flagged.where(~F.col("is_test")), DEFAULT_SPEC, seed)
    scored = bundle.score(flagged.where(F.col("is_test")), keep=[*(keep or []), LABEL])
    return bundle, scored


def route_error_report(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out n, R2, RMSE and MAE per route (source_city, destination_city).

    Shows which routes the model prices badly; the grouped aggregation is
    combined map-side, so a busy route does not concentrate rows in one task.
    """
    _, scored = holdout_scores(spark, base_dir, seed=seed, keep=["source_city", "destination_city"])
    return regression_metrics(scored, LABEL, PREDICTION, by=["source_city", "destination_city"])


def forest_feature_importance(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of each feature the forest splits on: block, label (text) and importance.

    Only features used in some split have non-zero importance, so the table has
    at most one row per split node of the forest, whatever the vector width.
    """
    bundle = train_forest_bundle(spark, base_dir, seed)
    importances = bundle.forest.featureImportances
    if isinstance(importances, DenseVector):
        nonzero = importances.toArray().nonzero()[0]
        importances = SparseVector(importances.size, nonzero.tolist(), importances.toArray()[nonzero].tolist())
    layout = bundle.layout()
    offsets = [b.offset for b in layout]
    labels = labels_by_column(bundle.encoding)
    rows = []
    for position, value in zip(importances.indices.tolist(), importances.values.tolist()):
        if value == 0.0:
            continue
        block = layout[bisect.bisect_right(offsets, position) - 1]
        slot = position - block.offset
        names = labels.get(block.name, [])
        rows.append((block.name, names[slot] if slot < len(names) else None, position, float(value)))
    return spark.createDataFrame(rows, "block string, label string, position int, importance double")
