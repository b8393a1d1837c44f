"""The price model: record schema, feature encoding and random forest as one unit.

A ``ModelBundle`` is a single ``PipelineModel`` whose first stage records the
input schema and column roles, followed by the encoding stages and the
forest. It is saved and replaced as one directory, so a scoring job can never
pair a new forest with old vocabularies.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.features import FEATURES, encoding_layout, encoding_stages, fit_rows
from farelens.operators.prepare import DEFAULT_SEED, features_usable
from farelens.operators.sparse_forest import SparseForestRegressor
from farelens.operators.versions import newest_version, save_version
from farelens.operators.whole_columns import TreeNodes, encoded_blocks, fitted_trees, forest_prediction
from farelens.schema import DEFAULT_SPEC, MESSAGE_RECORD_SCHEMA, FeatureSpec

PREDICTION = "prediction"

# The forest the application has always used: Spark ML's regression defaults.
FOREST_DEFAULTS = {
    "numTrees": 20,
    "maxDepth": 5,
    "maxBins": 32,
    "impurity": "variance",
    "subsamplingRate": 1.0,
    "bootstrap": True,
    "featureSubsetStrategy": "onethird",
    "minInstancesPerNode": 1,
}


# Layout of the training rows: partitions at least, and rows in each at most, about.
MIN_TRAIN_PARTITIONS = 16
PARTITION_ROWS = 200_000


class RecordSchemaStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """First stage of a bundle: holds the record schema and column roles.

    At transform time it casts the feature and label columns to their
    declared types, so stored tables and decoded messages encode alike.
    """

    schemaJson = Param(Params._dummy(), "schemaJson", "record schema as JSON", TypeConverters.toString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "text features", TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric features", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, schemaJson=None, categoricalCols=None, numericCols=None, labelCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def record_schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.getOrDefault(self.schemaJson)))

    def spec(self) -> FeatureSpec:
        return FeatureSpec(
            tuple(self.getOrDefault(self.categoricalCols)),
            tuple(self.getOrDefault(self.numericCols)),
            self.getOrDefault(self.labelCol),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.spec()
        declared = {f.name: f.dataType for f in self.record_schema().fields}
        wanted = [*spec.categorical, *spec.numeric]
        if spec.label in dataset.columns:
            wanted.append(spec.label)
        casts = {c: F.col(c).cast(declared.get(c, T.DoubleType())) for c in wanted}
        return dataset.withColumns(casts)


def forest(spec: FeatureSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED, **params) -> SparseForestRegressor:
    settings = {**FOREST_DEFAULTS, **params}
    return SparseForestRegressor(featuresCol=FEATURES, labelCol=spec.label, predictionCol=PREDICTION,
                                 seed=int(seed), **settings)


class ModelBundle:
    """A fitted schema + encoding + forest pipeline."""

    def __init__(self, pipeline: PipelineModel, train_rows: int | None = None):
        self.pipeline = pipeline
        self.train_rows = train_rows

    @property
    def schema_stage(self) -> RecordSchemaStage:
        return self.pipeline.stages[0]

    @property
    def spec(self) -> FeatureSpec:
        return self.schema_stage.spec()

    @property
    def record_schema(self) -> T.StructType:
        return self.schema_stage.record_schema()

    @property
    def forest(self) -> RandomForestRegressionModel:
        return self.pipeline.stages[-1]

    @cached_property
    def trees(self) -> list[TreeNodes]:
        return fitted_trees(SparkSession.active(), self.forest)

    @property
    def encoding(self) -> PipelineModel:
        return PipelineModel(stages=self.pipeline.stages[:-1])

    def layout(self):
        return encoding_layout(self.encoding, self.spec)

    def encode(self, df: DataFrame) -> DataFrame:
        return self.encoding.transform(df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction`` (and the encoding's columns) to scorable rows."""
        if not isinstance(self.forest, RandomForestRegressionModel):
            return self.pipeline.transform(df)
        return self.encode(df).withColumn(PREDICTION, forest_prediction(self.encoding, self.trees, self.spec))

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``prediction`` for rows whose numeric features are usable."""
        scorable = df.where(features_usable(self.spec.numeric_features()))
        return self.transform(scorable).select(*keep, PREDICTION)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save as a new version under ``path``; an existing model is replaced only with ``overwrite``."""
        save_version(SparkSession.active(), path, self.pipeline.write().save, overwrite)

    @staticmethod
    def load(path: str) -> "ModelBundle":
        """The newest whole version under ``path``."""
        return ModelBundle(PipelineModel.load(newest_version(SparkSession.active(), path)))


def layout_columns(usable: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """The columns that decide where a training row lies.

    Bagging draws by partition and position, so the layout follows the rows
    alone and never the cluster. The id spreads quotes that are equal in all else.
    """
    return [*spec.text_features(), *spec.numeric_features(), spec.label, *(c for c in ("id",) if c in usable.columns)]


def partitions_for(rows: int) -> int:
    return max(MIN_TRAIN_PARTITIONS, -(-rows // PARTITION_ROWS))


def training_layout(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, int]:
    """The usable rows of ``train``, laid out for fitting, and their number."""
    usable = fit_rows(train, spec)
    n, order = usable.count(), layout_columns(usable, spec)
    laid_out = usable.select(*order).repartition(partitions_for(n), *order).sortWithinPartitions(*order)
    return laid_out.select(*spec.text_features(), *spec.numeric_features(), spec.label), n


def training_blocks(train: DataFrame, encoding: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, int]:
    """The usable rows of ``train``, encoded for a forest in the order of ``training_layout``, and their number."""
    usable = fit_rows(train, spec)
    n, order = usable.count(), layout_columns(usable, spec)
    return encoded_blocks(usable.select(*order), partitions_for(n), order, encoding, spec), n


def bundle_encoding(spec: FeatureSpec = DEFAULT_SPEC, record: T.StructType = MESSAGE_RECORD_SCHEMA) -> list:
    """The stages of a bundle before its regression: record schema, then feature encoding."""
    schema_stage = RecordSchemaStage(
        schemaJson=json.dumps(record.jsonValue()),
        categoricalCols=list(spec.text_features()),
        numericCols=list(spec.numeric_features()),
        labelCol=spec.label,
    )
    return [schema_stage, *encoding_stages(spec)]


def train_bundle(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED,
                 record: T.StructType = MESSAGE_RECORD_SCHEMA, regression: Estimator | None = None,
                 **forest_params) -> ModelBundle:
    """Fit encoding and forest (or another ``regression``) on the usable rows of ``train``.

    A forest learns from blocks of encoded columns, which are kept for the
    passes of its levels; other regressions get a vector for each row.
    """
    regression = regression or forest(spec, seed, **forest_params)
    if not isinstance(regression, SparseForestRegressor):
        rows, n = training_layout(train, spec)
        rows.persist()
        try:
            return ModelBundle(Pipeline(stages=[*bundle_encoding(spec, record), regression]).fit(rows), train_rows=n)
        finally:
            rows.unpersist()
    encoding = Pipeline(stages=bundle_encoding(spec, record)).fit(fit_rows(train, spec))
    blocks, n = training_blocks(train, encoding, spec)
    blocks.persist()
    try:
        return ModelBundle(PipelineModel(stages=[*encoding.stages, regression.fit(blocks)]), train_rows=n)
    finally:
        blocks.unpersist()


def fit_forest(encoded: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, seed: int = DEFAULT_SEED,
               **params) -> RandomForestRegressionModel:
    """Fit a forest on already encoded rows (``features`` and the label)."""
    return forest(spec, seed, **params).fit(encoded)


def max_tree_depth(model: RandomForestRegressionModel) -> int:
    return max(t.depth for t in model.trees)
