"""Feature encoding: frequency-ranked string index, one-hot, min-max scaling.

The encoding is a stock Spark ML pipeline, learned from training rows only:

* one ``StringIndexer`` over all text columns: labels ranked by count
  descending, ties by label in code point order; null and unseen values map
  to index ``k`` (``handleInvalid="keep"``);
* one ``OneHotEncoder``: ``k + 1`` slots per column, exactly one set, the last
  slot shared by null and unseen values;
* ``VectorAssembler`` + ``MinMaxScaler`` for the numeric features:
  ``(x - min) / (max - min)``, not clipped, 0.5 for a constant column;
* a final ``VectorAssembler``: the one-hot blocks in column order, then the
  scaled numbers.

Reporting helpers express the same encoding as tables: label counts and
ranks, the block layout and the non-zero vector entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    MinMaxScalerModel,
    OneHotEncoder,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.rows import rank_within
from farelens.operators.prepare import features_usable, label_usable
from farelens.schema import DEFAULT_SPEC, FeatureSpec

INDEX_SUFFIX = "_index"
ENCODED_SUFFIX = "_encoded"
NUMERIC_VECTOR = "numerical_features"
SCALED_VECTOR = "numerical_features_scaled"
FEATURES = "features"


def discover_categorical(schema: T.StructType, exclude: tuple[str, ...] = ()) -> list[tuple[int, str]]:
    """Text columns of a table, in table order, with their 0-based positions.

    Only the schema is read; no Spark job runs.
    """
    return [
        (i, f.name)
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)) and f.name not in exclude
    ]


def fit_rows(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows an encoding or model may learn from: label and numeric features usable."""
    return df.where(label_usable(spec.label) & features_usable(spec.numeric_features()))


def encoding_stages(spec: FeatureSpec = DEFAULT_SPEC) -> list:
    text = spec.text_features()
    numeric = spec.numeric_features()
    indexed = [c + INDEX_SUFFIX for c in text]
    encoded = [c + ENCODED_SUFFIX for c in text]
    stages = []
    if text:
        stages += [
            StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
        ]
    if numeric:
        stages += [
            VectorAssembler(inputCols=numeric, outputCol=NUMERIC_VECTOR),
            MinMaxScaler(inputCol=NUMERIC_VECTOR, outputCol=SCALED_VECTOR, min=0.0, max=1.0),
        ]
    stages.append(VectorAssembler(inputCols=encoded + ([SCALED_VECTOR] if numeric else []), outputCol=FEATURES))
    return stages


def fit_encoding(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> PipelineModel:
    """Learn the encoding from the usable rows of ``train`` only."""
    return Pipeline(stages=encoding_stages(spec)).fit(fit_rows(train, spec))


def _stage(model: PipelineModel, kind):
    for s in model.stages:
        if isinstance(s, kind):
            return s
        if isinstance(s, PipelineModel):
            found = _stage(s, kind)
            if found is not None:
                return found
    return None


def labels_by_column(model: PipelineModel) -> dict[str, list[str]]:
    """The fitted labels of each text column, in index order."""
    indexer: StringIndexerModel = _stage(model, StringIndexerModel)
    if indexer is None:
        return {}
    return {c: list(labels) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray)}


@dataclass(frozen=True)
class Block:
    name: str
    offset: int
    width: int
    min_value: float | None
    max_value: float | None


def encoding_layout(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> list[Block]:
    """The feature vector's blocks in order: one-hot blocks, then one slot per number."""
    scaler: MinMaxScalerModel = _stage(model, MinMaxScalerModel)
    labels = labels_by_column(model)
    blocks: list[Block] = []
    offset = 0
    for c in spec.text_features():
        width = len(labels[c]) + 1
        blocks.append(Block(c, offset, width, None, None))
        offset += width
    if scaler is None:
        return blocks
    lo = scaler.originalMin.toArray()
    hi = scaler.originalMax.toArray()
    for i, c in enumerate(spec.numeric_features()):
        blocks.append(Block(c, offset, 1, float(lo[i]), float(hi[i])))
        offset += 1
    return blocks


def feature_width(layout: list[Block]) -> int:
    last = layout[-1]
    return last.offset + last.width


def layout_frame(spark: SparkSession, layout: list[Block]) -> DataFrame:
    """The layout as a table: block, offset, width, min_value, max_value."""
    schema = "block string, offset int, width int, min_value double, max_value double"
    return spark.createDataFrame([(b.name, b.offset, b.width, b.min_value, b.max_value) for b in layout], schema)


def label_frequencies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column and non-null value: ``n``, the rows holding it.

    Counting is a map-side combined aggregation, so a hot value costs one
    partial row per task.
    """
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
                            for c in columns])).alias("p")
    ).select("p.column_name", "p.label")
    return pairs.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))


def label_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column and non-null value: ``n`` and its rank ``idx``.

    Ranks follow the indexer's rule: count descending, then label in code
    point order; they are computed without gathering a column's labels into
    one task.
    """
    ranked = rank_within(label_frequencies(rows, columns), "column_name",
                         [F.col("n").desc(), F.col("label").asc()], "idx")
    return ranked.withColumn("idx", F.col("idx").cast("double"))


def scaled_value(x, block: Block):
    """``(x - min) / (max - min)`` by the block's training range; 0.5 for a constant column.

    This is the scaler's formula, evaluated directly so reported values are
    exactly the formula's (the scaler multiplies by a precomputed reciprocal,
    which can differ in the last bit).
    """
    lo, hi = block.min_value, block.max_value
    if hi == lo:
        return F.lit(0.5)
    return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)


def number_ranges(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, offset: int = 0) -> list[Block]:
    """The blocks of the numeric features with their range over ``rows``, from one aggregation."""
    names = spec.numeric_features()
    ends = rows.agg(*(end(F.col(c).cast("double")) for c in names for end in (F.min, F.max))).first()
    return [Block(c, offset + i, 1, ends[2 * i], ends[2 * i + 1]) for i, c in enumerate(names)]


def table_layout(rows: DataFrame, ranks: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[Block]:
    """The blocks of the encoding that ``rows`` give, from the ``label_counts`` of these rows."""
    labels = {r.column_name: r["count"] for r in ranks.groupBy("column_name").count().collect()}
    blocks, offset = [], 0
    for c in spec.text_features():
        blocks.append(Block(c, offset, labels.get(c, 0) + 1, None, None))
        offset += blocks[-1].width
    return blocks + number_ranges(rows, spec, offset)


def ranked_entries(df: DataFrame, ranks: DataFrame, layout: list[Block], keys: list[str]) -> DataFrame:
    """``keys``, ``column_name``, ``width``, ``slot``, ``position`` and ``value`` of each block's entry in each row's vector.

    Labels find their slot by a join, so no vocabulary passes the driver. Pass
    ``ranks`` as a stored table: its size is then known, and Spark sends it to
    every task only if it is small.
    """
    cells = F.array(*(
        F.struct(
            F.lit(b.name).alias("column_name"), F.lit(b.offset).alias("offset"), F.lit(b.width).alias("width"),
            (F.col(b.name) if b.min_value is None else F.lit(None)).cast("string").alias("label"),
            (F.lit(1.0) if b.min_value is None else scaled_value(F.col(b.name), b)).alias("value"),
        ) for b in layout))
    slots = ranks.select("column_name", "label", F.col("idx").cast("int").alias("rank"))
    found = df.select(*keys, F.inline(cells)).join(slots, ["column_name", "label"], "left")
    found = found.withColumn("slot", F.coalesce("rank", F.col("width") - 1))
    return found.select(*keys, "column_name", "width", "slot", (F.col("offset") + F.col("slot")).alias("position"), "value")


def vector_entries(encoded: DataFrame, layout: list[Block], spec: FeatureSpec = DEFAULT_SPEC,
                   keys: list[str] | None = None) -> DataFrame:
    """Non-zero entries of each row's feature vector: ``keys``, position, value.

    Positions come from the indexer output and the block offsets, which is how
    the final assembler lays out the vector; zero entries are left out.
    """
    keys = list(keys or ["id"])
    by_name = {b.name: b for b in layout}
    entries = [
        F.struct((F.lit(by_name[c].offset) + F.col(c + INDEX_SUFFIX).cast("int")).alias("position"),
                 F.lit(1.0).alias("value"))
        for c in spec.text_features()
    ]
    entries += [
        F.struct(F.lit(by_name[c].offset).alias("position"), scaled_value(F.col(c), by_name[c]).alias("value"))
        for c in spec.numeric_features()
    ]
    return (
        encoded.select(*keys, F.inline(F.array(*entries)))
        .where(F.col("value") != 0.0)
    )
