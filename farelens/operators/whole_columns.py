"""The feature encoding and the forest applied to whole columns instead of row by row.

The results are those of the fitted Spark ML stages, value for value. Looking
up a column of labels or testing a split for many rows at once takes a small
part of the time that building a vector for each row does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.entry_blocks import BLOCK_SCHEMA, gathered, stored_block
from farelens.operators.features import Block, encoding_layout, feature_width, labels_by_column
from farelens.operators.sparse_forest import reached_leaves
from farelens.schema import FeatureSpec
from farelens.session import scratch_path


@dataclass(frozen=True)
class TreeNodes:
    """A fitted tree, an entry for each node; node 0 is the root and a leaf's ``feature`` is -1."""

    mean: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


def fitted_trees(spark: SparkSession, forest: RandomForestRegressionModel) -> list[TreeNodes]:
    """The nodes of each tree, read from a stored copy of the forest."""
    path = scratch_path(spark, "forest-nodes")
    forest.save(path)
    split = F.col("nodeData.split")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", split["featureIndex"].alias("feature"),
        F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)).alias("threshold"))
    trees: dict[int, list] = {}
    for tree, *node in sorted(nodes.collect()):
        trees.setdefault(tree, []).append(node[1:])
    return [TreeNodes(*map(np.array, zip(*tree, strict=True))) for tree in trees.values()]


def scaled_numbers(values: pa.Array, block: Block) -> np.ndarray:
    """A number feature as the fitted scaler gives it; missing numbers are refused."""
    x = values.to_numpy(zero_copy_only=False).astype("float64", copy=False)
    if np.isnan(x).any():
        raise ValueError(f"{block.name} has missing numbers")
    span = block.max_value - block.min_value
    return (x - block.min_value) * (1 / span) if span else np.full(len(x), 0.5)


def feature_columns(spec: FeatureSpec) -> list[Column]:
    return [*(F.col(c).cast("string").alias(c) for c in spec.text_features()), *(F.col(c).cast("double").alias(c) for c in spec.numeric_features())]


def encoded_blocks(rows: DataFrame, parts: int, order: list[str], encoding: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """The feature vectors and labels of ``rows`` as the blocks that the forest learns from.

    The rows are dealt over ``parts`` partitions by the hash of the columns
    ``order`` and sorted by them. Labels travel as their ranks, several packed
    into one number: moving and comparing text would take most of the time.
    """
    layout = encoding_layout(encoding, spec)
    size, labels = feature_width(layout), {c: pa.array(known, "string") for c, known in labels_by_column(encoding).items()}
    ranked = {c: pc.sort_indices(known) for c, known in labels.items()}
    packs: list[list[str]] = [[]]
    for c in labels:
        if prod(len(labels[o]) + 1 for o in [*packs[-1], c]) >= 2**63:
            packs.append([])
        packs[-1].append(c)
    numbers, further = spec.numeric_features(), [c for c in order if c not in {*spec.text_features(), *spec.numeric_features(), spec.label}]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            packed = []
            for columns in packs:
                key = np.zeros(batch.num_rows, "int64")
                for c in columns:  # rank 0: no label, which sorts first
                    column = batch.column(c)
                    rank = pc.fill_null(pc.index_in(column, labels[c].take(ranked[c]).cast(column.type), skip_nulls=True), -1)
                    key = key * (len(labels[c]) + 1) + rank.to_numpy(zero_copy_only=False) + 1
                packed.append(pa.array(key))
            yield pa.RecordBatch.from_arrays([*packed, *(batch.column(c) for c in rest)], names=[*keys, *rest])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            place, places, others, values = {}, [], [], []
            for name, columns in zip(keys, packs, strict=True):
                key = batch.column(name).to_numpy()
                for c in reversed(columns):
                    key, rank = np.divmod(key, len(labels[c]) + 1)
                    place[c] = np.append(len(labels[c]), ranked[c].to_numpy())[rank]
            for block in layout:
                if block.min_value is None:
                    places.append(place[block.name] + block.offset)
                    continue
                number = scaled_numbers(batch.column(block.name), block)
                if np.isin(number, (0, 1)).all():
                    places.append(np.where(number == 1, block.offset, -1))
                else:
                    others.append(block.offset)
                    values.append(number)
            n = batch.num_rows
            yield stored_block(size, np.array(places).reshape(-1, n), others, np.array(values, "float64").reshape(-1, n),
                               batch.column("label").to_numpy())

    keys, rest = [f"labels_{k}" for k in range(len(packs))], [*numbers, "label", *further, "part"]
    typed = encoding.stages[0].transform(rows.withColumn("part", F.pmod(F.hash(*order), F.lit(parts))))
    typed = typed.select(*feature_columns(spec), F.col(spec.label).cast("double").alias("label"), *further, "part")
    schema = T.StructType([*(T.StructField(k, T.LongType()) for k in keys), *(typed.schema[c] for c in rest)])
    dealt = typed.mapInArrow(pack, schema).repartitionById(parts, F.col("part"))
    return dealt.sortWithinPartitions(*keys, *numbers, "label", *further).select(*keys, *numbers, "label").mapInArrow(encode, BLOCK_SCHEMA)


def forest_prediction(encoding: PipelineModel, trees: list[TreeNodes], spec: FeatureSpec) -> Column:
    """The mean of the trees' outputs for each row, from the columns that ``encoding`` starts from."""
    used = np.unique(np.concatenate([t.feature[t.feature >= 0] for t in trees]))
    layout, known, tests = encoding_layout(encoding, spec), labels_by_column(encoding), []
    for k, block in enumerate(layout):
        places = [int(f) for f in used if block.offset <= f < block.offset + block.width]
        if places and block.min_value is not None:
            tests.append((k, block, places, None))
        elif places:
            labels = known[block.name]
            # Only the labels that a split asks for are looked up, unless one asks for unknown labels.
            asked = labels if places[-1] == block.offset + len(labels) else [labels[f - block.offset] for f in places]
            tests.append((k, block, places, pa.array(asked, "string")))
    numbers = {k: block for k, block in enumerate(layout) if block.min_value is not None}

    def predict(*columns: pa.Array) -> pa.Array:
        n = len(columns[0])
        scaled = {k: scaled_numbers(columns[k], block) for k, block in numbers.items()}
        features, found = {}, {}
        for k, block, places, labels in tests:
            if labels is None:
                features[places[0]] = scaled[k]
                continue
            place = pc.fill_null(pc.index_in(columns[k], labels.cast(columns[k].type), skip_nulls=True), len(labels)).to_numpy(zero_copy_only=False)
            whole = len(labels) == block.width - 1
            features |= {f: place == (f - block.offset if whole else i) for i, f in enumerate(places)}

        def goes_right(feature: int, threshold: float) -> np.ndarray:
            if (feature, threshold) not in found:
                value = features[feature]
                found[feature, threshold] = value if value.dtype == bool and 0 <= threshold < 1 else value > threshold
            return found[feature, threshold]

        total = np.zeros(n)
        for tree in trees:
            total += tree.mean[reached_leaves(tree.feature, tree.threshold, tree.left, tree.right, goes_right, n)]
        return pa.array(total / len(trees))

    return F.arrow_udf(predict, "double")(*feature_columns(spec))
