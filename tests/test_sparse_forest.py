"""The forest that learns from non-zero entries, compared with a plain search for the best split."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from farelens.operators import entry_blocks, sparse_forest
from farelens.operators.sparse_forest import SparseForestRegressor


def _grow(rows, depth):
    """Nested splits (feature, threshold, left, right) and leaf means of the best tree by squared error."""
    mean = sum(y for _, y in rows) / len(rows)
    best = None
    for f in range(len(rows[0][0])) if depth else ():
        values = sorted({x[f] for x, _ in rows})
        for threshold in [0.5] if {*values} <= {0.0, 1.0} and f < 4 else values[:-1]:
            sides = [[y for x, y in rows if (x[f] > threshold) == right] for right in (False, True)]
            if all(sides):
                error = sum(sum((y - sum(side) / len(side)) ** 2 for y in side) for side in sides)
                if best is None or error < best[0] - 1e-9:
                    best = error, f, threshold
    if best is None or best[0] >= sum((y - mean) ** 2 for _, y in rows) - 1e-9:
        return mean
    _, f, threshold = best
    return f, threshold, *(_grow([r for r in rows if (r[0][f] > threshold) == right], depth - 1) for right in (False, True))


def _predict(tree, x):
    while isinstance(tree, tuple):
        tree = tree[3] if x[tree[0]] > tree[1] else tree[2]
    return tree


@pytest.mark.parametrize("dense", [False, True])
def test_tree_has_the_best_splits(spark, dense):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        kind, number = rng.randrange(4), rng.randrange(12) / 4
        x = [float(kind == k) for k in range(4)] + [number]
        rows.append((x, round(100 * kind * (number > 1) + 7 * number + rng.random(), 3)))
    vectors = [(Vectors.dense(x) if dense else Vectors.sparse(5, [(k, v) for k, v in enumerate(x) if v]), y) for x, y in rows]
    forest = SparseForestRegressor(labelCol="price", numTrees=1, maxDepth=3, bootstrap=False, seed=3)
    model = forest.fit(spark.createDataFrame(vectors, ["features", "price"]))
    tree = _grow(rows, 3)
    for x, _ in rows:
        assert model.predict(Vectors.dense(x)) == pytest.approx(_predict(tree, x))
    assert model.numFeatures == 5 and sum(model.featureImportances.toArray()) == pytest.approx(1)


def test_single_leaves_and_refused_settings(spark):
    same = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0}), 4.0)] * 5, ["features", "price"])
    assert SparseForestRegressor(labelCol="price", numTrees=2, seed=1).fit(same).predict(Vectors.sparse(3, {1: 1.0})) == 4
    with pytest.raises(ValueError):
        SparseForestRegressor(labelCol="price", featureSubsetStrategy="sqrt").fit(same)
    with pytest.raises(ValueError):
        SparseForestRegressor(labelCol="price").fit(same.limit(0))


def test_blocks_hold_every_entry(monkeypatch):
    rng = random.Random(8)
    rows = [[rng.choice([0.0, 0.0, 1.0, 2.5]) for _ in range(6)] for _ in range(50)]
    batches = [pa.RecordBatch.from_pydict({
        "size": pa.array([6] * 10, "int32"), "places": pa.array([[*range(6)]] * 10, pa.list_(pa.int32())),
        "entries": pa.array(rows[k:k + 10]), "label": pa.array([float(k)] * 10)}) for k in range(0, 50, 10)]
    monkeypatch.setattr(entry_blocks, "BLOCK_ROWS", 20)
    blocks = list(entry_blocks.read_blocks(entry_blocks.to_blocks(iter(batches))))
    assert [len(b.labels) for b in blocks] == [20, 20, 10]
    assert np.array_equal(np.concatenate([np.stack([b.values_of(f) for f in range(7)], 1) for b in blocks]), [[*r, 0] for r in rows])
    assert [*np.concatenate([b.labels for b in blocks])] == [float(k // 10 * 10) for k in range(50)]


@pytest.mark.parametrize("most_cells", [0, 10**6])
def test_label_sums_of_nodes(monkeypatch, most_cells):
    """Three rows with one flag each: full and nearly empty tables of nodes and features give the same sums."""
    monkeypatch.setattr(sparse_forest, "MOST_CELLS", most_cells - 10**3)
    batch = pa.RecordBatch.from_pydict({"size": pa.array([9] * 3, "int32"), "places": pa.array([[2], [5], [5]], pa.list_(pa.int32())),
                                        "entries": pa.array([[1.0]] * 3), "label": pa.array([3.0, 4.0, 5.0])})
    block = next(entry_blocks.read_blocks(entry_blocks.to_blocks(iter([batch]))))
    found = sparse_forest.label_sums(block, [sparse_forest.Tree()], [[0]], np.array([[1.0, 2.0, 0.0]]), {}, lambda f, t: np.ones((1, len(f)), bool), 2, 18)
    sums = {int(key): [*column] for _, keys, columns in found for key, column in zip(keys, columns.T, strict=True)}
    assert sums == {18: [3, 11, 41], 4: [1, 3, 9], 10: [2, 8, 32]}
