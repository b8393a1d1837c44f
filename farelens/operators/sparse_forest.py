"""A random forest that learns from the non-zero entries of its feature vectors.

Spark ML's tree learner keeps every training row as an array as wide as the
feature vector. One-hot vectors are wide and nearly empty, so here a row takes
only what its entries take, in blocks of many rows. Trees grow level by level:
each task adds up the labels behind each entry, one aggregation combines them,
and the best split of each node comes back to the driver. The result is an ordinary Spark ML model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from math import ceil, gcd, prod

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.entry_blocks import BLOCK_SCHEMA, EntryBlock, apart, read_blocks, to_blocks
from farelens.session import scratch_path

BLOCK_COLUMNS = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
STAT_SCHEMA = "tree int, node long, slot long, n double, s double, q double"
#: Features with other values than 0 and 1; their split points are kept for every tree.
MOST_NUMBERS = 1_000
#: Places of a table of nodes and features that are always counted directly, however few rows a block has.
MOST_CELLS = 1_000_000
#: Share of the features that each node tries.
FEATURE_SHARES = {"all": 1.0, "onethird": 1 / 3}


@dataclass
class Tree:
    """The nodes of a tree in the order they were made; ``feature`` is -1 for a leaf."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    sums: list[tuple[float, float, float]] = field(default_factory=list)

    def add(self, sums: tuple[float, float, float]) -> int:
        for column, value in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1), (self.gain, -1.0), (self.sums, sums)):
            column.append(value)
        return len(self.feature) - 1

    def split(self, node: int, feature: int, threshold: float, gain: float, left: tuple, right: tuple) -> list[int]:
        """Turn a leaf into a split; gives its two new leaves."""
        self.feature[node], self.threshold[node], self.gain[node] = feature, threshold, gain
        self.left[node] = self.add(left)
        return [self.left[node], self.add(right)]

    def reached(self, block: EntryBlock, splits: dict[int, np.ndarray]) -> np.ndarray:
        """The leaf of each row of ``block``; ``splits`` has the features that hold other values than 0 and 1."""

        def goes_right(feature: int, threshold: float) -> np.ndarray:
            return block.values_of(feature) > threshold if feature in splits else block.has_flag(feature)

        return reached_leaves(self.feature, self.threshold, self.left, [k + 1 for k in self.left], goes_right, len(block.labels))


def reached_leaves(feature: Sequence[int], threshold: Sequence[float], left: Sequence[int], right: Sequence[int],
                   goes_right: Callable[[int, float], np.ndarray], rows: int) -> np.ndarray:
    """The leaf that each of ``rows`` rows reaches in a tree whose nodes come after their parents; a leaf's ``feature`` is -1."""
    kind = np.dtype("int16" if len(feature) < 2**15 else "int32")
    at = np.zeros(rows, kind)
    for node in range(len(feature)):
        if feature[node] >= 0:
            here = at == node
            there = here & goes_right(int(feature[node]), float(threshold[node]))
            at += here * kind.type(left[node] - node)
            at += there * kind.type(right[node] - left[node])
    return at


def vector_parts(features: str) -> list[Column]:
    """``size``, ``places`` and ``entries`` of a vector column, for sparse and dense vectors alike."""
    v = F.unwrap_udt(features)
    dense = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    return [F.coalesce(v["size"], F.size(v["values"])).alias("size"), F.coalesce(v["indices"], dense).alias("places"), v["values"].alias("entries")]


def number_splits(blocks: DataFrame, bins: int) -> dict[int, np.ndarray]:
    """The features that hold other values than 0 and 1, each with up to ``bins - 1`` split points at even shares of the rows."""

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield pa.RecordBatch.from_pydict({"feature": block.others})

    found = sorted(f for (f,) in blocks.mapInArrow(others, "feature int").distinct().limit(MOST_NUMBERS + 1).collect())
    if len(found) > MOST_NUMBERS:
        raise ValueError(f"over {MOST_NUMBERS} features hold other values than 0 and 1")
    if not found:
        return {}

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield pa.RecordBatch.from_pydict({str(f): block.values_of(f) for f in found})

    shares = [k / bins for k in range(1, bins)]
    numbers = blocks.mapInArrow(values, ", ".join(f"`{f}` double" for f in found))
    points = numbers.agg(*(F.percentile_approx(str(f), shares, 10_000) for f in found), *(F.max(str(f)) for f in found)).first()
    return {f: np.unique([p for p in points[k] if p < points[k + len(found)]]) for k, f in enumerate(found)}


@cache
def node_order(seed: int, tree: int, node: int, width: int) -> tuple[int, int]:
    """Shift and factor that put the features in another order for each node."""
    rng = np.random.default_rng([seed, tree, node])
    shift, factor = int(rng.integers(width)), int(rng.integers(1, width + 1))
    while gcd(factor, width) > 1:
        factor = factor % width + 1
    return shift, factor


def chosen_features(features: np.ndarray, nodes: list[int], tree: int, share: float, width: int, seed: int) -> np.ndarray:
    """Whether each node (row) tries each feature (column): for every node another ``share`` of all features."""
    if share == 1 or not nodes:
        return np.ones((len(nodes), len(features)), bool)
    shift, factor = np.array([node_order(seed, tree, node, width) for node in nodes], "int64").T[:, :, None]
    return (features.astype("int64") * factor + shift) % width < ceil(share * width)


def label_sums(block: EntryBlock, trees: list[Tree], nodes: list[list[int]], bags: np.ndarray, splits: dict[int, np.ndarray],
               tried: Callable[[np.ndarray, int], np.ndarray], bins: int, every: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Tree, keys and label sums (``n``, ``s``, ``q``) of the open ``nodes`` over a block; a key is ``node * (every + 1) + slot``."""
    # Each column has a place for every row: the flag that is set there, or the bin of a number.
    columns = [(first, last - first + 1, column, None) for column, (first, last) in zip(block.places, block.ranges, strict=True)]
    columns += [(0, len(points) + 1, np.searchsorted(points, block.values_of(f)), f) for f, points in splits.items()]
    columns.sort(key=lambda column: -column[1])
    joint_keys = cache(lambda group: joint_places([columns[k] for k in group]))
    for t, tree in enumerate(trees):
        if not nodes[t]:
            continue
        # Rows in a closed node count for one further node, which is left out.
        opened = np.array(nodes[t], "int64")
        number = np.full(max(1, len(tree.feature)), len(opened))
        number[opened] = np.arange(len(opened))
        leaf = number[tree.reached(block, splits)]
        weighted = bags[t], bags[t] * block.labels, bags[t] * block.labels * block.labels
        total = np.stack([np.bincount(leaf, w, len(opened))[:len(opened)] for w in weighted])
        there = np.flatnonzero(total[0])
        yield t, opened[there] * (every + 1) + every, total[:, there]
        for group in joint_groups([width for _, width, _, _ in columns], len(leaf) // (16 * len(opened))):
            widths = [columns[k][1] for k in group]
            width = prod(widths)
            cells, keys = len(opened) * width, leaf * width + joint_keys(group)
            if cells > len(keys) + MOST_CELLS:  # most cells would stay empty
                used, keys = np.unique(keys, return_inverse=True)
                found = np.stack([np.bincount(keys, w, len(used)) for w in weighted])
                inside = used < cells
                sums = [(*np.divmod(used[inside], width), found[:, inside])]
            else:
                table = np.stack([np.bincount(keys, w, cells)[:cells] for w in weighted]).reshape(3, len(opened), *widths)
                sums = []
                for k in range(len(group)):
                    found = table.sum(axis=tuple(a + 2 for a in range(len(group)) if a != k)).reshape(3, -1)
                    sums.append((*np.divmod(np.arange(found.shape[1]), widths[k]), found))
            for k, (node, place, found) in zip(group, sums, strict=True):
                first, _, _, f = columns[k]
                feature, part = (place + first, 0) if f is None else (np.full(len(place), f), place)
                there = np.flatnonzero((found[0] > 0) & (feature >= 0) & ((f is not None) | ~np.isin(feature, [*splits])))
                present, which = np.unique(feature[there], return_inverse=True)
                there = there[tried(present, t)[node[there], which]]
                yield t, (opened[node] * (every + 1) + feature * bins + part)[there], found[:, there]


def joint_groups(widths: list[int], most: int) -> list[tuple[int, ...]]:
    """The columns, given by their ``widths``, in groups that can be counted as one: each has at most ``most`` combinations of places."""
    groups: list[list[int]] = []
    for k, width in enumerate(widths):
        for group in groups:
            if prod(widths[j] for j in group) * width <= most:
                group.append(k)
                break
        else:
            groups.append([k])
    return [*map(tuple, groups)]


def joint_places(columns: list[tuple]) -> np.ndarray:
    """The number of each row's combination of places."""
    keys = np.zeros(len(columns[0][2]), "int64")
    for first, width, column, _ in columns:
        keys = keys * width + column - first
    return keys


class SparseForestRegressor(RandomForestRegressor):
    """``RandomForestRegressor`` with the same parameters, for feature vectors that are wide and nearly empty.

    Features that hold only 0 and 1 have one split point, others up to
    ``maxBins - 1``. Bags are drawn by partition and position, so the same
    rows in the same layout give the same forest. Weights of rows aren't supported.
    A table of blocks (``BLOCK_SCHEMA``) is taken in place of one of vectors; persist it before.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        if self.isDefined(self.weightCol):
            raise ValueError("weightCol is not supported")
        strategy = self.getFeatureSubsetStrategy()
        strategy = ("all" if self.getNumTrees() == 1 else "onethird") if strategy == "auto" else strategy
        if strategy not in FEATURE_SHARES:
            raise ValueError(f"featureSubsetStrategy must be auto or one of {sorted(FEATURE_SHARES)}")
        if dataset.columns == BLOCK_COLUMNS:
            return self._learn(dataset, FEATURE_SHARES[strategy])
        rows = dataset.select(*vector_parts(self.getFeaturesCol()), F.col(self.getLabelCol()).cast("double").alias("label"))
        blocks = rows.mapInArrow(to_blocks, BLOCK_SCHEMA).persist()
        try:
            return self._learn(blocks, FEATURE_SHARES[strategy])
        finally:
            blocks.unpersist()

    def _learn(self, blocks: DataFrame, share: float) -> RandomForestRegressionModel:
        width = blocks.agg(F.max("size")).first()[0]
        if width is None:
            raise ValueError("there are no rows to learn from")
        return self._model(blocks.sparkSession, self._grow(blocks, width, share), width)

    def _grow(self, blocks: DataFrame, width: int, share: float) -> list[Tree]:
        splits = number_splits(blocks, self.getMaxBins())
        trees = [Tree() for _ in range(self.getNumTrees())]
        frontier, deepest, bins = {(t, 0) for t in range(len(trees))}, self.getMaxDepth(), self.getMaxBins() + 1
        for depth in range(max(1, deepest)):
            made = set()
            for (t, node), sums, split in self._best_splits(blocks, trees, frontier, splits, width, share) if frontier else ():
                tree = trees[t]
                if not tree.feature:
                    tree.add(sums)
                if split and deepest:
                    feature, point = divmod(-split.place, bins)
                    threshold = float(splits[feature][point]) if feature in splits else 0.5
                    made |= {(t, new) for new in tree.split(node, feature, threshold, split.gain, split.left, split.right)}
            frontier = made
        for tree in trees:
            if not tree.feature:  # its bag is empty
                tree.add(tuple(blocks.mapInArrow(plain_sums, "n double, s double, q double").agg(*map(F.sum, "nsq")).first()))
        return trees

    def _best_splits(self, blocks: DataFrame, trees: list[Tree], frontier: set[tuple[int, int]], splits: dict[int, np.ndarray],
                     width: int, share: float) -> list:
        """A row for each node of ``frontier``: its label sums and, if it has one, its best split.

        A slot is a feature's number times ``maxBins + 1``, plus the bin of a number; the last slot holds the whole node.
        """
        seed, bins, rate = self.getSeed(), self.getMaxBins() + 1, self.getSubsamplingRate()
        bagged, every = self.getBootstrap(), width * bins
        nodes_of = [sorted(k for tree, k in frontier if tree == t) for t in range(len(trees))]

        def tried(features: np.ndarray, t: int) -> np.ndarray:
            return chosen_features(features, nodes_of[t], t, share, width, seed)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
            for block in read_blocks(batches):
                shape = len(block.labels), len(trees)
                bags, order = rng.poisson(rate, shape) if bagged else rng.random(shape) < rate, apart(len(block.labels))
                # Adding to the same sum twice in a row is slow, and the rows are sorted.
                bags = bags[order].T.astype("float64", "C")
                for t, keys, sums in label_sums(block.reordered(order), trees, nodes_of, bags, splits, tried, bins, every):
                    yield pa.RecordBatch.from_arrays(
                        [np.full(len(keys), t, "int32"), keys // (every + 1), keys % (every + 1), *sums], ["tree", "node", "slot", "n", "s", "q"])

        sums = blocks.mapInArrow(add_up, STAT_SCHEMA).groupBy("tree", "node", "slot").agg(*(F.sum(c).alias(c) for c in "nsq"))
        # However many rows there are, the sums are few: one task for each core is enough for them.
        stats = sums.coalesce(blocks.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            nodes = {(r.tree, r.node): r for r in stats.filter(F.col("slot") == every).drop("slot").collect()}
            totals = blocks.sparkSession.createDataFrame([*nodes.values()], "tree int, node long, all_n double, all_s double, all_q double")
            feature = F.floor(F.col("slot") / bins)
            within = Window.partitionBy("tree", "node", feature).orderBy("slot")
            is_number = feature.isin(list(splits)) if splits else F.lit(False)
            parts = stats.filter(F.col("slot") < every).join(F.broadcast(totals), ["tree", "node"])
            numbers = parts.filter(is_number).select("*", *(F.sum(c).over(within).alias(f"left_{c}") for c in "nsq"))
            flags = parts.filter(~is_number).select("*", *((F.col(f"all_{c}") - F.col(c)).alias(f"left_{c}") for c in "nsq"))
            both = (numbers.union(flags) if splits else flags).select("*", *((F.col(f"all_{c}") - F.col(f"left_{c}")).alias(f"right_{c}") for c in "nsq"))
            least = F.least("left_n", "right_n")
            gain = (spread("all") - spread("left") - spread("right")) / F.col("all_n")
            split = F.struct(gain.alias("gain"), (-F.col("slot")).alias("place"), *(F.array(*(f"{side}_{c}" for c in "nsq")).alias(side) for side in ("left", "right")))
            allowed = (least >= max(1, self.getMinInstancesPerNode())) & (gain > 0) & (gain >= self.getMinInfoGain())
            best = both.filter(least > 0).filter(allowed).groupBy("tree", "node").agg(F.max(split).alias("split"))
            found = {(r.tree, r.node): r.split for r in best.collect()}
            return [(key, (r.n, r.s, r.q), found.get(key)) for key, r in sorted(nodes.items())]
        finally:
            stats.unpersist()

    def _model(self, spark, trees: list[Tree], width: int) -> RandomForestRegressionModel:
        """The trees as a Spark ML model, read from a stored blank one whose nodes are replaced."""
        blank = spark.createDataFrame([(SparseVector(width, {}), 0.0)] * 64, [self.getFeaturesCol(), self.getLabelCol()])
        path = scratch_path(spark, "forest")
        super()._fit(blank).save(path)
        nodes = []
        for t, tree in enumerate(trees):
            for k, (n, s, q) in enumerate(tree.sums):
                feature, left = tree.feature[k], tree.left[k]
                points = [tree.threshold[k]] if feature >= 0 else []
                nodes.append((t, (k, s / n, q / n - (s / n) ** 2, [n, s, q], int(n), tree.gain[k], left, left + 1 if feature >= 0 else -1, (feature, points, -1))))
        spark.createDataFrame(nodes, spark.read.parquet(f"{path}/data").schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
        return RandomForestRegressionModel.load(path)


def plain_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sum and sum of squares of the labels of each block."""
    for block in read_blocks(batches):
        yield pa.RecordBatch.from_pydict({"n": [float(len(block.labels))], "s": [block.labels.sum()], "q": [(block.labels**2).sum()]})


def spread(side: str) -> Column:
    """The squared distance of a side's labels from their mean, added up."""
    return F.col(f"{side}_q") - F.col(f"{side}_s") * F.col(f"{side}_s") / F.col(f"{side}_n")
