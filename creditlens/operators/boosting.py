"""Gradient-boosted trees grown from histograms of gradients.

Features are cut into at most 128 bins once and kept as packed blocks of bytes. Each level of a
tree takes one pass over the blocks: every task sums gradients and second derivatives by node, feature and bin.
The histograms are added up and searched for splits in tasks too, so only the splits themselves reach the driver.
Splits need a minimum gain and a minimum weight (sum of second derivatives) on both sides.
If all blocks lie in one partition, there is nothing to add up between tasks, and a task grows many trees in a row.
``gather`` brings blocks there when this is faster than a Spark job for each level.

Workers remember the margins of a block between passes. A worker that doesn't know a block, because it
is new or an executor was lost, derives them from the trees grown so far.

The result is an MLlib model, so pipelines, importances and explanations work on it as on any other.
"""

from __future__ import annotations

import json
import math
import operator
import os
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import new_output_dir, ship_library

BINS = 128
BLOCK_ROWS = 1 << 15
CURVE_BINS = 1 << 14          # margins from -8 to 8, for ranking AUCs
REMEMBERED_BLOCKS = 512
MERGED_PARTITIONS = 16        # partitions whose histograms one task adds up; with more, tasks share the features
GATHERED_BYTES = 256 << 20    # binned rows that one task may hold
GATHERED_CELLS = 32 << 20     # values that one task may count for each level of a tree
PACKED_TREES = 100            # trees that travel with every task before they are broadcast, or that one task grows


@dataclass(frozen=True)
class Settings:
    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0      # rows drawn for each tree
    feature_share: float = 1.0  # features drawn for each tree
    min_gain: float = 0.0
    min_weight: float = 1.0
    leaf_penalty: float = 1.0
    seed: int = 42


@dataclass
class Forest:
    """Complete binary trees as arrays by tree and node; a node that doesn't split sends all rows left."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray      # of the last level
    gain: np.ndarray
    weight: np.ndarray     # sum of second derivatives of every node
    total: np.ndarray      # value of every node if it were a leaf

    @classmethod
    def empty(cls, depth: int) -> "Forest":
        inner, all_ = (1 << depth) - 1, (2 << depth) - 1
        return cls(np.zeros((0, inner), np.int32), np.zeros((0, inner), np.int32), np.zeros((0, 1 << depth)),
                   np.zeros((0, inner)), np.zeros((0, all_)), np.zeros((0, all_)))

    def __len__(self) -> int:
        return len(self.feature)

    def part(self, start: int, stop: int | None = None) -> "Forest":
        return Forest(*[getattr(self, name)[start:stop] for name in self.__dataclass_fields__])

    def grown(self, tree: "Forest") -> "Forest":
        return Forest(*[np.concatenate([getattr(self, name), getattr(tree, name)]) for name in self.__dataclass_fields__])


@dataclass
class Block:
    number: int
    bins: np.ndarray       # row x feature, each feature in one piece
    label: np.ndarray
    weight: np.ndarray
    held: np.ndarray       # rows that are only scored


@dataclass
class Blocks:
    """Binned training rows and the upper edges of the bins of each feature."""

    rows: object           # RDD of blocks
    edges: list[np.ndarray]
    spark: SparkSession
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def release(self) -> None:
        self.rows.unpersist()


def bin_rows(data: DataFrame, edges: list[np.ndarray] | None = None) -> Blocks:
    """Bin ``features`` (a vector without missing values) beside ``label`` and, if there, ``weight`` and ``held``.

    Edges are approximate quantiles; a feature with few values gets a bin for each.
    Rows to be scored by trees take the ``edges`` these were grown with.
    """
    spark = data.sparkSession
    ship_library(spark)
    rows = data.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"),
                       (F.col("weight") if "weight" in data.columns else F.lit(1.0)).cast("double").alias("weight"),
                       (F.col("held") if "held" in data.columns else F.lit(False)).alias("held"))
    edges = edges or _edges(rows.filter("not held"))

    def pack(index, items):
        held: list = []
        for row in items:
            held.append(row)
            if len(held) == BLOCK_ROWS:
                yield _packed(index, held, edges)
                index, held = index + (1 << 20), []
        if held:
            yield _packed(index, held, edges)

    return Blocks(rows.rdd.mapPartitionsWithIndex(pack).persist(), edges, spark)


def gather(blocks: Blocks, settings: Settings) -> Blocks:
    """The same rows in one partition, if a task can hold them and needs less time for a level than a Spark job does.

    Larger tables stay where they are, and all tasks share the work.
    """
    if blocks.rows.getNumPartitions() == 1:
        return blocks
    rows, size = blocks.rows.map(lambda b: np.array([len(b.label), b.bins.nbytes + 17 * len(b.label)])).sum()
    if size > GATHERED_BYTES or rows * settings.row_share * settings.feature_share * len(blocks.edges) > GATHERED_CELLS:
        return blocks
    together = Blocks(blocks.rows.coalesce(1, shuffle=True).persist(), blocks.edges, blocks.spark)
    together.rows.count()
    blocks.release()
    return together


def _edges(rows: DataFrame) -> list[np.ndarray]:
    found = dict(rows.select(F.posexplode("x")).groupBy("pos")
                 .agg(F.percentile_approx("col", [i / BINS for i in range(1, BINS)], 2000)).collect())
    if not found:
        raise ValueError("boosting needs training rows")
    return [np.unique(np.array(found[i])) for i in range(len(found))]


def _packed(number: int, rows: list, edges: list[np.ndarray]) -> Block:
    x = np.array([r[0] for r in rows])
    bins = np.array([np.searchsorted(e, x[:, i], "left") for i, e in enumerate(edges)], np.uint8).T
    return Block(number, bins, *[np.array([r[i] for r in rows], kind) for i, kind in ((1, float), (2, float), (3, bool))])


def _leaves(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Place of every row among the nodes of a level."""
    node = np.zeros(len(bins), np.uint8 if levels <= 8 else np.int64)
    for level in range(levels):
        right = np.zeros(len(bins), bool)
        for own in range(1 << level):
            at = own + (1 << level) - 1
            if cut[at] < BINS:
                right |= (node == own) & (bins[:, feature[at]] > int(cut[at]))
        node = 2 * node + right
    return node


_margins: OrderedDict[tuple, tuple[int, np.ndarray]] = OrderedDict()   # in each worker, by fit and block


def _margin(fit: str, block: Block, older: Forest, recent: Forest, depth: int, remember: bool = True) -> np.ndarray:
    known, margin = _margins.pop((fit, block.number), (0, np.zeros(len(block.label))))
    count = len(older) + len(recent)
    if known > count:
        known, margin = 0, np.zeros(len(block.label))
    for t in range(known, count):
        trees, i = (older, t) if t < len(older) else (recent, t - len(older))
        margin = margin + trees.value[i][_leaves(block.bins, trees.feature[i], trees.bin[i], depth)]
    if remember:
        _margins[fit, block.number] = count, margin
    while len(_margins) > REMEMBERED_BLOCKS:
        _margins.popitem(last=False)
    return margin


@dataclass
class Drawn:
    """Rows of a block that a tree is grown from, with their gradients and second derivatives."""

    block: Block
    rows: np.ndarray
    parts: tuple[np.ndarray, np.ndarray]


def _draw(block: Block, margin: np.ndarray, settings: Settings, number: int) -> Drawn:
    drawn = ~block.held
    if settings.row_share < 1:
        drawn &= np.random.default_rng([settings.seed, number, block.number]).random(len(drawn)) < settings.row_share
    rows = np.flatnonzero(drawn)
    chance, weight = 1 / (1 + np.exp(-margin[rows])), block.weight[rows]
    return Drawn(block, rows, ((chance - block.label[rows]) * weight, chance * (1 - chance) * weight))


def _sums(drawn: Drawn, tree: Forest, level: int, columns: np.ndarray) -> np.ndarray:
    """Gradients and second derivatives by node, feature and bin."""
    bins = drawn.block.bins
    start = _leaves(bins, tree.feature[0], tree.bin[0], level)[drawn.rows].astype(np.int64) * BINS
    sums = np.empty((2, 1 << level, len(columns), BINS))
    for i, column in enumerate(columns):
        place = start + bins[:, column][drawn.rows]
        for own, part in zip(sums, drawn.parts):
            own[:, i] = np.bincount(place, part, BINS << level).reshape(-1, BINS)
    return sums


def _curve(block: Block, margin: np.ndarray) -> np.ndarray:
    """Rows by set (trained, held), label and margin."""
    spot = np.clip((margin + 8) / 16 * CURVE_BINS, 0, CURVE_BINS - 1).astype(np.int64)
    place = (block.held * 2 + (block.label > 0)) * CURVE_BINS + spot
    return np.bincount(place, minlength=4 * CURVE_BINS).astype(float)


def histogram_auc(negative: np.ndarray, positive: np.ndarray) -> float | None:
    """Share of pairs that are ranked right; pairs in one bin count half."""
    pairs = negative.sum() * positive.sum()
    below = np.cumsum(negative) - negative
    return float((positive * (below + negative / 2)).sum() / pairs) if pairs else None


def _split(sums: np.ndarray, columns: np.ndarray, s: Settings):
    """Best split of each node of a level: feature, bin, gain, and the sums left and right of it."""
    left = np.cumsum(sums, axis=3)
    whole = left[..., -1:]
    right = whole - left

    def worth(part):
        return part[0] ** 2 / np.maximum(part[1] + s.leaf_penalty, 1e-12)

    gain = (worth(left) + worth(right) - worth(whole)) / 2 - s.min_gain
    gain[(left[1] < s.min_weight) | (right[1] < s.min_weight)] = -np.inf
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    column, cut = np.divmod(best, BINS)
    nodes = np.arange(len(gain))
    gain = gain[nodes, column, cut]
    splits = gain > 0
    sides = np.stack([left[:, nodes, column, cut], right[:, nodes, column, cut]], axis=2)   # sum x node x side
    sides[:, ~splits] = np.stack([whole[:, ~splits, 0, 0], np.zeros((2, (~splits).sum()))], axis=2)
    return np.where(splits, columns[column], 0), np.where(splits, cut, BINS), np.where(splits, gain, 0), sides


def _best(found: list[tuple]) -> tuple:
    """Best split of each node among those of several groups of features; the first group wins ties."""
    features, cuts, gains, sides = (np.stack(part) for part in zip(*found))
    nodes, group = np.arange(gains.shape[1]), gains.argmax(axis=0)
    return features[group, nodes], cuts[group, nodes], gains[group, nodes], sides[group, :, nodes].swapaxes(0, 1)


def _aucs(counts: np.ndarray) -> tuple[float | None, float | None]:
    trained, held = counts.reshape(2, 2, CURVE_BINS)
    return histogram_auc(*trained), histogram_auc(*held)


def _grow(number: int, width: int, s: Settings, splits_of):
    """One tree, and the AUCs of the trees before it.

    ``splits_of(tree, level, columns)`` passes over all rows; it returns the splits of a level and, with the first, the AUCs.
    """
    columns = np.sort(np.random.default_rng([s.seed, number]).permutation(width)[:max(1, round(s.feature_share * width))])
    inner, aucs = (1 << s.depth) - 1, None
    tree = Forest(np.zeros((1, inner), np.int32), np.full((1, inner), BINS, np.int32), np.zeros((1, 1 << s.depth)),
                  np.zeros((1, inner)), np.zeros((1, 2 * inner + 1)), np.zeros((1, 2 * inner + 1)))
    for level in range(s.depth):
        (*split, sides), found = splits_of(tree, level, columns)
        aucs = found or aucs
        at, below = slice((1 << level) - 1, (2 << level) - 1), slice((2 << level) - 1, (4 << level) - 1)
        tree.feature[0, at], tree.bin[0, at], tree.gain[0, at] = split
        if level == 0:
            _fill(tree, slice(0, 1), sides.sum(axis=2), s)
        _fill(tree, below, sides.reshape(2, -1), s)
    tree.value[0] = tree.total[0, inner:]
    return tree, aucs


def boost(blocks: Blocks, settings: Settings, start: Forest | None = None, curve: bool = False
          ) -> Iterator[tuple[Forest, tuple[float | None, float | None] | None]]:
    """Grow one tree after another and yield all trees so far.

    With ``curve``, also yields the ranking AUCs of trained and held rows; they belong to the trees
    before the last one, because they are computed in the pass that starts the next. ``start``
    continues an earlier fit.
    """
    s, width = settings, len(blocks.edges)
    forest, fit = start or Forest.empty(s.depth), f"{blocks.name}-{uuid.uuid4().hex}"
    context, partitions = blocks.spark.sparkContext, blocks.rows.getNumPartitions()
    older, shared = forest, context.broadcast(forest)
    while True:
        number = len(forest)
        if number - len(older) >= PACKED_TREES:
            older, shared = forest, context.broadcast(forest)
        recent = forest.part(len(older))

        def margins_of(held, shared=shared, recent=recent):
            return [_margin(fit, block, shared.value, recent, s.depth) for block in held]

        def in_a_row(items, number=number, margins_of=margins_of):
            held = sorted(items, key=lambda block: block.number)
            margins = margins_of(held)
            for n in range(number, number + PACKED_TREES):
                drawn = [_draw(b, m, s, n) for b, m in zip(held, margins)]

                def splits_of(tree, level, columns):
                    sums = sum(_sums(d, tree, level, columns) for d in drawn)
                    counts = sum(map(_curve, held, margins)) if curve and level == 0 else None
                    return _split(sums, columns, s), None if counts is None else _aucs(counts)

                tree, aucs = _grow(n, width, s, splits_of)
                margins = [m + tree.value[0][_leaves(b.bins, tree.feature[0], tree.bin[0], s.depth)]
                           for m, b in zip(margins, held)]
                yield tree, aucs

        def in_passes(tree, level, columns, number=number, margins_of=margins_of):
            groups = np.array_split(columns, min(len(columns), math.ceil(partitions / MERGED_PARTITIONS)))

            def work(items):
                held = list(items)
                if held:
                    margins = margins_of(held)
                    sums = sum(_sums(_draw(b, m, s, number), tree, level, columns) for b, m in zip(held, margins))
                    yield from enumerate(np.split(sums, np.cumsum([len(g) for g in groups])[:-1], axis=2))
                    if curve and level == 0:
                        yield len(groups), sum(map(_curve, held, margins))

            def decide(item):
                group, sums = item
                return group, _split(sums, groups[group], s) if group < len(groups) else _aucs(sums)

            found = dict(blocks.rows.mapPartitions(work).reduceByKey(operator.add, len(groups)).map(decide).collect())
            return _best([found[g] for g in range(len(groups))]), found.get(len(groups))

        for tree, aucs in (blocks.rows.mapPartitions(in_a_row).collect() if partitions == 1
                           else [_grow(number, width, s, in_passes)]):
            forest = forest.grown(tree)
            yield forest, aucs


def _fill(tree: Forest, at: slice, sums: np.ndarray, s: Settings) -> None:
    tree.weight[0, at] = sums[1]
    tree.total[0, at] = -s.rate * sums[0] / np.maximum(sums[1] + s.leaf_penalty, 1e-12)


_NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
          "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
          "leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def _node_rows(forest: Forest, edges: list[np.ndarray]) -> list[tuple]:
    """Nodes of all trees without those that no row reaches; MLlib's probability uses twice the margin."""
    rows = []
    for t in range(len(forest)):
        nodes: list = []

        def visit(at: int) -> int:
            if at < forest.feature.shape[1] and forest.bin[t, at] >= BINS:
                below = at                       # all rows go left, down to a leaf of the last level
                while below < forest.feature.shape[1]:
                    below = 2 * below + 1
                return leaf(at, float(forest.total[t, below]))
            if at >= forest.feature.shape[1]:
                return leaf(at, float(forest.total[t, at]))
            own, weight = len(nodes), float(forest.weight[t, at])
            nodes.append(None)
            feature = int(forest.feature[t, at])
            children = visit(2 * at + 1), visit(2 * at + 2)
            nodes[own] = (own, float(forest.total[t, at]) / 2, 0.0, [weight, 0.0, 0.0], round(weight),
                          float(forest.gain[t, at]) / max(weight, 1e-12), *children,
                          (feature, [float(edges[feature][forest.bin[t, at]])], -1))
            return own

        def leaf(at: int, value: float) -> int:
            weight = float(forest.weight[t, at])
            nodes.append((len(nodes), value / 2, 0.0, [weight, 0.0, 0.0], round(weight), -1.0, -1, -1, (-1, [], -1)))
            return len(nodes) - 1

        visit(0)
        rows += [(t, node) for node in nodes]
    return rows


def as_model(forest: Forest, blocks: Blocks, settings: Settings) -> GBTClassificationModel:
    """The trees as an MLlib model, passed on in its storage format."""
    spark, path = blocks.spark, new_output_dir(blocks.spark, "boosted-trees")
    template = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max(1, len(forest)), maxDepth=settings.depth,
                             stepSize=settings.rate, seed=settings.seed)

    def about(kind: str, **more) -> str:
        return json.dumps({"class": kind, "timestamp": 0, "sparkVersion": spark.version, "uid": f"boosting_{uuid.uuid4().hex[:12]}",
                           **more})

    defaults = {p.name: v for p, v in template._defaultParamMap.items()}
    tree_only = {k: v for k, v in defaults.items() if k not in (
        "lossType", "maxIter", "stepSize", "subsamplingRate", "featureSubsetStrategy", "validationTol", "probabilityCol",
        "rawPredictionCol")}
    model = about("org.apache.spark.ml.classification.GBTClassificationModel", defaultParamMap=defaults,
                  paramMap={p.name: v for p, v in template._paramMap.items()}, numFeatures=len(blocks.edges), numTrees=len(forest))
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    trees = [(t, about("org.apache.spark.ml.regression.DecisionTreeRegressionModel", paramMap={}, defaultParamMap=tree_only), 1.0)
             for t in range(len(forest))]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(path, "treesMetadata"))
    spark.createDataFrame(_node_rows(forest, blocks.edges), _NODES).coalesce(1).write.parquet(os.path.join(path, "data"))
    return GBTClassificationModel.load(path)


def grow(blocks: Blocks, settings: Settings) -> Forest:
    """``settings.trees`` trees."""
    return next((f for f, _ in boost(blocks, settings) if len(f) >= settings.trees), Forest.empty(settings.depth))


@dataclass(frozen=True)
class BoostedTrees:
    """Estimator of rows with ``features``, ``label`` and, if there, ``weight``."""

    settings: Settings

    def fit(self, data: DataFrame) -> GBTClassificationModel:
        blocks = gather(bin_rows(data), self.settings)
        try:
            return as_model(grow(blocks, self.settings), blocks, self.settings)
        finally:
            blocks.release()


def outcomes(blocks: Blocks, forest: Forest, settings: Settings) -> np.ndarray:
    """Rows by set (trained, held), label and predicted class; class 1 has a probability above one half."""
    def count(items):
        for block in items:
            margin = _margin("", block, forest, forest.part(len(forest)), settings.depth, remember=False)
            place = (block.held * 2 + (block.label > 0)) * 2 + (margin > 0)
            yield np.bincount(place, minlength=8)
    return blocks.rows.mapPartitions(count).treeReduce(operator.add).reshape(2, 2, 2)


def boost_until(blocks: Blocks, settings: Settings, stops: Callable[[list[float | None]], bool]
                ) -> tuple[Forest, list[tuple[float | None, float | None]]]:
    """Grow trees until ``stops`` says so of the AUCs of the held rows, or ``settings.trees`` is reached.

    Returns the trees and the AUCs of trained and held rows after each round; no round is fitted twice.
    """
    curve: list[tuple[float | None, float | None]] = []
    for forest, aucs in boost(blocks, settings, curve=True):
        if len(forest) > 1:
            curve.append(aucs)
            if len(curve) >= settings.trees or stops([held for _, held in curve]):
                return forest.part(0, len(curve)), curve
    raise AssertionError("boosting never ends by itself")
