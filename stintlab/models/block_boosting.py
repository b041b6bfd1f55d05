"""Fitting MLlib's boosted trees on many millions of rows.

MLlib keeps several objects per row, and makes new ones for every level of every tree. Here the rows
are binned once into column blocks. Each level is one job that sums histograms over all blocks, for
the smaller child of each split only, since its sibling has the rest. Loss, split rule and settings
are MLlib's, and the result is its model; only the random draws are others. Many fits on one table,
as in a search, share its blocks and their jobs.
"""

import json
import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stintlab.models import tree_blocks
from stintlab.models.boosted_trees import MAX_TASK_ROWS, BoostedModel, TreeSettings
from stintlab.models.tree_blocks import FeatureReader
from stintlab.sources.workspace import (
    ManagedFolders,
    materialize,
    resolve_output_folder,
    release,
    create_small_df,
)

cloudpickle.register_pickle_by_value(tree_blocks)

# With fewer rows the time goes into starting tasks, and MLlib's start faster than Python's.
MIN_ROWS = 1_000_000
# As in MLlib, the bins' edges come from a sample of about this size. All rows are then binned.
EDGE_SAMPLE_ROWS = 20_000
# The blocks are stored after so many trees, which bounds their lineage and what a loss costs.
TREES_PER_TABLE = 25
# A task of full size serves so many fits at once. With more fits, tasks get fewer rows.
FITS_PER_TASK = 4

_MODEL_CLASSES = {
    GBTClassifier: GBTClassificationModel,
    GBTRegressor: GBTRegressionModel,
}
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def is_supported(learner: Estimator) -> bool:
    """Whether a learner is boosted trees with nothing set but `TreeSettings` and a weight."""
    given = {param.name for param in learner.params if learner.isSet(param)} - {
        "weightCol"
    }
    if type(learner) not in _MODEL_CLASSES or given != set(TreeSettings().params()):
        return False
    return "." in learner.getFeatureSubsetStrategy() and learner.getMaxBins() <= 256


def select_estimator(learner: Estimator, rows: int) -> Estimator:
    """The faster way to fit any learner on so many rows."""
    return (
        BlockBoosting(learner, rows)
        if rows >= MIN_ROWS and is_supported(learner)
        else learner
    )


@dataclass
class _Node:
    """`sums` are those of `tree_blocks.histograms`. The right child follows the `left`."""

    sums: np.ndarray
    depth: int = 0
    left: int = -1
    feature: int = -1
    left_bins: Sequence[int] = ()
    gain: float = -1.0
    squares: float = 0.0

    @property
    def value(self) -> float:
        return self.sums[2] / self.sums[1] if self.sums[1] else 0.0


class Fit(NamedTuple):
    """A supported learner, and the parts of a table that it learns from.

    As in MLlib, it ends with the first tree that fails to lower the loss on the parts that it is
    `validated_by`, by the learner's `validationTol`, and that tree is dropped.
    """

    learner: GBTClassifier | GBTRegressor
    learns_from: Sequence[int] = (0,)
    validated_by: Sequence[int] = ()


class BlockBoosting(Estimator):
    """Fits a supported `learner` on about so many `rows`; for `read`, see `binned`."""

    def __init__(
        self,
        learner: GBTClassifier | GBTRegressor,
        rows: int,
        read: FeatureReader | None = None,
    ):
        super().__init__()
        self.learner = learner
        self.rows = rows
        self._read = read

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        [ensemble] = fit_ensembles(
            dataset, self.rows, [Fit(self.learner)], lit(0), self._read
        )
        return ensemble.as_model(dataset.sparkSession)


def fit_ensembles(
    dataset: DataFrame,
    rows: int,
    fits: Sequence[Fit],
    part: Column,
    read: FeatureReader | None = None,
) -> list["Ensemble"]:
    """Grow all `fits` in the same passes over about so many `rows`, each in a `part` from 0.

    The learners must agree in their kind, their weight column and their number of bins.
    """
    packed, edges, categories = build_binned_blocks(
        dataset, rows, fits[0].learner, part, read
    )
    ensembles = [Ensemble(fit, edges, categories) for fit in fits]
    _run_boosting(packed, rows, dict(enumerate(ensembles)))
    return ensembles


def build_binned_blocks(
    dataset: DataFrame,
    rows: int,
    learner: Estimator,
    part: Column,
    read: FeatureReader | None = None,
) -> tuple[DataFrame, list[np.ndarray], dict[int, int]]:
    """About so many `rows` as pickled blocks, each feature's edges, and the `_categories`.

    `features` are MLlib's vectors, or else any column from which the tasks `read` them.
    """
    label = (
        "double(label)"
        if isinstance(learner, GBTRegressor)
        else "tinyint(2 * label - 1)"
    )
    weight = col(learner.getWeightCol()) if learner.isSet("weightCol") else lit(1)
    features = "features" if read else vector_to_array("features").alias("features")
    read = read or tree_blocks.as_listed
    drawn = dataset.select(features).sample(
        min(1.0, EDGE_SAMPLE_ROWS / rows), learner.getSeed()
    )
    values = read(drawn.toArrow()["features"].combine_chunks())
    edges = [_edges(column, learner.getMaxBins()) for column in values.T]
    categories = _categories(dataset)
    for feature, known in categories.items():
        if known > learner.getMaxBins():
            raise ValueError(
                f"feature {feature} has more categories than there are bins"
            )
        edges[feature] = np.arange(known - 1) + 0.5

    examples = dataset.select(
        features,
        expr(label).alias("label"),
        weight.cast("double").alias("weight"),
        part.alias("part"),
    )
    packed = examples.mapInArrow(
        partial(tree_blocks.pack, edges=edges, read=read), "block binary"
    )
    return packed, edges, categories


def _run_boosting(packed: DataFrame, rows: int, growing: dict[int, "Ensemble"]) -> None:
    def step(apply: Callable, of: Callable) -> Callable:
        return partial(
            apply, steps={fit: own for fit, it in growing.items() if (own := of(it))}
        )

    cores = packed.sparkSession.sparkContext.defaultParallelism
    stored = materialize(packed)
    held = []
    blocks = None
    try:
        for number in count():
            if number % TREES_PER_TABLE == 0:
                if number:
                    packed = blocks.map(lambda it: [pickle.dumps(it)]).toDF(
                        packed.schema
                    )
                    outdated, stored = stored, materialize(packed)
                    release(outdated)
                load = rows * math.ceil(len(growing) / FITS_PER_TASK)
                tasks = cores * math.ceil(load / MAX_TASK_ROWS / cores)
                blocks = stored.repartition(tasks).rdd.map(
                    lambda it: tree_blocks.deserialize_block(it.block)
                )
            blocks = blocks.map(step(tree_blocks.advance, Ensemble.begin_tree))
            held.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            while any(ensemble.wanted for ensemble in growing.values()):
                measured = blocks.mapPartitions(step(tree_blocks.measure, Ensemble.ask))
                for fit, answer in measured.reduce(tree_blocks.add).items():
                    growing[fit].take(*answer)
            if len(held) > 1:
                held.pop(0).unpersist()
            growing = {fit: it for fit, it in growing.items() if not it.is_finished}
            if not growing:
                return
            blocks = blocks.map(step(tree_blocks.advance, Ensemble.end_tree))
    finally:
        for blocks in held:
            blocks.unpersist()
        release(stored)


class Ensemble:
    """One fit's `trees`. The next one grows level by level, for as long as nodes are `wanted`."""

    def __init__(self, fit: Fit, edges: list[np.ndarray], categories: dict[int, int]):
        self.learner = fit.learner
        self._fit = fit
        self._edges = edges
        self._categories = categories
        self._is_category = np.isin(np.arange(len(edges)), list(categories))
        self._classifies = isinstance(fit.learner, GBTClassifier)
        self.trees = []
        self.wanted = []
        self.is_finished = False
        self._lowest_loss = math.inf

    def begin_tree(self) -> Callable:
        """Start a tree; gives the step that draws a block's rows for it."""
        seed = self.learner.getSeed() % 2**64, len(self.trees)
        self._nodes, self._families, self.wanted = [], [], [0]
        self._draw = np.random.default_rng(seed).spawn(1)[0]
        share = self.learner.getSubsamplingRate()
        return partial(
            tree_blocks.with_sample, parts=self._fit.learns_from, share=share, seed=seed
        )

    def ask(self) -> dict | None:
        """The arguments of `tree_blocks.histograms` for the next level, if there is one."""
        if not self.wanted:
            return None
        asked = {
            "routes": self._routes(),
            "nodes": self.wanted,
            "residual": self._residual(),
        }
        return asked | {"width": self.learner.getMaxBins()}

    def take(self, review: np.ndarray, measured: np.ndarray) -> None:
        """Split a level's nodes by the blocks' totals, once the last tree has been judged."""
        level = {}
        if not self._nodes:
            if self.trees and self._ends_with(*review):
                self.wanted, self.is_finished = [], True
                return
            self._nodes, level = [_Node(measured[0, 0].sum(1))], {0: measured[0]}
        for (smaller, larger, both), own in zip(self._families, measured):
            rest = both - own
            # A bin without rows must keep no rounding errors.
            level |= {smaller: own, larger: rest * (rest[:, :1] > 0)}

        nodes, self._families = self._nodes, []
        tried = math.ceil(
            float(self.learner.getFeatureSubsetStrategy()) * len(self._edges)
        )
        for number, histogram in level.items():
            features = np.sort(
                self._draw.choice(len(self._edges), tried, replace=False)
            )
            if split := self._best_split(histogram, features):
                node = nodes[number]
                node.feature, node.left_bins, node.gain, *sides = split
                node.left = len(nodes)
                nodes += [_Node(sums, node.depth + 1) for sums in sides]
                by_size = sorted(
                    (node.left, node.left + 1), key=lambda n: nodes[n].sums[0]
                )
                self._families.append((*by_size, histogram))
        is_deepest = nodes[-1].depth >= self.learner.getMaxDepth()
        self.wanted = (
            [] if is_deepest else [smaller for smaller, _, _ in self._families]
        )

    def end_tree(self) -> Callable:
        """Keep the grown tree; gives the step that adds it to a block's margins."""
        values = self._tree_weight(len(self.trees)) * np.array(
            [it.value for it in self._nodes]
        )
        tree = {
            "routes": self._routes(),
            "values": values,
            "residual": self._residual(),
        }
        self.trees.append(self._nodes)
        judged = {"loss": self._loss(), "validated_by": self._fit.validated_by}
        return partial(tree_blocks.with_tree, **tree, **judged)

    def _ends_with(self, lost: float, weight: float, *squares: float) -> bool:
        """Complete the last tree from its review, and drop it if it did no good."""
        tree = self.trees[-1]
        for node, own in zip(reversed(tree), reversed(squares)):
            children = tree[node.left : node.left + 2] if node.left_bins else []
            node.squares = own + sum(child.squares for child in children)
        if weight:
            loss = lost / weight
            if self._lowest_loss - loss < self.learner.getValidationTol() * max(
                loss, 0.01
            ):
                self.trees.pop()
                return True
            self._lowest_loss = loss
        return len(self.trees) >= self.learner.getMaxIter()

    def _residual(self) -> tree_blocks.RowFunction:
        """The first tree learns the labels, and the others the loss's negative gradient."""
        if not self.trees:
            return lambda label, _margin: label
        if self._classifies:
            return lambda label, margin: 2 * (label - np.tanh(margin))
        return lambda label, margin: 2 * (label - margin)

    def _loss(self) -> tree_blocks.RowFunction:
        if self._classifies:
            return lambda label, margin: 2 * np.logaddexp(0, -2 * label * margin)
        return lambda label, margin: (label - margin) ** 2

    def _tree_weight(self, number: int) -> float:
        return self.learner.getStepSize() if number else 1.0

    def _routes(self) -> tree_blocks.Routes:
        def cut(node: _Node) -> int | list[int]:
            return (
                node.left_bins
                if node.feature in self._categories
                else node.left_bins[-1]
            )

        inner = (
            (number, node) for number, node in enumerate(self._nodes) if node.left_bins
        )
        return {number: (node.feature, node.left, cut(node)) for number, node in inner}

    def _best_split(self, histogram: np.ndarray, features: np.ndarray) -> tuple | None:
        """The feature, left bins, gain and both sides' sums of the cut with the most gain."""
        if not self.learner.getMaxDepth():
            return None
        own = histogram[features]
        with np.errstate(divide="ignore", invalid="ignore"):
            # Categories are cut in the order of their means.
            means = np.where(own[:, 0] > 0, own[:, 2] / own[:, 1], np.inf)
            is_category = self._is_category[features, None]
            order = np.argsort(np.where(is_category, means, 0), kind="stable")
            left = np.take_along_axis(own, order[:, None], 2).cumsum(2)
            right = left[..., -1:] - left
            share = left[:, 1] / left[:, 1, -1:]
            gains = (
                share
                * (1 - share)
                * (left[:, 2] / left[:, 1] - right[:, 2] / right[:, 1]) ** 2
            )
        is_allowed = (
            np.minimum(left[:, 0], right[:, 0]) >= self.learner.getMinInstancesPerNode()
        )
        gains = np.where(is_allowed & np.isfinite(gains), gains, 0)
        at, cut = np.unravel_index(gains.argmax(), gains.shape)
        if gains[at, cut] < max(self.learner.getMinInfoGain(), np.finfo(float).eps):
            return None
        sides = left[at, :, cut].copy(), right[at, :, cut].copy()
        return int(features[at]), order[at, : cut + 1].tolist(), gains[at, cut], *sides

    def as_model(self, spark: SparkSession) -> BoostedModel:
        """The trees as MLlib's model."""
        edges, categories = self._edges, self._categories
        records = [
            [_build_node_record(node, edges, categories) for node in tree]
            for tree in self.trees
        ]
        weights = [self._tree_weight(number) for number in range(len(self.trees))]
        return to_mllib_model(spark, self.learner, records, weights, len(edges))


def to_mllib_model(
    spark: SparkSession,
    learner: Estimator,
    trees: Sequence[Sequence[dict]],
    tree_weights: Sequence[float],
    features: int,
) -> Model:
    """MLlib takes finished trees only in its saved form, so their nodes pass through a folder."""
    sizes = {"numFeatures": features, "numTrees": len(trees)}
    if isinstance(learner, RandomForestClassifier):
        kind = RandomForestClassificationModel
        tree_kind = DecisionTreeClassificationModel
        sizes["numClasses"] = 2
    else:
        kind = _MODEL_CLASSES[type(learner)]
        tree_kind = DecisionTreeRegressionModel
    settings = {param.name: value for param, value in learner.extractParamMap().items()}

    def described(model: type, **more: object) -> str:
        name = f"{model.__module__}.{model.__name__}".replace(
            "pyspark", "org.apache.spark"
        )
        about = {"class": name, "uid": learner.uid, "sparkVersion": spark.version}
        return json.dumps(about | {"timestamp": 0, "defaultParamMap": {}} | more)

    of_model = described(kind, paramMap=settings, **sizes)
    of_tree = described(tree_kind, paramMap={})
    weights = (
        {"treeID": number, "metadata": of_tree, "weights": weight}
        for number, weight in enumerate(tree_weights)
    )
    nodes = (
        {"treeID": number, "nodeData": {"id": at} | node}
        for number, tree in enumerate(trees)
        for at, node in enumerate(tree)
    )
    folders = ManagedFolders(spark)
    folder = resolve_output_folder(spark, None, "trees")
    folders.create(folder)
    try:
        create_small_df(spark, [{"line": of_model}], "line string").write.text(
            f"{folder}/metadata"
        )
        create_small_df(spark, weights, _TREES_SCHEMA).write.parquet(
            f"{folder}/treesMetadata"
        )
        create_small_df(spark, nodes, _NODES_SCHEMA).write.parquet(f"{folder}/data")
        return kind.load(folder)
    finally:
        folders.remove(folder)


def build_split_record(
    feature: int,
    left_bins: Sequence[int],
    edges: list[np.ndarray],
    categories: dict[int, int],
) -> dict:
    """A node's split as MLlib saves it. A leaf has no `left_bins`."""
    cut = list(map(float, left_bins))
    if cut and feature not in categories:
        cut = [edges[feature][left_bins[-1]]]
    return {
        "featureIndex": feature,
        "leftCategoriesOrThreshold": cut,
        "numCategories": categories.get(feature, -1),
    }


def _edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Points halfway between neighbouring values, which give bins of about equal size."""
    values, counts = np.unique(sample, return_counts=True)
    between = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return between
    ends = np.searchsorted(counts.cumsum(), np.arange(1, bins) * len(sample) / bins)
    return between[np.unique(np.minimum(ends, len(between) - 1))]


def _categories(dataset: DataFrame) -> dict[int, int]:
    """How many values each of the `features` has that an indexer marked as a category."""
    attributes = dataset.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    nominal = attributes.get("nominal", [])
    counts = {
        own["idx"]: own.get("num_vals", len(own.get("vals", ()))) for own in nominal
    }
    return {feature: count for feature, count in counts.items() if count}


def _build_node_record(
    node: _Node, edges: list[np.ndarray], categories: dict[int, int]
) -> dict:
    (rows, weight, total), squares = node.sums.tolist(), node.squares
    return {
        "prediction": node.value,
        "impurity": max(squares / weight - node.value**2, 0.0) if weight else 0.0,
        "impurityStats": [weight, total, squares],
        "rawCount": int(rows),
        "gain": node.gain,
        "leftChild": node.left,
        "rightChild": node.left + bool(node.left_bins),
        "split": build_split_record(node.feature, node.left_bins, edges, categories),
    }
