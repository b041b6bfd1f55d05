"""Helpers for MLlib gradient-boosted trees: hyperparameters, partitioning and early stopping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stintlab.keys import DRIVER_KEYS, LAP_KEYS
from stintlab.models import tree_sums
from stintlab.operators.splits import SEED
from stintlab.sources.workspace import get_checkpoint_folder

cloudpickle.register_pickle_by_value(tree_sums)

MAX_BINS = 64
# Stop after this many consecutive rounds without an improvement in validation loss.
EARLY_STOPPING_ROUNDS = 10
MAX_TASK_ROWS = 2_000_000

BoostedModel = GBTClassificationModel | GBTRegressionModel


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees.

    Rows are subsampled per tree and features per node. A split must leave at least
    `min_leaf_weight` rows in each child and reduce the residual variance by at least `min_gain`.
    """

    max_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_weight: int = 1
    min_gain: float = 0.0

    def params(self, seed: int = SEED) -> dict[str, object]:
        """Return the settings as keyword arguments for `GBTClassifier` and `GBTRegressor`."""
        return {
            "maxIter": self.max_trees,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "minInstancesPerNode": self.min_leaf_weight,
            "minInfoGain": self.min_gain,
            "maxBins": MAX_BINS,
            "seed": seed,
        }


def spread(laps: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition and sort laps deterministically for training.

    MLlib samples by partition and row position, so reproducibility depends on the partitioning as
    well as the seed. Each tree level runs a job with a per-row compute cost and a per-task cost of
    sending one histogram; scaling the partition count with the square root of the row count
    balances the two. Partitioning by driver splits up skewed sessions. The laps are counted unless
    `row_count` is provided.
    """
    get_checkpoint_folder(laps.sparkSession)
    row_count = row_count or laps.count()
    num_partitions = max(
        2, math.ceil(math.sqrt(row_count) / 64), math.ceil(row_count / MAX_TASK_ROWS)
    )
    return laps.repartition(num_partitions, *DRIVER_KEYS).sortWithinPartitions(
        *LAP_KEYS
    )


def to_tree_sum(model: Transformer) -> tree_sums.TreeSum | None:
    """Convert a model for batch scoring. Return None if it is not a GBT or has too many leaves."""
    if not isinstance(model, BoostedModel):
        return None
    return tree_sums.TreeSum.of(model.toDebugString, model.treeWeights)


def truncate_to_best_round(
    pipeline_model: PipelineModel,
    validation_df: DataFrame,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> tuple[PipelineModel, list[float]]:
    """Return the pipeline truncated to its best boosting round, and the per-round losses.

    The loss is the unweighted log loss or squared error on `validation_df`. MLlib supports neither
    patience nor warm starts, so all trees are trained and early stopping is applied afterwards.
    The pipeline is unchanged if `validation_df` is empty or the last stage is not a GBT model.
    """
    *feature_stages, model = pipeline_model.stages
    if not isinstance(model, BoostedModel) or validation_df.isEmpty():
        return pipeline_model, []
    losses = round_losses(model, PipelineModel(feature_stages).transform(validation_df))
    best_round = find_best_round(losses, patience)
    return PipelineModel([*feature_stages, truncate_ensemble(model, best_round)]), list(
        losses[: best_round + patience]
    )


def round_losses(model: BoostedModel, df: DataFrame) -> list[float]:
    """Compute the unweighted mean log loss or squared error after each boosting round."""
    is_classifier = isinstance(model, GBTClassificationModel)
    if tree_sum := to_tree_sum(model):
        features = vector_to_array(model.getFeaturesCol()).alias("features")
        examples = df.select(
            features, col(model.getLabelCol()).cast("double").alias("label")
        )
        compute_losses = partial(tree_sum.round_losses, classifies=is_classifier)
        partition_losses = examples.mapInArrow(
            compute_losses, "round bigint, rows bigint, loss double"
        )
        mean_losses = partition_losses.groupBy("round").agg(
            F.sum("loss") / F.sum("rows")
        )
        return [loss for _, loss in sorted(mean_losses.collect())]
    if model.isSet("weightCol"):
        df = df.withColumn(model.getWeightCol(), lit(1.0))
    if not is_classifier:
        return model.evaluateEachIteration(df, "squared")
    # MLlib's log loss is twice the standard definition.
    return [loss / 2 for loss in model.evaluateEachIteration(df)]


def find_best_round(
    losses: Sequence[float], patience: int = EARLY_STOPPING_ROUNDS
) -> int:
    """Return the best round (1-based), stopping after `patience` rounds without improvement."""
    best_idx = 0
    for idx, loss in enumerate(losses):
        if idx <= best_idx + patience and loss < losses[best_idx]:
            best_idx = idx
    return best_idx + 1


def truncate_ensemble(model: BoostedModel, num_trees: int) -> BoostedModel:
    """Return a model with the first `num_trees` trees, using the JVM-only public constructor."""
    java_model = model._java_obj
    trees = java_model.trees()[:num_trees]
    weights = java_model.treeWeights()[:num_trees]
    truncated = model._new_java_obj(
        java_model.getClass().getName(), model.uid, trees, weights
    )
    return model._copyValues(type(model)(truncated))
