"""Convert a fitted MLlib tree classifier to the library's array-based tree format.

A converted decision tree, random forest or boosted model can share a scan with other fitted
models, and supports split gains, exact Shapley values and permutation importance that re-traverses
only changed paths. Nodes are read from the Parquet table that MLlib writes when saving a model.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Row, SparkSession

from tickerloom.learning.ensemble import NO_SPLIT, TreeModel
from tickerloom.learning.estimators import FittedPipeline
from tickerloom.storage import scratch_path, scratch_scope

# Trees are padded to be complete. Models with more total leaves than this are left to MLlib.
MAX_LEAVES = 1 << 20
# Round to this precision so that a tied vote stays tied regardless of summation order.
VOTE_DECIMALS = 13


@dataclass(frozen=True)
class ImportedTrees(TreeModel):
    """A tree ensemble whose score is the log-odds of label 1, matching its source pipeline."""

    threshold: ClassVar[float] = FittedPipeline.threshold

    def _scores(self, totals: np.ndarray) -> np.ndarray:
        if self.in_log_odds:
            return totals
        probability = totals.round(VOTE_DECIMALS)
        p_positive, p_negative = np.maximum(
            [probability, 1 - probability], sys.float_info.min
        )
        return np.log(p_positive / p_negative)


def import_trees(spark: SparkSession, pipeline: FittedPipeline) -> ImportedTrees | None:
    """Convert a fitted pipeline to array-based trees, or return None if it is unsupported.

    The classifier must be a tree model within ``MAX_LEAVES`` that reads untransformed features.
    Assembler and selector stages are traced back to the original feature indices.
    """
    classifier = pipeline.classifier
    inputs = pipeline.plain_inputs()
    match classifier:
        case DecisionTreeClassificationModel():
            depths, weights = [classifier.depth], [1.0]
        case RandomForestClassificationModel():
            depths = [tree.depth for tree in classifier.trees]
            weights = [1 / len(depths)] * len(depths)
        case GBTClassificationModel():
            depths = [tree.depth for tree in classifier.trees]
            # MLlib's margin is half the log-odds.
            weights = [2 * weight for weight in classifier.treeWeights]
        case _:
            return None
    n_leaves = 1 << max(1, *depths)
    if inputs is None or len(depths) * n_leaves > MAX_LEAVES:
        return None
    is_boosted = isinstance(classifier, GBTClassificationModel)
    nodes = _load_saved_nodes(spark, classifier, is_boosted)
    return _build_imported_trees(nodes, inputs, weights, n_leaves, is_boosted)


def _load_saved_nodes(
    spark: SparkSession, classifier: Model, is_boosted: bool
) -> dict[tuple, Row]:
    """Save the model and read back its nodes, keyed by (tree ID, node ID).

    For regression nodes, the first element of ``impurityStats`` is the node's weight.
    """
    cover_sql = (
        "impurityStats[0]" if is_boosted else "(impurityStats[0] + impurityStats[1])"
    )
    value_sql = "prediction" if is_boosted else f"impurityStats[1] / {cover_sql}"
    with scratch_scope(spark):
        model_path = scratch_path(spark, "trees")
        classifier.save(model_path)
        saved_df = spark.read.parquet(f"{model_path}/data")
        fields = (
            ["treeID", "nodeData.*"]
            if "treeID" in saved_df.columns
            else ["0 AS treeID", "*"]
        )
        nodes_df = saved_df.selectExpr(*fields).selectExpr(
            "*", f"{cover_sql} AS cover", f"{value_sql} AS value"
        )
        return {(node.treeID, node.id): node for node in nodes_df.collect()}


def _build_imported_trees(
    nodes: Mapping[tuple, Row],
    inputs: Sequence[int],
    weights: Sequence[float],
    n_leaves: int,
    is_boosted: bool,
) -> ImportedTrees:
    shape = len(weights), n_leaves
    features = np.full(shape, NO_SPLIT, np.int16)
    thresholds = np.full(shape, np.inf)
    gains, values, covers = np.zeros((3, *shape))
    for tree, weight in enumerate(weights):
        for heap_idx, node in _iter_heap_order(nodes, tree):
            if node.leftChild < 0:
                leaf = (
                    tree,
                    (heap_idx << (n_leaves.bit_length() - heap_idx.bit_length()))
                    - n_leaves,
                )
                values[leaf], covers[leaf] = weight * node.value, node.cover
            else:
                features[tree, heap_idx] = inputs[node.split.featureIndex]
                (thresholds[tree, heap_idx],) = node.split.leftCategoriesOrThreshold
                gains[tree, heap_idx] = node.gain * node.cover
    return ImportedTrees(features, thresholds, gains, values, covers, 0.0, is_boosted)


def _iter_heap_order(
    nodes: Mapping[tuple, Row], tree: int
) -> Iterator[tuple[int, Row]]:
    queue = [(1, 0)]
    for heap_idx, node_id in queue:
        node = nodes[tree, node_id]
        yield heap_idx, node
        if node.leftChild >= 0:
            queue += [
                (2 * heap_idx, node.leftChild),
                (2 * heap_idx + 1, node.rightChild),
            ]
