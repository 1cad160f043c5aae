"""Fitted Spark ML trees as plain values and as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Leaf:
    value: float


@dataclass(frozen=True)
class Split:
    """Rows whose feature is at most ``limit`` go to ``low``, others to ``high``."""

    feature: int
    limit: float
    low: Leaf | Split
    high: Leaf | Split


def grown_trees(model) -> list[tuple[float, Leaf | Split]]:
    """(weight, tree) for each tree of a fitted gradient-boosting model with continuous features."""
    def read(node):
        if node.subtreeDepth() == 0:
            return Leaf(node.prediction())
        return Split(node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild()))

    return [(weight, read(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]


def conditions(tree: Leaf | Split, path: tuple = ()) -> list[tuple]:
    """Every path below the root as a conjunction of (feature, limit, whether above it)."""
    if isinstance(tree, Leaf):
        return []
    low, high = (*path, (tree.feature, tree.limit, False)), (*path, (tree.feature, tree.limit, True))
    return [low, high, *conditions(tree.low, low), *conditions(tree.high, high)]


def tree_column(tree: Leaf | Split, features: list[Column]) -> Column:
    """The tree's value as nested conditions on the feature columns."""
    if isinstance(tree, Leaf):
        return F.lit(tree.value)
    return F.when(features[tree.feature] <= tree.limit, tree_column(tree.low, features)).otherwise(
        tree_column(tree.high, features))
