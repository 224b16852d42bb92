"""Spark ML's boosted trees as plain arrays, to score batches inside Arrow functions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel


@dataclass(frozen=True)
class TreeArrays:
    """Nodes of one tree: go left where ``x[feature] <= threshold``; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.value[at]


def tree_arrays(model: GBTClassificationModel) -> list[tuple[float, TreeArrays]]:
    """Weight and nodes of each tree. Features must be continuous."""

    def walk(node, nodes: list) -> int:
        at = len(nodes)
        nodes.append((0, np.inf, at, at, node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            left, right = walk(node.leftChild(), nodes), walk(node.rightChild(), nodes)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    trees = []
    for weight, tree in zip(model.treeWeights, model.trees):
        nodes: list = []
        root = tree._java_obj.rootNode()
        walk(root, nodes)
        trees.append((weight, TreeArrays(*map(np.array, zip(*nodes)), root.subtreeDepth())))
    return trees


def probabilities(trees: list[tuple[float, TreeArrays]], x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x``."""
    return 1 / (1 + np.exp(-2 * sum(weight * tree.predict(x) for weight, tree in trees)))
