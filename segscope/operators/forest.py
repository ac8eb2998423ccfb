"""Predicting segments with a forest that was saved as a table of nodes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NODES_DDL = "tree int, node bigint, position int, threshold double, cluster int, shares array<double>"


def forest_nodes(saved_model: DataFrame) -> DataFrame:
    """The node table of a fitted forest, from the ``data`` table that its model was saved with.

    ``shares`` holds the share of each segment among a leaf's training rows.
    """
    stats = F.col("nodeData.impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
    inner = F.col("nodeData.leftChild") >= 0
    flat = saved_model.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("id"), F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.when(inner, F.col("nodeData.split.featureIndex")).otherwise(-1).alias("position"),
        F.when(inner, F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))).otherwise(0.0).alias("threshold"),
        F.col("nodeData.prediction").cast("int").alias("cluster"), F.transform(stats, lambda x: F.try_divide(x, total)).alias("shares"),
    )

    def number(tree: pd.DataFrame) -> pd.DataFrame:
        # Children have higher ids than their parent.
        tree, numbers = tree.sort_values("id"), {0: 1}
        for at, left, right in zip(tree["id"], tree["left"], tree["right"]):
            if left >= 0:
                numbers[left], numbers[right] = 2 * numbers[at], 2 * numbers[at] + 1
        return tree.assign(node=tree["id"].map(numbers))[["tree", "node", "position", "threshold", "cluster", "shares"]]

    return flat.groupBy("tree").applyInPandas(number, NODES_DDL)


class NodeForest:
    """Trees as rows ``(tree, node, position, threshold, cluster)``; node ``n`` has the children 2n and 2n + 1.

    Each tree votes for its leaf's cluster, or in parts by the leaf's
    ``shares`` if the table has them.  A saved forest has a fixed number of
    trees and of training rows, so it travels with the tasks.
    """

    def __init__(self, nodes: DataFrame):
        shares = [c for c in nodes.columns if c == "shares"]
        rows = nodes.select("tree", "node", "position", "threshold", "cluster", *shares).distinct().toPandas()
        rows["tree"] = rows["tree"].astype("category").cat.codes
        rows = rows.sort_values(["tree", "node"])
        self.trees = int(rows["tree"].max()) + 1
        self.keys = (rows["tree"].to_numpy(np.int64) << 40) + rows["node"].to_numpy(np.int64)
        self.position = rows["position"].to_numpy(np.int64)
        self.threshold = rows["threshold"].to_numpy(np.float64)
        self.cluster = rows["cluster"].to_numpy(np.int64)
        self.shares = np.stack(rows["shares"]).astype(np.float64) if shares else np.eye(int(self.cluster.max()) + 1)[self.cluster]

    def votes(self, x: np.ndarray) -> np.ndarray:
        """How many trees are for each cluster, for each row of ``x``."""
        votes = np.zeros((len(x), self.shares.shape[1]))
        rows = np.arange(len(x))
        for tree in range(self.trees):
            node = np.ones(len(x), np.int64)
            while True:
                at = np.searchsorted(self.keys, (tree << 40) + node)
                inner = self.position[at] >= 0
                if not inner.any():
                    break
                right = x[rows, np.maximum(self.position[at], 0)] > self.threshold[at]
                node = np.where(inner, 2 * node + right, node)
            votes += self.shares[at]
        return votes

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The cluster with the most votes for each row of ``x``, the lowest on ties."""
        return self.votes(x).argmax(axis=1)

    def column(self, values: Column) -> Column:
        """Prediction from an array of standardised values in model order."""
        return F.pandas_udf(lambda x: pd.Series(self.predict(np.stack(x)) if len(x) else []).astype("int32"), "int")(values)

    def opinion(self, values: Column) -> Column:
        """``(cluster, share)``: the prediction and its share of the votes."""

        def judge(x: pd.Series) -> pd.DataFrame:
            votes = self.votes(np.stack(x)) if len(x) else np.zeros((0, 1))
            return pd.DataFrame({"cluster": votes.argmax(axis=1).astype("int32"), "share": votes.max(axis=1) / self.trees})

        return F.pandas_udf(judge, "cluster int, share double")(values)
