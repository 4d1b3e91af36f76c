"""Tree-path attributions: signed per-feature contributions to each row's log-odds.

For every tree, the walk from the root to the row's leaf passes split nodes; each step
moves the tree's output from the parent's node value to the child's node value, and the
change is credited to the parent's split feature.  Summed over the weighted trees, the
contributions plus one bias (the weighted root values, shared by all rows) equal the
row's margin exactly.  Spark's boosted classifier reports P(attack) = sigmoid(2·margin),
so everything is scaled by 2 to the log-odds scale.

The trees are a few thousand numbers at most (trees × nodes, fixed by the model's
settings, not by the data), so they ship to the tasks inside the function; rows stream
through ``mapInPandas`` in Arrow batches and are walked with vectorised numpy, one
level of all trees at a time, never one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's boosted classifier: log-odds = LOGIT_SCALE · margin.
LOGIT_SCALE = 2.0


def load_trees(spark: SparkSession, model_dir: str) -> list[dict]:
    """Node arrays of every tree of a saved ensemble, with the tree weights.

    Each tree is a dict of numpy arrays indexed by node id: split feature (-1 at
    leaves), threshold, left and right child ids (-1 at leaves) and node value; plus its
    root id and weight.
    """
    nodes = spark.read.parquet(f"{model_dir}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("categories"))
    # Bounded by the model settings (trees × 2^(depth+1) nodes), not by the data.
    table = nodes.toPandas()
    if (table["categories"] >= 0).any():
        raise ValueError("categorical splits are not supported by the path walk")
    weights = GBTClassificationModel.load(model_dir).treeWeights
    trees = []
    for tree_id, t in table.groupby("treeID"):
        n = int(t["id"].max()) + 1
        arr = {k: np.full(n, -1, dtype=np.int64) for k in ("feature", "left", "right")}
        arr["cut"] = np.zeros(n)
        arr["value"] = np.zeros(n)
        ids = t["id"].to_numpy()
        arr["value"][ids] = t["value"].to_numpy()
        arr["left"][ids] = t["left"].to_numpy()
        arr["right"][ids] = t["right"].to_numpy()
        split = arr["left"][ids] >= 0
        arr["feature"][ids[split]] = t["feature"].to_numpy()[split]
        arr["cut"][ids[split]] = [c[0] for c in t["cut"].to_numpy()[split]]
        children = set(arr["left"][ids]) | set(arr["right"][ids])
        roots = [i for i in ids if i not in children]
        arr["root"] = int(roots[0])
        arr["weight"] = float(weights[int(tree_id)])
        trees.append(arr)
    return trees


def bias(trees: list[dict]) -> float:
    """The log-odds every row starts from: weighted root values of all trees."""
    return LOGIT_SCALE * sum(t["weight"] * t["value"][t["root"]] for t in trees)


def walk(x: np.ndarray, trees: list[dict], n_features: int) -> np.ndarray:
    """Per-row, per-feature log-odds contributions of rows ``x`` (rows × features)."""
    out = np.zeros((x.shape[0], n_features))
    rows = np.arange(x.shape[0])
    for t in trees:
        node = np.full(x.shape[0], t["root"], dtype=np.int64)
        scale = LOGIT_SCALE * t["weight"]
        active = t["left"][node] >= 0
        while active.any():
            at = node[active]
            f = t["feature"][at]
            # Spark's continuous split: left when value ≤ threshold (NaN goes right).
            go_left = x[rows[active], f] <= t["cut"][at]
            child = np.where(go_left, t["left"][at], t["right"][at])
            np.add.at(out, (rows[active], f), scale * (t["value"][child] - t["value"][at]))
            node[active] = child
            active = t["left"][node] >= 0
    return out


def path_contributions(rows: DataFrame, key: str, features: list[str], trees: list[dict]) -> DataFrame:
    """One row per (key, feature): the feature's contribution to the row's log-odds.

    Map-only: each Arrow batch of ``rows`` is walked through all trees in the task.
    """
    names = list(features)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = b[names].to_numpy(dtype=np.float64, na_value=np.nan)
            c = walk(x, trees, len(names))
            yield pd.DataFrame({
                key: np.repeat(b[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), len(b)),
                "contribution": c.reshape(-1)})

    schema = f"{key} BIGINT, feature STRING, contribution DOUBLE"
    return rows.select(key, *names).mapInPandas(per_batch, schema)

