"""Saved boosted trees as tables: every node of a model, what its splits gain, and what each feature adds to a prediction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.models.gbt import FEATURES, assembled, load_model

NODES = (
    "tree int, node int, feature string, missing_flag boolean, threshold double, training_rows long, "
    "training_weight double, gain double, value double, weight double"
)


def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Every node of the model saved at ``path``, read from its files.

    Trees count from 1 in fitting order. Node 1 is a tree's root and node n splits into 2n (values up to
    ``threshold``) and 2n + 1. ``missing_flag`` is true if the split tests whether ``feature`` was missing.
    ``training_rows`` reached the node in fitting, with ``training_weight`` in all. ``value`` is the node's
    prediction and ``weight`` the tree's factor. Leaves have no feature, threshold and gain.
    """
    columns = load_model(path).stages[1].getInputCols()
    n = F.col("nodeData")
    weights = spark.read.parquet(f"{path}/stages/2_*/treesMetadata").toDF("treeID", "metadata", "weight")
    saved = spark.read.parquet(f"{path}/stages/2_*/data").select(
        (F.col("treeID") + 1).alias("tree"),
        *[n[c].alias(c) for c in ("id", "leftChild", "rightChild")],
        F.get(F.array(*[F.lit(c) for c in columns]), n["split"]["featureIndex"]).alias("column"),
        F.get(n["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        n["rawCount"].alias("training_rows"),
        n["impurityStats"][0].alias("training_weight"),
        F.when(n["leftChild"] >= 0, n["gain"]).alias("gain"),
        n["prediction"].alias("value"),
    )

    def place(tree: pd.DataFrame) -> pd.DataFrame:
        """Number one tree's nodes from the root down; a parent is saved before its children."""
        at = {0: 1}
        for i, left, right in tree.sort_values("id")[["id", "leftChild", "rightChild"]].itertuples(index=False):
            if left >= 0:
                at[left], at[right] = 2 * at[i], 2 * at[i] + 1
        return pd.DataFrame({"tree": tree["tree"], "id": tree["id"], "node": tree["id"].map(at)})

    places = saved.select("tree", "id", "leftChild", "rightChild").groupBy("tree").applyInPandas(place, "tree int, id int, node int")
    names = [c.split()[0] for c in NODES.split(", ")]
    return (
        saved.join(places, ["tree", "id"])
        .join(weights.select((F.col("treeID") + 1).alias("tree"), "weight"), "tree")
        .withColumns({"feature": F.substr("column", F.lit(4)), "missing_flag": F.coalesce(F.col("column").startswith("m__"), F.lit(False))})
        .select(*names)
    )


def split_totals(nodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Importance of each feature three ways: share of gain, rows its splits covered and how many there are.

    A split's gain counts for every training row that reached it, by weight.
    """
    gain = F.sum(F.col("gain") * F.col("training_weight"))
    totals = nodes.where("feature is not null").groupBy(*keys, "feature").agg(
        gain.alias("total"), F.sum("training_rows").alias("rows_covered"), F.count(F.lit(1)).alias("splits")
    )
    share = F.try_divide("total", F.sum("total").over(Window.partitionBy(*keys)))
    return totals.select(*keys, "feature", F.coalesce(share, F.lit(0.0)).alias("gain"), "rows_covered", "splits")


def explain_predictions(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """How far each feature raised or lowered the prediction of each row by the model saved at ``path``.

    On a row's way through a tree every change of the nodes' value is credited to the feature of the split, times
    the tree's weight. ``baseline`` sums the roots; with all contributions of a row it gives the prediction.
    Returns ``key``, ``feature``, ``baseline`` and ``contribution``, one row per feature. Tasks hold the model's
    trees as arrays; their size is set by the model's settings, not by the data.
    """
    model = load_model(path)
    columns = model.stages[1].getInputCols()
    features = list(dict.fromkeys(c[3:] for c in columns))
    owner = np.array([features.index(c[3:]) for c in columns])
    flagged = {(c[3:], c.startswith("m__")): i for i, c in enumerate(columns)}
    trees = []
    for _, nodes in tree_nodes(spark, path).toPandas().groupby("tree"):
        nodes = nodes.sort_values("node")
        split = nodes["feature"].notna()
        tests = [flagged[f, m] if s else -1 for f, m, s in zip(nodes["feature"], nodes["missing_flag"], split, strict=True)]
        trees.append((nodes["node"].to_numpy(), np.array(tests), nodes["threshold"].to_numpy(), nodes["value"].to_numpy() * nodes["weight"].to_numpy()))
    baseline = float(sum(values[0] for *_, values in trees))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist(), dtype=float).reshape(len(batch), len(columns))
            credit = np.zeros((len(batch), len(features)))
            for node, test, threshold, value in trees:
                at, moving = np.zeros(len(batch), dtype=int), np.arange(len(batch))
                while len(moving := moving[test[at[moving]] >= 0]):
                    here = at[moving]
                    right = x[moving, test[here]] > threshold[here]
                    there = np.searchsorted(node, 2 * node[here] + right)
                    credit[moving, owner[test[here]]] += value[there] - value[here]
                    at[moving] = there
            yield pd.DataFrame({key: batch[key], "baseline": baseline, "contributions": list(credit)})

    ready = assembled(model, rows).select(key, vector_to_array(FEATURES).alias("x"))
    kind = rows.schema[key].dataType.simpleString()
    found = ready.mapInPandas(explain, f"`{key}` {kind}, baseline double, contributions array<double>")
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.col("contributions").alias("contribution"))
    return found.select(key, "baseline", F.inline(pairs)).select(key, "feature", "baseline", "contribution")
