"""Boosted regression trees on Spark MLlib: model input, fitting, scoring, importance, persistence.

A fitted model is a ``PipelineModel`` of three stages: a SQL step that makes
every feature finite (NULL, NaN and infinite become 0, optionally with a 0/1
missing flag per feature), a ``VectorAssembler`` and a ``GBTRegressionModel``
with squared-error loss. Saving the pipeline keeps the missing-value rule with
the trees, so scoring after a reload needs only the raw feature columns.

Learning-rate note: MLlib fits each tree to twice the residual under squared
loss, so a boosting rate ``eta`` in the usual sense maps to ``stepSize = eta / 2``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.config import checkpoint

FEATURES = "features"


@dataclass(frozen=True)
class GBTParams:
    """Settings of one boosted-tree fit.

    ``min_child`` is the minimum rows per leaf, ``subsample`` the row share per
    tree, ``colsample`` the feature share per split (1 means all) and ``gamma``
    the minimum information gain of a split.
    """

    rounds: int = 100
    eta: float = 0.1
    depth: int = 6
    min_child: int = 1
    subsample: float = 1.0
    colsample: float = 1.0
    gamma: float = 0.0
    seed: int = 0

    def with_rounds(self, rounds: int) -> GBTParams:
        return replace(self, rounds=int(rounds))


def _finite(col: str) -> str:
    q = f"`{col}`"
    return (
        f"CASE WHEN {q} IS NULL OR isnan(CAST({q} AS DOUBLE)) OR CAST({q} AS DOUBLE) IN "
        f"(double('inf'), double('-inf')) THEN 0.0 ELSE CAST({q} AS DOUBLE) END"
    )


def _missing(col: str) -> str:
    q = f"`{col}`"
    return (
        f"CASE WHEN {q} IS NULL OR isnan(CAST({q} AS DOUBLE)) OR CAST({q} AS DOUBLE) IN "
        f"(double('inf'), double('-inf')) THEN 1.0 ELSE 0.0 END"
    )


def model_columns(features: Sequence[str], flag_missing: bool) -> list[str]:
    """Names of the assembled columns: each feature, then a missing flag per feature if asked."""
    cols = [f"f__{c}" for c in features]
    if flag_missing:
        cols += [f"m__{c}" for c in features]
    return cols


def prepare_stage(features: Sequence[str], flag_missing: bool) -> SQLTransformer:
    """SQL step making features finite (0 for NULL, NaN, infinity) with optional missing flags."""
    parts = [f"{_finite(c)} AS `f__{c}`" for c in features]
    if flag_missing:
        parts += [f"{_missing(c)} AS `m__{c}`" for c in features]
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def regressor(params: GBTParams, label: str, weight: str | None = None) -> GBTRegressor:
    strategy = "all" if params.colsample >= 1.0 else str(float(params.colsample))
    kw = dict(
        featuresCol=FEATURES,
        labelCol=label,
        predictionCol="prediction",
        lossType="squared",
        maxIter=int(params.rounds),
        maxDepth=int(params.depth),
        stepSize=float(params.eta) / 2.0,
        subsamplingRate=float(params.subsample),
        minInstancesPerNode=int(params.min_child),
        minInfoGain=float(params.gamma),
        featureSubsetStrategy=strategy,
        seed=int(params.seed),
    )
    if weight:
        kw["weightCol"] = weight
    return GBTRegressor(**kw)


def fit_gbt(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: GBTParams,
    weight: str | None = None,
    flag_missing: bool = False,
) -> PipelineModel:
    """Fit squared-error boosted trees on the rows of ``df`` (label must be non-NULL).

    A fit runs a job for each level of each tree, and every task of it carries the whole lineage of the training rows.
    So the assembled rows are checkpointed first; their partitions and order stay, and with them the fitted trees.
    """
    prepare = [prepare_stage(features, flag_missing), VectorAssembler(inputCols=model_columns(features, flag_missing), outputCol=FEATURES)]
    rows = PipelineModel(stages=prepare).transform(df).select(FEATURES, label, *([weight] if weight else []))
    trees = regressor(params, label, weight).fit(checkpoint(df.sparkSession, rows))
    return PipelineModel(stages=[*prepare, trees])


def assembled(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's finite features and assembled vector, ready for the trees."""
    return PipelineModel(stages=model.stages[:-1]).transform(df)


def rmse_each_round(model: PipelineModel, df: DataFrame) -> list[float]:
    """Root mean squared error of the first k trees for every k, on ``df``.

    The model's own weight column, if any, weights the average.
    """
    trees = model.stages[-1]
    return [math.sqrt(max(v, 0.0)) for v in trees.evaluateEachIteration(assembled(model, df), "squared")]


def score(model: PipelineModel, df: DataFrame, keys: Sequence[str], out: str = "prediction") -> DataFrame:
    """Predictions with the row keys attached."""
    return model.transform(df).select(*keys, F.col("prediction").alias(out))


def feature_importance(model: PipelineModel, features: Sequence[str] | None = None) -> list[tuple[str, float, float]]:
    """(feature, gain share, gain relative to the top feature) for every model column.

    MLlib's importances are the total impurity gain of splits on each feature,
    normalised to sum to 1.
    """
    names = model.stages[1].getInputCols()
    imp = model.stages[-1].featureImportances.toArray().tolist()
    top = max(imp) if imp else 0.0
    out = []
    for name, g in zip(names, imp):
        label = name[3:] if name.startswith("f__") else name[3:] + "_missing"
        out.append((label, float(g), float(g / top) if top > 0 else 0.0))
    return out


def feature_gains(model: PipelineModel) -> list[tuple[str, float, float]]:
    """Like ``feature_importance`` with one row per feature: the gain of a missing flag counts towards its feature."""
    gains: dict[str, float] = {}
    for column, gain in zip(model.stages[1].getInputCols(), model.stages[-1].featureImportances.toArray().tolist(), strict=True):
        gains[column[3:]] = gains.get(column[3:], 0.0) + gain
    top = max(gains.values(), default=0.0)
    return [(name, gain, gain / top if top > 0 else 0.0) for name, gain in gains.items()]


def importance_table(spark, model: PipelineModel) -> DataFrame:
    """Feature importance of a fitted model as a DataFrame (one row per model column)."""
    return spark.createDataFrame(feature_importance(model), "feature string, gain double, relative_gain double")


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline at a new ``path``; an existing path is refused rather than replaced."""
    model.write().save(path)


def feature_names(model: PipelineModel) -> list[str]:
    """The columns that a fitted model reads, in training order."""
    return [c[3:] for c in model.stages[1].getInputCols() if c.startswith("f__")]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
