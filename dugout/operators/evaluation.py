"""Forecast evaluation: error metrics, tail percent error, calibration, trial and feature ranking.

Inputs are DataFrames of (actual, predicted) pairs, trial logs and importance
tables. Metrics are single aggregates; calibration reads one scalar back and
scales every prediction with it, so no row of the scored table leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n, mean absolute error and root mean squared error (NULL when n is 0)."""
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    return pairs.where(e.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def tail_percent_error(
    pairs: DataFrame, threshold: float = 500.0, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """One row: pairs with predicted >= threshold and their mean 100 |(a - p) / p| (NULL if none)."""
    a = F.col(actual).cast("double")
    p = F.col(predicted).cast("double")
    tail = pairs.where((p >= threshold) & a.isNotNull())
    return tail.agg(
        F.count(F.lit(1)).alias("n_tail"),
        F.avg(F.abs(F.try_divide(a - p, p)) * 100.0).alias("pct"),
    )


def calibration_factor(pct: float | None) -> float:
    """1 + pct / 100, or 1 when there is no tail error."""
    return 1.0 if pct is None else 1.0 + pct / 100.0


def calibrate(scored: DataFrame, pct: float | None, predicted: str = "predicted", out: str = "calibrated") -> DataFrame:
    """Multiplies every prediction by ``1 + pct / 100`` (factor 1 when ``pct`` is None)."""
    return scored.withColumn(out, F.col(predicted).cast("double") * F.lit(calibration_factor(pct)))


def tail_pct_value(pairs: DataFrame, threshold: float = 500.0, **cols) -> float | None:
    """The tail percent error as a driver-side scalar."""
    return tail_percent_error(pairs, threshold, **cols).first()["pct"]


def best_trial(trials: DataFrame, metric: str = "rmse", trial: str = "trial") -> DataFrame:
    """The trial with the lowest non-NULL metric; the earlier trial wins a tie."""
    return trials.where(F.col(metric).isNotNull() & ~F.isnan(metric)).orderBy(F.asc(metric), F.asc(trial)).limit(1)


def top_features(importance: DataFrame, k: int = 10, gain: str = "gain", feature: str = "feature") -> DataFrame:
    """The ``k`` features with the largest gain, ties by name, ranked 1..k."""
    top = importance.orderBy(F.desc(gain), F.asc(feature)).limit(k)
    w = Window.orderBy(F.desc(gain), F.asc(feature))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), feature, gain)

