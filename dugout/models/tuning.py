"""Choosing boosted-tree settings: cross-validated round curves, grid search and random search.

Folds come from a seeded hash of each row's key, so they repeat across runs and
need no shuffle. One fit per fold with the largest round count gives the
held-out error of every smaller round count too (the first k trees of a fit are
the fit with k rounds), so round counts never cost extra fits. Independent fits
run concurrently from a thread pool; each is an ordinary distributed MLlib job.
Only trial scores and settings reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.models.gbt import GBTParams, fit_gbt, rmse_each_round

TRAINING_PARTITIONS = 2


def with_folds(df: DataFrame, keys: Sequence[str], folds: int = 5, seed: int = 0) -> DataFrame:
    """Adds ``fold`` in 0..folds-1 from a seeded hash of the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    return df.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def _workers(spark: SparkSession, n_tasks: int) -> int:
    return max(1, min(n_tasks, spark.sparkContext.defaultParallelism, 8))


def run_parallel(spark: SparkSession, fns: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark jobs from a thread pool, results in input order."""
    if not fns:
        return []
    with ThreadPoolExecutor(max_workers=_workers(spark, len(fns))) as pool:
        return list(pool.map(lambda f: f(), fns))


@contextmanager
def training_rows(df: DataFrame, keys: Sequence[str], partitions: int = TRAINING_PARTITIONS) -> Iterator[DataFrame]:
    """Model input cached for the length of a ``with`` block.

    Rows are dealt to ``partitions`` by a hash of ``keys`` and ordered by them. Row samples
    of boosted trees are drawn per partition, so a fit repeats for one setting of ``partitions``
    whatever the table's size or layout; raise it when training rows outgrow a few tasks.
    """
    rows = df.repartition(partitions, *keys).sortWithinPartitions(*keys).cache()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def fold_curves(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    params: GBTParams,
    folds: int,
    weight: str | None = None,
    flag_missing: bool = False,
) -> list[list[float]]:
    """Held-out RMSE of each round count, one curve per non-empty fold (``data`` has ``fold``)."""
    spark = data.sparkSession
    present = sorted(r["fold"] for r in data.select("fold").distinct().collect())

    def job(f: int):
        def run():
            model = fit_gbt(data.where(F.col("fold") != f), features, label, params, weight, flag_missing)
            return rmse_each_round(model, data.where(F.col("fold") == f))

        return run

    usable = [f for f in present if len(present) > 1]
    return run_parallel(spark, [job(f) for f in usable])


def mean_curve(curves: Sequence[Sequence[float]]) -> tuple[list[float], list[float]]:
    """Mean and standard deviation across folds of the RMSE at each round."""
    if not curves:
        return [], []
    arr = np.array([list(c) for c in curves], dtype=float)
    sd = arr.std(axis=0, ddof=1) if arr.shape[0] > 1 else np.zeros(arr.shape[1])
    return arr.mean(axis=0).tolist(), sd.tolist()


def choose_round(curve: Sequence[float], patience: int = 10) -> tuple[int, float]:
    """The round with the lowest mean RMSE, scanning until ``patience`` rounds pass without a gain."""
    best_round, best = 0, math.inf
    for i, v in enumerate(curve, start=1):
        if v < best:
            best_round, best = i, v
        elif i - best_round >= patience:
            break
    return best_round, best


def stopped_curve(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    params: GBTParams,
    folds: int,
    patience: int = 10,
    weight: str | None = None,
    flag_missing: bool = False,
) -> tuple[list[float], list[float]]:
    """Mean and spread of held-out RMSE per round, trained only until ``patience`` rounds pass without a gain.

    Fits start with twice ``patience`` rounds and are repeated with five times as many while the best round is
    too recent, up to ``params.rounds``, so that the short fits add little to a long one. The first k trees of a fit are the fit with k rounds, so ``choose_round``
    finds the round that it finds on the whole curve.
    """
    rounds = min(params.rounds, max(1, 2 * patience))
    while True:
        mean, sd = mean_curve(fold_curves(data, features, label, params.with_rounds(rounds), folds, weight, flag_missing))
        if rounds >= params.rounds or rounds - choose_round(mean, patience)[0] >= patience:
            return mean, sd
        rounds = min(params.rounds, 5 * rounds)


@dataclass
class RoundChoice:
    """``curve`` and ``sd`` cover the rounds that were trained."""

    curve: list[float]
    sd: list[float]
    best_round: int
    best_rmse: float

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i + 1, float(m), float(s), (i + 1) == self.best_round)
            for i, (m, s) in enumerate(zip(self.curve, self.sd))
        ]
        return spark.createDataFrame(rows, "round int, mean_rmse double, sd_rmse double, chosen boolean")


def cv_rounds(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    params: GBTParams,
    folds: int = 5,
    patience: int = 10,
    weight: str | None = None,
    flag_missing: bool = False,
) -> RoundChoice:
    """Mean held-out RMSE per round and the chosen round; training stops early, at the latest at ``params.rounds``."""
    mean, sd = stopped_curve(data, features, label, params, folds, patience, weight, flag_missing)
    best_round, best = choose_round(mean, patience)
    return RoundChoice(mean, sd, max(best_round, 1), best)


PARAM_NAMES = tuple(f.name for f in fields(GBTParams))


def _trial_rows(grid: Sequence[GBTParams], extra: Sequence[tuple]) -> list[tuple]:
    return [(i + 1, *[getattr(p, n) for n in PARAM_NAMES], *e) for i, (p, e) in enumerate(zip(grid, extra))]


_PARAM_SCHEMA = (
    "rounds int, eta double, depth int, min_child int, subsample double, colsample double, gamma double, seed int"
)


def grid_search(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[GBTParams],
    folds: int = 5,
    weight: str | None = None,
    flag_missing: bool = False,
) -> tuple[DataFrame, GBTParams, float]:
    """Cross-validate every grid point; lowest mean RMSE wins, the earliest point on ties.

    Points that differ only in ``rounds`` share one fit per fold. Returns the trial
    log (one row per point, with ``selected``), the winning settings and its RMSE.
    """
    spark = data.sparkSession
    groups: dict[GBTParams, int] = {}
    for p in grid:
        base = replace(p, rounds=0)
        groups[base] = max(groups.get(base, 0), p.rounds)
    bases = list(groups)
    curves_by_base = run_parallel(
        spark,
        [
            (lambda b=b: mean_curve(fold_curves(data, features, label, b.with_rounds(groups[b]), folds, weight, flag_missing))[0])
            for b in bases
        ],
    )
    lookup = dict(zip(bases, curves_by_base))
    scores = []
    for p in grid:
        curve = lookup[replace(p, rounds=0)]
        scores.append(curve[p.rounds - 1] if len(curve) >= p.rounds else math.nan)
    best_i = min(range(len(grid)), key=lambda i: (math.isnan(scores[i]), scores[i], i))
    rows = _trial_rows(grid, [(float(s), i == best_i) for i, s in enumerate(scores)])
    trials = spark.createDataFrame(rows, f"trial int, {_PARAM_SCHEMA}, mean_rmse double, selected boolean")
    return trials, grid[best_i], scores[best_i]


def grid_search_rounds(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[GBTParams],
    folds: int = 5,
    patience: int = 10,
    weight: str | None = None,
    flag_missing: bool = False,
) -> DataFrame:
    """For each grid point, the round chosen by cross-validation (up to its ``rounds``) and its RMSE.

    Points that differ only in ``rounds`` share one fit per fold.
    """
    spark = data.sparkSession
    most: dict[GBTParams, int] = {}
    for p in grid:
        most[p.with_rounds(0)] = max(most.get(p.with_rounds(0), 0), p.rounds)
    curves = run_parallel(
        spark,
        [
            (lambda p=p.with_rounds(n): mean_curve(fold_curves(data, features, label, p, folds, weight, flag_missing)))
            for p, n in most.items()
        ],
    )
    held = dict(zip(most, curves, strict=True))
    choices = []
    for p in grid:
        mean, sd = (part[: p.rounds] for part in held[p.with_rounds(0)])
        best_round, best = choose_round(mean, patience)
        choices.append(RoundChoice(mean, sd, max(best_round, 1), best))
    best_i = min(range(len(grid)), key=lambda i: (choices[i].best_rmse, i))
    rows = _trial_rows(
        grid, [(float(c.best_rmse), int(c.best_round), i == best_i) for i, c in enumerate(choices)]
    )
    return spark.createDataFrame(
        rows, f"trial int, {_PARAM_SCHEMA}, best_rmse double, best_round int, selected boolean"
    )


@dataclass(frozen=True)
class SearchSpace:
    """Ranges for random search: integer ranges inclusive, real ranges uniform."""

    depth: tuple[int, int] = (4, 8)
    rounds: tuple[int, int] = (500, 3000)
    min_child: tuple[int, int] = (10, 30)
    eta: tuple[float, float] = (0.005, 0.3)
    subsample: tuple[float, float] = (0.6, 0.9)
    colsample: tuple[float, float] = (0.6, 0.9)
    gamma: tuple[float, float] = (0.0, 0.0)

    def draw(self, n: int, seed: int) -> list[GBTParams]:
        rng = np.random.RandomState(seed)
        out = []
        for _ in range(n):
            out.append(
                GBTParams(
                    depth=int(rng.randint(self.depth[0], self.depth[1] + 1)),
                    rounds=int(rng.randint(self.rounds[0], self.rounds[1] + 1)),
                    min_child=int(rng.randint(self.min_child[0], self.min_child[1] + 1)),
                    eta=float(rng.uniform(*self.eta)),
                    subsample=float(rng.uniform(*self.subsample)),
                    colsample=float(rng.uniform(*self.colsample)),
                    gamma=float(rng.uniform(*self.gamma)),
                    seed=int(seed),
                )
            )
        return out


def random_search(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    evaluate: Callable,
    space: SearchSpace,
    n: int,
    seed: int,
    weight: str | None = None,
    flag_missing: bool = False,
) -> tuple[DataFrame, GBTParams, object]:
    """Fit ``n`` sampled settings on ``train`` and rank them by ``evaluate(model, test)`` (lower wins).

    ``evaluate`` returns the held-out RMSE used for ranking; the earliest trial wins
    ties. Only the best model so far is kept. Returns the trial log, the winning settings and the winning model.
    """
    spark = train.sparkSession
    draws = space.draw(n, seed)

    best: list = []
    lock = Lock()

    def job(i: int):
        def run():
            model = fit_gbt(train, features, label, draws[i], weight, flag_missing)
            score = float(evaluate(model, test))
            rank = (math.isnan(score), score, i)
            with lock:
                if not best or rank < best[0]:
                    best[:] = [rank, model]
            return score

        return run

    scores = run_parallel(spark, [job(i) for i in range(n)])
    (_, _, best_i), model = best
    rows = _trial_rows(draws, [(s, i == best_i) for i, s in enumerate(scores)])
    trials = spark.createDataFrame(rows, f"trial int, {_PARAM_SCHEMA}, rmse double, selected boolean")
    return trials, draws[best_i], model


def mean_baseline_rmse(data: DataFrame, label: str) -> float:
    """Mean over folds of the held-out RMSE of predicting the training folds' mean label."""
    per_fold = data.groupBy("fold").agg(F.sum(label).alias("s"), F.count(F.lit(1)).alias("c"))
    total = per_fold.agg(F.sum("s").alias("s"), F.sum("c").alias("c")).first()
    means = per_fold.select(
        "fold", F.try_divide(F.lit(total["s"]) - F.col("s"), (F.lit(total["c"]) - F.col("c")).cast("double")).alias("train_mean")
    ).where(F.lit(total["c"]) - F.col("c") > 0)
    err = data.join(means, "fold").groupBy("fold").agg(
        F.sqrt(F.avg((F.col(label) - F.col("train_mean")) ** 2)).alias("rmse")
    )
    v = err.agg(F.avg("rmse")).first()[0]
    return float(v) if v is not None else math.nan
