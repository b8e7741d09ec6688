"""The games-missed forecast: tune boosted trees on last season's games missed and score every batter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.columns import clamp
from dugout.models.gbt import GBTParams, fit_gbt
from dugout.models.tuning import grid_search, mean_baseline_rmse, training_rows, with_folds

FEATURES = ("age", "total_missed_streaks", "total_missed_days_in_streaks", "games_missed_2021", "games_missed_2022")
LABEL = "games_missed_2023"
FOLD_SEED = 2024


@dataclass
class GamesMissedResult:
    forecast: DataFrame
    trials: DataFrame
    model: PipelineModel
    best: GBTParams
    cv_rmse: float
    baseline_rmse: float
    model_path: str = ""


def forecast_games_missed(
    features: DataFrame,
    grid: list[GBTParams],
    folds: int = 5,
    cap: float = 162.0,
    feature_columns: tuple[str, ...] = FEATURES,
    label: str = LABEL,
    forecast_column: str = "predicted_games_missed_2024",
) -> GamesMissedResult:
    """Grid-search the availability model by cross-validation, refit the winner and score every batter.

    ``forecast_column`` (``predicted_games_missed_2024`` by default) is the refitted model's prediction for the
    batter's row, bounded to [0, cap]. The trial log carries each point's mean
    held-out RMSE and the mean-label baseline's RMSE on the same folds.
    """
    with training_rows(with_folds(features, ["batter"], folds, FOLD_SEED), ["batter"]) as data:
        trials, best, rmse = grid_search(data, feature_columns, label, grid, folds)
        baseline = mean_baseline_rmse(data, label)
        model = fit_gbt(data, feature_columns, label, best)
    trials = trials.withColumn("baseline_rmse", F.lit(baseline))
    scored = model.transform(features).withColumn(
        forecast_column, clamp(F.col("prediction"), 0.0, cap).cast("double")
    )
    cols = ["batter", *features.drop("batter").columns, forecast_column]
    return GamesMissedResult(scored.select(*cols), trials, model, best, rmse, baseline)


def untuned_model(features: DataFrame, params: GBTParams = GBTParams(rounds=100, eta=0.1, depth=6)) -> PipelineModel:
    """The first, untuned availability fit (100 rounds, depth 6, eta 0.1 by default)."""
    with training_rows(features, ["batter"]) as data:
        return fit_gbt(data, FEATURES, LABEL, params)
