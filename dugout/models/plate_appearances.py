"""The plate-appearance forecast: season feature frame, residual features and three chained models.

Each batter-season row carries the batter's availability row. ``age`` is shifted
to the row's season and ``x_games_missed`` looks one season ahead (the
availability forecast on the last season's rows). The chained job fits one
model per season; each model's fitted values become the next season's residual
feature, and the last model predicts log plate appearances for the forecast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.columns import log_target
from dugout.models.gbt import GBTParams, fit_gbt
from dugout.models.tuning import RoundChoice, cv_rounds, grid_search, training_rows, with_folds

BASE_FEATURES = (
    "avg_lineup_pos",
    "ba",
    "bb_perc",
    "k_perc",
    "xba",
    "woba",
    "xwobacon",
    "hard_hit_rate",
    "run_exp",
    "xwobacon_risp",
    "bb_perc_risp",
    "k_perc_risp",
    "age",
    "x_games_missed",
)
POOLED_FEATURES = (*BASE_FEATURES, "games_missed_2021")
STREAK_FEATURES = ("total_missed_streaks", "total_missed_days_in_streaks")
LABEL = "plate_appearances"
LOG_LABEL = "log_pa"
LAST_SEASON = 2023
FOLD_SEED = 2024

SEASONS = (2021, 2022, 2023)
STAGE_SEEDS = (21025, 232121025)
STAGE_ROUNDS = 100
POOLED_PARAMS = GBTParams(rounds=100, eta=0.1, depth=6, seed=21025)
STAGE3_SEED = 106212


def pa_model_frame(season_features: DataFrame, availability: DataFrame, last: int = LAST_SEASON) -> DataFrame:
    """Batter-season features joined by batter to availability rows and aligned to each season.

    ``age`` is the availability age less 2, 1 and 0 for the three seasons ending at
    ``last`` (NULL otherwise). ``x_games_missed`` is the next season's games missed:
    the following season's count on earlier rows and the availability forecast on
    ``last`` rows. Both sides have one row per key, so the join does not fan out.
    """
    avail = availability.select(
        "batter",
        F.col("age").alias("_avail_age"),
        *STREAK_FEATURES,
        *[f"games_missed_{y}" for y in range(last - 2, last + 1)],
        f"predicted_games_missed_{last + 1}",
    )
    y = F.col("game_year")
    age = (
        F.when(y == last - 2, F.col("_avail_age") - 2)
        .when(y == last - 1, F.col("_avail_age") - 1)
        .when(y == last, F.col("_avail_age"))
    )
    ahead = (
        F.when(y == last - 2, F.col(f"games_missed_{last - 1}").cast("double"))
        .when(y == last - 1, F.col(f"games_missed_{last}").cast("double"))
        .when(y == last, F.col(f"predicted_games_missed_{last + 1}"))
    )
    joined = season_features.join(avail, "batter", "left")
    return joined.withColumns({"age": age.cast("int"), "x_games_missed": ahead}).drop("_avail_age")


def error_column(season: int) -> str:
    return f"pa_error_{season % 100:02d}"


def with_residual(frame: DataFrame, season: int, predictions: DataFrame) -> DataFrame:
    """Adds the error of ``predictions`` (batter, predicted) of ``season``'s plate appearances.

    On the season's rows it is the plate appearances less their forecast, 0 when unmatched. Later
    rows take the batter's value of that season, earlier ones 0; the window spans one batter's few seasons.
    """
    error, y = error_column(season), F.col("game_year")
    matched = frame.join(predictions.select("batter", F.col("predicted").alias("_predicted")), "batter", "left")
    own = F.when(y == season, F.col(LABEL) - F.col("_predicted"))
    out = matched.withColumn(error, F.coalesce(own, F.lit(0.0)).cast("double")).drop("_predicted")
    carried = F.max(F.when(y == season, F.col(error))).over(Window.partitionBy("batter"))
    return out.withColumn(error, F.when(y > season, F.coalesce(carried, F.lit(0.0))).otherwise(F.col(error)))


def with_residuals(frame: DataFrame, pred_22: DataFrame, pred_23: DataFrame) -> DataFrame:
    """Adds ``pa_error_22`` and ``pa_error_23`` from the forecasts of the 2022 and 2023 plate appearances."""
    return with_residual(with_residual(frame, 2022, pred_22), 2023, pred_23)


def _season_rows(frame: DataFrame, season: int) -> DataFrame:
    return frame.where((F.col("game_year") == season) & F.col(LABEL).isNotNull())


@dataclass
class StageResult:
    predictions: DataFrame
    rounds: RoundChoice
    model: PipelineModel


def fit_stage(
    frame: DataFrame,
    season: int,
    features: Sequence[str],
    params: GBTParams,
    folds: int = 5,
    patience: int = 10,
) -> StageResult:
    """Choose rounds by cross-validation on one season's rows, refit and score those rows.

    Missing feature values are zero-filled with a missing flag per feature.
    """
    rows = _season_rows(frame, season)
    with training_rows(with_folds(rows, ["batter"], folds, FOLD_SEED), ["batter"]) as data:
        choice = cv_rounds(data, features, LABEL, params, folds, patience, flag_missing=True)
        model = fit_gbt(data, features, LABEL, params.with_rounds(choice.best_round), flag_missing=True)
    preds = model.transform(rows).select("batter", F.col("prediction").alias("predicted"))
    return StageResult(preds, choice, model)


def pooled_pa_model(frame: DataFrame, params: GBTParams | None = None, folds: int = 5, patience: int = 10):
    """One model over all batter-seasons; rounds chosen by cross-validation; fitted predictions."""
    params = params or POOLED_PARAMS
    rows, keys = frame.where(F.col(LABEL).isNotNull()), ["batter", "game_year"]
    with training_rows(with_folds(rows, keys, folds, FOLD_SEED), keys) as data:
        choice = cv_rounds(data, POOLED_FEATURES, LABEL, params, folds, patience, flag_missing=True)
        model = fit_gbt(data, POOLED_FEATURES, LABEL, params.with_rounds(choice.best_round), flag_missing=True)
    preds = model.transform(rows).select("batter", "game_year", LABEL, "prediction")
    return preds, choice, model


@dataclass
class PlateAppearanceResult:
    """``models`` holds one fitted model per season, the last one on log plate appearances."""

    forecast: DataFrame
    trials: DataFrame
    cv_rmse: float
    label_sd: float
    models: list[PipelineModel]
    model_paths: list[str] = field(default_factory=list)


@dataclass
class LastStage:
    """What the chain hands to its last model: the last season's rows, its features and the models before it."""

    rows: DataFrame
    features: list[str]
    models: list[PipelineModel]

    def training(self, folds: int = 5) -> DataFrame:
        """Rows with a positive label, the log label and a fold each."""
        rows = self.rows.where(F.col(LABEL) > 0).withColumn(LOG_LABEL, log_target(LABEL))
        return with_folds(rows, ["batter"], folds, FOLD_SEED)


def last_stage(
    frame: DataFrame,
    folds: int = 5,
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    seasons: Sequence[int] = SEASONS,
) -> LastStage:
    """Fit the models of all ``seasons`` but the last; each gives the next season's error feature.

    ``persist(name, df)`` writes and reads back each stage's predictions and the rows of the last season, so the
    next stage starts from stored rows rather than the whole lineage.
    """
    features, models = list(BASE_FEATURES), []
    for k, season in enumerate(seasons[:-1]):
        params = GBTParams(rounds=STAGE_ROUNDS, eta=0.1, depth=6, seed=STAGE_SEEDS[k % len(STAGE_SEEDS)])
        stage = fit_stage(frame, season, features, params, folds)
        models.append(stage.model)
        frame = with_residual(frame, seasons[k + 1], persist(f"stage{k + 1}_predictions", stage.predictions))
        features.append(error_column(seasons[k + 1]))
    rows = persist("last_stage_rows", frame.where(F.col("game_year") == seasons[-1]))
    return LastStage(rows, [*features, *STREAK_FEATURES], models)


def finish_forecast(stage: LastStage, grid: list[GBTParams], folds: int = 5) -> PlateAppearanceResult:
    """Tune the last model on log plate appearances over ``grid`` and forecast every batter of the last season."""
    with training_rows(stage.training(folds), ["batter"]) as data:
        trials, best, rmse = grid_search(data, stage.features, LOG_LABEL, grid, folds)
        sd = data.agg(F.stddev_samp(LOG_LABEL)).first()[0]
        model = fit_gbt(data, stage.features, LOG_LABEL, best)
    forecast = model.transform(stage.rows).select("batter", F.exp("prediction").alias("Plate_Appearances"))
    return PlateAppearanceResult(forecast, trials, rmse, float(sd) if sd is not None else float("nan"), [*stage.models, model])


def forecast_plate_appearances(
    frame: DataFrame,
    grid: list[GBTParams],
    folds: int = 5,
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    seasons: Sequence[int] = SEASONS,
) -> PlateAppearanceResult:
    """Season models in a chain, forecasting plate appearances of the season after the last of ``seasons``.

    Each model but the last is fitted on its season's rows, and its predictions give the next season's error
    feature. The last fits log plate appearances, with the streak totals besides, tuned over ``grid``; every batter of
    that season gets a forecast. ``persist`` is that of ``last_stage``.
    """
    return finish_forecast(last_stage(frame, folds, persist, seasons), grid, folds)
