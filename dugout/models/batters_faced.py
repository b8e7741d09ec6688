"""The batters-faced forecast: a two-grain weighted model of next-period batters faced.

Stretch rows (weight 1) and season rows (weight 5) share one model of log
next-period batters faced. A stratified 70/30 split by label quartile feeds a
random search ranked by held-out RMSE on the original scale. The held-out set
also gives the tail percent error that calibrates the forecast of the last
season's pitchers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.columns import log_target
from dugout.models.gbt import GBTParams, feature_names, fit_gbt, load_model
from dugout.models.tuning import SearchSpace, random_search, training_rows
from dugout.operators.evaluation import calibrate, calibration_factor, regression_metrics, tail_percent_error
from dugout.operators.frames import align_columns
from dugout.operators.pitching import LINE_MEASURES
from dugout.operators.splits import stratified_split

MEASURES = (*LINE_MEASURES, "starts_in_stretch")
FEATURES = (*MEASURES, "season_flag", "sample_weight")
LABEL = "next_batters_faced"
LOG_LABEL = "log_next_bf"
KEYS = ("pitcher", "game_year", "stretch_id", "is_season_level")
SPLIT_SEED = 937848
SEARCH_SEED = 937848


def model_rows(training: DataFrame) -> DataFrame:
    """Training rows with a positive label, the log label and the season flag as a number."""
    return training.where(F.col(LABEL) > 0).withColumns(
        {
            LOG_LABEL: log_target(LABEL),
            "season_flag": F.col("is_season_level").cast("double"),
        }
    )


def split_rows(training: DataFrame) -> DataFrame:
    """Model rows with ``in_train``: 70% of each label quartile."""
    return stratified_split(model_rows(training), KEYS, LABEL, 0.7, SPLIT_SEED)


def scoring_rows(season_lines: DataFrame, season: int, season_weight: float = 5.0) -> DataFrame:
    """The season's pitcher lines tagged as season-level rows, ready for scoring."""
    return season_lines.where(F.col("game_year") == season).withColumnRenamed("starts", "starts_in_stretch").withColumns(
        {"is_season_level": F.lit(True), "season_flag": F.lit(1.0), "sample_weight": F.lit(float(season_weight))}
    )


def original_scale(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Held-out (actual, predicted) pairs with predictions mapped back from the log scale."""
    return model.transform(df).select(
        *KEYS, F.col(LABEL).cast("double").alias("actual"), F.exp("prediction").alias("predicted")
    )


def held_out_rmse(model: PipelineModel, test: DataFrame) -> float:
    v = regression_metrics(original_scale(model, test)).first()["rmse"]
    return float(v) if v is not None else float("nan")


def score_table(path: str, rows: DataFrame, key: str = "pitcher") -> DataFrame:
    """Batters faced predicted by the model saved at ``path`` for a table from any source; nothing is fitted.

    The table's columns are matched to those the model was trained on (see ``align_columns``); NULL and infinite
    values count as the model's missing values. ``missing_columns`` and ``extra_columns`` report the differences on
    every row. ``predicted`` is on the original scale, uncalibrated.
    """
    model = load_model(path)
    aligned, missing, extra = align_columns(feature_names(model), rows, [key])
    found = {"missing_columns": missing, "extra_columns": extra}
    report = [F.array(*[F.lit(c) for c in names]).cast("array<string>").alias(column) for column, names in found.items()]
    return model.transform(aligned).select(key, F.exp("prediction").alias("predicted"), *report)


@dataclass
class BattersFacedResult:
    forecast: DataFrame
    trials: DataFrame
    metrics: DataFrame
    model: PipelineModel
    best: GBTParams
    factor: float
    held_out: DataFrame
    model_path: str = ""


def forecast_batters_faced(
    training: DataFrame,
    season_lines: DataFrame,
    space: SearchSpace,
    draws: int,
    season: int = 2023,
    threshold: float = 500.0,
    forecast_column: str = "predicted_batters_faced_2024",
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> BattersFacedResult:
    """Split, search, evaluate, calibrate and forecast next-season batters faced per pitcher.

    The metrics row holds the held-out MAE and RMSE on the original scale, the RMSE
    of predicting the training mean, and the tail error and calibration factor.

    ``persist(name, df)`` writes the split and reads it back, since every trial reads it.
    Missing measures are zero-filled with a missing flag per feature, in training
    and in scoring alike, so one rule holds for both.
    """
    split = persist("batters_faced_split", split_rows(training))
    train, test = split.where("in_train"), split.where(~F.col("in_train"))
    with training_rows(train, KEYS) as data:
        trials, best, model = random_search(
            data, test, FEATURES, LOG_LABEL, held_out_rmse, space, draws, SEARCH_SEED,
            weight="sample_weight", flag_missing=True,
        )
    pairs = original_scale(model, test)
    errors = regression_metrics(pairs)
    tail = tail_percent_error(pairs, threshold)
    tail_row = tail.first()
    factor = calibration_factor(tail_row["pct"])
    train_mean = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    baseline = test.agg(
        F.sqrt(F.avg((F.col(LABEL).cast("double") - F.lit(train_mean)) ** 2)).alias("mean_rmse")
    ).first()["mean_rmse"]
    metrics = errors.select(
        "n", "mae", "rmse",
        F.lit(baseline).cast("double").alias("mean_baseline_rmse"),
        F.lit(tail_row["n_tail"]).cast("long").alias("n_tail"),
        F.lit(tail_row["pct"]).cast("double").alias("tail_pct"),
        F.lit(factor).alias("factor"),
    )
    scored = model.transform(scoring_rows(season_lines, season))
    forecast = scored.select(
        "pitcher", (F.exp("prediction") * F.lit(factor)).alias(forecast_column)
    )
    return BattersFacedResult(forecast, trials, metrics, model, best, factor, calibrate(pairs, tail_row["pct"]))


def quick_model(training: DataFrame, params: GBTParams = GBTParams(rounds=20, eta=0.1, depth=4, seed=SEARCH_SEED)) -> PipelineModel:
    """One weighted fit on every positive-label row (no search), for persistence checks."""
    with training_rows(model_rows(training), KEYS) as data:
        return fit_gbt(data, FEATURES, LOG_LABEL, params, "sample_weight", True)
