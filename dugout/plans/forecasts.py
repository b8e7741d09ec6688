"""Forecast jobs and their model reports, each a function of (spark, data_dir).

The three jobs write their forecast tables, fitted models and trial logs under
the session's shared working folder (``spark.checkpoint.dir``). Searches take their
space as an argument: a few points by default, the full spaces of
``dugout.models.presets`` on a cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import checkpoint, run_path, stored
from dugout.models import availability as avm
from dugout.models import backtest as bt
from dugout.models import batters_faced as bfm
from dugout.models import plate_appearances as pam
from dugout.models import presets
from dugout.models.gbt import GBTParams, importance_table, load_model, save_model
from dugout.models.tuning import SearchSpace, grid_search_rounds, training_rows, with_folds
from dugout.operators import reports
from dugout.operators import sequences as seq
from dugout.operators.pitching import labelled_periods_from_dates, season_lines_from_dates
from dugout.operators.splits import hashed_split as hashed
from dugout.operators.splits import stratified_split as stratified
from dugout.plans import availability as avp
from dugout.plans import pitching as pip
from dugout.plans.common import batter_game_table, batter_pitches, table
from dugout.sources.tables import table_path


_OUTPUTS: dict[tuple, object] = {}


def data_version(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Number and checksum of the names, sizes and times of the files behind the feed and the register."""
    paths = [table_path(data_dir, name) for name in ("pitches", "people")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, checksum = files.agg(F.count(F.lit(1)), mark).first()
    return n, int(checksum or 0)


def once_per_input(spark: SparkSession, kind: str, data_dir: str, build: Callable[[], object], *settings: object):
    """The output of a job for the data now in ``data_dir``, built once per Spark application and setting.

    Later jobs read the stored output of the job before them (the plate-appearance job reads the
    availability forecast). New files under the same folder make a new output.
    """
    key = (spark.sparkContext.applicationId, kind, data_dir, data_version(spark, data_dir), repr(settings))
    if key not in _OUTPUTS:
        _OUTPUTS[key] = build()
    return _OUTPUTS[key]


def saved_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save ``model`` under the working folder; returns its path."""
    path = run_path(spark, name)
    save_model(model, path)
    return path


def availability_job(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> avm.GamesMissedResult:
    """The availability job: its forecast, model and trial log are written; ``grid`` is the search space."""

    def build() -> avm.GamesMissedResult:
        features = stored(avp.availability_features(spark, data_dir), "availability_features")
        result = avm.forecast_games_missed(features, grid or presets.availability_compact_grid())
        result.forecast = stored(result.forecast, "availability_forecast")
        result.trials = stored(result.trials, "availability_trials")
        result.model_path = saved_model(spark, result.model, "availability_model")
        return result

    return once_per_input(spark, "availability", data_dir, build, grid)


def forecast_games_missed(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> DataFrame:
    """Availability forecast: clamped predicted games missed next season, one row per batter.

    ``grid`` is the search space, ``presets.availability_compact_grid`` unless given.
    """
    return availability_job(spark, data_dir, grid).forecast


def availability_grid_search(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> DataFrame:
    """Trial log of the availability ``grid``: settings, mean held-out RMSE, baseline RMSE, the winner."""
    return availability_job(spark, data_dir, grid).trials


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain share and gain relative to the top feature of the untuned availability model."""
    model = avm.untuned_model(avp.availability_features(spark, data_dir))
    return importance_table(spark, model)


def season_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 38-column batter-season feature table."""
    return seq.batter_season(batter_pitches(spark, data_dir, seq.BATTER_SEASON_INPUTS), games=batter_game_table(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plate-appearance model frame with every feature, stored and read back."""

    def build() -> DataFrame:
        availability = forecast_games_missed(spark, data_dir)
        return stored(pam.pa_model_frame(season_feature_table(spark, data_dir), availability), "pa_model_frame")

    return once_per_input(spark, "pa_model_frame", data_dir, build)


def pa_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batter-season model rows aligned so each season carries age and next-season games missed."""
    return model_frame(spark, data_dir).select(
        "batter", "game_year", "plate_appearances", "age", "x_games_missed",
        "total_missed_streaks", "total_missed_days_in_streaks",
    )


def pooled_job(spark: SparkSession, data_dir: str):
    """Fit the pooled model once per data folder; its predictions are stored, its round curve kept."""

    def build():
        preds, choice, model = pam.pooled_pa_model(model_frame(spark, data_dir))
        return stored(preds, "pooled_predictions"), choice, model

    return once_per_input(spark, "pooled", data_dir, build)


def pooled_pa_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted plate appearances of one model over all batter-seasons."""
    return pooled_job(spark, data_dir)[0]


def cv_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of held-out RMSE per boosting round of the pooled model, with the chosen round."""
    return pooled_job(spark, data_dir)[1].table(spark)


def pa_grid_search_rounds(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> DataFrame:
    """Per point of ``grid`` (``presets.pa_first_compact_grid`` unless given): best rounds and best RMSE on 2021 rows."""
    frame = model_frame(spark, data_dir)
    rows = frame.where((F.col("game_year") == 2021) & F.col(pam.LABEL).isNotNull())
    with training_rows(with_folds(rows, ["batter"], 5, pam.FOLD_SEED), ["batter"]) as data:
        return grid_search_rounds(
            data, pam.BASE_FEATURES, pam.LABEL, grid or presets.pa_first_compact_grid(seed=21025), flag_missing=True
        )


def plate_appearance_stage(spark: SparkSession, data_dir: str) -> pam.LastStage:
    """The first models of the plate-appearance chain and the stored rows they leave to the last one."""

    def build() -> pam.LastStage:
        return pam.last_stage(model_frame(spark, data_dir), persist=lambda name, df: stored(df, name))

    return once_per_input(spark, "plate_appearance_stage", data_dir, build)


def plate_appearances_job(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> pam.PlateAppearanceResult:
    """The chained plate-appearance job: stage predictions, forecast and trials are written; ``grid`` tunes the last stage."""

    def build() -> pam.PlateAppearanceResult:
        stage = plate_appearance_stage(spark, data_dir)
        result = pam.finish_forecast(stage, grid or presets.pa_final_compact_grid(seed=pam.STAGE3_SEED))
        result.forecast = stored(result.forecast, "plate_appearance_forecast")
        scores = {"cv_rmse": F.lit(result.cv_rmse), "label_sd": F.lit(result.label_sd)}
        result.trials = stored(result.trials.withColumns(scores), "plate_appearance_trials")
        result.model_paths = [saved_model(spark, m, f"pa_stage_{k}_model") for k, m in enumerate(result.models, start=1)]
        return result

    return once_per_input(spark, "plate_appearances", data_dir, build, grid)


def forecast_plate_appearances(spark: SparkSession, data_dir: str, grid: list[GBTParams] | None = None) -> DataFrame:
    """Forecast next-season plate appearances per batter of the last season.

    ``grid`` is the last stage's search space, ``presets.pa_final_compact_grid`` unless given.
    """
    return plate_appearances_job(spark, data_dir, grid).forecast


def forecast_vs_observed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summaries of forecast plate appearances beside observed next-season totals."""
    forecast = forecast_plate_appearances(spark, data_dir)
    observed = table(spark, data_dir, "observed_pa")
    summary = reports.compare_summaries(forecast, "Plate_Appearances", observed, "PA")
    return summary.select(
        "position", "statistic", F.col("last_season").alias("forecast"), F.col("forecast").alias("observed")
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(pip.training_table(spark, data_dir), "bf_training")


def batters_faced_job(
    spark: SparkSession, data_dir: str, space: SearchSpace | None = None, draws: int | None = None
) -> bfm.BattersFacedResult:
    """The pitcher job: forecast, model, held-out pairs, metrics and trial log are written.

    Training periods and season lines come from one pitcher-date table. ``space`` and ``draws`` set the random search.
    """

    def build() -> bfm.BattersFacedResult:
        dates = stored(pip.pitcher_dates(spark, data_dir), "pitcher_dates")
        result = bfm.forecast_batters_faced(
            labelled_periods_from_dates(dates),
            season_lines_from_dates(dates),
            space or presets.BF_COMPACT_SPACE,
            draws or presets.BF_COMPACT_DRAWS,
            persist=lambda name, df: stored(df, name),
        )
        for part in ("forecast", "held_out", "metrics", "trials"):
            setattr(result, part, stored(getattr(result, part), f"batters_faced_{part}"))
        result.model_path = saved_model(spark, result.model, "batters_faced_model")
        return result

    return once_per_input(spark, "batters_faced", data_dir, build, space, draws)


def forecast_batters_faced(
    spark: SparkSession, data_dir: str, space: SearchSpace | None = None, draws: int | None = None
) -> DataFrame:
    """Calibrated forecast of next-season batters faced per pitcher of the last season.

    ``draws`` settings are drawn from ``space`` (``presets.BF_COMPACT_SPACE`` unless given).
    """
    return batters_faced_job(spark, data_dir, space, draws).forecast


def bf_random_search(
    spark: SparkSession, data_dir: str, space: SearchSpace | None = None, draws: int | None = None
) -> DataFrame:
    """Trial log of the batters-faced random search, ranked by held-out RMSE."""
    return batters_faced_job(spark, data_dir, space, draws).trials


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the last season's pitchers from a fitted model and from its saved copy."""
    training = training_frame(spark, data_dir)
    model = bfm.quick_model(training)
    path = run_path(spark, "bf_model")
    save_model(model, path)
    reloaded = load_model(path)
    rows = bfm.scoring_rows(pip.pitcher_season_lines(spark, data_dir), 2023)
    rows = stored(rows, "bf_scoring_rows")
    a = model.transform(rows).select("pitcher", F.col("prediction").alias("prediction_saved"))
    b = reloaded.transform(rows).select("pitcher", F.col("prediction").alias("prediction_reloaded"))
    return a.join(b, "pitcher")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = bfm.SPLIT_SEED) -> DataFrame:
    """Exact 70/30 split of the pitcher training rows within label quartiles."""
    training = training_frame(spark, data_dir)
    out = stratified(training, bfm.KEYS, bfm.LABEL, 0.7, seed)
    return out.select(*bfm.KEYS, "stratum", "in_train")


def hashed_split(spark: SparkSession, data_dir: str, seed: int = bfm.SPLIT_SEED) -> DataFrame:
    """Approximate 70/30 split of the pitcher training rows by a seeded key hash, no shuffle."""
    training = training_frame(spark, data_dir)
    return hashed(training, bfm.KEYS, 0.7, seed).select(*bfm.KEYS, "in_train")



def forecast_backtest(spark: SparkSession, data_dir: str, target: int = 2023) -> DataFrame:
    """Out-of-sample errors of the games-missed and batters-faced methods on the ``target`` season.

    Each method is refitted with the target season hidden and its forecast of that
    season is scored against what happened, beside a persistence forecast. The
    batter-game grid and the pitcher-date table are each cut from their lineage
    once, since the history, the actuals and the last season all read them.
    """
    grid = checkpoint(spark, avp.grid(spark, data_dir))
    games = bt.games_missed_backtest(grid, avp.people(spark, data_dir), target, presets.availability_compact_grid())
    dates = stored(pip.pitcher_dates(spark, data_dir), "backtest_pitcher_dates")
    faced = bt.batters_faced_backtest(dates, target, presets.BF_COMPACT_SPACE, presets.BF_COMPACT_DRAWS)
    return stored(games.metrics.unionByName(faced.metrics), "forecast_backtest").select(*bt.METRIC_COLUMNS)
