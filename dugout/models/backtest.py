"""Backtests: refit a forecast method on the seasons before a target season and score that season.

The forecast jobs fit on every season and score the last one, so the error they
report is a fitted-value error. A backtest hides the target season: it rebuilds
the model rows from the earlier seasons only, runs the same search and fit,
forecasts the target season and compares the forecast with what happened. A
persistence forecast (next season equals last season) is scored on the same
players as the yardstick.

Both backtests start from tables that are already one row per player and game or
per player and date, so hiding a season is a filter on a partition-sized key and
every step after it is the job's own aggregate, window or MLlib fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.models import availability as avm
from dugout.models import batters_faced as bfm
from dugout.models import plate_appearances as pam
from dugout.models.gbt import GBTParams
from dugout.models.tuning import SearchSpace
from dugout.operators.availability import absence_streaks, availability_features, games_missed, games_missed_by_season, player_ages
from dugout.operators.pitching import labelled_periods_from_dates, season_lines_from_dates

GAMES_MISSED_FEATURES = ("age", "total_missed_streaks", "total_missed_days_in_streaks", "games_missed_lag2", "games_missed_lag1")
GAMES_MISSED_LABEL = "games_missed"

METRIC_COLUMNS = (
    "model", "target_season", "n_scored", "n", "mae", "rmse", "persistence_mae", "persistence_rmse",
)


@dataclass
class Backtest:
    pairs: DataFrame
    metrics: DataFrame


def backtest_metrics(pairs: DataFrame, model: str, target: int) -> DataFrame:
    """One row of errors over (player, predicted, last, actual) pairs.

    ``n_scored`` counts every forecast; the errors cover the pairs with an actual
    value (``n``). ``persistence_*`` score ``last`` (the season before the target)
    as the forecast of the same players.
    """
    actual = F.col("actual").cast("double")
    e = actual - F.col("predicted").cast("double")
    p = actual - F.col("last").cast("double")
    return pairs.agg(
        F.lit(model).alias("model"),
        F.lit(int(target)).alias("target_season"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count(actual).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(p)).alias("persistence_mae"),
        F.sqrt(F.avg(p * p)).alias("persistence_rmse"),
    )


def games_missed_frame(grid: DataFrame, people: DataFrame, target: int, cap: int = 162, min_len: int = 5) -> DataFrame:
    """The availability model rows as they stand before ``target``, one row per batter seen before it.

    The label is games missed in the season before the target; the two seasons
    before that are the lags, as in the forecast job, and age is taken on the first
    of March of the target season. Only grid rows of earlier seasons are read, so
    the frame does not change with anything in the target season.
    """
    history = grid.where(F.col("game_year") < target)
    label_season = target - 1
    seasons = (label_season - 2, label_season - 1, label_season)
    wide = games_missed_by_season(history, cap, seasons)
    features = availability_features(wide, absence_streaks(history, min_len), player_ages(people, f"{target}-03-01"))
    return features.withColumnsRenamed(
        {
            f"games_missed_{seasons[0]}": "games_missed_lag2",
            f"games_missed_{seasons[1]}": "games_missed_lag1",
            f"games_missed_{seasons[2]}": GAMES_MISSED_LABEL,
        }
    )


def games_missed_backtest(
    grid: DataFrame, people: DataFrame, target: int, params: list[GBTParams], folds: int = 5, cap: int = 162
) -> Backtest:
    """Refit the availability method on seasons before ``target`` and score its forecast of ``target``.

    Each batter's forecast is the refitted model's clamped prediction for their row,
    as in the forecast job. Actuals are games missed in the target season by the
    batters on a roster that season; the rest count in ``n_scored`` only.
    """
    frame = games_missed_frame(grid, people, target, cap)
    result = avm.forecast_games_missed(
        frame, params, folds, float(cap), GAMES_MISSED_FEATURES, GAMES_MISSED_LABEL, "predicted"
    )
    actual = games_missed(grid.where(F.col("game_year") == target), cap).select("batter", F.col("missed").alias("actual"))
    pairs = result.forecast.select(
        F.col("batter").alias("player"), "predicted", F.col(GAMES_MISSED_LABEL).alias("last")
    ).join(actual.withColumnRenamed("batter", "player"), "player", "left")
    return Backtest(pairs, backtest_metrics(pairs, "games_missed", target))


def batters_faced_backtest(
    dates: DataFrame,
    target: int,
    space: SearchSpace,
    draws: int,
    size: int = 9,
    season_weight: float = 5.0,
    threshold: float = 500.0,
) -> Backtest:
    """Refit the batters-faced method on seasons before ``target`` and score its forecast of ``target``.

    ``dates`` is the pitcher-date table. The labelled periods, the split, the
    search and the calibration see only earlier seasons; the pitchers of the season
    before the target are scored, and their actual batters faced in the target
    season are the actuals (pitchers who did not pitch then count in ``n_scored``
    only). A second metrics row, ``batters_faced_uncalibrated``, scores the same
    forecast before the tail-error factor is applied, which shows whether the
    calibration helps out of sample.
    """
    history = dates.where(F.col("game_year") < target)
    training = labelled_periods_from_dates(history, size, season_weight)
    lines = season_lines_from_dates(history.where(F.col("game_year") == target - 1))
    result = bfm.forecast_batters_faced(
        training, lines, space, draws, season=target - 1, threshold=threshold, forecast_column="predicted"
    )
    last = lines.select("pitcher", F.col("batters_faced").alias("last"))
    actual = season_lines_from_dates(dates.where(F.col("game_year") == target)).select(
        "pitcher", F.col("batters_faced").alias("actual")
    )
    pairs = (
        result.forecast.join(last, "pitcher", "left")
        .join(actual, "pitcher", "left")
        .select(F.col("pitcher").alias("player"), "predicted", "last", "actual")
    )
    raw = pairs.withColumn("predicted", F.col("predicted") / F.lit(float(result.factor)))
    metrics = backtest_metrics(pairs, "batters_faced", target).unionByName(
        backtest_metrics(raw, "batters_faced_uncalibrated", target)
    )
    return Backtest(pairs, metrics)


def plate_appearance_backtest(
    season_features: DataFrame,
    grid: DataFrame,
    people: DataFrame,
    seasons: Sequence[int],
    availability_params: list[GBTParams],
    params: list[GBTParams],
    persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> Backtest:
    """Refit the chained plate-appearance method on ``seasons`` and score its forecast of the season after them.

    ``season_features`` has one row per batter-season, ``grid`` the batter-by-game rows; both are cut to ``seasons``
    before anything is fitted. Games missed in the target season are forecast from the same history, never read.
    """
    last, target = seasons[-1], seasons[-1] + 1
    frame = games_missed_frame(grid, people, target)
    missed = avm.forecast_games_missed(
        persist("availability", frame), availability_params, 5, 162.0, GAMES_MISSED_FEATURES, GAMES_MISSED_LABEL, "predicted"
    )
    availability = missed.forecast.withColumnsRenamed(
        {
            "games_missed_lag2": f"games_missed_{last - 2}",
            "games_missed_lag1": f"games_missed_{last - 1}",
            GAMES_MISSED_LABEL: f"games_missed_{last}",
            "predicted": f"predicted_games_missed_{target}",
        }
    )
    history = season_features.where(F.col("game_year").isin(list(seasons)))
    rows = persist("model_frame", pam.pa_model_frame(history, availability, last))
    result = pam.forecast_plate_appearances(rows, params, persist=persist, seasons=seasons)
    persist("trials", result.trials)
    lines = season_features.select(F.col("batter").alias("player"), "game_year", pam.LABEL)
    pairs = (
        result.forecast.select(F.col("batter").alias("player"), F.col("Plate_Appearances").alias("predicted"))
        .join(lines.where(F.col("game_year") == last).select("player", F.col(pam.LABEL).alias("last")), "player")
        .join(lines.where(F.col("game_year") == target).select("player", F.col(pam.LABEL).alias("actual")), "player", "left")
    )
    return Backtest(pairs, backtest_metrics(pairs, "plate_appearances", target))
