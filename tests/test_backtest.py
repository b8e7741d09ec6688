"""Backtests: the target season is hidden from the model rows, and the errors match a direct computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.models import backtest as bt
from dugout.models.tuning import SearchSpace
from dugout.operators import availability as av
from dugout.operators import pitching as pit
from dugout.plans import availability as avp
from dugout.plans import pitching as pip
from dugout.plans.common import pitcher_pitches


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture
def cached():
    """Caches frames for one test and drops them after, so later plans read the tables again."""
    held = []

    def keep(df):
        held.append(df.cache())
        return df

    yield keep
    for df in held:
        df.unpersist()


def test_backtest_metrics_match_direct_computation(spark):
    # (player, predicted, last, actual); p4 has no actual value and counts only in n_scored.
    pairs = [("p1", 10.0, 12, 11), ("p2", 3.5, 0, 0), ("p3", 40.0, 30, 55), ("p4", 7.0, 9, None), ("p5", 0.0, 0, 0)]
    df = spark.createDataFrame(pairs, "player string, predicted double, last long, actual long")
    m = bt.backtest_metrics(df, "games_missed", 2023).first()
    kept = [p for p in pairs if p[3] is not None]
    e = np.array([p[3] - p[1] for p in kept])
    lag = np.array([p[3] - p[2] for p in kept])
    assert (m["model"], m["target_season"], m["n_scored"], m["n"]) == ("games_missed", 2023, 5, 4)
    assert m["mae"] == pytest.approx(np.abs(e).mean())
    assert m["rmse"] == pytest.approx(math.sqrt((e * e).mean()))
    assert m["persistence_mae"] == pytest.approx(np.abs(lag).mean())
    assert m["persistence_rmse"] == pytest.approx(math.sqrt((lag * lag).mean()))


def test_backtest_metrics_without_actuals(spark):
    df = spark.createDataFrame([("p1", 1.0, 2, None)], "player string, predicted double, last long, actual long")
    m = bt.backtest_metrics(df, "batters_faced", 2023).first()
    assert (m["n_scored"], m["n"], m["mae"], m["rmse"]) == (1, 0, None, None)


def test_games_missed_frame_ignores_target_season(spark, sf0001, cached):
    grid = cached(avp.grid(spark, sf0001))
    people = avp.people(spark, sf0001)
    full = bt.games_missed_frame(grid, people, 2023)
    hidden = bt.games_missed_frame(grid.where(F.col("game_year") < 2023), people, 2023)
    assert _rows(full, ["batter"]) == _rows(hidden, ["batter"])
    assert set(full.columns) == {"batter", *bt.GAMES_MISSED_FEATURES, bt.GAMES_MISSED_LABEL}
    # The label is the season before the target, as the forecast job counts it.
    last = av.games_missed(grid.where(F.col("game_year") == 2022)).select("batter", F.col("missed").alias("m"))
    joined = full.join(last, "batter", "left").collect()
    assert joined and all(r[bt.GAMES_MISSED_LABEL] == (r["m"] or 0) for r in joined)
    assert all(r["games_missed_lag2"] == 0 for r in joined)


def test_batters_faced_history_is_the_earlier_seasons(spark, sf0001, cached):
    dates = cached(pip.pitcher_dates(spark, sf0001))
    history = pit.labelled_periods_from_dates(dates.where(F.col("game_year") < 2023))
    assert history.agg(F.max("game_year")).first()[0] <= 2022
    # No 2022 season row keeps a label: the season that would label it is hidden.
    assert history.where(F.col("is_season_level") & (F.col("game_year") == 2022)).count() == 0
    pitches = pitcher_pitches(spark, sf0001, pit.LINE_INPUTS).where(F.col("game_year") < 2023)
    direct = pit.labelled_periods(pitches)
    order = ["pitcher", "game_year", "is_season_level", "stretch_id"]
    assert _rows(history, order) == _rows(direct, order)


def test_batters_faced_backtest_scores_last_season_pitchers(spark, sf0001, cached):
    dates = cached(pip.pitcher_dates(spark, sf0001))
    space = SearchSpace(depth=(2, 3), rounds=(3, 5), min_child=(1, 2), eta=(0.1, 0.3), subsample=(1.0, 1.0), colsample=(1.0, 1.0))
    result = bt.batters_faced_backtest(dates, 2023, space, 1)
    pairs = result.pairs.collect()
    pitchers_2022 = {r["pitcher"] for r in dates.where("game_year = 2022").select("pitcher").distinct().collect()}
    assert {r["player"] for r in pairs} == pitchers_2022
    assert all(r["predicted"] > 0 and r["last"] is not None for r in pairs)
    rows = {r["model"]: r for r in result.metrics.collect()}
    assert set(rows) == {"batters_faced", "batters_faced_uncalibrated"}
    for m in rows.values():
        assert m["n_scored"] == len(pairs) and m["n"] == sum(r["actual"] is not None for r in pairs)
    assert rows["batters_faced"]["persistence_rmse"] == rows["batters_faced_uncalibrated"]["persistence_rmse"]
