"""Bitmaps of games played against the batter-by-game grid."""

import os
import random

import pytest

from dugout.operators import attendance as att
from dugout.operators import availability as av
from dugout.plans import availability


def same(a, b):
    assert a.columns == b.columns
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.collect()))
    return len(rows)


def compare(appearances):
    games, rosters = av.games(appearances), av.season_rosters(appearances)
    grid = av.batter_game_grid(rosters, av.team_schedule(games), appearances).cache()
    words = att.attendance(rosters, games, appearances).cache()
    assert same(att.games_missed(words), av.games_missed(grid))
    return same(att.absence_streaks(words), av.absence_streaks(grid))


def test_traded_batters_and_doubleheaders(spark):
    """A made-up league: batters change teams within a season, also to an opponent, and teams meet twice a day."""
    rng, rows = random.Random(4), []
    for year in (2021, 2022):
        for k in range(150):
            home, away = rng.sample("ABCD", 2)
            for batter in range(12):
                team = "ABCD"[(batter + (k > 60 + batter) * (batter % 3)) % 4]
                if team in (home, away) and rng.random() < (0.9, 0.5, 0.1)[batter % 3]:
                    date = f"{year}-{4 + k // 40:02d}-{1 + k % 40 // 2:02d}"
                    rows.append((1000 * year + 7 * k, f"b{batter}", year, team, date, home, away))
    schema = "game_pk long, batter string, game_year int, batting_team string, game_date string, home_team string, away_team string"
    assert compare(spark.createDataFrame(rows, schema)) > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such tables next to the data folders")
    assert compare(availability.batter_appearances(spark, data_dir).cache())
