"""Availability queries over a data folder, each a function of (spark, data_dir).

They trace the availability job: appearances, schedules, rosters, the
batter-by-game grid, games missed per season, absence streaks, ages and the
per-batter feature row of the games-missed model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.config import checkpoint, stored
from dugout.operators import attendance as att
from dugout.operators import availability as av
from dugout.plans.common import CLEAN_PITCHES_SQL, batter_game_table, clean_feed, table
from dugout.sources.people import distinct_people


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_people(table(spark, data_dir, "people"))


def batter_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game a batter appeared in, with the batting team and both teams."""
    return av.batter_appearances(clean_feed(spark, data_dir))


def team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game each team played, two rows per game."""
    return av.team_schedule(av.games(clean_feed(spark, data_dir)))


def season_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batter, team and season with games for that team."""
    return av.season_rosters(batter_appearances(spark, data_dir))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batter-by-game grid; appearances are read from the feed once, games and rosters come from them."""
    appearances = checkpoint(spark, av.batter_appearances(clean_feed(spark, data_dir)))
    schedule = av.team_schedule(av.games(appearances))
    return av.batter_game_grid(av.season_rosters(appearances), schedule, appearances)


def batter_game_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game of every team a batter batted for, with whether the batter appeared."""
    return grid(spark, data_dir)


def attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games of each batter's teams and games played, as bitmaps; appearances are read from the feed once."""
    appearances = stored(av.batter_appearances(clean_feed(spark, data_dir)), "appearances")
    return att.attendance(av.season_rosters(appearances), av.games(appearances), appearances)


def games_missed_by_season(spark: SparkSession, data_dir: str, cap: int = 162) -> DataFrame:
    """Games each batter missed per season, one column per season."""
    return av.spread_seasons(att.games_missed(attendance(spark, data_dir), cap))


def absence_streaks(spark: SparkSession, data_dir: str, min_len: int = 5) -> DataFrame:
    """Runs of at least five consecutive missed games per batter-season."""
    return att.absence_streaks(attendance(spark, data_dir), min_len)


def player_age_next_season(spark: SparkSession, data_dir: str, as_of: str = "2024-03-01") -> DataFrame:
    """Age in whole years of each player on the first of March of the forecast season."""
    return av.player_ages(people(spark, data_dir), as_of)


def age_at_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional age of each batter on each game they batted in."""
    return av.age_at_appearance(batter_game_table(spark, data_dir), people(spark, data_dir))


def availability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per batter for the games-missed model; both of its branches read the stored bitmaps."""
    words = stored(attendance(spark, data_dir), "attendance")
    missed = av.spread_seasons(att.games_missed(words))
    return av.availability_features(missed, att.absence_streaks(words), av.player_ages(people(spark, data_dir)))


_APPEARANCES_SQL = f"""
{CLEAN_PITCHES_SQL},
a AS (
  SELECT game_pk, batter, game_year,
    CASE WHEN inning_topbot = 'Top' THEN away_team WHEN inning_topbot = 'Bot' THEN home_team END AS batting_team,
    min(game_date) AS game_date, min(home_team) AS home_team, min(away_team) AS away_team
  FROM p GROUP BY ALL)"""

# One row per game a batter appeared in.
BATTER_APPEARANCES_SQL = f"""
WITH {_APPEARANCES_SQL}
SELECT * FROM a
"""

_SCHEDULE_SQL = f"""
g AS (
  SELECT game_pk, arg_min(game_date, game_date) AS game_date, arg_min(game_year, game_date) AS game_year,
    min(home_team) AS home_team, min(away_team) AS away_team
  FROM p GROUP BY game_pk),
s AS (
  SELECT game_pk, home_team AS team, 'home_team' AS home_away, game_year, game_date FROM g
  UNION ALL
  SELECT game_pk, away_team AS team, 'away_team' AS home_away, game_year, game_date FROM g)"""

# Two rows per game, one per team.
TEAM_SCHEDULE_SQL = f"""
WITH {CLEAN_PITCHES_SQL}, {_SCHEDULE_SQL}
SELECT * FROM s
"""

_ROSTERS_SQL = """
r AS (SELECT batter, batting_team AS team, game_year, count(DISTINCT game_pk) AS games FROM a GROUP BY ALL)"""

# Distinct batter, team and season.
SEASON_ROSTERS_SQL = f"""
WITH {_APPEARANCES_SQL}, {_ROSTERS_SQL}
SELECT * FROM r
"""

_GRID_SQL = f"""{_APPEARANCES_SQL}, {_SCHEDULE_SQL}, {_ROSTERS_SQL},
pl AS (SELECT DISTINCT batter, game_pk FROM a),
gr AS (
  SELECT r.batter, r.team, r.game_year, s.game_pk,
    CASE WHEN pl.batter IS NULL THEN 0 ELSE 1 END AS played,
    CASE WHEN pl.batter IS NULL THEN NULL ELSE s.game_date END AS game_date
  FROM r JOIN s ON r.team = s.team AND r.game_year = s.game_year
  LEFT JOIN pl ON pl.batter = r.batter AND pl.game_pk = s.game_pk)"""

# Every game of each of a batter's teams with whether the batter appeared.
BATTER_GAME_GRID_SQL = f"""
WITH {_GRID_SQL}
SELECT * FROM gr
"""

_MISSED_SQL = f"""{_GRID_SQL},
m AS (
  SELECT batter, game_year, least(count(DISTINCT CASE WHEN played = 0 THEN game_pk END), 162) AS missed
  FROM gr GROUP BY ALL),
mw AS (
  SELECT batter,
    coalesce(max(CASE WHEN game_year = 2021 THEN missed END), 0) AS games_missed_2021,
    coalesce(max(CASE WHEN game_year = 2022 THEN missed END), 0) AS games_missed_2022,
    coalesce(max(CASE WHEN game_year = 2023 THEN missed END), 0) AS games_missed_2023
  FROM m GROUP BY batter)"""

# Games missed per season, one column per season.
GAMES_MISSED_BY_SEASON_SQL = f"""
WITH {_MISSED_SQL}
SELECT * FROM mw
"""

_STREAKS_SQL = f"""{_GRID_SQL},
rs AS (
  SELECT *, sum(played) OVER (PARTITION BY batter, game_year ORDER BY game_pk, team
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM gr),
sl AS (
  SELECT batter, game_year, streak, count(*) FILTER (WHERE played = 0) AS length
  FROM rs GROUP BY ALL HAVING count(*) FILTER (WHERE played = 0) >= 5),
st AS (
  SELECT batter, game_year, count(*) AS total_missed_streaks, sum(length) AS total_missed_days_in_streaks
  FROM sl GROUP BY ALL)"""

# Runs of five or more missed games per batter-season.
ABSENCE_STREAKS_SQL = f"""
WITH {_STREAKS_SQL}
SELECT * FROM st
"""

_PEOPLE_SQL = """
pe AS (SELECT DISTINCT ON (player_mlb_id) player_mlb_id, birthDate, trim(name_display) AS name_display FROM people),
ag AS (SELECT player_mlb_id,
         CAST(floor(date_diff('day', birthDate, DATE '2024-03-01') / 365.25) AS INTEGER) AS age FROM pe)"""

# Whole years of age on 2024-03-01.
PLAYER_AGE_NEXT_SEASON_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT * FROM ag
"""

# Fractional age of each batter on each game.
AGE_AT_APPEARANCE_SQL = f"""
WITH {CLEAN_PITCHES_SQL}, {_PEOPLE_SQL},
bg AS (SELECT batter, game_pk, min(game_date) AS game_date FROM p GROUP BY ALL)
SELECT bg.batter, bg.game_pk, bg.game_date, date_diff('day', pe.birthDate, bg.game_date) / 365.25 AS age
FROM bg LEFT JOIN pe ON pe.player_mlb_id = bg.batter
"""

# One feature row per batter for the games-missed model.
AVAILABILITY_FEATURES_SQL = f"""
WITH {_STREAKS_SQL}, {_MISSED_SQL.split(_GRID_SQL, 1)[1].lstrip(',')}, {_PEOPLE_SQL},
fs AS (SELECT batter, arg_min(total_missed_streaks, game_year) AS total_missed_streaks,
         arg_min(total_missed_days_in_streaks, game_year) AS total_missed_days_in_streaks FROM st GROUP BY batter)
SELECT mw.batter, CAST(coalesce(ag.age, 0) AS INTEGER) AS age,
  coalesce(fs.total_missed_streaks, 0) AS total_missed_streaks,
  coalesce(fs.total_missed_days_in_streaks, 0) AS total_missed_days_in_streaks,
  games_missed_2021, games_missed_2022, games_missed_2023
FROM mw LEFT JOIN fs ON fs.batter = mw.batter LEFT JOIN ag ON ag.player_mlb_id = mw.batter
"""
