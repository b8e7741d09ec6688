"""Pitching queries over a data folder, each a function of (spark, data_dir).

Plans read the raw feed, clean it and keep one row per pitch_id with a single
shuffle on (pitcher, game_pk), reduce it to one row per pitcher and date, and
build every pitching table from there. SQL statements beside the plans state the
same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.config import stored
from dugout.functions import events as ev
from dugout.operators import pitching as pit
from dugout.plans.common import CLEAN_PITCHES_SQL, clean_feed, pitcher_pitches


def _in(codes) -> str:
    return "(" + ", ".join(f"'{c}'" for c in codes) + ")"


def pitcher_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit.pitcher_dates(pitcher_pitches(spark, data_dir, pit.LINE_INPUTS))


def pitcher_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season pitching line per pitcher."""
    return pit.season_lines_from_dates(pitcher_dates(spark, data_dir))


def pitcher_stretch_ids(spark: SparkSession, data_dir: str, size: int = 9) -> DataFrame:
    """Nine-date stretches of each pitcher-season."""
    return pit.pitcher_stretch_ids(clean_feed(spark, data_dir), size)


def pitcher_stretch_lines(spark: SparkSession, data_dir: str, size: int = 9) -> DataFrame:
    """Pitching line per pitcher, season and nine-date stretch."""
    return pit.stretch_lines_from_dates(pitcher_dates(spark, data_dir), size)


def next_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitcher period with batters faced in the following period."""
    return training_table(spark, data_dir).select(
        "pitcher", "game_year", "stretch_id", "is_season_level", "batters_faced", "next_batters_faced"
    )


def training_table(spark: SparkSession, data_dir: str, size: int = 9) -> DataFrame:
    """The full weighted training table of the batters-faced model, from one pass over the feed."""
    return pit.labelled_periods(pitcher_pitches(spark, data_dir, pit.LINE_INPUTS), size)


def pitcher_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted training table, written and read back."""
    return stored(training_table(spark, data_dir), "pitcher_training_set")


def pitcher_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pitcher and game totals and whether the pitcher started."""
    return pit.pitcher_game_logs(pitcher_pitches(spark, data_dir, pit.LINE_INPUTS))


def team_pitching_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season pitching totals per fielding team."""
    return pit.team_pitching_season(pitcher_pitches(spark, data_dir, pit.TEAM_INPUTS))


def pitcher_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before each pitcher appearance within a season."""
    return pit.pitcher_rest_days(clean_feed(spark, data_dir))


_PA = _in(ev.PLATE_APPEARANCE)
_HIT = _in(ev.HIT)
_OUT1 = _in(ev.ONE_OUT)
_OUT2 = _in(ev.TWO_OUTS)

_PITCHING_TOTALS_SQL = f"""
    count(*) FILTER (WHERE events IN {_OUT1}) + 2 * count(*) FILTER (WHERE events IN {_OUT2})
      + 3 * count(*) FILTER (WHERE events = 'triple_play') AS outs_recorded,
    count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
    count(*) FILTER (WHERE events = 'walk') AS walks,
    count(*) FILTER (WHERE events IN {_HIT}) AS hits_allowed,
    count(*) FILTER (WHERE events = 'home_run') AS HR,
    count(*) FILTER (WHERE events = 'hit_by_pitch') AS hit_batters,
    coalesce(sum(CASE WHEN inning_topbot = 'Top' THEN post_away_score - away_score
                      WHEN inning_topbot = 'Bot' THEN post_home_score - home_score END), 0) AS runs_allowed,
    count(*) FILTER (WHERE events IN {_PA}) AS batters_faced,
    avg(launch_speed) AS avg_ev"""

_PITCHING_RATES_SQL = """
    outs_recorded / 3.0 AS innings_pitched,
    (walks + hits_allowed) / CASE WHEN outs_recorded > 0 THEN outs_recorded / 3.0 ELSE 1.0 END AS whip,
    CASE WHEN outs_recorded > 0 THEN runs_allowed / (outs_recorded / 3.0) * 9 ELSE 0.0 END AS era,
    CASE WHEN outs_recorded > 0 THEN strikeouts / (outs_recorded / 3.0) * 9 ELSE 0.0 END AS k_per_9,
    CASE WHEN outs_recorded > 0 THEN walks / (outs_recorded / 3.0) * 9 ELSE 0.0 END AS bb_per_9,
    CASE WHEN outs_recorded > 0 THEN HR / (outs_recorded / 3.0) * 9 ELSE 0.0 END AS hr_per_9"""

_FIRST_OF_DATE_SQL = f"""
{CLEAN_PITCHES_SQL},
pd AS (
  SELECT *, row_number() OVER (PARTITION BY pitcher, game_year, game_date ORDER BY pitch_id) = 1 AS first_of_date,
    dense_rank() OVER (PARTITION BY pitcher, game_year ORDER BY game_date) AS game_order
  FROM p)"""

_LINE_COLUMNS_SQL = """games_played, outs_recorded, innings_pitched, strikeouts, walks, hits_allowed, HR,
  hit_batters, runs_allowed, batters_faced, avg_ev, whip, era, k_per_9, bb_per_9, hr_per_9"""

# Season pitching line per pitcher.
PITCHER_SEASON_LINES_SQL = f"""
WITH {_FIRST_OF_DATE_SQL},
c AS (
  SELECT pitcher, game_year, count(DISTINCT game_date) AS games_played, {_PITCHING_TOTALS_SQL},
    count(*) FILTER (WHERE first_of_date AND sp_indicator > 0) AS starts
  FROM pd GROUP BY pitcher, game_year)
SELECT pitcher, game_year, 1 AS stretch_id, {_LINE_COLUMNS_SQL}, starts FROM (SELECT *, {_PITCHING_RATES_SQL} FROM c)
"""

# Nine-date stretches of each pitcher-season.
PITCHER_STRETCH_IDS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
d AS (SELECT DISTINCT pitcher, game_year, game_date FROM p)
SELECT pitcher, game_year, game_date,
  CAST(row_number() OVER (PARTITION BY pitcher, game_year ORDER BY game_date) AS INTEGER) AS game_order,
  CAST(ceil(row_number() OVER (PARTITION BY pitcher, game_year ORDER BY game_date) / 9.0) AS INTEGER) AS stretch_id
FROM d
"""

_STRETCH_LINES_SQL = f"""
{_FIRST_OF_DATE_SQL},
c AS (
  SELECT pitcher, game_year, CAST(ceil(game_order / 9.0) AS INTEGER) AS stretch_id,
    count(DISTINCT game_date) AS games_played, {_PITCHING_TOTALS_SQL},
    count(*) FILTER (WHERE first_of_date AND sp_indicator > 0) AS starts_in_stretch
  FROM pd GROUP BY ALL),
sl AS (SELECT pitcher, game_year, stretch_id, {_LINE_COLUMNS_SQL}, starts_in_stretch
       FROM (SELECT *, {_PITCHING_RATES_SQL} FROM c))"""

# Pitching line per pitcher, season and nine-date stretch.
PITCHER_STRETCH_LINES_SQL = f"""
WITH {_STRETCH_LINES_SQL}
SELECT * FROM sl
"""

# Both grains labelled with the next period's batters faced.
NEXT_PERIOD_LABELS_SQL = f"""
WITH {_STRETCH_LINES_SQL},
sy AS ({PITCHER_SEASON_LINES_SQL}),
lab AS (
  SELECT pitcher, game_year, stretch_id, false AS is_season_level, batters_faced,
    lead(batters_faced) OVER (PARTITION BY pitcher, game_year ORDER BY stretch_id) AS next_batters_faced
  FROM sl
  UNION ALL
  SELECT pitcher, game_year, stretch_id, true AS is_season_level, batters_faced,
    lead(batters_faced) OVER (PARTITION BY pitcher ORDER BY game_year) AS next_batters_faced
  FROM sy)
SELECT * FROM lab WHERE next_batters_faced IS NOT NULL
"""

# Per pitcher and game totals.
PITCHER_GAME_LOGS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY pitcher, game_pk ORDER BY pitch_id) = 1 AS first_row FROM p),
c AS (
  SELECT pitcher, game_pk, min(game_date) AS game_date, min(game_year) AS game_year, count(*) AS pitches_thrown,
    {_PITCHING_TOTALS_SQL},
    coalesce(bool_or(first_row AND sp_indicator > 0), false) AS started
  FROM f GROUP BY pitcher, game_pk)
SELECT pitcher, game_pk, game_date, game_year, pitches_thrown, outs_recorded, batters_faced, strikeouts,
  walks, runs_allowed, started FROM c
"""

# Season pitching totals per fielding team.
TEAM_PITCHING_SEASON_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT CASE WHEN inning_topbot = 'Top' THEN home_team WHEN inning_topbot = 'Bot' THEN away_team END AS team,
    game_year, count(DISTINCT game_pk) AS games, {_PITCHING_TOTALS_SQL}, count(DISTINCT pitcher) AS pitchers_used
  FROM p GROUP BY ALL)
SELECT team, game_year, games, outs_recorded, batters_faced, strikeouts, walks, runs_allowed, pitchers_used FROM c
"""

# Days of rest before each pitcher appearance.
PITCHER_REST_DAYS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
d AS (SELECT pitcher, game_year, game_date, count(DISTINCT game_pk) AS games_that_day FROM p GROUP BY ALL)
SELECT pitcher, game_year, game_date,
  CAST(game_date - lag(game_date) OVER (PARTITION BY pitcher, game_year ORDER BY game_date) AS INTEGER) AS rest_days,
  games_that_day
FROM d
"""

# The weighted training rows of the batters-faced model.
PITCHER_TRAINING_SET_SQL = f"""
WITH {_STRETCH_LINES_SQL},
sy AS ({PITCHER_SEASON_LINES_SQL}),
lab AS (
  SELECT pitcher, game_year, stretch_id, false AS is_season_level, 1.0 AS sample_weight, {_LINE_COLUMNS_SQL}, starts_in_stretch,
    lead(batters_faced) OVER (PARTITION BY pitcher, game_year ORDER BY stretch_id) AS next_batters_faced
  FROM sl
  UNION ALL
  SELECT pitcher, game_year, stretch_id, true AS is_season_level, 5.0 AS sample_weight, {_LINE_COLUMNS_SQL}, starts AS starts_in_stretch,
    lead(batters_faced) OVER (PARTITION BY pitcher ORDER BY game_year) AS next_batters_faced
  FROM sy)
SELECT * FROM lab WHERE next_batters_faced IS NOT NULL
"""


def pitcher_times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching totals per pitcher, season and time through the order."""
    return pit.times_through_order(pitcher_pitches(spark, data_dir, pit.TIMES_FACED_INPUTS))


# Pitching totals per pitcher, season and meeting number.
PITCHER_TIMES_THROUGH_ORDER_SQL = f"""
WITH {CLEAN_PITCHES_SQL}
SELECT pitcher, game_year, times_faced,
  count(*) FILTER (WHERE events IN {_PA}) AS batters_faced,
  count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
  count(*) FILTER (WHERE events = 'walk') AS walks,
  count(*) FILTER (WHERE events IN {_HIT}) AS hits_allowed,
  coalesce(sum(CASE WHEN inning_topbot = 'Top' THEN post_away_score - away_score
                    WHEN inning_topbot = 'Bot' THEN post_home_score - home_score END), 0) AS runs_allowed,
  count(*) FILTER (WHERE events IN {_OUT1}) + 2 * count(*) FILTER (WHERE events IN {_OUT2})
    + 3 * count(*) FILTER (WHERE events = 'triple_play') AS outs_recorded
FROM p GROUP BY ALL
"""


def pitcher_platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching line per pitcher, season and batter side."""
    return pit.platoon_splits(pitcher_pitches(spark, data_dir, pit.STAND_INPUTS))


# Pitching line per pitcher, season and the batter's side.
PITCHER_PLATOON_SPLITS_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
c AS (
  SELECT pitcher, game_year, stand,
    count(*) FILTER (WHERE events IN {_PA}) AS batters_faced,
    count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
    count(*) FILTER (WHERE events = 'walk') AS walks,
    count(*) FILTER (WHERE events IN {_HIT}) AS hits_allowed,
    count(*) FILTER (WHERE events = 'home_run') AS HR,
    count(*) FILTER (WHERE events IN {_OUT1}) + 2 * count(*) FILTER (WHERE events IN {_OUT2})
      + 3 * count(*) FILTER (WHERE events = 'triple_play') AS outs_recorded
  FROM p GROUP BY ALL)
SELECT *, CASE WHEN batters_faced > 0 THEN strikeouts / batters_faced END AS k_perc,
  CASE WHEN batters_faced > 0 THEN walks / batters_faced END AS bb_perc
FROM c
"""


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches thrown per pitcher and date, with trailing 7- and 30-day totals."""
    return pit.workload(pitcher_pitches(spark, data_dir, pit.WORKLOAD_INPUTS))


# Pitches per pitcher and date with trailing totals within the season.
PITCHER_WORKLOAD_SQL = f"""
WITH {CLEAN_PITCHES_SQL},
d AS (
  SELECT pitcher, game_year, game_date, count(*) AS pitches_thrown,
    count(*) FILTER (WHERE events IN {_PA}) AS batters_faced
  FROM p GROUP BY ALL)
SELECT pitcher, game_year, game_date, pitches_thrown, batters_faced,
  sum(pitches_thrown) OVER (PARTITION BY pitcher, game_year ORDER BY game_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS pitches_last_7d,
  sum(pitches_thrown) OVER (PARTITION BY pitcher, game_year ORDER BY game_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS pitches_last_30d,
  count(*) OVER (PARTITION BY pitcher, game_year ORDER BY game_date
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS days_pitched_last_30d
FROM d
"""


def pitcher_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starter or reliever per pitcher-season, with start share and batters faced per date."""
    return pit.pitcher_roles(pitcher_season_lines(spark, data_dir))


# Role per pitcher-season from the season line.
PITCHER_ROLES_SQL = f"""
WITH l AS ({PITCHER_SEASON_LINES_SQL})
SELECT pitcher, game_year, games_played, starts, starts / games_played AS start_share,
  batters_faced / games_played AS bf_per_game,
  CASE WHEN starts / games_played >= 0.5 THEN 'starter' ELSE 'reliever' END AS role
FROM l
"""


def pitcher_season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batters faced and innings against the pitcher's previous season on record."""
    return pit.season_over_season(pitcher_season_lines(spark, data_dir))


# Each pitcher-season beside the previous season on record.
PITCHER_SEASON_OVER_SEASON_SQL = f"""
WITH l AS ({PITCHER_SEASON_LINES_SQL}),
w AS (
  SELECT pitcher, game_year, batters_faced, innings_pitched,
    lag(game_year) OVER (PARTITION BY pitcher ORDER BY game_year) AS prev_year,
    lag(batters_faced) OVER (PARTITION BY pitcher ORDER BY game_year) AS prev_batters_faced,
    lag(innings_pitched) OVER (PARTITION BY pitcher ORDER BY game_year) AS prev_innings_pitched
  FROM l)
SELECT *, batters_faced - prev_batters_faced AS bf_change, innings_pitched - prev_innings_pitched AS ip_change
FROM w WHERE prev_year IS NOT NULL
"""
