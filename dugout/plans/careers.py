"""Queries that read the feed from its bucketed table, each a function of (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dugout.config import run_path, stored
from dugout.operators import careers, identity
from dugout.plans.batting import BATTER_GAME_LOGS_SQL
from dugout.plans.common import CLEAN_PITCHES_SQL, table
from dugout.plans.feed import INGEST_PITCHES_SQL
from dugout.plans.forecasts import once_per_input
from dugout.plans.pitching import PITCHER_GAME_LOGS_SQL
from dugout.sources.bucketed import valid_pitches, write_bucketed_feed
from dugout.sources.pitches import read_pitches
from dugout.sources.tables import table_path


def bucketed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean feed bucketed by game, written once per application and input."""

    def build() -> DataFrame:
        raw = read_pitches(spark, table_path(data_dir, "pitches"))
        return write_bucketed_feed(raw, f"pitches_{uuid.uuid4().hex}", run_path(spark, "bucketed-feed"))

    return once_per_input(spark, "bucketed_feed", data_dir, build)


def plate_appearance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plate appearance, its deciding pitch in full; the table is written and read back."""
    return stored(careers.plate_appearance_log(valid_pitches(bucketed_feed(spark, data_dir))), "plate-appearances")


# The last pitch of every plate appearance of the clean feed, with the number of its pitches.
PLATE_APPEARANCE_LOG_SQL = f"""
WITH v AS ({INGEST_PITCHES_SQL})
SELECT *, count(*) OVER (PARTITION BY game_pk, at_bat_number) AS pitches_seen
FROM v
QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number ORDER BY pitch_number DESC, pitch_id DESC) = 1
"""


def identify_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unidentified batters named from their team's batting order; the corrected feed is written beside them."""
    feed, people = bucketed_feed(spark, data_dir), table(spark, data_dir, "people")
    found = stored(identity.identify_batters(feed, people), "identified-batters")
    stored(identity.corrected_feed(valid_pitches(feed), people, found), "corrected-feed")
    return found


# Turns of batters absent from the register, with the batter on whom the nearest turns of the same slot agree.
IDENTIFY_BATTERS_SQL = f"""
WITH {CLEAN_PITCHES_SQL.strip()},
f AS (
  SELECT *, CASE inning_topbot WHEN 'Top' THEN away_team WHEN 'Bot' THEN home_team END AS team FROM p),
t AS (
  SELECT game_pk, team, at_bat_number, batter FROM f WHERE team IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_pk, team, at_bat_number ORDER BY pitch_number, pitch_id) = 1),
s AS (
  SELECT *, CASE WHEN batter IN (SELECT player_mlb_id FROM people) THEN batter END AS known,
    CAST((row_number() OVER (PARTITION BY game_pk, team ORDER BY at_bat_number) - 1) % 9 + 1 AS INT) AS slot
  FROM t),
n AS (
  SELECT *,
    last_value(known IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    first_value(known IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
  FROM s WINDOW w AS (PARTITION BY game_pk, team, slot ORDER BY at_bat_number))
SELECT game_pk, team, at_bat_number, slot,
  CASE WHEN coalesce(before, after) = coalesce(after, before) THEN coalesce(before, after) END AS identified_batter
FROM n WHERE known IS NULL
"""


def player_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's games in order, written as files that follow one another and read back.

    Rows are split into ranges of players and positions, so a career lies in one stretch of one file or of files next to each other.
    """
    timeline = careers.player_timeline(bucketed_feed(spark, data_dir).drop("reason"))
    order = ("player_id", "position")
    return stored(timeline.repartitionByRange(*order).sortWithinPartitions(*order), "player-timeline")


# Batting and pitching games of every player, numbered by date.
PLAYER_TIMELINE_SQL = f"""
WITH b AS ({BATTER_GAME_LOGS_SQL}), t AS ({PITCHER_GAME_LOGS_SQL}), {CLEAN_PITCHES_SQL.strip()},
d AS (SELECT game_pk, min(game_date) AS game_date FROM p GROUP BY game_pk),
g AS (
  SELECT batter AS player_id, game_pk, game_year, 'batting' AS role, plate_appearances FROM b
  UNION ALL SELECT pitcher, game_pk, game_year, 'pitching', batters_faced FROM t)
SELECT player_id, row_number() OVER w AS position, game_pk, game_date, game_year, role, plate_appearances,
  date_diff('day', lag(game_date) OVER w, game_date) AS days_since_last
FROM g JOIN d USING (game_pk)
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_pk, role)
"""
