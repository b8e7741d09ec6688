"""Ingest and feed-profiling queries over a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.config import run_path
from dugout.operators import feed
from dugout.plans.common import CLEAN_PITCHES_SQL, game_pitches, table
from dugout.sources import observed, people, pitches
from dugout.sources.tables import table_path


def ingest_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the raw feed and write the clean table partitioned by season."""
    raw = pitches.read_pitches(spark, table_path(data_dir, "pitches"))
    return pitches.ingest_pitches(spark, raw, run_path(spark, "ingest_pitches"))


def ingest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one register row per player with birth date and trimmed name."""
    return people.ingest_people(spark, table(spark, data_dir, "people"), run_path(spark, "people"))


def observed_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed next-season games and plate appearances, one row per player."""
    return observed.observed_next_season(table(spark, data_dir, "observed_games"), table(spark, data_dir, "observed_pa"))


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outcome codes with how often and in how many seasons each occurs."""
    return feed.event_vocabulary(game_pitches(spark, data_dir, ("game_year", "events")))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season counts of the feed defects that cleaning handles."""
    return feed.feed_quality_report(pitches.read_pitches(spark, table_path(data_dir, "pitches")))


def launch_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate exit-speed percentiles per season."""
    return feed.launch_speed_quantiles_approx(game_pitches(spark, data_dir, ("game_year", "launch_speed")))


def approx_batters_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batters per batting team and season, from the raw feed."""
    raw = pitches.read_pitches(spark, table_path(data_dir, "pitches"))
    return feed.approx_batters_per_team(raw)


# The clean pitch table: distinct pitch_id, cleaned values, invalid rows left out.
INGEST_PITCHES_SQL = f"""
WITH {CLEAN_PITCHES_SQL}
SELECT * FROM p
WHERE game_year = year(game_date) AND inning_topbot IN ('Top', 'Bot') AND home_team <> away_team
"""

# The register, one row per player.
INGEST_PEOPLE_SQL = """
SELECT DISTINCT ON (player_mlb_id) player_mlb_id, birthDate, trim(name_display) AS name_display FROM people
"""

# Observed next-season totals per player.
OBSERVED_NEXT_SEASON_SQL = """
SELECT coalesce(g.player_mlb_id, p.batter) AS player_id, g.G AS games, p.PA AS plate_appearances
FROM observed_games g FULL OUTER JOIN observed_pa p ON g.player_mlb_id = p.batter
"""

# Outcome codes with pitch and season counts.
EVENT_VOCABULARY_SQL = f"""
WITH {CLEAN_PITCHES_SQL}
SELECT events, count(*) AS n_pitches, count(DISTINCT game_year) AS n_seasons FROM p GROUP BY events
"""


def _known_list() -> str:
    from dugout.functions.events import known_codes

    return "(" + ", ".join(f"'{c}'" for c in known_codes()) + ")"


# Feed defects per season.
FEED_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT game_year, pitch_id, count(*) AS copies,
    count(*) FILTER (WHERE events = '') AS empty,
    count(*) FILTER (WHERE isnan(launch_speed)) AS nan_speed,
    bool_or(epoch_us(loaded_at) > (date_diff('day', DATE '1970-01-01', game_date) + 2) * 86400000000) AS late,
    bool_or(events <> '' AND events NOT IN {_known_list()}) AS unknown
  FROM pitches GROUP BY game_year, pitch_id)
SELECT game_year, sum(copies) AS rows, sum(copies) - count(*) AS repeated_rows, sum(empty) AS empty_events,
  sum(nan_speed) AS nan_launch_speed, count(*) FILTER (WHERE late) AS late_rows,
  count(*) FILTER (WHERE unknown) AS unknown_events
FROM d GROUP BY game_year
"""
