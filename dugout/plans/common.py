"""Shared pieces of the query plans: table loading and the SQL statement of a clean feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.sources.tables import load_pitches, read_table


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with values cleaned but repeated rows kept.

    Queries whose results ignore repeats (distinct keys, minimum dates, distinct
    counts) read this: Spark aggregates each task's rows before the shuffle, so no
    pitch-level rows move.
    """
    return load_pitches(spark, data_dir, cluster_by=None, distinct=False)


def batter_game_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batter and game with the game's date, from the feed with repeats kept."""
    from dugout.operators.sequences import batter_games

    return batter_games(clean_feed(spark, data_dir))


BATTER_CLUSTER = ("batter", "game_pk")
PITCHER_CLUSTER = ("pitcher", "game_pk")


def _with_keys(columns, keys):
    if columns is None:
        return None
    out = ["pitch_id", *keys]
    return out + [c for c in columns if c not in out]


def batter_pitches(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean, distinct pitches hash-partitioned by batter and game, limited to ``columns`` if given."""
    return load_pitches(spark, data_dir, BATTER_CLUSTER, columns=_with_keys(columns, BATTER_CLUSTER))


def pitcher_pitches(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean, distinct pitches hash-partitioned by pitcher and game, limited to ``columns`` if given."""
    return load_pitches(spark, data_dir, PITCHER_CLUSTER, columns=_with_keys(columns, PITCHER_CLUSTER))


def game_pitches(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Clean, distinct pitches hash-partitioned by game, limited to ``columns`` if given."""
    return load_pitches(spark, data_dir, ("game_pk",), columns=_with_keys(columns, ("game_pk",)))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# DuckDB statement of the clean, distinct feed that the SQL statements below start from.
CLEAN_PITCHES_SQL = """
p AS (
  SELECT DISTINCT ON (pitch_id) * REPLACE (
    NULLIF(events, '') AS events,
    CASE WHEN isnan(launch_speed) THEN NULL ELSE launch_speed END AS launch_speed)
  FROM pitches
)"""
