"""Plate appearances and careers: the feed condensed to rows that later work reads instead of pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.batting import batter_game_logs
from dugout.operators.pitching import pitcher_game_logs


def plate_appearance_log(pitches: DataFrame) -> DataFrame:
    """One row per game and plate appearance: its last pitch in full, and ``pitches_seen``.

    The last pitch has the highest pitch number, then the highest id. It is kept by a maximum over whole rows, which tasks can merge,
    so no plate appearance is sorted.
    """
    row = F.struct(*pitches.columns)
    last = F.max_by(row, F.struct("pitch_number", "pitch_id")).alias("last")
    found = pitches.groupBy("game_pk", "at_bat_number").agg(last, F.count(F.lit(1)).alias("pitches_seen"))
    return found.select("last.*", "pitches_seen")


def player_timeline(pitches: DataFrame) -> DataFrame:
    """Every player's games in order, batting and pitching together, numbered from 1 with the days since the row before.

    Numbers come from counts per player and date, so no task sorts the games of one player: a window holds a player's dates, or
    the games of one date.
    """
    batting = batter_game_logs(pitches).withColumnRenamed("batter", "player_id").withColumn("role", F.lit("batting"))
    pitching = pitcher_game_logs(pitches).withColumnsRenamed({"pitcher": "player_id", "batters_faced": "plate_appearances"})
    columns = ("player_id", "game_pk", "game_date", "game_year", "role", "plate_appearances")
    games = batting.select(*columns).union(pitching.withColumn("role", F.lit("pitching")).select(*columns)).drop("game_date")
    games = games.join(pitches.groupBy("game_pk").agg(F.min("game_date").alias("game_date")), "game_pk")

    career = Window.partitionBy("player_id").orderBy("game_date")
    before = F.coalesce(F.sum("n").over(career.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dates = games.groupBy("player_id", "game_date").agg(F.count(F.lit(1)).alias("n")).select(
        "player_id", "game_date", before.alias("before"), F.date_diff("game_date", F.lag("game_date").over(career)).alias("gap")
    )
    place = F.row_number().over(Window.partitionBy("player_id", "game_date").orderBy("game_pk", "role"))
    return games.withColumn("place", place).join(dates, ["player_id", "game_date"]).select(
        "player_id",
        (F.col("before") + F.col("place")).alias("position"),
        "game_pk", "game_date", "game_year", "role", "plate_appearances",
        F.when(F.col("place") > 1, 0).otherwise(F.col("gap")).cast("int").alias("days_since_last"),
    )
