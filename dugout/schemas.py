"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

PITCHES = T.StructType(
    [
        T.StructField("pitch_id", T.LongType()),
        T.StructField("game_pk", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_year", T.IntegerType()),
        T.StructField("batter", T.StringType()),
        T.StructField("pitcher", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("inning_topbot", T.StringType()),
        T.StructField("events", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("stand", T.StringType()),
        T.StructField("at_bat_number", T.IntegerType()),
        T.StructField("pitch_number", T.IntegerType()),
        T.StructField("pitcher_at_bat_number", T.IntegerType()),
        T.StructField("pitch_number_appearance", T.IntegerType()),
        T.StructField("times_faced", T.IntegerType()),
        T.StructField("sp_indicator", T.IntegerType()),
        T.StructField("on_2b", T.StringType()),
        T.StructField("on_3b", T.StringType()),
        T.StructField("launch_speed", T.DoubleType()),
        T.StructField("launch_angle", T.DoubleType()),
        T.StructField("estimated_ba_using_speedangle", T.DoubleType()),
        T.StructField("estimated_woba_using_speedangle", T.DoubleType()),
        T.StructField("woba_value", T.DoubleType()),
        T.StructField("delta_run_exp", T.DoubleType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("post_home_score", T.IntegerType()),
        T.StructField("post_away_score", T.IntegerType()),
        T.StructField("des", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("player_mlb_id", T.StringType()),
        T.StructField("birthDate", T.DateType()),
        T.StructField("name_display", T.StringType()),
    ]
)

OBSERVED_GAMES = T.StructType(
    [T.StructField("player_mlb_id", T.StringType()), T.StructField("G", T.IntegerType())]
)

OBSERVED_PA = T.StructType(
    [T.StructField("batter", T.StringType()), T.StructField("PA", T.IntegerType())]
)

OBSERVED_MISSED = T.StructType(
    [T.StructField("batter", T.StringType()), T.StructField("games_missed", T.IntegerType())]
)
