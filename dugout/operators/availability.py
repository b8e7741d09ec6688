"""Availability: appearances, team schedules, the batter-by-game grid, missed games and streaks.

A batter "missed" a game when one of the teams they batted for that season
played it and the batter saw no pitch in it. A traded batter is charged every
game of each of their teams, so a game between those teams sits twice in the
grid: once in the distinct count of missed games and twice in streak lengths.
Streaks follow ``game_pk`` order, which need not be date order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.columns import age_as_of, age_at_game, batting_team
from dugout.operators.ordered import running_total

SEASONS = (2021, 2022, 2023)


def batter_appearances(pitches: DataFrame) -> DataFrame:
    """One row per game, batter, season and batting team, with the game's date and teams.

    The first aggregate also keys on the two team codes, so every buffer is a
    fixed-width value and Spark's hash aggregation combines rows in each task
    before the shuffle; the second collapses the (normally single) team pair.
    """
    keys = ["game_pk", "batter", "game_year", "batting_team"]
    first = (
        pitches.withColumn("batting_team", batting_team())
        .groupBy(*keys, "home_team", "away_team")
        .agg(F.min("game_date").alias("game_date"))
    )
    return first.groupBy(*keys).agg(
        F.min("game_date").alias("game_date"),
        F.min("home_team").alias("home_team"),
        F.min("away_team").alias("away_team"),
    )


def games(pitches: DataFrame) -> DataFrame:
    """One row per game: its earliest date, that row's season, and the two teams.

    Built in two aggregates like ``batter_appearances``: a hash aggregate keyed on
    the game and its team codes, then a small one per game.
    """
    first = pitches.groupBy("game_pk", "home_team", "away_team").agg(
        F.min("game_date").alias("game_date"),
        F.min_by("game_year", "game_date").alias("game_year"),
    )
    return first.groupBy("game_pk").agg(
        F.min("game_date").alias("game_date"),
        F.min_by("game_year", "game_date").alias("game_year"),
        F.min("home_team").alias("home_team"),
        F.min("away_team").alias("away_team"),
    )


def team_schedule(game_table: DataFrame) -> DataFrame:
    """Two rows per game, one per team, tagged with the source column's name."""
    return game_table.unpivot(
        ["game_pk", "game_year", "game_date"], ["home_team", "away_team"], "home_away", "team"
    ).select("game_pk", "team", "home_away", "game_year", "game_date")


def season_rosters(appearances: DataFrame) -> DataFrame:
    """Distinct batter, team and season, with the number of games for that team."""
    return appearances.groupBy(
        "batter", F.col("batting_team").alias("team"), "game_year"
    ).agg(F.count_distinct("game_pk").alias("games"))


def batter_game_grid(rosters: DataFrame, schedule: DataFrame, appearances: DataFrame) -> DataFrame:
    """For each roster row, every game its team played that season and whether the batter appeared.

    The roster-by-schedule join is keyed on team and season (one team's season on
    each side), and the appearance lookup on batter and game, which is unique; no
    join key grows with a batter's share of the feed.
    """
    eligible = rosters.select("batter", "team", "game_year").join(
        schedule.select("team", "game_year", "game_pk", "game_date"), ["team", "game_year"]
    )
    played = appearances.select("batter", "game_pk").distinct().withColumn("_played", F.lit(1))
    grid = eligible.join(played, ["batter", "game_pk"], "left")
    flag = F.coalesce(F.col("_played"), F.lit(0))
    return grid.select(
        "batter",
        "team",
        "game_year",
        "game_pk",
        flag.alias("played"),
        F.when(flag == 1, F.col("game_date")).alias("game_date"),
    )


def games_missed(grid: DataFrame, cap: int = 162) -> DataFrame:
    """Distinct unplayed games per batter-season, capped at ``cap``."""
    missed = F.count_distinct(F.when(F.col("played") == 0, F.col("game_pk")))
    return grid.groupBy("batter", "game_year").agg(F.least(missed, F.lit(cap)).cast("long").alias("missed"))


def games_missed_by_season(grid: DataFrame, cap: int = 162, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """One row per batter with a ``games_missed_<season>`` column per season (0 when absent)."""
    return spread_seasons(games_missed(grid, cap), seasons)


def spread_seasons(per_season: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """``missed`` per batter and season as one row per batter, a season without a row as 0."""
    cols = [
        F.coalesce(F.max(F.when(F.col("game_year") == y, F.col("missed"))), F.lit(0)).cast("long").alias(
            f"games_missed_{y}"
        )
        for y in seasons
    ]
    return per_season.groupBy("batter").agg(*cols)


def with_streak_ids(grid: DataFrame, order: str = "game_pk", bucket_width: int = 4096) -> DataFrame:
    """Adds ``streak``: the running count of played games per batter-season in ``order``.

    Misses before the first appearance form streak 0. Rows of one game (a game
    between a traded batter's two teams) tie in order and carry the same
    ``played`` value, so their order among themselves does not change any
    missed row's streak.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    return running_total(
        grid, ["batter", "game_year"], [order, "team"], "played", "streak", bucket
    )


def absence_streaks(grid: DataFrame, min_len: int = 5, order: str = "game_pk", bucket_width: int = 4096) -> DataFrame:
    """Number and total length of streaks of at least ``min_len`` missed games per batter-season.

    A streak's length counts its unplayed grid rows. Batter-seasons with no
    qualifying streak have no row.
    """
    streaks = (
        with_streak_ids(grid, order, bucket_width)
        .groupBy("batter", "game_year", "streak")
        .agg(F.count_if(F.col("played") == 0).alias("length"))
        .where(F.col("length") >= min_len)
    )
    return streaks.groupBy("batter", "game_year").agg(
        F.count(F.lit(1)).alias("total_missed_streaks"),
        F.sum("length").cast("long").alias("total_missed_days_in_streaks"),
    )


def player_ages(people: DataFrame, as_of: str = "2024-03-01") -> DataFrame:
    """Whole years of age on ``as_of`` per player; NULL without a birth date."""
    return people.select("player_mlb_id", age_as_of("birthDate", as_of).alias("age"))


def age_at_appearance(batter_game_dates: DataFrame, people: DataFrame) -> DataFrame:
    """Fractional age of each batter on each game date; NULL without a register row or birth date."""
    births = people.select(F.col("player_mlb_id").alias("batter"), "birthDate")
    return batter_game_dates.join(births, "batter", "left").select(
        "batter", "game_pk", "game_date", age_at_game("game_date", "birthDate").alias("age")
    )


def first_season_streaks(streaks: DataFrame) -> DataFrame:
    """Streak totals of each batter's earliest season with a qualifying streak."""
    first = F.min_by(
        F.struct("total_missed_streaks", "total_missed_days_in_streaks"), "game_year"
    )
    return streaks.groupBy("batter").agg(first.alias("s")).select(
        "batter", "s.total_missed_streaks", "s.total_missed_days_in_streaks"
    )


def availability_features(missed_wide: DataFrame, streaks: DataFrame, ages: DataFrame) -> DataFrame:
    """One row per batter: age (0 if unknown), first-season streak totals (0 if none), games missed per season.

    Each side is reduced to one row per batter before the joins, so no join fans out.
    """
    season_cols = [c for c in missed_wide.columns if c.startswith("games_missed_")]
    age = ages.select(F.col("player_mlb_id").alias("batter"), "age")
    out = missed_wide.join(first_season_streaks(streaks), "batter", "left").join(age, "batter", "left")
    return out.select(
        "batter",
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
        F.coalesce(F.col("total_missed_streaks"), F.lit(0)).cast("long").alias("total_missed_streaks"),
        F.coalesce(F.col("total_missed_days_in_streaks"), F.lit(0)).cast("long").alias(
            "total_missed_days_in_streaks"
        ),
        *season_cols,
    )
