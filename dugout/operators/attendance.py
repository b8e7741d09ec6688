"""Games played and missed as bitmaps, so that no row for each batter and game is needed.

The games of a season are numbered in ``game_pk`` order and stand for bits of 64-bit words. A team has its home and its away games as
words, a batter the words of the teams they batted for, beside the games they appeared in. Missed games are then counted as bits, and
streaks are read off the words. A game between two teams of one batter is a home and an away game: it counts once as missed,
but twice towards the length of a streak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bits(condition: Column | None = None) -> Column:
    bit = F.expr("shiftleft(1L, cast(number % 64 as int))")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(F.lit(0).cast("long")))


def numbered_games(games: DataFrame) -> DataFrame:
    """``games`` with ``number``: the game's place in its season by ``game_pk``, from 0, and ``word``, the number of its word.

    A window holds one short row for each game of a season, about a thousandth of its pitches.
    """
    place = F.row_number().over(Window.partitionBy("game_year").orderBy("game_pk")) - 1
    return games.withColumn("number", place).withColumn("word", F.expr("cast(number div 64 as int)"))


def attendance(rosters: DataFrame, games: DataFrame, appearances: DataFrame) -> DataFrame:
    """One row per batter, season and word: the ``home`` and ``away`` games of the batter's teams and the ``played`` games, as bits."""
    numbered = numbered_games(games)
    sides = numbered.unpivot(["game_year", "word", "number"], ["home_team", "away_team"], "side", "team")
    home = F.col("side") == "home_team"
    teams = sides.groupBy("team", "game_year", "word").agg(_bits(home).alias("home"), _bits(~home).alias("away"))
    none = F.lit(0).cast("long")
    eligible = rosters.select("batter", "team", "game_year").join(teams, ["team", "game_year"]).drop("team").withColumn("played", none)
    played = appearances.select("batter", "game_pk").join(numbered.select("game_pk", "game_year", "word", "number"), "game_pk")
    played = played.groupBy("batter", "game_year", "word").agg(_bits().alias("played")).withColumns({"home": none, "away": none})
    words = eligible.unionByName(played).groupBy("batter", "game_year", "word")
    columns = ("home", "away", "played")
    return words.agg(*[F.bit_or(c).alias(c) for c in columns]).where("(home | away) != 0")


def games_missed(words: DataFrame, cap: int = 162) -> DataFrame:
    """Distinct unplayed games per batter and season, at most ``cap``."""
    missed = F.least(F.sum(F.expr("bit_count((home | away) & ~played)")), F.lit(cap))
    return words.groupBy("batter", "game_year").agg(missed.cast("long").alias("missed"))


def absence_streaks(words: DataFrame, min_len: int = 5) -> DataFrame:
    """Number and total length of streaks of at least ``min_len`` missed games per batter and season; none give no row.

    A season is spelled out in order, a played game as 1 and a missed one as 0 for each team it counts for, and cut at the ones.
    """
    mark = "if(getbit(home | away, i) = 0, '', if(getbit(played, i) = 1, '1', if(getbit(home & away, i) = 1, '00', '0')))"
    spelled = words.withColumn("text", F.expr(f"array_join(transform(sequence(0, 63), i -> {mark}), '')"))
    seasons = spelled.groupBy("batter", "game_year").agg(F.sort_array(F.collect_list(F.struct("word", "text"))).alias("words"))
    missed = F.split(F.array_join(F.col("words.text"), ""), "1")
    lengths = seasons.select("batter", "game_year", F.filter(F.transform(missed, F.length), lambda n: n >= min_len).alias("streaks"))
    return lengths.where(F.size("streaks") > 0).select(
        "batter",
        "game_year",
        F.size("streaks").cast("long").alias("total_missed_streaks"),
        F.aggregate("streaks", F.lit(0).cast("long"), lambda total, n: total + n).alias("total_missed_days_in_streaks"),
    )
