"""Pitching lines per season, per nine-date stretch and per game, and their labels.

Pitch rows are reduced once to one row per pitcher and game date, keeping only
additive totals (outs, batters faced, strikeouts, run totals, exit-speed sum and
count) and whether the date's first pitch came from a starter. Stretch ids,
season lines, stretch lines, rest days and next-period labels are all computed
from that small table, so no window or join ever touches pitch-level rows and a
window partition holds at most one season of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import events as ev
from dugout.functions.columns import fielding_team, nan_to_null, runs_on_play

LINE_MEASURES = (
    "games_played",
    "outs_recorded",
    "innings_pitched",
    "strikeouts",
    "walks",
    "hits_allowed",
    "HR",
    "hit_batters",
    "runs_allowed",
    "batters_faced",
    "avg_ev",
    "whip",
    "era",
    "k_per_9",
    "bb_per_9",
    "hr_per_9",
)

ADDITIVE = ("outs_recorded", "strikeouts", "walks", "hits_allowed", "HR", "hit_batters", "batters_faced")

# Feed columns each operator reads, besides pitch_id, pitcher and game_pk.
LINE_INPUTS = (
    "game_date",
    "game_year",
    "events",
    "inning_topbot",
    "home_score",
    "away_score",
    "post_home_score",
    "post_away_score",
    "launch_speed",
    "sp_indicator",
)
TEAM_INPUTS = (*LINE_INPUTS, "home_team", "away_team")
TIMES_FACED_INPUTS = (*LINE_INPUTS, "times_faced")
STAND_INPUTS = ("game_year", "events", "stand")
WORKLOAD_INPUTS = ("game_date", "game_year", "events")


def outs_recorded() -> Column:
    """Aggregate: outs weighted 1, 2 or 3 by the play's code."""
    return (
        ev.count_events(ev.ONE_OUT)
        + 2 * ev.count_events(ev.TWO_OUTS)
        + 3 * ev.count_events(ev.THREE_OUTS)
    )


def pitching_count_aggs() -> dict[str, Column]:
    """Additive pitching totals of a group of pitch rows."""
    return {
        "outs_recorded": outs_recorded(),
        "strikeouts": ev.count_events("strikeout"),
        "walks": ev.count_events("walk"),
        "hits_allowed": ev.count_events(ev.HIT),
        "HR": ev.count_events("home_run"),
        "hit_batters": ev.count_events("hit_by_pitch"),
        "batters_faced": ev.count_events(ev.PLATE_APPEARANCE),
    }


def pitching_rate_columns() -> dict[str, Column]:
    """Innings and rates from totals: WHIP divides by 1 without innings, per-nine rates give 0."""
    ip = F.col("innings_pitched")

    def per9(c: str) -> Column:
        return F.when(ip > 0, F.col(c) / ip * F.lit(9.0)).otherwise(F.lit(0.0))

    return {
        "whip": (F.col("walks") + F.col("hits_allowed")) / F.when(ip > 0, ip).otherwise(F.lit(1.0)),
        "era": per9("runs_allowed"),
        "k_per_9": per9("strikeouts"),
        "bb_per_9": per9("walks"),
        "hr_per_9": per9("HR"),
    }


def pitcher_dates(pitches: DataFrame) -> DataFrame:
    """One row per (pitcher, game_year, game_date) with additive totals.

    ``first_sp`` is ``sp_indicator`` of the date's lowest ``pitch_id`` row, so a date
    counts as a start when it is positive. ``games`` counts distinct games that day.
    """
    aggs = pitching_count_aggs()
    speed = nan_to_null("launch_speed")
    return pitches.groupBy("pitcher", "game_year", "game_date").agg(
        *[c.alias(n) for n, c in aggs.items()],
        F.sum(runs_on_play()).alias("runs_sum"),
        F.sum(speed).alias("ev_sum"),
        F.count(speed).alias("ev_n"),
        F.min_by("sp_indicator", "pitch_id").alias("first_sp"),
        F.count_distinct("game_pk").alias("games"),
    )


def with_stretch_ids(dates: DataFrame, size: int = 9) -> DataFrame:
    """Adds ``game_order`` (rank of the date in the pitcher-season) and ``stretch_id``."""
    w = Window.partitionBy("pitcher", "game_year").orderBy("game_date")
    order = F.row_number().over(w)
    return dates.withColumn("game_order", order.cast("int")).withColumn(
        "stretch_id", F.ceil(F.col("game_order") / F.lit(size)).cast("int")
    )


def pitcher_stretch_ids(pitches: DataFrame, size: int = 9) -> DataFrame:
    """Each pitcher's game dates split into consecutive ``size``-date stretches per season."""
    dates = pitches.select("pitcher", "game_year", "game_date").distinct()
    return with_stretch_ids(dates, size).select("pitcher", "game_year", "game_date", "game_order", "stretch_id")


def _roll_up(dates: DataFrame, keys: Sequence[str], starts_name: str) -> DataFrame:
    out = dates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games_played"),
        *[F.sum(c).alias(c) for c in ADDITIVE],
        F.coalesce(F.sum("runs_sum"), F.lit(0)).alias("runs_allowed"),
        F.try_divide(F.sum("ev_sum"), F.sum("ev_n").cast("double")).alias("avg_ev"),
        F.count_if(F.coalesce(F.col("first_sp") > 0, F.lit(False))).alias(starts_name),
    )
    out = out.withColumn("innings_pitched", F.col("outs_recorded") / F.lit(3.0))
    return out.withColumns(pitching_rate_columns())


def stretch_lines_from_dates(dates: DataFrame, size: int = 9) -> DataFrame:
    out = _roll_up(with_stretch_ids(dates, size), ("pitcher", "game_year", "stretch_id"), "starts_in_stretch")
    return out.select("pitcher", "game_year", "stretch_id", *LINE_MEASURES, "starts_in_stretch")


def season_lines_from_dates(dates: DataFrame) -> DataFrame:
    out = _roll_up(dates, ("pitcher", "game_year"), "starts")
    return out.select("pitcher", "game_year", F.lit(1).alias("stretch_id"), *LINE_MEASURES, "starts")


def pitcher_season_lines(pitches: DataFrame) -> DataFrame:
    """Season pitching line per pitcher (``stretch_id`` is 1)."""
    return season_lines_from_dates(pitcher_dates(pitches))


def pitcher_stretch_lines(pitches: DataFrame, size: int = 9) -> DataFrame:
    """Pitching line per pitcher, season and ``size``-date stretch."""
    return stretch_lines_from_dates(pitcher_dates(pitches), size)


def next_period_labels(stretches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Both grains labelled with batters faced in the following period.

    Stretch rows take the next stretch of the same pitcher-season; season rows take
    the pitcher's next later season on record (gaps skipped). Rows with no next
    period are dropped. All other line columns are kept, and season rows carry
    their starts in ``starts_in_stretch``.
    """
    by_stretch = Window.partitionBy("pitcher", "game_year").orderBy("stretch_id")
    by_season = Window.partitionBy("pitcher").orderBy("game_year")
    s = stretches.withColumns(
        {
            "is_season_level": F.lit(False),
            "next_batters_faced": F.lead("batters_faced").over(by_stretch),
        }
    )
    y = seasons.withColumnRenamed("starts", "starts_in_stretch").withColumns(
        {
            "is_season_level": F.lit(True),
            "next_batters_faced": F.lead("batters_faced").over(by_season),
        }
    )
    both = s.unionByName(y)
    return both.where(F.col("next_batters_faced").isNotNull())


def pitcher_training_set(labelled: DataFrame, season_weight: float = 5.0) -> DataFrame:
    """Labelled rows of both grains with ``sample_weight`` (``season_weight`` for seasons, 1 for stretches)."""
    weight = F.when(F.col("is_season_level"), F.lit(float(season_weight))).otherwise(F.lit(1.0))
    return labelled.withColumn("sample_weight", weight).select(
        "pitcher", "game_year", "stretch_id", "is_season_level", "sample_weight",
        *LINE_MEASURES, "starts_in_stretch", "next_batters_faced",
    )


def pitcher_game_logs(pitches: DataFrame) -> DataFrame:
    """Per pitcher and game: pitches, outs, batters faced, strikeouts, walks, runs and whether started."""
    aggs = pitching_count_aggs()
    return pitches.groupBy("pitcher", "game_pk").agg(
        F.min("game_date").alias("game_date"),
        F.min("game_year").alias("game_year"),
        F.count(F.lit(1)).alias("pitches_thrown"),
        aggs["outs_recorded"].alias("outs_recorded"),
        aggs["batters_faced"].alias("batters_faced"),
        aggs["strikeouts"].alias("strikeouts"),
        aggs["walks"].alias("walks"),
        F.coalesce(F.sum(runs_on_play()), F.lit(0)).alias("runs_allowed"),
        F.coalesce(F.min_by("sp_indicator", "pitch_id") > 0, F.lit(False)).alias("started"),
    )


def team_pitching_season(pitches: DataFrame) -> DataFrame:
    """Season pitching totals per fielding team, from one row per team, game and pitcher."""
    aggs = {n: pitching_count_aggs()[n] for n in ("outs_recorded", "batters_faced", "strikeouts", "walks")}
    aggs["runs_allowed"] = F.coalesce(F.sum(runs_on_play()), F.lit(0))
    lines = (
        pitches.withColumn("team", fielding_team())
        .groupBy("team", "game_year", "game_pk", "pitcher")
        .agg(*[c.alias(n) for n, c in aggs.items()])
    )
    return lines.groupBy("team", "game_year").agg(
        F.count_distinct("game_pk").alias("games"),
        *[F.sum(n).alias(n) for n in aggs],
        F.count_distinct("pitcher").alias("pitchers_used"),
    )


def pitcher_rest_days(pitches: DataFrame) -> DataFrame:
    """Days since the pitcher's previous date in the season, and games pitched that day."""
    dates = pitches.groupBy("pitcher", "game_year", "game_date").agg(
        F.count_distinct("game_pk").alias("games_that_day")
    )
    w = Window.partitionBy("pitcher", "game_year").orderBy("game_date")
    rest = F.datediff("game_date", F.lag("game_date").over(w))
    return dates.select("pitcher", "game_year", "game_date", rest.alias("rest_days"), "games_that_day")



def times_through_order(pitches: DataFrame) -> DataFrame:
    """Per pitcher, season and meeting number (1st, 2nd, 3rd time facing a batter in a game).

    Batters faced, strikeouts, walks, hits, runs and outs, the usual view of how a
    starter fares as a lineup sees them again. Rows with no meeting number form
    their own group.
    """
    aggs = pitching_count_aggs()
    return pitches.groupBy("pitcher", "game_year", "times_faced").agg(
        aggs["batters_faced"].alias("batters_faced"),
        aggs["strikeouts"].alias("strikeouts"),
        aggs["walks"].alias("walks"),
        aggs["hits_allowed"].alias("hits_allowed"),
        F.coalesce(F.sum(runs_on_play()), F.lit(0)).alias("runs_allowed"),
        aggs["outs_recorded"].alias("outs_recorded"),
    )


def pitcher_roles(season_lines: DataFrame, starter_share: float = 0.5) -> DataFrame:
    """Each pitcher-season's role from its season line: ``starter`` when at least
    ``starter_share`` of the dates pitched were starts, else ``reliever``.

    Batters faced per date pitched comes with it, the workload gap that makes role
    the strongest single signal of next season's batters faced.
    """
    games = F.col("games_played").cast("double")
    share = F.try_divide(F.col("starts").cast("double"), games)
    return season_lines.select(
        "pitcher", "game_year", "games_played", "starts",
        share.alias("start_share"),
        F.try_divide(F.col("batters_faced").cast("double"), games).alias("bf_per_game"),
        F.when(share >= F.lit(starter_share), F.lit("starter")).otherwise(F.lit("reliever")).alias("role"),
    )


def season_over_season(season_lines: DataFrame) -> DataFrame:
    """Batters faced and innings beside the pitcher's previous season on record, and the changes.

    Seasons with no earlier season on record have no row. The window holds one
    row per season of one pitcher.
    """
    w = Window.partitionBy("pitcher").orderBy("game_year")
    prev = season_lines.select(
        "pitcher", "game_year", "batters_faced", "innings_pitched",
        F.lag("game_year").over(w).alias("prev_year"),
        F.lag("batters_faced").over(w).alias("prev_batters_faced"),
        F.lag("innings_pitched").over(w).alias("prev_innings_pitched"),
    )
    return prev.where(F.col("prev_year").isNotNull()).withColumns(
        {
            "bf_change": F.col("batters_faced") - F.col("prev_batters_faced"),
            "ip_change": F.col("innings_pitched") - F.col("prev_innings_pitched"),
        }
    )


def platoon_splits(pitches: DataFrame) -> DataFrame:
    """Per pitcher, season and the batter's side: the line against left- and right-handed batters.

    Batters faced, strikeouts, walks, hits, home runs and outs, with strikeout and
    walk shares of batters faced (NULL with no batter faced). Rows with no
    recorded side form their own group.
    """
    aggs = pitching_count_aggs()
    counts = pitches.groupBy("pitcher", "game_year", "stand").agg(
        *[aggs[c].alias(c) for c in ("batters_faced", "strikeouts", "walks", "hits_allowed", "HR", "outs_recorded")]
    )
    bf = F.col("batters_faced").cast("double")
    return counts.withColumns(
        {"k_perc": F.try_divide(F.col("strikeouts"), bf), "bb_perc": F.try_divide(F.col("walks"), bf)}
    )


def workload(pitches: DataFrame, short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Per pitcher and date pitched: pitches and batters faced that day and over the trailing days.

    ``pitches_last_<n>d`` sums the pitches thrown on the dates within ``n`` days up
    to and including the date, in the same season; ``days_pitched_last_<n>d``
    counts those dates. The window runs over one row per pitcher and date, so a
    window partition holds at most a season of dates.
    """
    dates = pitches.groupBy("pitcher", "game_year", "game_date").agg(
        F.count(F.lit(1)).alias("pitches_thrown"),
        ev.count_events(ev.PLATE_APPEARANCE).alias("batters_faced"),
    )
    day = F.unix_date("game_date")
    by_date = Window.partitionBy("pitcher", "game_year").orderBy(day)
    short = by_date.rangeBetween(-(short_days - 1), 0)
    long = by_date.rangeBetween(-(long_days - 1), 0)
    return dates.select(
        "pitcher", "game_year", "game_date", "pitches_thrown", "batters_faced",
        F.sum("pitches_thrown").over(short).alias(f"pitches_last_{short_days}d"),
        F.sum("pitches_thrown").over(long).alias(f"pitches_last_{long_days}d"),
        F.count(F.lit(1)).over(long).alias(f"days_pitched_last_{long_days}d"),
    )


def labelled_periods(pitches: DataFrame, size: int = 9, season_weight: float = 5.0) -> DataFrame:
    """Both grains, labelled with the next period's batters faced, from one pass over the pitches.

    Stretch and season lines come from one grouping-sets aggregate over the
    pitcher-date table, and one window labels both grains: stretch rows by the next
    stretch of the pitcher-season, season rows by the pitcher's next season on
    record. Unlabelled rows are dropped; ``sample_weight`` is ``season_weight`` for
    season rows and 1 for stretch rows. Same rows and columns as
    ``pitcher_training_set(next_period_labels(...))``.
    """
    return labelled_periods_from_dates(pitcher_dates(pitches), size, season_weight)


def labelled_periods_from_dates(dates: DataFrame, size: int = 9, season_weight: float = 5.0) -> DataFrame:
    """``labelled_periods`` from the pitcher-date table; a season filter on ``dates`` hides later seasons."""
    dated = with_stretch_ids(dates, size)
    rolled = dated.groupingSets(
        [["pitcher", "game_year", "stretch_id"], ["pitcher", "game_year"]], "pitcher", "game_year", "stretch_id"
    ).agg(
        F.count(F.lit(1)).alias("games_played"),
        *[F.sum(c).alias(c) for c in ADDITIVE],
        F.coalesce(F.sum("runs_sum"), F.lit(0)).alias("runs_allowed"),
        F.try_divide(F.sum("ev_sum"), F.sum("ev_n").cast("double")).alias("avg_ev"),
        F.count_if(F.coalesce(F.col("first_sp") > 0, F.lit(False))).alias("starts_in_stretch"),
        F.grouping_id().alias("_gid"),
    )
    season = F.col("_gid") != 0
    rolled = rolled.withColumns(
        {
            "is_season_level": season,
            "stretch_id": F.when(season, F.lit(1)).otherwise(F.col("stretch_id")).cast("int"),
            "innings_pitched": F.col("outs_recorded") / F.lit(3.0),
        }
    ).withColumns(pitching_rate_columns())
    w = Window.partitionBy(
        "pitcher", "is_season_level", F.when(~F.col("is_season_level"), F.col("game_year"))
    ).orderBy(F.when(F.col("is_season_level"), F.col("game_year")).otherwise(F.col("stretch_id")))
    labelled = rolled.withColumn("next_batters_faced", F.lead("batters_faced").over(w)).where(
        F.col("next_batters_faced").isNotNull()
    )
    weight = F.when(F.col("is_season_level"), F.lit(float(season_weight))).otherwise(F.lit(1.0))
    return labelled.withColumn("sample_weight", weight).select(
        "pitcher", "game_year", "stretch_id", "is_season_level", "sample_weight",
        *LINE_MEASURES, "starts_in_stretch", "next_batters_faced",
    )
