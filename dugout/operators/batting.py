"""Batting lines: counts, rates, contact quality, hard-hit balls and scoring-position splits.

Every operator takes a cleaned, de-duplicated pitch table (see
``dugout.sources.pitches``) and aggregates it with one ``groupBy().agg()``, so
Spark combines partial counts before the shuffle and a hot batter id (such as the
feed's placeholder for unidentified batters) costs no more than any other key.
Aggregate expressions are built by the functions at the top of this module and
reused by every grain (game, team stint, season, team).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import events as ev
from dugout.functions.columns import batting_team, nan_to_null, ratio, scoring_position

SEASON_KEYS = ("batter", "game_year")

BATTING_COUNT_COLUMNS = (
    "games_played",
    "plate_appearances",
    "at_bats",
    "singles",
    "doubles",
    "triples",
    "home_runs",
    "hits",
    "walks",
    "strike_outs",
    "hit_by_pitch",
    "sacrifice_hits",
    "sacrifice_flies",
    "tb",
)
BATTING_RATE_COLUMNS = ("ba", "slg", "obp", "ops", "bb_perc", "k_perc")
CONTACT_COLUMNS = ("avg_ev", "avg_la", "xba", "woba", "xwobacon", "run_exp")
HARD_HIT_COLUMNS = ("hard_hit_balls", "bbe", "hard_hit_rate")
RISP_COLUMNS = (
    "plate_appearances_risp",
    "walks_risp",
    "strike_outs_risp",
    "xwobacon_risp",
    "bb_perc_risp",
    "k_perc_risp",
)

# Feed columns each operator reads, besides pitch_id, batter and game_pk.
LINE_INPUTS = ("game_year", "events")
CONTACT_INPUTS = (
    "game_year",
    "launch_speed",
    "launch_angle",
    "estimated_ba_using_speedangle",
    "woba_value",
    "estimated_woba_using_speedangle",
    "delta_run_exp",
)
HARD_HIT_INPUTS = ("game_year", "events", "launch_speed", "description")
RISP_INPUTS = ("game_year", "events", "on_2b", "on_3b", "estimated_woba_using_speedangle")
ORDER_SPOT_INPUTS = ("game_year", "at_bat_number")
GAME_LOG_INPUTS = ("game_date", "game_year", "events")
TEAM_INPUTS = ("game_year", "events", "inning_topbot", "home_team", "away_team")
LATE_INPUTS = ("game_date", "game_year", "events", "loaded_at")
SIDE_INPUTS = ("game_year", "events", "stand")


def batting_count_aggs() -> dict[str, Column]:
    """Aggregates of a batting line: games, plate appearances, at-bats and outcome counts."""
    return {
        "games_played": F.count_distinct("game_pk"),
        "plate_appearances": ev.count_events(ev.PLATE_APPEARANCE),
        "at_bats": ev.count_events(ev.AT_BAT),
        "singles": ev.count_events("single"),
        "doubles": ev.count_events("double"),
        "triples": ev.count_events("triple"),
        "home_runs": ev.count_events("home_run"),
        "hits": ev.count_events(ev.HIT),
        "walks": ev.count_events("walk"),
        "strike_outs": ev.count_events(ev.STRIKEOUT),
        "hit_by_pitch": ev.count_events("hit_by_pitch"),
        "sacrifice_hits": ev.count_events("sac_bunt"),
        "sacrifice_flies": ev.count_events("sac_fly"),
    }


def total_bases() -> Column:
    """singles + 2 doubles + 3 triples + 4 home runs, from aggregated counts."""
    return F.col("singles") + 2 * F.col("doubles") + 3 * F.col("triples") + 4 * F.col("home_runs")


def batting_rate_columns() -> dict[str, Column]:
    """Rates from aggregated counts; a zero denominator gives NULL."""
    obp = ratio(
        F.col("hits") + F.col("walks") + F.col("hit_by_pitch"),
        F.col("plate_appearances") - F.col("sacrifice_hits"),
    )
    slg = ratio("tb", "at_bats")
    return {
        "ba": ratio("hits", "at_bats"),
        "slg": slg,
        "obp": obp,
        "ops": slg + obp,
        "bb_perc": ratio("walks", "plate_appearances"),
        "k_perc": ratio("strike_outs", "plate_appearances"),
    }


def contact_aggs() -> dict[str, Column]:
    """Means of contact and outcome measures, NULL and NaN skipped."""
    return {
        "avg_ev": F.avg(nan_to_null("launch_speed")),
        "avg_la": F.avg(nan_to_null("launch_angle")),
        "xba": F.avg(nan_to_null("estimated_ba_using_speedangle")),
        "woba": F.avg(nan_to_null("woba_value")),
        "xwobacon": F.avg(nan_to_null("estimated_woba_using_speedangle")),
        "run_exp": F.avg(nan_to_null("delta_run_exp")),
    }


def hard_hit_aggs(mph: float = 95.0) -> dict[str, Column]:
    """Hard-hit balls (exit speed at least ``mph``, not a foul) and batted-ball events."""
    speed = nan_to_null("launch_speed")
    not_foul = F.col("description").isNull() | (F.col("description") != "foul")
    return {
        "hard_hit_balls": F.count_if(F.coalesce((speed >= mph) & not_foul, F.lit(False))),
        "bbe": ev.count_events(ev.BATTED_BALL),
    }


def hard_hit_rate() -> Column:
    """hard_hit_balls / bbe, 0 when there are no batted-ball events; may exceed 1."""
    return F.when(F.col("bbe") == 0, F.lit(0.0)).otherwise(ratio("hard_hit_balls", "bbe"))


def risp_aggs() -> dict[str, Column]:
    """Counts and mean expected wOBA on contact with a runner on second or third."""
    risp = scoring_position() == 1
    return {
        "plate_appearances_risp": ev.count_events(ev.PLATE_APPEARANCE, where=risp),
        "walks_risp": ev.count_events("walk", where=risp),
        "strike_outs_risp": ev.count_events(ev.STRIKEOUT, where=risp),
        "xwobacon_risp": F.avg(F.when(risp, nan_to_null("estimated_woba_using_speedangle"))),
    }


def risp_rate_columns() -> dict[str, Column]:
    return {
        "bb_perc_risp": ratio("walks_risp", "plate_appearances_risp"),
        "k_perc_risp": ratio("strike_outs_risp", "plate_appearances_risp"),
    }


def _aggregate(pitches: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    return pitches.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def batting_counts(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Games, plate appearances, at-bats, hit types, walks, strikeouts, sacrifices and total bases."""
    out = _aggregate(pitches, keys, batting_count_aggs())
    return out.withColumn("tb", total_bases())


def batting_rates(counts: DataFrame) -> DataFrame:
    """Adds ba, slg, obp, ops, bb_perc and k_perc to a table of batting counts."""
    return counts.withColumns(batting_rate_columns())


def batter_season_lines(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Season batting line per batter: counts then rates, one row per key."""
    return batting_rates(batting_counts(pitches, keys)).select(
        *keys, *BATTING_COUNT_COLUMNS, *BATTING_RATE_COLUMNS
    )


def contact_quality(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Season means of exit speed, launch angle, expected average, wOBA, xwOBA on contact and run value."""
    return _aggregate(pitches, keys, contact_aggs()).select(*keys, *CONTACT_COLUMNS)


def hard_hit_rates(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS, mph: float = 95.0) -> DataFrame:
    """Hard-hit balls, batted-ball events and their ratio."""
    out = _aggregate(pitches, keys, hard_hit_aggs(mph))
    return out.withColumn("hard_hit_rate", hard_hit_rate()).select(*keys, *HARD_HIT_COLUMNS)


def risp_splits(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Plate appearances, walks, strikeouts and xwOBA on contact with runners in scoring position."""
    out = _aggregate(pitches, keys, risp_aggs())
    return out.withColumns(risp_rate_columns()).select(*keys, *RISP_COLUMNS)


def batting_order_spot(pitches: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Mean batting-order spot over a batter's pitches: ((at_bat_number - 1) mod 9) + 1."""
    spot = F.pmod(F.col("at_bat_number") - 1, F.lit(9)) + 1
    return pitches.groupBy(*keys).agg(F.avg(spot).alias("avg_order_spot"))


def batter_game_logs(pitches: DataFrame) -> DataFrame:
    """Per batter and game: plate appearances, at-bats, hits, total bases, walks and strikeouts."""
    aggs = batting_count_aggs()
    return (
        pitches.groupBy("batter", "game_pk")
        .agg(
            F.min("game_date").alias("game_date"),
            F.min("game_year").alias("game_year"),
            *[aggs[n].alias(n) for n in ("plate_appearances", "at_bats", "hits", "singles", "doubles", "triples", "home_runs", "walks", "strike_outs")],
        )
        .withColumn("tb", total_bases())
        .select("batter", "game_pk", "game_date", "game_year", "plate_appearances", "at_bats", "hits", "tb", "walks", "strike_outs")
    )


def rolling_form(pitches: DataFrame, span: int = 10) -> DataFrame:
    """Per batter and date played: that date's line and the line over the last ``span`` dates played.

    ``<measure>_last_<span>`` sums the batter's dates in the season up to and
    including this one, at most ``span`` of them; ``ba``, ``slg`` and ``k_perc`` over
    that window are NULL without an at-bat or plate appearance. Dates rather than
    games order the window, so a window partition holds at most one season of
    dates, even for an id that bats in every game.
    """
    aggs = batting_count_aggs()
    counted = ("plate_appearances", "at_bats", "hits", "singles", "doubles", "triples", "home_runs", "walks", "strike_outs")
    per_date = (
        pitches.groupBy("batter", "game_year", "game_date")
        .agg(*[aggs[n].alias(n) for n in counted])
        .withColumn("tb", total_bases())
    )
    measures = ("plate_appearances", "at_bats", "hits", "tb", "walks", "strike_outs")
    w = Window.partitionBy("batter", "game_year").orderBy("game_date").rowsBetween(-(span - 1), 0)
    rolled = per_date.select(
        "batter", "game_year", "game_date", *measures,
        *[F.sum(c).over(w).alias(f"{c}_last_{span}") for c in measures],
    )

    def last(c: str) -> Column:
        return F.col(f"{c}_last_{span}").cast("double")

    return rolled.withColumns(
        {
            f"ba_last_{span}": F.try_divide(last("hits"), last("at_bats")),
            f"slg_last_{span}": F.try_divide(last("tb"), last("at_bats")),
            f"k_perc_last_{span}": F.try_divide(last("strike_outs"), last("plate_appearances")),
        }
    )


def batter_team_splits(pitches: DataFrame) -> DataFrame:
    """Batting line per batter, season and batting team (a traded batter's stints apart)."""
    keys = ("batter", "game_year", "batting_team")
    lines = batting_rates(batting_counts(pitches.withColumn("batting_team", batting_team()), keys))
    return lines.select(
        *keys, "games_played", "plate_appearances", "at_bats", "hits", "tb", "ba", "obp", "slg", "ops"
    )


def team_season_batting(pitches: DataFrame) -> DataFrame:
    """Season batting totals and rates per batting team, from one row per team, game and batter."""
    aggs = {n: c for n, c in batting_count_aggs().items() if n in BATTING_COUNT_COLUMNS and n not in ("games_played", "tb")}
    lines = (
        pitches.withColumn("team", batting_team())
        .groupBy("team", "game_year", "game_pk", "batter")
        .agg(*[c.alias(n) for n, c in aggs.items()])
    )
    counts = (
        lines.groupBy("team", "game_year")
        .agg(
            F.count_distinct("game_pk").alias("games"),
            F.count_distinct("batter").alias("batters_used"),
            *[F.sum(n).alias(n) for n in aggs],
        )
        .withColumn("tb", total_bases())
    )
    rates = batting_rate_columns()
    return counts.select(
        "team", "game_year", "games", "batters_used", "plate_appearances", "at_bats", "hits",
        "home_runs", "walks", "strike_outs",
        rates["ba"].alias("ba"), rates["obp"].alias("obp"), rates["slg"].alias("slg"),
    )


def season_over_season(lines: DataFrame) -> DataFrame:
    """Change in plate appearances and OPS from the batter's previous season on record.

    The window holds one row per season of one batter, so it stays small.
    """
    w = Window.partitionBy("batter").orderBy("game_year")
    prev = lines.select(
        "batter",
        "game_year",
        "plate_appearances",
        "ops",
        F.lag("game_year").over(w).alias("prev_year"),
        F.lag("plate_appearances").over(w).alias("prev_pa"),
        F.lag("ops").over(w).alias("prev_ops"),
    )
    return prev.where(F.col("prev_year").isNotNull()).select(
        "batter",
        "game_year",
        "prev_year",
        (F.col("plate_appearances") - F.col("prev_pa")).alias("pa_change"),
        (F.col("ops") - F.col("prev_ops")).alias("ops_change"),
    )


def top_hitters(lines: DataFrame, k: int = 10, min_pa: int = 100) -> DataFrame:
    """The ``k`` highest-OPS batters per season with at least ``min_pa`` plate appearances.

    Ties go to more plate appearances, then the lower batter id. Ranking runs per
    season over the qualifying season lines (one row per batter).
    """
    w = Window.partitionBy("game_year").orderBy(
        F.desc("ops"), F.desc("plate_appearances"), F.asc("batter")
    )
    ranked = lines.where((F.col("plate_appearances") >= min_pa) & F.col("ops").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select("game_year", "rank", "batter", "plate_appearances", "ops")


def lookup_player_seasons(lines: DataFrame, batters: Sequence[str]) -> DataFrame:
    """Season lines of the listed batters, ids matched exactly."""
    return lines.where(F.col("batter").isin(list(batters)))


def late_row_corrections(pitches: DataFrame, late: Column) -> DataFrame:
    """Batter-seasons whose plate appearances or hits change once late rows are included.

    ``late`` marks rows that arrived after the cutoff. Both versions come from one
    aggregate pass: counts over on-time rows and over all rows.
    """
    on_time = ~F.coalesce(late, F.lit(False))
    out = pitches.groupBy(*SEASON_KEYS).agg(
        ev.count_events(ev.PLATE_APPEARANCE, where=on_time).alias("pa_on_time"),
        ev.count_events(ev.PLATE_APPEARANCE).alias("pa_all"),
        ev.count_events(ev.HIT, where=on_time).alias("hits_on_time"),
        ev.count_events(ev.HIT).alias("hits_all"),
    )
    return out.where(
        (F.col("pa_on_time") != F.col("pa_all")) | (F.col("hits_on_time") != F.col("hits_all"))
    )


def batter_side_splits(pitches: DataFrame) -> DataFrame:
    """Batting line per batter, season and batting side (a switch hitter's two sides apart).

    Rows with no recorded side form their own group.
    """
    keys = ("batter", "game_year", "stand")
    lines = batting_rates(batting_counts(pitches, keys))
    return lines.select(*keys, "games_played", "plate_appearances", "at_bats", "hits", "tb", "ba", "obp", "slg", "ops")


def starting_lineups(pitches: DataFrame, slots: int = 9) -> DataFrame:
    """Batting order of each team in each game: the first ``slots`` different batters by their first pitch.

    Repeated rows do not matter. Rows of another half than Top or Bot are ignored. A window holds one team's
    batters of one game.
    """
    first = (
        pitches.where(F.col("inning_topbot").isin("Top", "Bot"))
        .withColumn("team", batting_team())
        .groupBy("game_pk", "team", "batter")
        .agg(F.min(F.struct("at_bat_number", "pitch_number", "pitch_id")).alias("first"))
    )
    order = F.row_number().over(Window.partitionBy("game_pk", "team").orderBy("first"))
    dates = pitches.groupBy("game_pk").agg(F.min("game_date").alias("game_date"))
    return first.withColumn("slot", order).where(F.col("slot") <= slots).join(dates, "game_pk").select(
        "game_pk", "team", "slot", "batter", "game_date"
    )
