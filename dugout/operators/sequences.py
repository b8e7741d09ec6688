"""Ordered per-batter measures: batting side, game order, intervals and lineup position.

Windows here never span a whole batter-season of pitches. Game order and interval
sizes come from a table with one row per batter and game date (at most one
season of dates per window partition), and the lineup fill runs per game, half
inning, batter and interval, which is bounded by one half of one game. A batter
who appears in every game, as the feed's placeholder id does, therefore costs no
more memory per task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators import batting as bat

SEASON_KEYS = ("batter", "game_year")

# Feed columns each operator reads, besides pitch_id, batter and game_pk.
STAND_INPUTS = ("game_year", "stand")
LINEUP_INPUTS = ("game_year", "inning_topbot", "times_faced", "pitcher_at_bat_number", "pitch_number_appearance")


def switch_hitter_sides(pitches: DataFrame) -> DataFrame:
    """Batting side per batter-season: the single side used, or S when more than one.

    NULL counts as a side of its own, so {L, NULL} gives S and a season with only
    NULL sides gives NULL. Rows are first counted per side (a grouping key, so
    NULL forms its own group), then the few sides of each batter-season are combined.
    """
    per_side = pitches.groupBy(*SEASON_KEYS, "stand").agg(F.count(F.lit(1)).alias("n"))
    out = per_side.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("n_sides"),
        F.min("stand").alias("only_side"),
        F.sum("n").alias("n_pitches"),
    )
    side = F.when(F.col("n_sides") > 1, F.lit("S")).otherwise(F.col("only_side"))
    return out.select(*SEASON_KEYS, side.alias("side"), "n_pitches")


def batter_games(pitches: DataFrame) -> DataFrame:
    """One row per (batter, game_year, game_pk) with the game's date."""
    return pitches.groupBy("batter", "game_year", "game_pk").agg(F.min("game_date").alias("game_date"))


def batter_game_order(pitches: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Dense rank of each game's date among the batter's dates in the season.

    Both games of a doubleheader share a rank. ``games`` (one row per batter and
    game, see ``batter_games``) may be passed in when it can be built more cheaply,
    for example from the feed before repeated rows are dropped, where partial
    aggregation shrinks it before any shuffle. Games are gathered per date before
    ranking, so a window partition is one batter-season of distinct dates.
    """
    games = batter_games(pitches) if games is None else games
    dates = games.groupBy("batter", "game_year", "game_date").agg(F.collect_list("game_pk").alias("game_pks"))
    season = Window.partitionBy("batter", "game_year")
    ranked = dates.withColumns(
        {
            "game_order": F.row_number().over(season.orderBy("game_date")).cast("int"),
            "n_games": F.sum(F.size("game_pks")).over(season),
        }
    )
    return ranked.select(
        "batter", "game_year", F.explode("game_pks").alias("game_pk"), "game_date", "game_order", "n_games"
    )


def batter_intervals(pitches: DataFrame, size: int = 10, games: DataFrame | None = None) -> DataFrame:
    """Split each batter-season into about ``size``-game intervals by date rank.

    With ``n`` distinct games and ``k = ceil(n / size)``, a game's interval is
    ``ceil(game_order / (n / k))`` in double precision, so a doubleheader's shared
    rank and the rounding of ``n / k`` can leave uneven or extra intervals.
    """
    order = batter_game_order(pitches, games)
    n = F.col("n_games").cast("double")
    k = F.ceil(n / F.lit(float(size)))
    interval = F.ceil(F.col("game_order").cast("double") / (n / k)).cast("int")
    return order.select("batter", "game_year", "game_pk", "game_date", "game_order", interval.alias("interval"))


def with_lineup_position(
    pitches: DataFrame, size: int = 10, cap: int = 10, games: DataFrame | None = None
) -> DataFrame:
    """Adds ``interval`` and ``lineup_pos`` to every pitch.

    The seed is ``pitcher_at_bat_number`` on pitches where ``times_faced`` is 1.
    Within a game, half inning, batter and interval, ordered by
    ``pitch_number_appearance`` (missing last) then ``pitch_id``, each pitch takes the
    latest seed at or before it; pitches before any seed stay NULL. Values above
    ``cap`` become ``cap``.
    """
    intervals = batter_intervals(pitches, size, games).select("batter", "game_pk", "interval")
    joined = pitches.join(intervals, ["batter", "game_pk"], "left")
    w = (
        Window.partitionBy("game_pk", "inning_topbot", "batter", "interval")
        .orderBy(F.asc_nulls_last("pitch_number_appearance"), F.asc("pitch_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seed = F.when(F.col("times_faced") == 1, F.col("pitcher_at_bat_number"))
    filled = F.last(seed, ignorenulls=True).over(w)
    capped = F.when(filled > cap, F.lit(cap)).otherwise(filled).cast("int")
    return joined.withColumn("lineup_pos", capped)


def lineup_positions(pitches: DataFrame, size: int = 10, cap: int = 10, games: DataFrame | None = None) -> DataFrame:
    """Per pitch: the batter's inferred lineup position."""
    return with_lineup_position(pitches, size, cap, games).select("pitch_id", "batter", "game_year", "lineup_pos")


def avg_lineup_aggs() -> dict:
    """Mean of non-NULL lineup positions, rounded to 2 decimals with ties to even."""
    mean100 = F.try_divide(F.lit(100.0) * F.sum("lineup_pos"), F.count("lineup_pos").cast("double"))
    return {"avg_lineup_pos": F.bround(mean100, 0) / F.lit(100.0)}


def avg_lineup_position(pitches: DataFrame, size: int = 10, cap: int = 10, games: DataFrame | None = None) -> DataFrame:
    """Average inferred lineup position per batter-season."""
    with_pos = with_lineup_position(pitches, size, cap, games)
    return with_pos.groupBy(*SEASON_KEYS).agg(*[c.alias(n) for n, c in avg_lineup_aggs().items()])


BATTER_SEASON_COLUMNS = (
    *SEASON_KEYS,
    *bat.BATTING_COUNT_COLUMNS,
    *bat.BATTING_RATE_COLUMNS,
    *bat.CONTACT_COLUMNS,
    *bat.HARD_HIT_COLUMNS,
    "avg_lineup_pos",
    *bat.RISP_COLUMNS,
)


def batter_season(
    pitches: DataFrame, size: int = 10, cap: int = 10, mph: float = 95.0, games: DataFrame | None = None
) -> DataFrame:
    """The full per batter-season feature table (38 columns) in one aggregate pass.

    Counts, rates, contact means, hard-hit measures, average lineup position and
    scoring-position splits share a single ``groupBy().agg()`` over pitches that
    carry their lineup position.
    """
    with_pos = with_lineup_position(pitches, size, cap, games)
    aggs = {
        **bat.batting_count_aggs(),
        **bat.contact_aggs(),
        **bat.hard_hit_aggs(mph),
        **avg_lineup_aggs(),
        **bat.risp_aggs(),
    }
    out = with_pos.groupBy(*SEASON_KEYS).agg(*[c.alias(n) for n, c in aggs.items()])
    out = out.withColumn("tb", bat.total_bases())
    out = out.withColumns(bat.batting_rate_columns())
    out = out.withColumn("hard_hit_rate", bat.hard_hit_rate())
    out = out.withColumns(bat.risp_rate_columns())
    return out.select(*BATTER_SEASON_COLUMNS)


def _union(*groups):
    seen: dict[str, None] = {}
    for g in groups:
        for c in g:
            seen.setdefault(c, None)
    return tuple(seen)


BATTER_SEASON_INPUTS = _union(
    bat.LINE_INPUTS, bat.CONTACT_INPUTS, bat.HARD_HIT_INPUTS, bat.RISP_INPUTS, LINEUP_INPUTS
)
