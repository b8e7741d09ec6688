"""Batters whom the feed left unidentified, named from their team's batting order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.columns import batting_team

TURN = ("game_pk", "team", "at_bat_number")


def _mark_known(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Adds ``known``: the batter, or NULL if the register lacks the id."""
    register = people.select(F.col("player_mlb_id").alias("known")).distinct()
    return rows.join(register, F.col("batter") == F.col("known"), "left")


def batting_turns(pitches: DataFrame, slots: int = 9) -> DataFrame:
    """One row per game, batting team and plate appearance: the batter of its first pitch and the slot in the order.

    Rows whose half is neither Top nor Bot have no batting team and are left out.
    """
    first = F.min_by("batter", F.struct("pitch_number", "pitch_id")).alias("batter")
    turns = pitches.withColumn("team", batting_team()).where("team is not null").groupBy(*TURN).agg(first)
    number = F.row_number().over(Window.partitionBy("game_pk", "team").orderBy("at_bat_number"))
    return turns.withColumn("slot", F.pmod(number - 1, F.lit(slots)) + 1)


def identify_batters(pitches: DataFrame, people: DataFrame, slots: int = 9) -> DataFrame:
    """Every turn of a batter absent from the register, with the batter who holds that slot of the order, if that is clear.

    The nearest identified turns before and after, of the same game, team and slot, must agree; one alone decides if there
    is no other. ``identified_batter`` is NULL where they differ or neither exists. A window holds one slot of one game.
    """
    order = Window.partitionBy("game_pk", "team", "slot").orderBy("at_bat_number")
    before = F.last("known", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("known", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    turns = _mark_known(batting_turns(pitches, slots), people).withColumns({"before": before, "after": after})
    one = F.coalesce("before", "after")
    agreed = F.when(one == F.coalesce("after", "before"), one)
    return turns.where("known is null").select(*TURN, "slot", agreed.alias("identified_batter"))


def corrected_feed(pitches: DataFrame, people: DataFrame, identified: DataFrame) -> DataFrame:
    """``pitches`` with the identified batter on the unidentified rows of each turn; all other rows stay as they are."""
    named = identified.where("identified_batter is not null").select(*TURN, "identified_batter")
    rows = _mark_known(pitches.withColumn("team", batting_team()), people).join(named, list(TURN), "left")
    batter = F.coalesce("known", "identified_batter", "batter")
    return rows.withColumn("batter", batter).select(*pitches.columns)
