"""Unidentified batters: named by the order of their team, and only then changed in the feed."""

import os

import pytest

from dugout.operators import identity
from dugout.plans import careers
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_as_by_the_statement(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(careers.identify_batters(spark, path), path, careers.IDENTIFY_BATTERS_SQL)


def test_only_clear_cases_change_the_feed(spark):
    """Four slots: turns around an unidentified batter agree, differ, exist on one side only, or don't exist."""
    order = ["a", "b", "?", "?", "?", "?", "c", "?", "a", "c", "?", "?"]
    rows = [(i, 1, i, 1, "Top", "H", "A", b) for i, b in enumerate(order)]
    rows += [(99, 1, 4, 2, "Top", "H", "A", "b"), (98, 1, 50, 1, "Mid", "H", "A", "?")]
    pitches = spark.createDataFrame(
        rows,
        "pitch_id long, game_pk long, at_bat_number int, pitch_number int, inning_topbot string, home_team string, "
        "away_team string, batter string",
    )
    people = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "player_mlb_id string")
    found = identity.identify_batters(pitches, people, slots=4)
    named = {r["at_bat_number"]: r["identified_batter"] for r in found.collect()}
    assert named == {2: "c", 3: None, 4: "a", 5: None, 7: None, 10: "c", 11: None}
    fixed = {r["pitch_id"]: r["batter"] for r in identity.corrected_feed(pitches, people, found).collect()}
    assert fixed == {r[0]: named.get(r[0]) or r[7] for r in rows}
