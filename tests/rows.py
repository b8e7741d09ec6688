"""Builders of small pitch tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from dugout import schemas

DEFAULTS = {
    "game_pk": 1,
    "game_date": dt.date(2023, 4, 1),
    "game_year": 2023,
    "batter": "b1",
    "pitcher": "p1",
    "home_team": "AAA",
    "away_team": "BBB",
    "inning": 1,
    "inning_topbot": "Top",
    "at_bat_number": 1,
    "pitch_number": 1,
    "loaded_at": dt.datetime(2023, 4, 1, 23, 0, 0),
}


def pitch_rows(spark, rows: list[dict]):
    """A pitches DataFrame; each dict overrides defaults, pitch_id defaults to its position."""
    names = [f.name for f in schemas.PITCHES.fields]
    out = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full.update(DEFAULTS)
        full["pitch_id"] = i + 1
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return spark.createDataFrame(out, schemas.PITCHES)
