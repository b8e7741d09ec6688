"""Play-outcome code sets and the counting expressions built on them.

Each set is defined once here; batting and pitching lines count rows whose
``events`` value is in a set, matched exactly (case kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four hit codes.
HIT = ("single", "double", "triple", "home_run")

# Codes that end a plate appearance (18).
PLATE_APPEARANCE = (
    "single",
    "double",
    "triple",
    "home_run",
    "strikeout",
    "field_out",
    "walk",
    "force_out",
    "sac_fly",
    "hit_by_pitch",
    "grounded_into_double_play",
    "fielders_choice",
    "field_error",
    "strikeout_double_play",
    "fielders_choice_out",
    "double_play",
    "catcher_interf",
    "sac_bunt",
)

# Codes that count as an at-bat (13).
AT_BAT = (
    "single",
    "double",
    "triple",
    "home_run",
    "strikeout",
    "field_out",
    "grounded_into_double_play",
    "fielders_choice",
    "field_error",
    "other_out",
    "strikeout_double_play",
    "fielders_choice_out",
    "double_play",
)

# Codes of a batted-ball event (12).
BATTED_BALL = (
    "single",
    "double",
    "triple",
    "home_run",
    "field_out",
    "grounded_into_double_play",
    "fielders_choice",
    "field_error",
    "other_out",
    "strikeout_double_play",
    "fielders_choice_out",
    "double_play",
)

# Strikeout codes for batting lines (2).
STRIKEOUT = ("strikeout", "strikeout_double_play")

# Codes worth one out for a pitcher (11).
ONE_OUT = (
    "strikeout",
    "field_out",
    "force_out",
    "sac_fly",
    "sac_bunt",
    "fielders_choice_out",
    "other_out",
    "caught_stealing_2b",
    "caught_stealing_3b",
    "pickoff_caught_stealing_2b",
    "pickoff_caught_stealing_3b",
)

# Codes worth two outs for a pitcher (5).
TWO_OUTS = (
    "double_play",
    "grounded_into_double_play",
    "strikeout_double_play",
    "sac_fly_double_play",
    "sac_bunt_double_play",
)

# The code worth three outs.
THREE_OUTS = ("triple_play",)


def known_codes() -> tuple[str, ...]:
    """Every code used by the batting and pitching lines (26), in first-seen order."""
    seen: dict[str, None] = {}
    for group in (PLATE_APPEARANCE, AT_BAT, BATTED_BALL, STRIKEOUT, ONE_OUT, TWO_OUTS, THREE_OUTS):
        for code in group:
            seen.setdefault(code, None)
    return tuple(seen)


def is_event(codes: tuple[str, ...] | str, events: str = "events") -> Column:
    """True where ``events`` is one of ``codes``; NULL events give NULL (not counted)."""
    if isinstance(codes, str):
        return F.col(events) == F.lit(codes)
    return F.col(events).isin(list(codes))


def count_events(codes: tuple[str, ...] | str, events: str = "events", where: Column | None = None) -> Column:
    """Aggregate: rows whose ``events`` is in ``codes`` (and ``where`` holds); 0 if none."""
    cond = is_event(codes, events)
    if where is not None:
        cond = cond & where
    return F.count_if(F.coalesce(cond, F.lit(False)))
