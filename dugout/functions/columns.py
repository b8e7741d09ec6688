"""Scalar column builders shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(date: Column | str = "game_date") -> Column:
    """Calendar year of a date."""
    return F.year(_c(date))


def age_at_game(date: Column | str, birth: Column | str) -> Column:
    """Fractional age in years: days between birth and date over 365.25."""
    return F.datediff(_c(date), _c(birth)) / F.lit(DAYS_PER_YEAR)


def age_as_of(birth: Column | str, as_of: str | _dt.date = "2024-03-01") -> Column:
    """Whole years of age on ``as_of``: floor of days / 365.25; NULL without a birth date."""
    day = F.lit(str(as_of)).cast("date")
    return F.floor(F.datediff(day, _c(birth)) / F.lit(DAYS_PER_YEAR)).cast("int")


def clamp(c: Column | str, lo: float = 0.0, hi: float = 162.0) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL."""
    x = _c(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).when(x.isNotNull(), x)


def log_target(c: Column | str) -> Column:
    """Natural log of a positive label (undone with ``exp`` on predictions)."""
    return F.log(_c(c).cast("double"))


def batting_team(topbot: str = "inning_topbot", home: str = "home_team", away: str = "away_team") -> Column:
    """Away team in the top half, home team in the bottom half; otherwise NULL."""
    half = F.col(topbot)
    return F.when(half == "Top", F.col(away)).when(half == "Bot", F.col(home))


def fielding_team(topbot: str = "inning_topbot", home: str = "home_team", away: str = "away_team") -> Column:
    """Home team in the top half, away team in the bottom half; otherwise NULL."""
    half = F.col(topbot)
    return F.when(half == "Top", F.col(home)).when(half == "Bot", F.col(away))


def scoring_position(on_2b: str = "on_2b", on_3b: str = "on_3b") -> Column:
    """1 when a runner is on second or third base, else 0."""
    return (F.col(on_2b).isNotNull() | F.col(on_3b).isNotNull()).cast("int")


def runs_on_play(
    topbot: str = "inning_topbot",
) -> Column:
    """Runs scored by the batting side on a pitch (score after less score before)."""
    half = F.col(topbot)
    return F.when(half == "Top", F.col("post_away_score") - F.col("away_score")).when(
        half == "Bot", F.col("post_home_score") - F.col("home_score")
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def finite_or_zero(c: Column | str) -> Column:
    """NULL, NaN and infinite values become 0."""
    x = _c(c).cast("double")
    return F.when(
        x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf")), F.lit(0.0)
    ).otherwise(x)


def late_arrival(days: int = 2, loaded_at: str = "loaded_at", game_date: str = "game_date") -> Column:
    """True when a row landed more than ``days`` after midnight (UTC) of its game date."""
    cutoff_us = (F.unix_date(F.col(game_date)).cast("long") + days) * F.lit(86_400_000_000)
    return F.unix_micros(F.col(loaded_at)) > cutoff_us
