"""Feed profiling: outcome-code vocabulary, defect counts and approximate summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import events as ev
from dugout.functions.columns import batting_team, late_arrival, nan_to_null


def event_vocabulary(pitches: DataFrame) -> DataFrame:
    """Distinct ``events`` values (NULL included) with their pitch count and number of seasons."""
    return pitches.groupBy("events").agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.count_distinct("game_year").alias("n_seasons"),
    )


def feed_quality_report(raw: DataFrame, late_days: int = 2) -> DataFrame:
    """Per season counts of the defects cleaning handles, from the raw (uncleaned) feed.

    Rows are first reduced to one row per (game_year, pitch_id) holding its number
    of copies and its defect flags; that shuffle is keyed on pitch ids, which are
    spread evenly, and the per-season totals are then a small second aggregate.
    """
    known = list(ev.known_codes())
    e = F.col("events")
    per_pitch = raw.groupBy("game_year", "pitch_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.coalesce(e == "", F.lit(False))).alias("empty"),
        F.count_if(F.coalesce(F.isnan("launch_speed"), F.lit(False))).alias("nan_speed"),
        F.max(F.coalesce(late_arrival(late_days), F.lit(False))).alias("late"),
        F.max(F.coalesce((e != "") & ~e.isin(known), F.lit(False))).alias("unknown"),
    )
    return per_pitch.groupBy("game_year").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("empty").cast("long").alias("empty_events"),
        F.sum("nan_speed").cast("long").alias("nan_launch_speed"),
        F.count_if("late").alias("late_rows"),
        F.count_if("unknown").alias("unknown_events"),
    )


def launch_speed_quantiles_approx(
    pitches: DataFrame, pcts: Sequence[int] = (5, 25, 50, 75, 95), accuracy: int = 1_000
) -> DataFrame:
    """Approximate exit-speed percentiles per season (rank error about n / accuracy).

    Uses Spark's mergeable quantile sketch, so each task keeps a small summary and
    the exact count of values comes from the same pass.
    """
    speed = nan_to_null("launch_speed")
    probs = [p / 100.0 for p in pcts]
    agg = pitches.groupBy("game_year").agg(
        F.percentile_approx(speed, probs, accuracy).alias("values"),
        F.count(speed).alias("n_values"),
    )
    pct_array = F.array(*[F.lit(int(p)) for p in pcts])
    zipped = F.arrays_zip(pct_array.alias("pct"), F.col("values").alias("value"))
    return agg.select("game_year", F.explode(zipped).alias("z"), "n_values").select(
        "game_year", F.col("z.pct").alias("pct"), F.col("z.value").alias("value"), "n_values"
    ).where(F.col("n_values") > 0)


def approx_batters_per_team(pitches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batters per batting team and season (HyperLogLog++), at least 1.

    Repeated rows do not change a distinct count, so this reads the raw feed with
    no de-duplication shuffle.
    """
    return (
        pitches.withColumn("team", batting_team())
        .groupBy("team", "game_year")
        .agg(F.greatest(F.approx_count_distinct("batter", rsd), F.lit(1)).cast("long").alias("batters"))
    )
