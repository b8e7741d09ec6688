"""Observed next-season totals, kept for comparing forecasts with what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.sources.pitches import read_csv


def read_actuals(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Load observed games (``kind='games'``), plate appearances (``'pa'``) or games missed (``'missed'``)."""
    schema = {"games": schemas.OBSERVED_GAMES, "pa": schemas.OBSERVED_PA, "missed": schemas.OBSERVED_MISSED}[kind]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format: {fmt}")


def observed_next_season(games: DataFrame, pa: DataFrame) -> DataFrame:
    """One row per id in either table with observed games and plate appearances.

    Ids match exactly (case-sensitive); a value absent from one table is NULL.
    """
    g = games.select(F.col("player_mlb_id").alias("player_id"), F.col("G").cast("int").alias("games"))
    p = pa.select(F.col("batter").alias("player_id"), F.col("PA").cast("int").alias("plate_appearances"))
    return g.join(p, "player_id", "full_outer").select("player_id", "games", "plate_appearances")
