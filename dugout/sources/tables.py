"""Loading the input tables of a data folder by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout import schemas
from dugout.sources.pitches import clean_values, distinct_pitches, read_pitches

_SCHEMAS = {
    "pitches": schemas.PITCHES,
    "people": schemas.PEOPLE,
    "observed_games": schemas.OBSERVED_GAMES,
    "observed_pa": schemas.OBSERVED_PA,
    "observed_missed": schemas.OBSERVED_MISSED,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_pitches(
    spark: SparkSession,
    data_dir: str,
    cluster_by: Sequence[str] | None = ("batter", "game_pk"),
    distinct: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The feed of ``data_dir`` with values cleaned and, unless ``distinct`` is false, one row per pitch_id.

    ``columns`` limits the result to the columns a query uses (see ``distinct_pitches``).
    """
    cleaned = clean_values(read_pitches(spark, table_path(data_dir, "pitches")))
    return distinct_pitches(cleaned, cluster_by, columns) if distinct else cleaned
