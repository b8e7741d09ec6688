"""The player register: ids, birth dates and display names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.sources.pitches import read_csv


def read_people(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the register with the declared schema, columns bound by name."""
    if fmt == "parquet":
        return spark.read.schema(schemas.PEOPLE).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schemas.PEOPLE)
    raise ValueError(f"unsupported format: {fmt}")


def distinct_people(people: DataFrame) -> DataFrame:
    """One row per ``player_mlb_id`` (repeated rows are identical copies), name trimmed.

    Leading and trailing white space is removed from ``name_display``; inner text,
    accents and case are kept. ``birthDate`` stays NULL where it is missing.
    """
    return people.dropDuplicates(["player_mlb_id"]).select(
        "player_mlb_id",
        "birthDate",
        F.regexp_replace("name_display", r"^\s+|\s+$", "").alias("name_display"),
    )


def ingest_people(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write the de-duplicated register to a new ``out_path`` (an existing one is refused) and read it back."""
    distinct_people(raw).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schemas.PEOPLE).parquet(out_path)
