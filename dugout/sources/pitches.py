"""Reading, cleaning and ingesting the pitch-by-pitch feed.

The raw feed repeats about 0.4% of rows as identical copies, writes an empty
string instead of NULL on a few non-final pitches and carries NaN exit speeds.
``clean_values`` fixes the values, ``distinct_pitches`` keeps one row per
``pitch_id`` and ``ingest_pitches`` writes the clean table partitioned by season,
with rows that fail validation routed to a quarantine table with a reason.
``split_valid`` gives the same split as two DataFrames for jobs that keep both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dugout import schemas
from dugout.functions.columns import nan_to_null

PITCH_COLUMNS = tuple(f.name for f in schemas.PITCHES.fields)
PITCHES_PER_TASK = 250_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file with a header as ``schema``: columns are found by name and cast.

    Empty (also quoted) and ``NA`` cells are missing, and so is a declared column that the file lacks.
    """
    raw = spark.read.option("header", True).option("nullValue", "NA").csv(path)

    def typed(field: StructField) -> Column:
        cell = F.col(f"`{field.name}`") if field.name in raw.columns else F.lit(None).cast("string")
        return F.when(cell != "", cell).cast(field.dataType).alias(field.name)

    return raw.select(*[typed(f) for f in schema.fields])


def read_pitches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the feed with the declared schema, columns bound by name.

    Parquet binds by name directly; CSV goes through ``read_csv``.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.PITCHES).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schemas.PITCHES)
    raise ValueError(f"unsupported format: {fmt}")


def clean_values(pitches: DataFrame) -> DataFrame:
    """Empty-string events become NULL and NaN exit speed becomes NULL; nothing else changes."""
    return pitches.withColumns(
        {
            "events": F.when(F.col("events") != "", F.col("events")),
            "launch_speed": nan_to_null("launch_speed"),
        }
    )


def clustered(pitches: DataFrame, keys: Sequence[str], per_task: int = PITCHES_PER_TASK) -> DataFrame:
    """``pitches`` hash-partitioned by ``keys`` into tasks of about ``per_task`` rows or fewer.

    Spark merges small partitions by their compressed size, which says little about the memory of a task that holds
    every row of its partition. So a feed of more than ``per_task`` rows gets a fixed number of partitions, at least the
    session's, which joins with other tables then keep. Counting the rows of Parquet files reads only their footers.
    """
    rows = pitches.count()
    if rows <= per_task:
        return pitches.repartition(*keys)
    session = int(pitches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pitches.repartition(max(session, math.ceil(rows / per_task)), *keys)


def distinct_pitches(
    pitches: DataFrame, cluster_by: Sequence[str] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``pitch_id``; repeated deliveries are identical copies and count once.

    With ``cluster_by`` (for example ``("batter", "game_pk")``) the rows are first
    hash-partitioned on those columns, which every copy of a pitch shares, and
    copies are dropped within each partition. Later joins, windows and aggregates
    keyed on a superset of ``cluster_by`` then need no second shuffle of pitch-level
    rows. Keys of one game are bounded in size, so no partition grows with a hot id.

    With ``columns`` (which must include ``pitch_id`` and the cluster columns) only
    those columns are kept, and copies are dropped with a hash aggregate keyed on
    all of them: identical copies agree on every column, so this keeps one row per
    pitch while reading and shuffling only what the caller uses. Without it, copies
    are dropped by key and every column is carried along (pruned later by Spark).
    """
    if columns:
        pitches = pitches.select(*columns)
        if cluster_by:
            pitches = clustered(pitches, cluster_by)
        return pitches.distinct()
    if not cluster_by:
        return pitches.dropDuplicates(["pitch_id"])
    keys = list(cluster_by)
    return clustered(pitches, keys).dropDuplicates([*keys, "pitch_id"])


def quarantine_reason() -> Column:
    """Why a row must not enter the clean table, or NULL when it is valid."""
    half = F.col("inning_topbot")
    return (
        F.when(
            F.col("game_year").isNull()
            | F.col("game_date").isNull()
            | (F.col("game_year") != F.year("game_date")),
            F.lit("game_year differs from the year of game_date"),
        )
        .when(half.isNull() | ~half.isin("Top", "Bot"), F.lit("inning_topbot is neither Top nor Bot"))
        .when(
            F.col("home_team").isNull() | F.col("away_team").isNull() | (F.col("home_team") == F.col("away_team")),
            F.lit("home_team equals away_team"),
        )
    )


def split_valid(pitches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column) of a cleaned, distinct feed."""
    tagged = pitches.withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def ingest_pitches(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean pitch table and the quarantine table in one pass; return the clean table.

    Rows land under ``{out_dir}/feed`` partitioned by ``status`` (``clean`` or
    ``quarantine``) and ``game_year``; quarantined rows carry a ``reason``. An
    existing folder is refused rather than replaced. A rerun into a new folder, on
    the same input or on the input with rows repeated or reordered, writes the same
    tables. Copies share every column, so
    one hash partitioning on (game_year, game_pk) both drops them and lays the rows
    out for the write: the feed is shuffled once, read once, and a game (bounded in
    size) never spans tasks.
    """
    cleaned = distinct_pitches(clean_values(raw), ("game_year", "game_pk"), PITCH_COLUMNS)
    reason = quarantine_reason()
    tagged = cleaned.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    (
        tagged.sortWithinPartitions("status", "game_year", "game_pk", "pitch_id")
        .write.mode("errorifexists")
        .partitionBy("status", "game_year")
        .parquet(f"{out_dir}/feed")
    )
    return read_clean_pitches(spark, clean_path(out_dir))


def clean_path(out_dir: str) -> str:
    """Folder of the clean table written by ``ingest_pitches``."""
    return f"{out_dir}/feed/status=clean"


def quarantine_path(out_dir: str) -> str:
    """Folder of the quarantined rows written by ``ingest_pitches`` (absent when none were rejected)."""
    return f"{out_dir}/feed/status=quarantine"


def read_clean_pitches(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean pitch table written by ``ingest_pitches``, columns in declared order.

    A filter on ``game_year`` prunes whole season folders.
    """
    return spark.read.schema(schemas.PITCHES).parquet(path).select(*PITCH_COLUMNS)
