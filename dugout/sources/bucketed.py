"""The clean feed as a table bucketed by game, which later queries group and join without moving pitches again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.pitches import PITCH_COLUMNS, clean_values, distinct_pitches, quarantine_reason

KEY = "game_pk"
ORDER = ("game_pk", "at_bat_number", "pitch_number", "pitch_id")


def write_bucketed_feed(raw: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write one clean row per pitch of ``raw`` to a new ``path`` as table ``name`` and return it.

    ``reason`` tells why a row would be quarantined and is NULL for valid rows. Every game lies whole in one of ``buckets`` files, sorted
    by plate appearance and pitch. The feed is shuffled once, here; ``buckets`` is the session's number of shuffle partitions
    unless given.
    """
    spark = raw.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = distinct_pitches(clean_values(raw).repartition(n, KEY), columns=PITCH_COLUMNS).withColumn("reason", quarantine_reason())
    rows.write.format("parquet").option("path", path).bucketBy(n, KEY).sortBy(*ORDER).saveAsTable(name)
    return spark.table(name)


def open_bucketed_feed(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """Name a table written by an earlier session with that number of buckets, and return it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({', '.join(ORDER)}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


def valid_pitches(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("reason").isNull()).drop("reason")
