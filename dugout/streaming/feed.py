"""Incremental ingest of the pitch feed with Structured Streaming.

New feed files landing in a folder are read as a stream. Each micro-batch is
cleaned like the batch ingest (empty events and NaN exit speed become NULL),
split into valid and quarantined rows, reduced to one row per pitch_id, and
upserted into the clean table: a pitch_id already stored by an earlier batch is
skipped, because repeated deliveries are identical copies.

Exactly-once across stops and restarts:

- progress is checkpointed by Spark in ``checkpoint_dir``; a restarted query
  resumes from the last committed batch and may replay the batch that was in
  flight;
- the clean table is partitioned by ``game_year`` and ``ingest_batch``; a batch
  writes only its own ``ingest_batch`` partitions, with dynamic partition
  overwrite, so a replay replaces its own earlier output instead of adding to it;
- the anti-join that skips known pitch_ids reads only partitions of earlier
  batches, and of those only the batch's seasons and its range of game ids, so a
  replay never mistakes its own earlier output for an earlier delivery and a
  batch never scans the whole table.

No watermark is used: late rows are kept however late they arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from dugout import schemas
from dugout.sources.pitches import PITCH_COLUMNS, clean_values, distinct_pitches, split_valid

STORED = StructType([*schemas.PITCHES.fields, StructField("ingest_batch", IntegerType())])


def _stored_ids(spark: SparkSession, table_dir: str, batch_id: int, seasons: list[int], games: tuple[int, int]) -> DataFrame | None:
    """Each game's pitch_ids stored by earlier batches, in the seasons and between the game ids of this batch; None before the first write.

    Files are sorted by ``game_pk``, so the range skips most of an earlier file. Only a table that does not exist yet
    counts as empty: any other error ends the batch, which Spark then repeats.
    """
    try:
        stored = spark.read.schema(STORED).parquet(table_dir)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    earlier = stored.where((F.col("ingest_batch") < batch_id) & F.col("game_year").isin(seasons))
    in_range = earlier.where(F.col("game_pk").between(*games))
    return in_range.groupBy("game_year", "game_pk").agg(F.collect_set("pitch_id").alias("stored_ids"))


def _not_stored(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose pitch_id is not among the ``known`` ones of their game.

    Joined by game, the batch stays in the partitions of its games and only ids are shuffled, however many are stored.
    """
    same_game = (batch["game_year"] == known["game_year"]) & (batch["game_pk"] == known["game_pk"])
    return batch.join(known, same_game & F.array_contains(known["stored_ids"], batch["pitch_id"]), "left_anti")


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    """Clean one micro-batch and add its new pitch_ids to the clean table (idempotent per batch id)."""
    cleaned = distinct_pitches(clean_values(batch), ("game_year", "game_pk"), PITCH_COLUMNS)
    valid, rejected = split_valid(cleaned)
    valid = valid.persist()
    found = valid.agg(F.collect_set("game_year").alias("seasons"), F.min("game_pk").alias("low"), F.max("game_pk").alias("high")).first()
    if found["seasons"]:
        known = _stored_ids(spark, table_dir, batch_id, found["seasons"], (found["low"], found["high"]))
        fresh = valid if known is None else _not_stored(valid, known)
        (
            fresh.withColumn("ingest_batch", F.lit(int(batch_id)))
            .sortWithinPartitions("game_pk", "pitch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("game_year", "ingest_batch")
            .parquet(table_dir)
        )
    (
        rejected.withColumn("ingest_batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_batch")
        .parquet(quarantine_dir)
    )
    valid.unpersist()


def start_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental ingest from ``landing_dir`` into ``table_dir``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch. With
    ``available_now`` the query processes what has landed and stops; otherwise it
    keeps polling.
    """
    source = (
        spark.readStream.schema(schemas.PITCHES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: upsert_batch(spark, df, batch_id, table_dir, quarantine_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table kept by the stream, in the feed's declared columns."""
    return spark.read.schema(schemas.PITCHES).parquet(table_dir).select(*PITCH_COLUMNS)


def compact_clean_table(spark: SparkSession, table_dir: str, snapshot_dir: str) -> int:
    """Write a compacted snapshot of the stream's clean table; return the last batch it holds.

    The stream writes one folder per season and micro-batch, so a long-running
    stream leaves many small files. The snapshot holds every row of the batches
    written so far in the batch-ingest layout: one folder per season, rows
    clustered by game and sorted by ``pitch_id``, with ``ingest_batch`` kept as a
    column. ``snapshot_dir`` must not exist yet, and ``table_dir`` is only read,
    so the stream can keep running; ``read_snapshot_with_tail`` reads the snapshot
    together with the batches written after it.
    """
    stored = spark.read.parquet(table_dir)
    last = stored.agg(F.max("ingest_batch")).first()[0]
    if last is None:
        raise ValueError(f"no ingest batches under {table_dir}")
    (
        stored.where(F.col("ingest_batch") <= int(last))
        .repartition("game_year", "game_pk")
        .sortWithinPartitions("game_pk", "pitch_id")
        .write.mode("errorifexists")
        .partitionBy("game_year")
        .parquet(snapshot_dir)
    )
    return int(last)


def read_snapshot_with_tail(spark: SparkSession, snapshot_dir: str, table_dir: str) -> DataFrame:
    """The clean table as a compacted snapshot plus the stream's batches written after it.

    Batches up to the snapshot's last batch come from the snapshot; later ones are
    read from ``table_dir``, where a filter on ``ingest_batch`` prunes the older
    batch folders. A batch replayed after the snapshot was taken rewrites the same
    rows, so the union still holds each ``pitch_id`` once.
    """
    snapshot = spark.read.parquet(snapshot_dir)
    upto = snapshot.agg(F.max("ingest_batch")).first()[0]
    tail = spark.read.parquet(table_dir).where(F.col("ingest_batch") > int(upto))
    return snapshot.select(*PITCH_COLUMNS).unionByName(tail.select(*PITCH_COLUMNS))
