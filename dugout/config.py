"""Session settings and the shared working folder.

Jobs that cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. On a local session with no such setting
a fresh folder is made once per process, so tests and single-machine runs work
without any extra configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(app_name: str = "dugout", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def scale_settings(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = 256 * 1024 * 1024,
    shuffled_share: float = 0.3,
) -> dict[str, str]:
    """SQL settings sized for a feed of ``input_bytes`` (Parquet on disk) on ``total_cores`` cores.

    Scans split files into ``partition_bytes`` pieces. The first shuffle of a query
    is the pitch-level exchange, which carries only the columns the query reads
    (about ``shuffled_share`` of the feed), so the shuffle starts with enough
    partitions for pieces of ``partition_bytes`` each, at least two per core. AQE then merges small pieces after each stage and
    splits skewed join partitions; joins are broadcast only when the measured
    side is under the broadcast threshold.
    """
    shuffled = max(1, int(input_bytes * shuffled_share))
    wanted = math.ceil(shuffled / partition_bytes)
    partitions = max(wanted, 2 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, **kwargs) -> dict[str, str]:
    """Set ``scale_settings`` on a running session, sized to its default parallelism; returns them."""
    settings = scale_settings(input_bytes, spark.sparkContext.defaultParallelism, **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session without
    that setting gets a folder of its own, made once and then set as its checkpoint
    folder; a cluster session without it raises, because a machine-local folder is
    not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="dugout-work-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the working folder for one run's output ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(spark: SparkSession, df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    folder = work_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{folder}/checkpoints")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared working folder and read back.

    Later jobs read the files, so nothing upstream is computed again and a lost
    executor costs a read rather than a rerun.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
