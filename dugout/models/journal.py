"""A search that survives a stop: each trial is journalled as it ends, and a later run fits only what is missing."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.models.gbt import GBTParams
from dugout.models.tuning import run_parallel

ENTRY = "model string, trial int, settings string, rounds int, rmse double, finished timestamp"
KEYS = ("model", "trial", "settings")


@dataclass(frozen=True)
class Trial:
    """One setting of one model. ``evaluate`` fits it and returns the rounds kept and the held-out error.

    ``version`` names the input, so that a journal never answers for other data.
    """

    model: str
    number: int
    params: GBTParams
    evaluate: Callable[[GBTParams], tuple[int, float]]
    version: str = ""

    @property
    def key(self) -> tuple[str, int, str]:
        return self.model, self.number, f"{self.version} {self.params!r}"


class TrialJournal:
    """Finished trials under ``folder``, one file each that appears only once it is whole."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        # Readers need a folder to read: an empty first entry makes it, once.
        spark.createDataFrame([], ENTRY).write.mode("ignore").parquet(f"{self.folder}/none")

    def entries(self) -> DataFrame:
        return self.spark.read.schema(ENTRY).option("recursiveFileLookup", True).parquet(self.folder)

    def record(self, trial: Trial, rounds: int, rmse: float) -> None:
        entry = self.spark.createDataFrame([(*trial.key, int(rounds), float(rmse), None)], ENTRY)
        entry.withColumn("finished", F.current_timestamp()).coalesce(1).write.parquet(f"{self.folder}/{uuid.uuid4().hex}")

    def run(self, trials: Sequence[Trial], limit: int | None = None) -> int:
        """Fit the trials that the journal lacks, at most ``limit`` of them; returns how many were fitted."""
        done = {tuple(r) for r in self.entries().select(*KEYS).collect()}
        left = [t for t in trials if t.key not in done][:limit]

        def job(trial: Trial) -> Callable[[], None]:
            return lambda: self.record(trial, *trial.evaluate(trial.params))

        run_parallel(self.spark, [job(t) for t in left])
        return len(left)

    def results(self, trials: Sequence[Trial]) -> DataFrame:
        """One row per finished trial of ``trials``: its error, whether its model should take it, and how often it was finished.

        Each model's lowest error is ``chosen``, the earliest trial on ties; an undefined error comes last.
        """
        asked = self.spark.createDataFrame([t.key for t in trials], "model string, trial int, settings string")
        finished = self.entries().groupBy(*KEYS).agg(
            F.min_by("rounds", "finished").alias("rounds"),
            F.min_by("rmse", "finished").alias("rmse"),
            F.count(F.lit(1)).cast("int").alias("completions"),
        )
        # NaN sorts after every number.
        place = F.row_number().over(Window.partitionBy("model").orderBy("rmse", "trial"))
        return asked.join(finished, list(KEYS)).withColumn("chosen", place == 1)
