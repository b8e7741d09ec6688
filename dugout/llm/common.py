"""Shared pieces of the corpus operators: table loading, joins on hot keys, batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, spread: str, how: str = "left", salts: int = 32) -> DataFrame:
    """Join ``rows`` to ``lookup`` (one row per ``key``) when one key may hold a third of all rows.

    Rows of a key are dealt over ``salts`` tasks by a hash of ``spread``, and each
    lookup row is repeated for every salt, so the lookup side should be the small one.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")


def byte_batches(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes each; a larger row stands alone."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)
