"""Train/test splits keyed by a seeded hash of each row's key.

``hashed_split`` decides each row on its own (no shuffle, approximate shares).
``stratified_split`` takes exactly ``ceil(p n)`` rows from each label-quartile
stratum: rows are ordered by the seeded hash inside their stratum and numbered
with a bucketed running count, so no single task has to sort a whole stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.operators.ordered import running_total
from dugout.operators.quantiles import exact_quantiles


def key_hash(keys: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of the key columns, different for every seed."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def unit_hash(keys: Sequence[str], seed: int) -> Column:
    """The key hash mapped to [0, 1)."""
    return F.shiftrightunsigned(key_hash(keys, seed), 11).cast("double") / F.lit(float(2**53))


def hashed_split(df: DataFrame, keys: Sequence[str], p: float = 0.7, seed: int = 937848) -> DataFrame:
    """Adds ``in_train``: true with probability ``p``, repeatable for one seed."""
    return df.withColumn("in_train", unit_hash(keys, seed) < F.lit(p))


def quartile_stratum(label: str, cuts: Sequence[float]) -> Column:
    """1..4 by the label's quartile; a value equal to a cut goes to the lower stratum."""
    s = F.lit(1)
    for c in cuts:
        s = s + (F.col(label) > F.lit(float(c))).cast("int")
    return s.cast("int")


def stratified_split(
    df: DataFrame, keys: Sequence[str], label: str, p: float = 0.7, seed: int = 937848
) -> DataFrame:
    """Adds ``stratum`` (label quartile, exact interpolated cuts) and ``in_train``.

    Exactly ``ceil(p n)`` rows of each stratum of ``n`` rows are in training; which
    ones follows the seeded key hash, so the split repeats for one seed.
    """
    q = exact_quantiles(df, label, (0.25, 0.5, 0.75))
    cuts = [q[0.25], q[0.5], q[0.75]]
    if any(c is None for c in cuts):
        return df.withColumn("stratum", F.lit(None).cast("int")).withColumn("in_train", F.lit(False))
    tagged = df.withColumns({"stratum": quartile_stratum(label, cuts), "_h": key_hash(keys, seed)})
    sizes = tagged.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n"))
    numbered = running_total(
        tagged, ["stratum"], ["_h", *keys], F.lit(1), "_rank", F.shiftright(F.col("_h"), 54)
    )
    quota = F.ceil(F.col("_n") * F.lit(p) - F.lit(1e-9))
    return numbered.join(sizes, "stratum").withColumn("in_train", F.col("_rank") <= quota).drop(
        "_h", "_rank", "_n"
    )
