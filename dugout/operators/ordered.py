"""Running totals over long ordered groups, computed without one huge window partition.

A plain ``sum().over(partitionBy(keys).orderBy(o))`` sorts a whole group in one
task. When one key can hold a large share of all rows (the feed's placeholder
batter is on every team's roster), that task grows with the data. Here rows are
cut into buckets of consecutive order values: a small aggregate gives each
bucket's total, a window over the bucket totals gives each bucket's offset, and
the running total inside a bucket comes from a window partitioned by key and
bucket. No window partition holds more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows at or before each row within ``keys``.

    Rows are ordered by ``order`` (a unique order gives an exact row-by-row total);
    ``bucket`` must be non-decreasing in that order, for example
    ``floor(game_pk / 4096)``.
    """
    val = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    tagged = df.withColumns({"_bucket": bucket, "_value": val})
    totals = tagged.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = tagged.join(offsets, [*keys, "_bucket"])
    return joined.withColumn(out, F.col("_offset") + F.sum("_value").over(inside)).drop(
        "_bucket", "_value", "_offset"
    )
