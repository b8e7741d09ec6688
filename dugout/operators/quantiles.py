"""Exact, interpolated quantiles of a column without holding it in one task.

The value at sorted position ``h = p (n - 1)`` (from 0) is read from a table of
distinct values with their counts and cumulative counts. Cumulative counts come
from ``running_total`` with buckets cut at approximate quantiles (a few hundred
cut values, passed as literals), so each window partition holds one slice of the
distinct values. Between order statistics the
result interpolates linearly between order statistics (the common "type 7" definition,
also DuckDB's ``quantile_cont``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.ordered import running_total


def value_ranks(df: DataFrame, col: str, slices: int = 256) -> DataFrame:
    """Distinct non-NULL values of ``col`` with ``n_value`` and cumulative ``cum`` (rows at or below)."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n_value"))
    probs = [i / slices for i in range(1, slices)]
    cuts = counts.agg(F.percentile_approx("v", probs, 10_000).alias("cuts")).first()["cuts"] or []
    cut_array = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    sliced = counts.withColumn("slice", F.size(F.filter(cut_array, lambda c: c < F.col("v"))))
    return running_total(sliced.withColumn("_all", F.lit(0)), ["_all"], ["v"], "n_value", "cum", F.col("slice")).drop("_all", "slice")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Interpolated quantiles of ``col`` (NULL and NaN skipped), returned to the driver.

    Only the two order statistics around each position are collected, never the column.
    """
    ranks = value_ranks(df, col)
    n_row = ranks.agg(F.max("cum").alias("n")).first()
    n = n_row["n"] if n_row else None
    if not n:
        return {p: None for p in probs}
    wanted = {}
    for p in probs:
        h = p * (n - 1)
        wanted[p] = (h, int(math.floor(h)), int(math.ceil(h)))
    positions = sorted({k for _, lo, hi in wanted.values() for k in (lo, hi)})
    conds = [((F.col("cum") - F.col("n_value")) <= k) & (F.col("cum") > k) for k in positions]
    any_cond = conds[0]
    for c in conds[1:]:
        any_cond = any_cond | c
    picked = ranks.where(any_cond).select("v", "n_value", "cum").collect()
    at: dict[int, float] = {}
    for k in positions:
        for r in picked:
            if r["cum"] - r["n_value"] <= k < r["cum"]:
                at[k] = r["v"]
                break
    out: dict[float, float | None] = {}
    for p, (h, lo, hi) in wanted.items():
        out[p] = at[lo] + (h - lo) * (at[hi] - at[lo])
    return out
