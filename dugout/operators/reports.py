"""Distribution reports as tables: histograms, kernel densities and six-number summaries.

The charts of a forecast review are re-expressed as the aggregates behind them.
Only scalars (minimum, maximum, counts, two order statistics per quantile) reach
the driver; binning and kernel sums run as Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.quantiles import exact_quantiles

SUMMARY_LABELS = ("Min.", "1st Qu.", "Median", "Mean", "3rd Qu.", "Max.")


def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def sturges_bins(n: int) -> int:
    """ceil(log2(n) + 1) bins (Sturges' rule)."""
    return max(1, int(math.ceil(math.log2(n) + 1))) if n > 0 else 1


def histogram(df: DataFrame, col: str, bins: int | None = 30, count_name: str = "n") -> DataFrame:
    """Equal-width bins from min to max with counts; empty bins included.

    Bin i covers [min + (i-1) w, min + i w) with w = (max - min) / bins; the maximum
    falls in the last bin. With ``bins=None`` the count follows Sturges' rule. If
    all values are equal one bin holds every row.
    """
    spark = df.sparkSession
    values = _values(df, col)
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    n = stats["n"]
    if not n:
        return spark.createDataFrame([], f"bin int, lo double, hi double, {count_name} bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    k = sturges_bins(n) if bins is None else int(bins)
    if hi == lo:
        k = 1
        width = 0.0
        binned = values.withColumn("bin", F.lit(1))
    else:
        width = (hi - lo) / k
        guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(k))
        # Settle rounding at the edges so every value lies in [lo, hi) of its bin as reported.
        lower = F.lit(lo) + (guess - 1) * F.lit(width)
        upper = F.lit(lo) + guess * F.lit(width)
        fixed = (
            F.when((F.col("v") < lower) & (guess > 1), guess - 1)
            .when((F.col("v") >= upper) & (guess < k), guess + 1)
            .otherwise(guess)
        )
        binned = values.withColumn("bin", fixed.cast("int"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    if width == 0.0:
        edges = grid.select("bin", F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
    else:
        edges = grid.select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        )
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def six_numbers(df: DataFrame, col: str) -> dict[str, float | None]:
    """Min, quartiles (interpolated), median, mean and max of ``col`` as driver-side scalars."""
    values = _values(df, col)
    s = values.agg(F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max")).first()
    q = exact_quantiles(values, "v", (0.25, 0.5, 0.75))
    return {"min": s["min"], "q1": q[0.25], "median": q[0.5], "mean": s["mean"], "q3": q[0.75], "max": s["max"]}


def six_number_summary(df: DataFrame, col: str) -> DataFrame:
    """One row: min, q1, median, mean, q3, max of ``col`` (NULLs skipped)."""
    s = six_numbers(df, col)
    spark = df.sparkSession
    return spark.createDataFrame(
        [tuple(s[k] for k in ("min", "q1", "median", "mean", "q3", "max"))],
        "min double, q1 double, median double, mean double, q3 double, max double",
    )


def compare_summaries(
    actual: DataFrame, actual_col: str, forecast: DataFrame, forecast_col: str, labels: Sequence[str] = SUMMARY_LABELS
) -> DataFrame:
    """Six labelled rows: the last season's summary beside the forecast's, to 2 decimals.

    Rounding is half away from zero.
    """
    a = six_numbers(actual, actual_col)
    f = six_numbers(forecast, forecast_col)
    keys = ("min", "q1", "median", "mean", "q3", "max")
    rows = [(i + 1, labels[i], a[k], f[k]) for i, k in enumerate(keys)]
    spark = actual.sparkSession
    df = spark.createDataFrame(rows, "position int, statistic string, last_season double, forecast double")
    return df.select(
        "position", "statistic", F.round("last_season", 2).alias("last_season"), F.round("forecast", 2).alias("forecast")
    )


def bandwidth(n: int, sd: float | None, q1: float, q3: float, first_abs: float) -> float:
    """Silverman's rule of thumb, 0.9 min(sd, IQR / 1.34) n^-0.2; when that is 0, sd, then |x|, then 1 stand in."""
    sd = sd if sd is not None and not math.isnan(sd) else 0.0
    lo = min(sd, (q3 - q1) / 1.34)
    if not lo:
        lo = sd or first_abs or 1.0
    return 0.9 * lo * n ** -0.2


def density(spark: SparkSession, df: DataFrame, col: str, points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of ``col`` on ``points`` evenly spaced x from min - 3h to max + 3h.

    Each distinct value contributes only to grid points within 39 bandwidths;
    beyond that the normal density is below the smallest double, so the sums are
    those of the full kernel. Values are reduced to (value, count) first, and each
    emits a bounded band of grid points instead of pairing with the whole grid.
    """
    values = _values(df, col)
    st = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).first()
    n = st["n"]
    if not n:
        return spark.createDataFrame([], "point int, x double, density double")
    q = exact_quantiles(values, "v", (0.25, 0.75))
    h = bandwidth(n, st["sd"], q[0.25], q[0.75], abs(st["lo"]))
    x0 = st["lo"] - cut * h
    x1 = st["hi"] + cut * h
    step = (x1 - x0) / (points - 1)
    reach = 39.0 * h
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    first_i = F.greatest(F.lit(1), (F.ceil((F.col("v") - reach - x0) / step) + 1).cast("int"))
    last_i = F.least(F.lit(points), (F.floor((F.col("v") + reach - x0) / step) + 1).cast("int"))
    band = counts.where(first_i <= last_i).select(
        "v", "c", F.explode(F.sequence(first_i, last_i)).alias("point")
    )
    x = F.lit(x0) + (F.col("point") - 1).cast("double") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = band.groupBy("point").agg(F.sum(F.col("c") * kernel).alias("s"))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    gx = F.lit(x0) + (F.col("point") - 1).cast("double") * F.lit(step)
    return grid.join(sums, "point", "left").select(
        "point", gx.alias("x"), (F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(n * h)).alias("density")
    )


def actual_vs_predicted(pairs: DataFrame, key: str) -> DataFrame:
    """Paired values with error (actual - predicted) and distance from the identity line."""
    a = F.col("actual").cast("double")
    p = F.col("predicted").cast("double")
    return pairs.select(
        key,
        a.alias("actual"),
        p.alias("predicted"),
        (a - p).alias("error"),
        (F.abs(a - p) / F.lit(math.sqrt(2.0))).alias("distance"),
    )
