"""Distribution reports over observed next-season totals, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import reports
from dugout.plans.common import table


def observed_games_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of observed next-season games, Sturges' bin count."""
    return reports.histogram(table(spark, data_dir, "observed_games"), "G", bins=None, count_name="n_players")


def six_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, median, mean and max of observed next-season plate appearances."""
    return reports.six_number_summary(table(spark, data_dir, "observed_pa"), "PA")


def density_estimate(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of observed next-season plate appearances."""
    return reports.density(spark, table(spark, data_dir, "observed_pa"), "PA", points)


# Histogram of observed games with ceil(log2(n) + 1) equal-width bins.
OBSERVED_GAMES_HISTOGRAM_SQL = """
WITH s AS (SELECT min(G)::DOUBLE AS lo, max(G)::DOUBLE AS hi, count(*) AS n FROM observed_games),
k AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil(log2(n) + 1) AS INTEGER) END AS k FROM s),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM k, range(k.k)),
c AS (
  SELECT CASE WHEN k.hi = k.lo THEN 1 ELSE least(floor((G - k.lo) / ((k.hi - k.lo) / k.k)) + 1, k.k) END AS bin,
    count(*) AS n_players
  FROM observed_games, k GROUP BY ALL)
SELECT b.bin,
  CASE WHEN k.hi = k.lo THEN k.lo ELSE k.lo + (b.bin - 1) * ((k.hi - k.lo) / k.k) END AS lo,
  CASE WHEN k.hi = k.lo THEN k.hi ELSE k.lo + b.bin * ((k.hi - k.lo) / k.k) END AS hi,
  coalesce(c.n_players, 0) AS n_players
FROM b CROSS JOIN k LEFT JOIN c ON c.bin = b.bin
"""

# Six-number summary of observed plate appearances.
SIX_NUMBER_SUMMARY_SQL = """
SELECT min(PA)::DOUBLE AS min, quantile_cont(PA, 0.25) AS q1, quantile_cont(PA, 0.5) AS median,
  avg(PA) AS mean, quantile_cont(PA, 0.75) AS q3, max(PA)::DOUBLE AS max
FROM observed_pa
"""

# Kernel density of observed plate appearances on 512 points.
DENSITY_ESTIMATE_SQL = """
WITH s AS (
  SELECT count(*) AS n, stddev_samp(PA) AS sd, quantile_cont(PA, 0.25) AS q1, quantile_cont(PA, 0.75) AS q3,
    min(PA)::DOUBLE AS lo, max(PA)::DOUBLE AS hi FROM observed_pa),
h AS (SELECT *, 0.9 * least(sd, (q3 - q1) / 1.34) * pow(n, -0.2) AS h FROM s),
g AS (SELECT CAST(range + 1 AS INTEGER) AS point, lo - 3 * h + range * ((hi - lo + 6 * h) / 511) AS x FROM h, range(512))
SELECT g.point, g.x, avg(exp(-0.5 * pow((g.x - o.PA) / h.h, 2)) / sqrt(2 * pi())) / h.h AS density
FROM g CROSS JOIN h CROSS JOIN observed_pa o GROUP BY g.point, g.x, h.h
"""
