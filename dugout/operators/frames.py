"""Table helpers: choosing columns, filtering seasons, missing values, first rows and ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.columns import finite_or_zero


def select_features(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    between: tuple[str, str] | None = None,
) -> DataFrame:
    """Keep named columns (or the inclusive range ``between`` in column order), drop others, rename."""
    cols = list(df.columns)
    if between is not None:
        lo, hi = cols.index(between[0]), cols.index(between[1])
        cols = cols[lo : hi + 1]
    if keep is not None:
        cols = [c for c in keep]
    out = df.select(*[c for c in cols if c not in set(drop)])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_seasons(df: DataFrame, seasons: int | Sequence[int], column: str = "game_year") -> DataFrame:
    """Rows of one season or a list of seasons; on a table partitioned by season this prunes files."""
    years = [seasons] if isinstance(seasons, int) else list(seasons)
    return df.where(F.col(column).isin(years))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every listed column present."""
    return df.dropna(subset=list(cols))


def zero_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL, NaN and infinite values in the listed numeric columns become 0."""
    return df.withColumns({c: finite_or_zero(c) for c in cols})


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first whole row per key in the given order (ties broken by all order columns).

    The window partition is one key, so use it on tables with a bounded number of
    rows per key (one row per player-season, say), not on pitch-level rows.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def player_timeline(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Output sorted ascending by the keys, missing values last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def align_columns(
    training_columns: Sequence[str], scoring: DataFrame, keys: Sequence[str] = ()
) -> tuple[DataFrame, list[str], list[str]]:
    """``keys`` and exactly the training columns of another table, plus what it lacked and what it had besides.

    Columns match by exact name, also by case, wherever they stand. A missing column counts as 0; columns outside
    the training columns and ``keys`` are left out. Both lists are in ascending order.
    """
    at = {name: f"_{i}" for i, name in enumerate(scoring.columns)}
    wanted = [*keys, *training_columns]
    columns = [F.col(at[c]).alias(c) if c in at or c in keys else F.lit(0.0).alias(c) for c in wanted]
    missing = sorted(set(training_columns) - set(at))
    return scoring.toDF(*at.values()).select(*columns), missing, sorted(set(at) - set(wanted))
