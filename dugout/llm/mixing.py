"""Mixing sources to target weights by weighted fair queueing.

Every source is a stream of its documents in a seeded shuffled order, repeated up to
``max_repeats`` times. A copy's virtual finish time is the source's cumulative words
divided by the source's target, so streams advance in proportion to their targets.
Sorting all copies by that time and keeping them while the running total stays within
the budget gives the mix.

Running totals are cut into buckets of the order (see ``running_total``), so a source
that holds a third of the corpus is never sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import WORD, lookup_join, table
from dugout.operators.ordered import running_total

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
ROWS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Target size per source: ``share`` of all sizes dealt by weight, capped at ``max_repeats`` times a source.

    Weights repeat over the sources in code-point order, the null source last. What a
    cap leaves over goes to the other sources by weight. With sources in order of cap
    over weight, the capped ones come first, and the level at which the rest is dealt is
    the highest of "budget left over weight left". One row per source passes through here.
    """
    totals = sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        capped.withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
        .select("stream", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 42,
    row_col: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id column, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's) and ``copies`` (0 to ``max_repeats``). Null texts and texts
    without words have size 0 and are taken 0 times. Rows that repeat an id are separate
    documents. The order depends only on the seed, ids, sources and sizes, so reruns agree.
    ``row_col`` names a column that numbers the rows, which the result then has too. Other columns
    of ``docs`` are ignored; an empty table gives an empty result.
    """
    source = F.col(source_col)
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            source.alias("source"),
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("stream"),
            word_count(F.col(text_col)).alias("size"),
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        ).withColumn("shuffled", F.xxhash64(F.lit(seed), "id", "source", "size")),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, max_repeats)
    buckets = max(16, math.ceil(sizes.count() / ROWS_PER_BUCKET))

    shuffled_bucket = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * buckets)
    streams = running_total(sizes, ["stream"], ["shuffled", "row"], "size", "position", shuffled_bucket)
    copies = (
        lookup_join(streams, targets, "stream", "row")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("position", F.col("position") + F.col("epoch") * F.col("source_size"))
        .withColumn("finish", F.when(F.col("size") > 0, F.col("position") / F.col("target")).otherwise(0.0))
        .withColumn("_all", F.lit(0))
    )
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    queued = running_total(
        copies, ["_all"], ["finish", "shuffled", "row", "epoch"], "size", "served", F.floor(F.col("finish") * buckets)
    )
    taken = F.sum(((F.col("size") > 0) & (F.col("served") <= budget * share)).cast("int"))
    return (
        queued.groupBy("row", "id", "source", "size", "source_size", "target")
        .agg(taken.alias("copies"))
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", *[F.col("row").alias(c) for c in [row_col] if c]
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the 150% mix takes from each document, beside its source's size and target."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
