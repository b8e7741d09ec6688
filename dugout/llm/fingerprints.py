"""Document fingerprints from closed syncmers, as DataFrame expressions.

A text is cut into word pieces. Of all runs of ``RUN`` pieces, those are kept whose smallest inner pair (by hash)
is their first or last pair. Whether a run is kept depends on the run alone, so a passage leaves the same anchors
wherever it stands, and two texts can be matched anchor by anchor. The anchors in text order are the fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import table

PIECE = r"[^\x20\x09-\x0D]{1,12}"
RUN = 8
RANGE_ROWS = 5_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def no_anchors() -> Column:
    return F.array().cast("array<int>")


def anchors(text: Column, run: int = RUN) -> Column:
    """Hashes (array<int>) of the closed syncmers of a whole text, in text order.

    Long words count as several pieces, so text without white space has anchors too. A text too short to have a
    syncmer has one anchor for the whole of it; null, empty and blank texts have none.
    """
    last = run - 2

    def kept(pairs: Column, i: Column) -> Column:
        return F.least(pairs[i], pairs[i + last]) <= F.least(*[pairs[i + k] for k in range(1, last)])

    def select(pieces: Column) -> Column:
        pairs = F.zip_with(pieces, F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda a, b: F.hash(a, b))
        starts = let(pairs, lambda p: F.filter(F.sequence(F.lit(0), F.size(pieces) - run), lambda i: kept(p, i)))
        return F.transform(starts, lambda i: F.hash(*[pieces[i + k] for k in range(run)]))

    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    found = let(
        pieces,
        lambda p: let(
            F.when(F.size(p) >= run, select(p)).otherwise(no_anchors()),
            lambda a: F.when((F.size(a) == 0) & (F.size(p) > 0), F.array(F.hash(p))).otherwise(a),
        ),
    )
    return F.coalesce(found, no_anchors())


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors that two texts have in common (0 to 1); two texts without anchors are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(1.0)


def printed(found: Column) -> Column:
    """Anchors as a string, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def range_starts(docs: DataFrame, id_col: str = "doc_id", rows: int = RANGE_ROWS) -> list:
    """The smallest id of each range when ids are cut, in order, into ranges of about ``rows`` documents."""
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null")
    dealt = ids.repartitionByRange(max(1, math.ceil(ids.count() / rows)), "id")
    starts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.min("id").alias("start"))
    return sorted(r["start"] for r in starts.collect())


def range_of(value: Column, starts: list) -> Column:
    """How many of the sorted ``starts`` are at or below ``value``, by binary search; 0 for null."""
    bounds = F.array(*[F.lit(s) for s in starts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])

    def step(at: Column, ahead: Column) -> Column:
        within = at + ahead <= len(starts)
        return F.when(within & (F.get(bounds, at + ahead - 1) <= value), at + ahead).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def edited_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Fingerprints of every text and of an edited version, to measure how well fingerprints tell edits from other texts.

    The edited text keeps the first half of the characters and goes on with as many of the next document's as were
    cut, or all it has. Returns ``id_col``, ``n_chars``, ``edited`` (the text), ``anchors``, ``edited_anchors`` and
    ``next_anchors``. Documents follow one another by id, then text; rows without an id come before all others, and the
    last document is followed by the first that has an id. Null texts count as empty. Other columns are ignored.

    Texts are shuffled once, into ranges of ids; a window finds the next document inside a range, and the few texts
    that begin a range are looked up for the last of the range before.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    starts = range_starts(docs, id_col, range_rows)
    part = range_of(F.col("id"), starts) if starts else F.lit(0)
    ranged = texts.withColumn("part", part)
    own = ranged.withColumn("anchors", anchors(F.col("text"), run))

    begins = F.get(F.array(*[F.lit(s) for s in starts]), F.col("part") - 1) == F.col("id") if starts else F.lit(False)
    first = ranged.where(begins).groupBy("part").agg(F.min("text").alias("text"))
    # The first range follows both the last one and rows without an id.
    before = F.when(F.col("part") == 1, F.array(F.lit(0), F.lit(len(starts)))).otherwise(F.array(F.col("part") - 1))
    seams = first.select(
        F.explode(before).alias("part"), F.col("text").alias("seam_text"), anchors(F.col("text"), run).alias("seam_anchors")
    )

    order = Window.partitionBy("part").orderBy("id", "text")
    n_chars = F.length("text")
    start = F.coalesce(F.substring(F.col("next_text"), F.lit(1), F.floor(n_chars / 2).cast("int")), F.lit(""))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.ceil(n_chars / 2).cast("int")), start)
    return (
        own.withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)})
        .join(seams, "part", "left")
        .withColumn("next_text", F.coalesce("next_text", "seam_text"))
        .select(
            "id",
            n_chars.cast("long").alias("n_chars"),
            edited.alias("edited"),
            "anchors",
            F.coalesce("next_anchors", "seam_anchors", no_anchors()).alias("next_anchors"),
        )
        .withColumn("edited_anchors", anchors(F.col("edited"), run))
        .withColumnRenamed("id", id_col)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, beside those of an edited version and of the next document."""
    found = edited_fingerprints(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("anchors")).alias("fingerprint"),
        printed(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
