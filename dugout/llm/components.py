"""Connected components of a large undirected graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import lookup_join


def _star(pairs: DataFrame, keep: str) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` that passes ``keep``, and ``a`` itself, to the smallest node around ``a``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = lookup_join(pairs, least, "a", "b", "inner").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.where("a != least").select("a", F.col("least").alias("b"))
    return linked.union(own).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component`` (its smallest node) for every node of ``links`` (columns a, b) but the smallest.

    Each round joins neighbours to the smallest node in reach, so long chains fold up in a logarithmic number of
    rounds. A node with very many links is dealt over many tasks. Each round is written to the shared
    folder. Repeated links and links of a node to itself do no harm; no links give no rows.
    """
    edges, before = stored(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_star(both, "b > a"), "large-star")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(_star(down, "true"), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
