"""SimHash near-duplicates by the generalised pigeonhole principle.

Two fingerprints within ``distance`` bits of each other, cut into m parts, differ by at most t_i bits in
at least one part i whenever the thresholds t_i add up to ``distance - m + 1``. Bits that vary together go
into the same part, and the thresholds come from a dynamic program over the keys to write and the
candidates to expect. A part with threshold t is probed with every choice of t of its bits masked out, so a probe is a
64-bit mask and two fingerprints meet when they agree on it.

Equal fingerprints are merged first. A bucket too large to compare pair by pair is probed again with masks that
fix more bits (the same principle on the bits still free), until every bucket is small. No link is lost and no
bucket is written out as pairs: each gives the links of a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import lookup_join, table
from dugout.llm.components import connected_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 512
SHINGLES_AT_ONCE = 1 << 18


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased, words are cut at ASCII white space and repeated shingles count each time. A text of
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    n = len(tokens) - width + 1
    shingles = map(b" ".join, zip(*(tokens[k : k + n] for k in range(width)), strict=True))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        octets = hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id`` and ``fp`` (the 64 bits as a signed long) per row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch["text"].fillna("")], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fp": prints.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together (64 x 64), over all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            octets = batch["fp"].to_numpy(dtype=np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float64)
            together += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": together.ravel().astype(np.int64)})

    summed = prints.select("fp").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for row in summed.collect():
        together[row["cell"]] = row["n"]
    return prints.count(), together.reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, each grown by the bit most correlated with those it has."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            best = max(left, key=lambda b: related[b, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def part_costs(n: int, together: np.ndarray, group: list[int], distance: int) -> list[float]:
    """Expected keys plus candidate pairs of probing ``group`` with thresholds -1 (not at all), 0, ..., ``distance``."""
    share = np.diag(together)[group] / max(n, 1)
    within = np.zeros(distance + 1)
    within[0] = 1.0
    for differ in 2 * share * (1 - share):
        within = within * (1 - differ) + np.concatenate([[0.0], within[:-1]]) * differ
    pairs = n * n / 2 * np.cumsum(within)
    return [0.0, *(n * math.comb(len(group), t) + pairs[t] for t in range(distance + 1))]


def allocate_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per part, that add up to ``distance - parts + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for threshold in range(-1, distance + 1):
                option = (spent + cost[threshold + 1], [*chosen, threshold])
                step[total + threshold] = min(step.get(total + threshold, option), option)
        best = step
    return best[distance - len(costs) + 1]


def plan_probes(n: int, together: np.ndarray, distance: int) -> list[int]:
    """Masks of the bits that must agree, one per probe, for the cheapest number of parts."""
    plans = []
    for parts in range(1, distance + 3):
        groups = group_bits(n, together, parts)
        cost, thresholds = allocate_thresholds([part_costs(n, together, g, distance) for g in groups], distance)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda p: p[0])
    masks = []
    for group, threshold in zip(groups, thresholds, strict=True):
        if threshold >= 0:
            masks += [sum(1 << b for b in group if b not in free) for free in combinations(group, threshold)]
    return masks


def narrower(mask: int, distance: int) -> list[int]:
    """Masks that also fix one of ``distance + 1`` shares of the bits ``mask`` leaves free."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k :: distance + 1]) for k in range(distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bucket_links(buckets: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all members within ``distance`` bits of each other, bucket by bucket."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for prints, ids in zip(batch["fps"], batch["ids"], strict=True):
                prints = np.asarray(prints)
                near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
                label = np.arange(len(prints))
                while True:
                    least = np.where(near, label[None, :], len(prints)).min(axis=1)
                    if (least == label).all():
                        break
                    label = least
                for i in np.flatnonzero(label != np.arange(len(prints))):
                    a.append(ids[i])
                    b.append(ids[label[i]])
            yield pd.DataFrame({"a": a, "b": b})

    kind = buckets.schema["ids"].dataType.elementType.simpleString()
    return buckets.select("fps", "ids").mapInPandas(link, f"a {kind}, b {kind}")


def link_fingerprints(groups: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints within ``distance`` bits.

    ``groups`` holds distinct fingerprints: columns ``fp`` and ``id``. Small buckets are compared in full;
    larger ones are probed again with more bits fixed.
    """
    masks = plan_probes(*bit_statistics(groups), distance)
    rows = groups.select("fp", "id", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    found = []
    while True:
        keyed = stored(rows.withColumn("key", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask")))), "probes")
        sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        crowded = stored(sizes.where(F.col("n") > bucket_rows).select("key", F.lit(True).alias("crowded")), "crowded-keys")
        last = crowded.isEmpty()
        marked = keyed if last else lookup_join(keyed, crowded, "key", "fp")
        buckets = (
            (marked if last else marked.where("crowded is null"))
            .groupBy("key")
            .agg(F.collect_list(F.struct("fp", "id")).alias("members"))
            .where(F.size("members") > 1)
            .select(F.sort_array("members").alias("members"))
            .select(F.col("members.fp").alias("fps"), F.col("members.id").alias("ids"))
        )
        found.append(stored(_bucket_links(buckets, distance), "bucket-links"))
        if last:
            break
        large = marked.where("crowded")
        finer = {mask: narrower(mask, distance) for mask in masks}
        step = F.create_map(*[x for m, ms in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in ms]))])
        rows = large.select("fp", "id", F.explode(step[F.col("mask")]).alias("mask"))
        masks = sorted({k for ms in finer.values() for k in ms})
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Returns ``id_col``, ``fp`` and ``component_id`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and ``component_id`` is the
    smallest id reachable over links, the document's own id if it has none. Null and empty texts share
    fingerprint 0. Rows that repeat an id keep one row each. A row without an id belongs to the component of its
    fingerprint. Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprint_documents(docs, id_col, text_col, words), "simhash")
    groups = stored(
        prints.where(F.col("id").isNotNull()).groupBy("fp").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "simhash-groups"
    )
    linked = connected_components(link_fingerprints(groups.select("fp", "id"), distance))
    named = (
        groups.join(linked, groups["id"] == linked["node"], "left")
        .where((F.col("n") > 1) | F.col("component").isNotNull())
        .select("fp", F.coalesce("component", "id").alias("component_id"))
    )
    return lookup_join(prints, named, "fp", "id").select(
        F.col("id").alias(id_col), "fp", F.coalesce("component_id", "id").alias("component_id")
    )


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
