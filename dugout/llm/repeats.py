"""Removal of byte strings that repeat across a corpus, by suffix arrays over shards.

A text is seen as windows of ``length`` bytes. Every window has a key: the smallest hash of the short grams in
it. Equal windows have equal keys, and neighbouring windows mostly share theirs, so a text becomes a few runs
of windows, each with its key and the bytes it spans.

1. Keys are counted over the corpus in a table of fixed size. Runs whose key occurs once repeat nowhere.
2. The other runs go to shards by key. Runs of very frequent keys are cut into single windows, dealt by the hash of the
   whole window, so a line that a third of all documents hold fills no shard. Each task sends equal runs once.
3. Every shard sorts the suffixes of its runs (Larsson-Sadakane refinement) and finds the common prefixes of neighbours
   (Kasai). Where a shard is sorted in parts, each part's first occurrences are merged by binary search.
4. Repeated windows, as byte ranges, go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import byte_batches, table

LENGTH = 100
GRAM = 48
SLOT_BITS = 28
BLOCK_BITS = 20
FREQUENT = 2048
PIECE_BYTES = 2 << 20
SHARD_BYTES = 2 << 20
HELD_BYTES = 48 << 20
STOP = b"\xff"  # never part of UTF-8 text
MIX = np.uint64(0x9E3779B97F4A7C15)


def window_keys(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window at each position of ``data`` (bytes): its key, the smallest hash of its grams, and its first gram's hash."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray(len(data) - 7, dtype="<u8", buffer=padded.data, strides=(1,))
    n = len(data) - GRAM + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(0, GRAM, 8):
        hashes = (hashes ^ words[k : k + n]) * MIX
        hashes ^= hashes >> np.uint64(29)
    first, width, reach = hashes, 1, length - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes, first[: len(hashes)]


def window_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share one smallest gram: keys, the text each is in, and its first and last window there.

    A run also ends where its gram leaves the window, so two equal windows are never in one run.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return (np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 3)
    keys, grams = window_keys(data, length)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes
    inside = text[: len(keys)] == text[length - 1 :]
    cut = np.ones(len(keys), dtype=bool)
    cut[1:] = (keys[1:] != keys[:-1]) | (text[1 : len(keys)] != text[: len(keys) - 1]) | (inside[1:] != inside[:-1])
    cut[1:] |= grams[:-1] == keys[:-1]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(keys)) - 1
    real = inside[first]
    first, last = first[real], last[real]
    return keys[first], text[first], first - starts[text[first]], last - starts[text[first]]


def _pieces(ids: list, texts: list[bytes], length: int) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Batches of texts of bounded bytes: ids, offsets and bytes; a long text is cut into pieces that overlap."""
    cut = [(i, at, t[at : at + PIECE_BYTES + length - 1]) for i, t in zip(ids, texts, strict=True) for at in range(0, len(t), PIECE_BYTES)]
    for start, end in byte_batches([len(p[2]) for p in cut], PIECE_BYTES):
        yield tuple(map(list, zip(*cut[start:end], strict=True)))


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_keys(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit table of the slots that more than one run uses, and the slots of very frequent keys."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, pieces in _pieces(batch["id"].tolist(), batch["data"].tolist(), length):
                yield pd.DataFrame({"slot": _slots(window_runs(pieces, length)[0])})

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK_BITS, dtype=bool)
        bits[rows["slot"] & ((1 << BLOCK_BITS) - 1)] = True
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    counts = stored(texts.mapInPandas(keys, "slot int").groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    packed = counts.groupBy(F.shiftright("slot", BLOCK_BITS).alias("block")).applyInPandas(pack, "block int, bits binary")
    repeated = np.zeros((1 << (SLOT_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), dtype=np.uint8)
    for row in packed.collect():
        repeated[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    most = max(FREQUENT, 16 * total >> SLOT_BITS)
    frequent = counts.where(F.col("n") > most).select("slot").toPandas()["slot"].to_numpy(dtype=np.int64)
    return repeated.ravel(), frequent


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes of ``data`` in order.

    Larsson-Sadakane: sorted by their first 8 bytes, then groups that are still equal are refined by the rank of
    what follows, twice as far each time.
    """
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    first = np.ndarray(len(data), dtype=">u8", buffer=padded.data, strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    sorted_first = first[order]
    new = np.append(True, sorted_first[1:] != sorted_first[:-1])
    rank = np.empty(len(data) + 1, dtype=np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[-1] = -1
    reach = 8
    while True:
        ranks = rank[order]
        open_ = np.append(ranks[1:] == ranks[:-1], False)
        open_[1:] |= open_[:-1].copy()
        at = np.flatnonzero(open_)
        if not len(at):
            return order
        suffixes, group = order[at], ranks[at]
        following = rank[np.minimum(suffixes + reach, len(data))]
        inner = np.argsort(group * (len(data) + 2) + following + 1)
        suffixes, group, following = suffixes[inner], group[inner], following[inner]
        order[at] = suffixes
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        rank[suffixes] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Bytes, up to ``length``, that the suffix at each position shares with the one sorted before it.

    Kasai: a suffix shares at least one byte less than the suffix one position to its left does. The texts that
    begin at ``starts`` are independent, so all advance side by side.
    """
    padded = np.append(data, np.zeros(length + 1, dtype=np.uint8))
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), dtype=np.int64)
    by_size = np.argsort(-sizes)
    starts, sizes = starts[by_size], sizes[by_size]
    held = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(sizes.max(initial=0)) - length + 1):
        n = np.searchsorted(-sizes, -(step + length), side="right")
        here = starts[:n] + step
        other = before[here]
        held = np.maximum(held[:n] - 1, 0)
        held[other < 0] = 0
        growing = np.flatnonzero((other >= 0) & (held < length))
        while len(growing):
            same = padded[here[growing] + held[growing]] == padded[other[growing] + held[growing]]
            growing = growing[same]
            held[growing] += 1
            growing = growing[held[growing] < length]
        shared[here] = held
    return shared


class ShardSorter:
    """Finds repeated windows in runs that arrive in order of key and corpus position, part by part."""

    def __init__(self, length: int):
        self.length = length
        self.key: int | None = None
        self.seen = np.zeros(0, dtype=f"S{length}")  # sorted distinct windows of the key that the last part ended with

    def repeated(self, keys: list[int], spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each window of the spans joined with a stop byte after each: whether it started earlier; and the spans' starts."""
        sizes = np.array([len(s) for s in spans])
        joined = b"".join(part for s in spans for part in (s, STOP))
        data = np.frombuffer(joined, dtype=np.uint8)
        starts = np.cumsum(sizes + 1) - sizes - 1
        order = suffix_order(data)
        shared = common_prefixes(data, order, starts, sizes, self.length)[order]
        left = np.repeat(starts + sizes, sizes + 1) - np.arange(len(data))
        flags = np.zeros(len(data), dtype=bool)
        groups = np.flatnonzero(shared < self.length)
        least = np.minimum.reduceat(order, groups)
        flags[order] = order > np.repeat(least, np.diff(np.append(groups, len(order))))
        whole = left >= self.length
        flags &= whole

        text = np.ndarray(max(len(data) - self.length + 1, 0), dtype=f"S{self.length}", buffer=joined, strides=(1,))
        if keys[0] == self.key:
            goes_on = np.append(starts, len(data))[np.searchsorted(np.array(keys), self.key, side="right")]
            new = np.flatnonzero(whole[:goes_on] & ~flags[:goes_on])
            at = np.minimum(np.searchsorted(self.seen, text[new]), len(self.seen) - 1)
            flags[new[self.seen[at] == text[new]]] = True
        from_last = starts[np.searchsorted(np.array(keys), keys[-1])]
        windows = text[from_last + np.flatnonzero(whole[from_last:] & ~flags[from_last:])]
        self.seen = np.sort(np.concatenate([self.seen, windows]) if keys[-1] == self.key else windows)
        self.key = keys[-1]
        return flags, starts


def _flag_ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of set flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _merged_ranges(known: list[tuple]) -> list[tuple]:
    """Ranges (id, start, size) of many documents with those that overlap or touch made one."""
    ids = pd.Series([k[0] for k in known])
    document = ids.factorize()[0].astype(np.int64) << 40  # sets documents further apart than any text is long
    start = np.array([k[1] for k in known], dtype=np.int64) + document
    order = np.argsort(start)
    start, size = start[order], np.array([k[2] for k in known], dtype=np.int64)[order]
    end = np.maximum.accumulate(start + size)
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    last = np.append(first[1:], len(start)) - 1
    owners = ids.to_numpy()[order][first].tolist()
    return list(zip(owners, (start - document[order])[first].tolist(), (end[last] - start[first]).tolist(), strict=True))


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``id``, ``start``, ``end``; they may overlap) covered by strings of ``length`` bytes that start earlier.

    ``texts`` has columns ``id`` and ``data`` (UTF-8 bytes).
    """
    table_of_keys = texts.sparkSession.sparkContext.broadcast(_count_keys(texts, length))
    id_type = texts.schema["id"].dataType.simpleString()

    def merge(held: dict, known: list, key: int, span: bytes, place: tuple) -> int:
        """Keep the earliest place of equal runs; the later one is known to repeat. Returns the bytes added."""
        first = held.setdefault((key, span), place)
        if first == place:
            return len(span) + 300
        if place < first:
            held[key, span], place = place, first
        known.append((*place, len(span)))
        return 200

    def flush(held: dict, known: list, frequent: np.ndarray) -> pd.DataFrame:
        from xxhash import xxh64_intdigest

        keys = np.array([k for k, _ in held], dtype=np.uint64)
        windows: dict = {}
        for (key, span), (owner, at), often in zip(list(held), list(held.values()), np.isin(_slots(keys), frequent), strict=True):
            if often:
                del held[key, span]
                for k in range(len(span) - length + 1):
                    window = span[k : k + length]
                    merge(windows, known, xxh64_intdigest(window), window, (owner, at + k))
        rows = [(k, *place, len(span), span) for part in (held, windows) for (k, span), place in part.items()]
        rows += [(xxh64_intdigest(str(p[:2])), *p, None) for p in (_merged_ranges(known) if known else [])]
        out = pd.DataFrame(rows, columns=["key", "id", "start", "size", "span"])
        return out.assign(key=out["key"].to_numpy(dtype=np.uint64).view(np.int64))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeated, frequent = table_of_keys.value
        held, known, size = {}, [], 0
        for batch in batches:
            for ids, offsets, pieces in _pieces(batch["id"].tolist(), batch["data"].tolist(), length):
                keys, text, first, last = window_runs(pieces, length)
                slots = _slots(keys)
                again = repeated[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1 == 1
                for key, t, a, b in zip(*(x[again].tolist() for x in (keys, text, first, last)), strict=True):
                    size += merge(held, known, key, pieces[t][a : b + length], (ids[t], offsets[t] + a))
                if size > HELD_BYTES:
                    yield flush(held, known, frequent)
                    held, known, size = {}, [], 0
        if held or known:
            yield flush(held, known, frequent)

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sorter = ShardSorter(length)
        for batch in batches:
            known = batch["span"].isna()
            done = batch[known]
            yield pd.DataFrame({"id": done["id"], "start": done["start"], "end": done["start"] + done["size"]})
            part = batch[~known].drop_duplicates(["key", "id", "start", "size"])
            again = part.duplicated(["key", "span"])
            done = part[again]
            yield pd.DataFrame({"id": done["id"], "start": done["start"], "end": done["start"] + done["size"]})
            part = part[~again]
            # A run repeats nothing within itself, so one without another of its key is done.
            open_keys = [sorter.key, *part["key"].tail(1)]
            part = part[part["key"].duplicated(keep=False) | part["key"].isin(open_keys)]
            for a, b in byte_batches(part["size"].tolist(), SHARD_BYTES):
                rows = part.iloc[a:b]
                flags, starts = sorter.repeated(rows["key"].tolist(), rows["span"].tolist())
                first, last = _flag_ranges(flags)
                span = np.searchsorted(starts, first, side="right") - 1
                offset = rows["start"].to_numpy()[span] - starts[span]
                yield pd.DataFrame({"id": rows["id"].to_numpy()[span], "start": first + offset, "end": last + offset + length})

    dealt = texts.mapInPandas(runs, f"key long, id {id_type}, start long, size long, span binary")
    sorted_runs = dealt.repartition("key").sortWithinPartitions("key", "id", "start")
    return sorted_runs.mapInPandas(resolve, f"id {id_type}, start long, end long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document of a smaller id, or further left in the same one; strings never cross documents and
    are judged on the input. Returns ``id_col``, ``n_bytes``, ``starts`` and ``ends`` (the removed ranges, merged) and ``kept``
    (the remaining bytes). A null text counts as empty. Rows that repeat an id are versions of one document: equal positions
    in them do not repeat each other, and a range found in one is removed from all. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    found = repeated_ranges(texts.where(F.col("id").isNotNull()), length)
    ranges = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    ranges = ranges.select(F.col("id").alias("of"), F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, starts, ends in zip(batch["data"], batch["starts"], batch["ends"], strict=True):
                first, last, kept = [], [], data
                if starts is not None:
                    ends = np.minimum(np.maximum.accumulate(ends), len(data))
                    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                    first, last = starts[new], ends[np.append(new[1:], len(ends)) - 1]
                    first, last = first[first < last], last[first < last]
                    kept = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)], strict=True))
                rows.append((len(data), first, last, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "starts", "ends", "kept"])
            yield out.assign(id=batch["id"].to_numpy())[["id", *out.columns]]

    kind = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, starts array<long>, ends array<long>, kept binary"
    joined = texts.join(ranges, texts["id"] == ranges["of"], "left").select("id", "data", "starts", "ends")
    return joined.mapInPandas(cut, kind).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are taken out."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
