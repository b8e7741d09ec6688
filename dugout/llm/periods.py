"""Periodic runs of words: text that repeats itself back to back, as generation loops and broken exports do.

A suffix automaton of the words has a tree of suffix links: the path from a prefix up to the root holds all that ends there,
longest first. Following that path is a link-cut tree's access: it recolours the path with the new end position, and the
segments of one colour that it meets tell where each suffix ended last. If a suffix of b words ended d words ago
and b reaches d, the words repeat with period d: a square, which extends to a run as far as words d apart agree.

Segments are kept as stacks on the heavy paths of the tree, so an access changes few of them. The automaton is built only for
stretches where every three words have come shortly before, since no run lies outside of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
MIX = 0x9E3779B97F4A7C15


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: link and length of every state, and the state of every prefix."""
    links, lengths, steps, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            found = steps[state][word]
            if lengths[found] > lengths[state] + 1:
                copy = len(links)
                links.append(links[found])
                lengths.append(lengths[state] + 1)
                steps.append(steps[found].copy())
                links[found] = copy
                while state >= 0 and steps[state].get(word) == found:
                    steps[state][word] = copy
                    state = links[state]
                found = copy
            links[new] = found
        ends.append(new)
        last = new
    return links, lengths, ends


def heavy_paths(links: list[int], lengths: list[int]) -> list[int]:
    """The top state of each state's heavy path: a state's largest subtree continues its path, the others begin their own."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes, heavy = [1] * len(links), [-1] * len(links)
    for state in reversed(order[1:]):
        above = links[state]
        sizes[above] += sizes[state]
        if heavy[above] < 0 or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    tops = list(range(len(links)))
    for state in order:
        if heavy[state] >= 0:
            tops[heavy[state]] = tops[state]
    return tops


def runs_by_access(words: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch of at least ``min_repeats`` periods and ``min_words`` words."""
    links, lengths, ends = suffix_links(words)
    tops = heavy_paths(links, lengths)
    segments: dict[int, list[tuple[int, int]]] = {}
    reached: dict[int, int] = {}
    runs = []
    for i, state in enumerate(ends):
        while state > 0:
            top, shared = tops[state], lengths[state]
            stack = segments.setdefault(top, [])
            met = []
            while stack and stack[-1][0] <= shared:
                met.append(stack.pop())
            if stack and (not met or met[-1][0] < shared):
                met.append((shared, stack[-1][1]))
            stack.append((shared, i))
            for length, before in reversed(met):
                period = i - before
                whole = length + period
                if whole >= min_repeats * period and whole >= min_words and reached.get(period, -1) < i:
                    end = i + 1
                    while end < len(words) and words[end] == words[end - period]:
                        end += 1
                    reached[period] = end - 1
                    runs.append((i + 1 - whole, end - (i + 1 - whole), period))
            state = links[top]
    return runs


def repetitive_stretches(words: np.ndarray, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int]]:
    """Ranges of ``words`` that together hold every run whole.

    In a run of period q and at least (r - 1) q words past its first period, each three words have come at most q before. So a stretch of
    m such positions holds only runs with (r - 1) q <= m + 2, and positions whose words last came further back split it.
    """
    n = len(words) - 2
    if n < 1:
        return []
    mixed = words.astype(np.uint64)
    keys = (mixed[:-2] * np.uint64(MIX) + mixed[1:-1]) * np.uint64(MIX) + mixed[2:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    back = np.full(n, len(words))
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    near, held = back < len(words), -1
    while held != (held := int(near.sum())) and held:
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        longest = (stops - starts + 2) // (min_repeats - 1)
        near = near & (back <= np.repeat(longest, stops - starts).take(np.cumsum(near) - 1))
    if not held:
        return []
    ranges: list[tuple[int, int]] = []
    for start, stop, period in zip(starts.tolist(), stops.tolist(), longest.tolist(), strict=True):
        start = max(0, start - period)
        while ranges and ranges[-1][1] > start:
            start = min(start, ranges.pop()[0])
        ranges.append((start, stop + 2))
    return ranges


def periodic_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Runs of a text's words as (start, length, period), by start, then period."""
    if len(words) < min_words:
        return []
    codes = np.fromiter(map({}.setdefault, words, count()), dtype=np.int64, count=len(words))
    found = []
    for start, stop in repetitive_stretches(codes, min_repeats):
        part = runs_by_access(codes[start:stop].tolist(), min_words, min_repeats)
        found += [(start + s, length, period) for s, length, period in part]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run repeats: of each run, its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Periodic runs of every whole text, and the text without their repetitions.

    Returns ``id_col``, ``runs`` (an array of start, length and period, in words from 0, by start, then period) and ``collapsed`` per row
    of ``docs``. Words are cut at ASCII white space. A run has the same word a period apart throughout, lasts at least ``min_repeats``
    (3 or more) of its smallest period and ``min_words`` words, and cannot be extended. ``collapsed`` joins with single spaces the
    words that no run repeats. A null text counts as empty: no runs, an empty string. Rows with a null or repeated id keep their
    own results. Other columns are ignored; an empty table gives no rows.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch["text"]:
                words = text.encode("utf-8", "replace").split()
                runs = periodic_runs(words, min_words, min_repeats)
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                collapsed.append(b" ".join(collapse(words, runs)).decode())
            yield pd.DataFrame({"id": batch["id"], "runs": found, "collapsed": collapsed})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one and checksums per row of ``find_periodic_runs``.

    The longest run is given by ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of its length over its period), nulls
    if there is none; of equally long ones it is the first, then that of the smallest period. ``runs_sha256`` covers a line
    "start,length,period" for each run, ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
