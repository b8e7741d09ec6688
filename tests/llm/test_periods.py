"""Periodic runs against a search of all periods and starts."""

import hashlib
import random

from dugout.llm import periods
from tests.llm.rows import ODD, documents, words


def plain_runs(items):
    found = {}
    for period in range(1, len(items) // 4 + 1):
        start = 0
        while start + period < len(items):
            end = start + period
            while end < len(items) and items[end] == items[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Made-up words with stretches that repeat back to back, some of them inside others."""
    items = []
    while len(items) < rng.randrange(5, 120):
        part = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
        items += part * rng.choice((1, 1, 2, 4, 5))
        if rng.random() < 0.2:
            items += items[-rng.randrange(1, 12) :] * rng.randrange(1, 5)
    return items


def test_runs_match_search_of_all_periods():
    rng = random.Random(11)
    hits = 0
    for _ in range(1500):
        items = periodic_words(rng)
        expected = plain_runs(items)
        whole = periods.runs_by_access([ord(x) for x in items])
        assert sorted(whole, key=lambda run: (run[0], run[2])) == expected
        assert periods.periodic_runs(items) == expected
        hits += len(expected)
    assert hits > 1500


def test_documents_keep_one_period_of_each_run(spark):
    loop = "so on and " * 30
    texts = [*ODD, "start " + loop + "end", "x y " * 8, "a " * 5, "a\n" * 6, words(200) + " " + (words(50, 3) + " ") * 4]
    docs = documents(spark, texts)
    rows = periods.find_periodic_runs(docs).orderBy("doc_id").collect()
    found = periods.run_summary(periods.find_periodic_runs(docs)).orderBy("doc_id").collect()
    assert len(rows) == len(found) == len(texts)
    for row, summary, text in zip(rows, found, texts, strict=True):
        split = (text or "").encode().split()
        runs = plain_runs(split)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(split) if i not in repeated)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"].encode() == kept
        assert summary["n_runs"] == len(runs)
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], -1000 * longest[0] // longest[2]) if longest else (None,) * 4
        assert (summary["start"], summary["length"], summary["period"], summary["exponent_milli"]) == expected
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert summary["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert summary["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
    assert rows[len(ODD)]["collapsed"] == "start so on and end"
    assert periods.find_periodic_runs(documents(spark, [])).count() == 0


def test_missing_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 9), (1, "b " * 7), (1, None)], "doc_id long, text string")
    found = periods.find_periodic_runs(docs).collect()
    assert sorted((r["doc_id"] or 0, r["collapsed"], len(r["runs"])) for r in found) == [(0, "a", 1), (1, "", 0), (1, "b", 1)]


def test_long_texts_take_time_in_proportion():
    """A loop of 60,000 words inside 200,000 made-up ones."""
    items = [f"w{i % 5003 * 7 % 1009}" for i in range(140_000)] + [f"p{i % 9001}" for i in range(60_000)]
    assert (140_000, 60_000, 9001) in periods.periodic_runs(items)
