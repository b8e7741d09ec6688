"""The source audit against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dugout.llm import divergence
from tests.llm.rows import ODD, documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, top_terms):
    """``rows`` are (lang, source, text)."""
    seen, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(UPPER))
        seen[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang, documents_with in seen.items():
        kept = [t for t, n in documents_with.items() if n >= 3]
        groups = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[r][t]) ** 2 // p[r][t] for t in kept), r) for r in groups if r != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, start=1)}
    return found


def audited(docs, **settings):
    rows = divergence.source_divergences(docs, **settings).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("spill", [False, True])
def test_audit_matches_plain_count(spark, monkeypatch, spill):
    """Made-up words of two scripts; small tables are spilled and dealt over several buckets."""
    if spill:
        monkeypatch.setattr(divergence, "STRIPE_ENTRIES", 40)
        monkeypatch.setattr(divergence, "TERMS_PER_BUCKET", 7)
        monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 10)
        monkeypatch.setattr(divergence, "PIECE_BYTES", 16)
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ab", "é", "漢", "zz", "İ") for b in "abcdefgh"]
    texts = [*ODD, *(" ,1".join(rng.choices(vocabulary, range(1, 41), k=rng.randrange(60))) for _ in range(80))]
    docs = documents(spark, texts, sources=("a", None, "b", "é"), langs=("en", "de", None))
    rows = [(r["lang"], r["source"], r["text"]) for r in docs.collect()]
    assert audited(docs, top_terms=5) == plain_audit(rows, 5)


def test_sources_without_terms_keep_their_pairs(spark):
    docs = documents(spark, [None, "12 34", "x"], sources=("a", "b", "c"))
    assert audited(docs) == {("en", s, "pair", r, 0, k) for s in "abc" for k, r in enumerate(sorted(set("abc") - {s}), start=1)}
    assert audited(documents(spark, [])) == set()


def test_shares_stay_exact_in_large_corpora():
    counts, total = [0, 10**12, 7 * 10**14 - 1], 9 * 10**14 + 7
    import numpy as np

    found = divergence.scaled_share(np.array(counts) + 1, np.int64(total))
    assert found.tolist() == [1 + 10**9 * (c + 1) // total for c in counts]
