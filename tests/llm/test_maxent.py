"""The language model's counts against a plain count, and its probabilities against what probabilities must satisfy."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import maxent
from tests.llm.rows import ODD, documents

TRAINING = "doc_id % 5 != 0"


def prose(rng, n):
    """Made-up text in which each word depends on the one before."""
    words = ["a"]
    for _ in range(n):
        words.append(f"{'xyzuv'[(len(words[-1]) + rng.randrange(2)) % 5] * rng.randrange(1, 4)}{(ord(words[-1][0]) + 1) % 7}")
    return " ".join(words)


@pytest.mark.parametrize("chunk_bytes", [maxent.CHUNK_BYTES, 300])
def test_counts_and_held_out_gain(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(maxent, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(5)
    texts = [*ODD, "A b\x1cc\x0bB\tb a", " É é", *(prose(rng, rng.randrange(80)) for _ in range(120))]
    found = maxent.score_texts(documents(spark, texts), F.expr(TRAINING)).orderBy("doc_id").collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = sum((Counter(t) for i, t in enumerate(tokens) if i % 5), Counter())
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for i, (row, split) in enumerate(zip(found, tokens, strict=True)):
        assert (row["training"], row["n_tokens"], row["train_tokens"]) == (i % 5 != 0, len(split), n)
        assert row["n_known"] == sum(counts[t] > 0 for t in split)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in split))
    held_out = [r for r in found[len(ODD) + 2 :] if not r["training"]]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_probabilities_of_all_cells_sum_to_one():
    rng = np.random.default_rng(1)
    model = maxent.Model.of_counts(rng.integers(1, 50, maxent.CELLS).astype(float), maxent.BLOCK_ROWS)
    model.weights += rng.normal(size=model.weights.shape).astype(np.float32)
    before = maxent.tokenize(["one two three"]).ids[-4:-1]
    every = np.concatenate([np.append(before, np.uint64(cell)) for cell in range(maxent.CELLS)])
    tokens = maxent.Tokens(every, np.arange(3, len(every), 4), np.array([maxent.CELLS]))
    assert np.exp(model.cell_scores(tokens)).sum() == pytest.approx(1.0, rel=1e-4)


def test_expected_counts_are_right_and_cost_little_more_than_scores():
    rng = np.random.default_rng(3)
    model = maxent.Model.of_counts(rng.integers(1, 50, maxent.CELLS).astype(float), maxent.MAX_ROWS)
    model.weights += rng.normal(size=model.weights.shape).astype(np.float32)
    tokens = maxent.tokenize([" ".join(f"w{n}" for n in rng.zipf(1.3, 40_000) % 50_000)])
    observed, expected = np.zeros((2, *model.weights.shape), dtype=np.float32)
    model.expect(tokens, observed, expected)
    for level, rows, logits, _ in model.levels(tokens):
        chances = np.exp(logits.astype(float))
        plain = np.zeros(expected[level].shape)
        for r in rows:
            np.add.at(plain, r, chances / chances.sum(axis=1, keepdims=True))
        assert np.allclose(expected[level], plain, rtol=1e-3, atol=1e-3)

    def seconds(work):
        times = []
        for _ in range(7):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(lambda: model.expect(tokens, observed, expected)) < 5 * seconds(lambda: model.cell_scores(tokens))


def test_words_keep_their_id_wherever_they_stand():
    whole = maxent.tokenize([" one\ttwo  one ", "two", "", "ONE"])
    one, two = whole.ids[whole.places][:2]
    assert whole.ids[whole.places].tolist() == [one, two, one, 0, two, 0, 0, one, 0]
    assert whole.sizes.tolist() == [4, 2, 1, 2]
    long = maxent.tokenize(["word two " * 100_000])
    assert long.sizes.tolist() == [200_001] and len(set(long.ids.tolist())) == 3


def test_tables_without_training_rows(spark):
    rows = maxent.score_texts(documents(spark, ["a b", None]), F.lit(False)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(math.isfinite(r["score"]) for r in rows)
    assert maxent.score_texts(documents(spark, []), F.expr(TRAINING)).count() == 0


def test_every_training_document_shapes_the_first_and_one_later_update(spark, monkeypatch):
    seen, counts = [], maxent.gradient_counts

    def noted(docs, *args):
        seen.append(sorted(r["id"] for r in docs.select("id").collect()))
        return counts(docs, *args)

    monkeypatch.setattr(maxent, "gradient_counts", noted)
    maxent.score_texts(documents(spark, [f"text {i % 7}" for i in range(60)]), F.expr(TRAINING))
    training = [i for i in range(60) if i % 5]
    assert seen[0] == training and len(seen) == maxent.ROUNDS
    assert sorted(i for part in seen[1:] for i in part) == training
