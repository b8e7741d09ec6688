"""Secret spans against a plain scan with the same patterns."""

import random
import re
import time

from pyspark.sql import functions as F

from dugout.llm import secrets
from tests.llm.rows import ODD, documents


def plain_spans(text):
    found = []
    for rank, kind in enumerate(secrets.KINDS):
        for m in re.compile(kind.pattern).finditer(text or ""):
            if len(m.group(kind.group)) >= kind.min_chars:
                found.append((m.start(), rank, m.end()))
    return [(start, end, secrets.KINDS[rank].name) for start, rank, end in sorted(found)]


def spans(spark, texts):
    docs = documents(spark, texts).select("doc_id", secrets.find_candidates(F.col("text")).alias("c"))
    return [[(c["start"], c["end"], c["kind"], c["varied"]) for c in r["c"]] for r in docs.orderBy("doc_id").collect()]


def test_random_texts_match_plain_scan(spark):
    """Made-up credentials and checksums, whole and cut short, between odd characters."""
    rng = random.Random(8)
    parts = ["password=", "Api_Key': \"", "token : ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é🙂", " ", "\n", "x.y-z/", "="]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)), "key 0123456789abcdef " * 700]
    for text, found in zip(texts, spans(spark, texts), strict=True):
        assert [c[:3] for c in found] == plain_spans(text)


def test_checksums_without_a_sign_are_not_live(spark):
    """Both values are made up."""
    (plain,), (signed,) = spans(spark, ["commit 0123456789abcdef", "my auth is 0123456789abcdef"])
    assert not plain[3] and signed[3]


def test_many_matches_take_time_in_proportion(spark):
    def seconds(n):
        started = time.perf_counter()
        assert len(spans(spark, ["token=abcdefgh12345 " * n])[0]) == n
        return time.perf_counter() - started

    seconds(1_000)
    assert seconds(16_000) < 6 * seconds(4_000) + 2
