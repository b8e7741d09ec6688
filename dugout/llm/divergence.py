"""Source divergence audit: which sources of a language use its vocabulary differently, and by which terms.

Every task folds whole documents into stripes: a hash table from a term to the number of its documents and its count in
each source. A table that outgrows its bound is spilled and begun anew; stripes are then merged by language and term, in one
shuffle. A term that is rare everywhere is dropped with its stripe, and each merged stripe gives its share of every divergence
at once, because it holds the term's count in all sources.

The divergence of p from q is the sum over terms of floor((p - q)^2 / q), a chi-square distance in whole numbers. p and q are
smoothed shares of a thousand million, so results are exact and do not depend on the order of summation.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
STRIPE_ENTRIES = 400_000
TERMS_PER_BUCKET = 50_000
CELLS_AT_ONCE = 1 << 20
PIECE_BYTES = 1 << 20
SCALE_STEPS = (1000, 1000, 1000)  # their product is the scale of p and q

# Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
GAP = re.compile(rb" ")


def term_pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded size, cut between terms."""
    data = text.encode("utf-8", "replace").translate(TO_TERMS)
    start = 0
    while start < len(data):
        gap = GAP.search(data, start + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        yield data[start:end].split()
        start = end


class Stripes:
    """Terms of one task's documents: per language their document frequency, per language and source their count."""

    def __init__(self) -> None:
        self.documents: dict[str, Counter] = defaultdict(Counter)
        self.counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.entries = 0

    def add(self, lang: str, source: str, text: str) -> None:
        counts, seen = self.counts[lang, source], set()
        self.entries -= len(counts)
        for terms in term_pieces(text):
            counts.update(terms)
            seen.update(terms)
        self.documents[lang].update(seen)
        self.entries += len(counts)

    def spill(self) -> Iterator[pd.DataFrame]:
        """One row per language, source and term, and one without a term for each source.

        A term's document frequency stands in the row of one of its sources only, so that it can be summed.
        """
        for (lang, source), counts in self.counts.items():
            documents = self.documents[lang]
            terms = [None, *(t.decode("utf-8", "replace") for t in counts)]
            n_docs = [0, *(documents.pop(t, 0) for t in counts)]
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n_docs": n_docs, "n": [0, *counts.values()]})
        self.__init__()


def fold_documents(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """Unmerged stripes of all documents: columns lang, source, term, n_docs and n."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stripes = Stripes()
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                stripes.add(lang, source, text)
                if stripes.entries > STRIPE_ENTRIES:
                    yield from stripes.spill()
        yield from stripes.spill()

    named = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in named.items()])
    return rows.mapInPandas(fold, "lang string, source string, term string, n_docs long, n long")


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) by long division, so that products stay far below 2^63."""
    share, rest = np.zeros(np.broadcast(count, total).shape, dtype=np.int64), count
    for step in SCALE_STEPS:
        digit, rest = np.divmod(rest * step, total)
        share = share * step + digit
    return share + 1


def stripe_divergences(stripes: pd.DataFrame, sources: pd.DataFrame, top_terms: int) -> pd.DataFrame:
    """Shares of the divergences that some stripes of one language give.

    ``stripes`` has ``term``, ``names`` and ``counts`` (of the sources that use the term); ``sources`` has ``source``, ``total``
    (all counts of kept terms) and ``n_terms`` (kept terms of the language) for every source. Returns part, source,
    item and value: every pair of sources, and each source's best ``top_terms`` terms.
    """
    names = sources["source"].to_numpy()
    place = {name: k for k, name in enumerate(names)}
    totals = sources["total"].to_numpy(dtype=np.int64)
    n_terms = int(sources["n_terms"].iloc[0])
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    best = {k: pd.DataFrame({"item": [], "value": []}) for k in range(len(names))}
    step = max(1, CELLS_AT_ONCE // len(names))
    for start in range(0, len(stripes), step):
        part = stripes.iloc[start : start + step]
        terms = part["term"].to_numpy()
        counts = np.zeros((len(names), len(part)), dtype=np.int64)
        rows = np.repeat(np.arange(len(part)), part["names"].map(len))
        counts[[place[s] for found in part["names"] for s in found], rows] = np.concatenate(part["counts"].to_numpy())
        shares = scaled_share(counts + 1, (totals + n_terms)[:, None])
        whole = scaled_share(counts.sum(axis=0) + 1, totals.sum() + n_terms)
        for k, share in enumerate(shares):
            pairs[k] += ((share - shares) ** 2 // shares).sum(axis=1)
            above = np.flatnonzero((counts[k] > 0) & (share > whole))
            value = (share[above] - whole[above]) ** 2 // whole[above]
            candidates = pd.concat([best[k], pd.DataFrame({"item": terms[above], "value": value})])
            best[k] = candidates.sort_values(["value", "item"], ascending=[False, True]).head(top_terms)
    first, second = np.nonzero(~np.eye(len(names), dtype=bool))
    found = [pd.DataFrame({"part": "pair", "source": names[first], "item": names[second], "value": pairs[first, second]})]
    found += [rows.assign(part="term", source=names[k]) for k, rows in best.items() if len(rows)]
    return pd.concat(found)


def source_divergences(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How far each source of a language is from its other sources, and its most telling terms.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is another source of the language and the
    value the divergence from it over all terms in at least ``min_documents`` documents of the language. In part ``term`` the item is a
    term that the source uses more than the language as a whole, and the value that term's share of the divergence; the ``top_terms``
    highest are kept. Rank 1 is the highest value, equal values go by item.

    Null texts, languages and sources count as empty strings. A source without any term still has its pairs; a language with one
    source has none. Repeated rows are separate documents. Other columns are ignored; an empty table gives no rows.
    """
    folded = stored(fold_documents(docs, lang_col, source_col, text_col), "stripes")
    by_source = folded.where("term is not null").repartition("lang", "term").groupBy("lang", "term", "source")
    merged = by_source.agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")).groupBy("lang", "term")
    entries = F.collect_list(F.struct("source", "n")).alias("entries")
    kept = stored(merged.agg(F.sum("n_docs").alias("n_docs"), entries).where(F.col("n_docs") >= min_documents), "kept-stripes")

    used = kept.select("lang", F.explode("entries").alias("e")).groupBy("lang", F.col("e.source").alias("source"))
    everyone = folded.where("term is null").select("lang", "source").distinct()
    totals = everyone.join(used.agg(F.sum("e.n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    vocabulary = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    sources = totals.join(vocabulary, "lang", "left").fillna(0, ["n_terms"])

    # Every bucket of a language's terms meets the language's few rows of totals.
    buckets = F.floor(F.col("n_terms") / TERMS_PER_BUCKET).cast("int")
    dealt = kept.join(vocabulary, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), buckets + 1).cast("int").alias("bucket"),
        "term", F.col("entries.source").alias("names"), F.col("entries.n").alias("counts"),
    )
    copies = sources.withColumn("bucket", F.explode(F.sequence(F.lit(0), buckets)))

    def diverge(key: tuple, stripes: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return stripe_divergences(stripes, sources, top_terms).assign(lang=key[0])

    shares = stored(
        dealt.groupBy("lang", "bucket").cogroup(copies.groupBy("lang", "bucket")).applyInPandas(
            diverge, "lang string, source string, part string, item string, value long"
        ),
        "divergence-shares",
    )
    keys = ["lang", "source", "part", "item"]
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = shares.where("part = 'pair'").groupBy(*keys).agg(F.sum("value").alias("value")).withColumn("rank", rank)
    terms = shares.where("part = 'term'").select(*keys, "value").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.union(terms)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of each language, over all documents."""
    return source_divergences(table(spark, data_dir, "documents"))
