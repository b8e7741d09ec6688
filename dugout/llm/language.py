"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count hashed n-grams of labelled texts and Spark adds the counts up. The resulting
log-probability matrix has one row of fixed size per language and is broadcast. A batch of texts
becomes one array of n-gram buckets; the matrix columns they pick are summed text by text in
numpy, so no dense vector per text is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import byte_batches, table

BUCKETS = 1 << 15
NGRAM_LENGTHS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 5_000
TRAINING_TASKS = 16
PIECE_CHARS = 1 << 19
END = "\n\n"
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probs: np.ndarray  # languages x buckets
    log_priors: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every character n-gram of the lower-cased texts, and where each text starts.

    Returns a (lengths x positions) array and the first position of each text. Each text is closed by
    ``END``, so an n-gram never reaches into the next text.
    """
    closed = [t.lower() + END for t in texts]
    starts = np.cumsum([0, *map(len, closed[:-1])])
    joined = "".join(closed) + END
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    n_positions = len(codes) - len(END)
    mixed = np.zeros(n_positions, dtype=np.uint32)
    rows = []
    for k in range(max(NGRAM_LENGTHS)):
        mixed = (mixed ^ codes[k : n_positions + k]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if k + 1 in NGRAM_LENGTHS:
            rows.append(mixed % np.uint32(BUCKETS))
    return np.stack(rows), starts


def _pieces(texts: list[str]) -> tuple[list[str], list[int]]:
    """Texts cut into pieces of bounded length, with the index of the text each belongs to."""
    pieces, owners = [], []
    for i, text in enumerate(texts):
        for start in range(0, max(len(text), 1), PIECE_CHARS):
            pieces.append(text[start : start + PIECE_CHARS])
            owners.append(i)
    return pieces, owners


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the model on whole texts of a bounded sample of labelled rows.

    About ``sample_per_language`` rows of each language are taken, by a hash of their id, so reruns
    take the same ones; a language with fewer rows gives all of them. Rows without text or language are
    ignored. Labels are expected to be few: the matrix has one row for each. No labelled rows give a
    model without languages.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((0, BUCKETS)), np.zeros(0))

    chosen = F.lit(False)
    for lang in languages:
        share = min(1.0, sample_per_language / totals[lang])
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                held = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                pieces, _ = _pieces(texts.tolist())
                for start, end in byte_batches([len(p) for p in pieces], PIECE_CHARS):
                    held += np.bincount(ngram_buckets(pieces[start:end])[0].ravel(), minlength=BUCKETS)
        for lang, held in counts.items():
            used = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": held[used]})

    sample = rows.where(chosen).select("text", "lang").repartition(TRAINING_TASKS)
    summed = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = np.ones((len(languages), BUCKETS))
    found = summed.toPandas()
    np.add.at(counts, (np.searchsorted(np.array(languages, dtype=object), found["lang"]), found["bucket"]), found["n"])
    priors = np.array([totals[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(priors / priors.sum()))


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the language's posterior probability) for a text column.

    A null text, a text without any letter, and every text under a model without languages are
    ``und`` with score 0. Whole texts are read; a very long one is scored piece by piece. Equal scores
    go to the language that comes first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.fillna("").tolist()
            best = np.full(len(texts), len(model.languages))
            scores = np.zeros(len(texts))
            if model.languages and texts:
                pieces, owners = _pieces(texts)
                logs = np.tile(model.log_priors, (len(texts), 1))
                for start, end in byte_batches([len(p) for p in pieces], PIECE_CHARS):
                    buckets, starts = ngram_buckets(pieces[start:end])
                    for k, row in enumerate(model.log_probs):
                        np.add.at(logs[:, k], owners[start:end], np.add.reduceat(row[buckets].sum(axis=0), starts))
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                lettered = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
                best = np.where(lettered, logs.argmax(axis=1), best)
                scores = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            yield pd.DataFrame({"lang_pred": names[best], "score": scores})

    # Marked so that a filter on the result is not moved below it, which would score every text twice.
    return F.pandas_udf(identify, "lang_pred string, score double").asNondeterministic()(text)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col``, ``lang_pred`` and ``score`` per row of ``docs`` (see ``language_of``); other columns are ignored."""
    found = docs.select(F.col(id_col), language_of(docs.sparkSession, model, F.col(text_col)).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
