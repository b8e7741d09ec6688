"""Text scoring by a hashed maximum-entropy language model.

Every word belongs to a class, by its last bytes, and to a slot of the class, by its hash. The model gives the probability of the
class after the words before, then that of the slot within the class, each by a softmax over 32 values; within a slot, words share by
their smoothed counts. Features are the word before, the two before together, the second before alone (a skip), and the
classes of the last three. They are hashed into rows of one weight table for each softmax. All weights zero give the smoothed
word frequencies, so training only has to learn what the context adds.

Training sums gradients (observed less expected counts) over all tasks. The first update covers every training document; at zero
weights the expected counts follow from row totals. The later updates deal all training documents among them, each document to one.

Words are known by a 64-bit hash that carries class and slot. Documents are dealt into chunks of bounded size; a chunk
is joined to the counts of just its own words, so no task holds the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import byte_batches, table

CLASSES = 32
CELLS = CLASSES * CLASSES
CONTEXT = 3
ROUNDS = 3
STEP = 0.5
WORDS_PER_ROW = 128
MAX_ROWS = 1 << 15
BLOCK_ROWS = 1 << 10
CHUNK_BYTES = 32 << 20
BATCH_BYTES = 1 << 18

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
GAP = re.compile(rb"[\x20\x09-\x0D]")
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
END_ID = np.uint64(0)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    up, down = np.full(size, BASE, dtype=np.uint64), np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def word_ids(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of ``data`` and the byte each starts at.

    An id is a hash of the word's bytes whose last ten bits are its class (by its last two bytes) and its slot. A-Z count as a-z.
    """
    octets = np.frombuffer(data.lower(), dtype=np.uint8)
    inside = ~SPACE[octets]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(octets).bit_length()))
    sums = np.zeros(len(octets) + 1, dtype=np.uint64)
    np.cumsum((octets + np.uint64(1)) * up[: len(octets)], out=sums[1:])
    mixed = _mixed((sums[ends] - sums[starts]) * down[starts])
    last = octets[ends - 1].astype(np.uint64)
    tail = np.where(ends - starts > 1, octets[ends - 2], 0).astype(np.uint64)
    kind = _mixed(last * np.uint64(257) + tail) % np.uint64(CLASSES)
    slot = (mixed >> np.uint64(59)) % np.uint64(CLASSES)
    return (mixed & ~np.uint64(CELLS - 1)) | (kind * np.uint64(CLASSES) + slot), starts


def pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of bounded size, cut at white space."""
    start = 0
    while start < len(data):
        gap = GAP.search(data, start + BATCH_BYTES)
        end = gap.start() if gap else len(data)
        yield data[start:end]
        start = end


@dataclass
class Tokens:
    """Tokens of some texts: ``ids`` with ``CONTEXT`` end marks before each text, the place of every token in it, and tokens per text."""

    ids: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    """Words of each text, then one end mark."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    lengths = np.array([len(t) + 1 for t in encoded])
    if len(texts) == 1:
        found = np.concatenate([np.zeros(0, dtype=np.uint64), *(word_ids(p)[0] for p in pieces(encoded[0]))])
        sizes = np.array([len(found)])
    else:
        found, starts = word_ids(b" ".join(encoded))
        sizes = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))
    padded = sizes + CONTEXT + 1
    first = np.cumsum(padded) - padded + CONTEXT
    ids = np.full(padded.sum(), END_ID)
    word = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(found))
    ids[word] = found
    places = np.repeat(first - (np.cumsum(sizes + 1) - (sizes + 1)), sizes + 1) + np.arange(len(found) + len(texts))
    return Tokens(ids, places, sizes + 1)


def batches(texts: list[str]) -> Iterator[tuple[int, int, Tokens]]:
    for start, end in byte_batches([len(t) for t in texts], BATCH_BYTES):
        yield start, end, tokenize(texts[start:end])


def feature_keys(tokens: Tokens) -> list[np.ndarray]:
    """One hash per feature kind and token."""
    one, two, three = (tokens.ids[tokens.places - k] for k in range(1, CONTEXT + 1))
    kinds = np.uint64(CELLS - 1)
    classes = ((one & kinds) << np.uint64(20)) | ((two & kinds) << np.uint64(10)) | (three & kinds)
    classes = classes // np.uint64(CLASSES) & np.uint64(0b11111_00000_11111_00000_11111)
    return [_mixed(one + np.uint64(1)), _mixed(one * MIX + two + np.uint64(2)), _mixed(two + np.uint64(3)), _mixed(classes + np.uint64(4))]


def weight_rows(keys: list[np.ndarray], n_rows: int, kind: np.ndarray | None = None) -> list[np.ndarray]:
    """Rows of the class table, or of the slot table if the ``kind`` (class) of each token is given; each class has its own rows there."""
    if kind is None:
        return [(k >> np.uint64(20)).astype(np.int64) % n_rows for k in keys]
    own = n_rows // CLASSES
    return [kind * own + (k >> np.uint64(20)).astype(np.int64) % own for k in keys]


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each row of ``values`` to its row of ``table``; both hold 32-bit floats, added two at a time as complex numbers."""
    width = values.shape[1] // 2
    places = (rows[:, None] * width + np.arange(width)).reshape(-1)
    np.add.at(table.view(np.complex64).reshape(-1), places, values.view(np.complex64).reshape(-1))


@dataclass
class Model:
    """Weights and log prior shares of classes and of slots within each class, and the log of the smoothed counts of each cell."""

    weights: np.ndarray  # 2 x rows x CLASSES
    class_prior: np.ndarray
    slot_prior: np.ndarray
    log_mass: np.ndarray

    @classmethod
    def of_counts(cls, mass: np.ndarray, n_rows: int) -> Model:
        by_class = mass.reshape(CLASSES, CLASSES)
        class_prior = np.log(by_class.sum(axis=1) / mass.sum())
        slot_prior = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        weights = np.zeros((2, n_rows, CLASSES), dtype=np.float32)
        return cls(weights, class_prior.astype(np.float32), slot_prior.astype(np.float32), np.log(mass))

    def levels(self, tokens: Tokens) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
        """For both softmaxes: rows of the features, logits without a bound, and the value that came."""
        cell = (tokens.ids[tokens.places] & np.uint64(CELLS - 1)).astype(np.int64)
        keys = feature_keys(tokens)
        for level, (kind, value) in enumerate([(None, cell // CLASSES), (cell // CLASSES, cell % CLASSES)]):
            rows = weight_rows(keys, self.weights.shape[1], kind)
            logits = np.take(self.weights[level], rows[0], axis=0)
            for r in rows[1:]:
                logits += np.take(self.weights[level], r, axis=0)
            logits += self.class_prior if kind is None else np.take(self.slot_prior, kind, axis=0)
            yield level, rows, logits, value

    def cell_scores(self, tokens: Tokens) -> np.ndarray:
        """Natural log probability of each token's class and slot."""
        total = np.zeros(len(tokens.places))
        for _, _, logits, value in self.levels(tokens):
            total += logits[np.arange(len(value)), value]
            total -= np.log(np.einsum("ij->i", np.exp(logits, out=logits)))
        return total

    def expect(self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray) -> None:
        """Adds the observed and expected counts of every weight."""
        for level, rows, logits, value in self.levels(tokens):
            chances = np.exp(logits, out=logits)
            chances /= np.einsum("ij->i", chances)[:, None]
            added = np.zeros_like(expected[level])
            for r in rows:
                np.add.at(observed[level].reshape(-1), r * CLASSES + value, np.float32(1))
                add_rows(added, r, chances)
            expected[level] += added

    def update(self, observed: np.ndarray, expected: np.ndarray, step: float) -> None:
        """One step along the gradient, scaled for each weight by the counts behind it."""
        self.weights += (step * (observed - expected) / (np.maximum(observed, expected) + 2)).astype(np.float32)


def observe(tokens: Tokens, observed: np.ndarray) -> None:
    """Adds the observed counts of every weight, without a model."""
    cell = (tokens.ids[tokens.places] & np.uint64(CELLS - 1)).astype(np.int64)
    keys = feature_keys(tokens)
    for level, (kind, value) in enumerate([(None, cell // CLASSES), (cell // CLASSES, cell % CLASSES)]):
        for r in weight_rows(keys, observed.shape[1], kind):
            np.add.at(observed[level].reshape(-1), r * CLASSES + value, np.float32(1))


def _summed_blocks(blocks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the tasks' counts, block by block of the table; each block is a few rows of bounded size, so it may go to the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch["block"], batch["values"], strict=True):
                held[block] = held.get(block, 0.0) + np.frombuffer(values, dtype=np.float32)
        for block, total in held.items():
            yield pd.DataFrame({"block": [block], "values": [total.astype(np.float32).tobytes()]})

    total = np.zeros(shape, dtype=np.float32).reshape(-1, BLOCK_ROWS * CLASSES)
    for row in blocks.repartition("block").mapInPandas(add, blocks.schema).toLocalIterator():
        total[row["block"]] = np.frombuffer(row["values"], dtype=np.float32)
    return total.reshape(shape)


def gradient_counts(docs: DataFrame, n_rows: int, model: Model | None = None) -> np.ndarray:
    """Observed counts of every weight over the texts of ``docs``, and with a ``model`` those it expects: (1 or 2) x 2 x rows x CLASSES."""
    shape = (2 if model else 1, 2, n_rows, CLASSES)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, counts, used = shared.value, np.zeros(shape, dtype=np.float32), False
        for frame in frames:
            for _, _, tokens in batches(frame["text"].tolist()):
                used = True
                model.expect(tokens, *counts) if model else observe(tokens, counts[0])
        if used:
            for block, values in enumerate(counts.reshape(-1, BLOCK_ROWS * CLASSES)):
                yield pd.DataFrame({"block": [block], "values": [values.tobytes()]})

    return _summed_blocks(docs.select("text").mapInPandas(count, "block int, values binary"), shape)


def in_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``chunk``: rows that one task reads in turn share it, until they exceed the bound of a chunk."""

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, held = TaskContext.get().partitionId() << 24, 0
        for frame in frames:
            for start, end in byte_batches([len(t) for t in frame["text"]], BATCH_BYTES):
                part = frame.iloc[start:end]
                size = int(part["text"].map(len).sum())
                if held and held + size > CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
                held += size
                yield part.assign(chunk=chunk)

    return docs.mapInPandas(deal, f"{', '.join(f'{c} {t}' for c, t in docs.dtypes)}, chunk long")


def chunk_words(docs: DataFrame) -> DataFrame:
    """Distinct words of each chunk and how often its training texts have them: columns chunk, word and n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            words, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            return words, np.bincount(place, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

        for frame in frames:
            for (chunk, training), texts in frame.groupby(["chunk", "training"])["text"]:
                parts = held.setdefault(chunk, [])
                for _, _, tokens in batches(texts.tolist()):
                    words, n = np.unique(tokens.ids[tokens.places], return_counts=True)
                    parts.append((words, n * int(training)))
                if len(parts) > 64:
                    held[chunk] = [merged(parts)]
        for chunk, parts in held.items():
            words, n = merged(parts)
            yield pd.DataFrame({"chunk": chunk, "word": words.view(np.int64), "n": n})

    return docs.select("chunk", "training", "text").mapInPandas(count, "chunk long, word long, n long")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` under a model of its ``training`` rows (a condition on its columns).

    Returns ``id_col``, ``training``, ``n_tokens`` (words and an end mark), ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (the smoothed word frequencies alone) and ``score`` (the model's). Words are cut at ASCII white space, and
    A-Z count as a-z. A null text is empty and scores its end mark. Rows with a null or repeated id keep their own results, repeated
    training rows count each time. Without training rows nothing is known and both scores are close. Other columns are ignored; an
    empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    texts = stored(in_chunks(rows), "chunked-texts")

    word = Window.partitionBy("word")
    counted = chunk_words(texts).select("chunk", "word", F.sum("n").over(word).alias("c"), F.min("chunk").over(word).alias("first"))
    lexicon = stored(counted.select("chunk", "word", "c", (F.col("chunk") == F.col("first")).alias("first")), "chunk-words")
    cell = F.col("word").bitwiseAND(CELLS - 1).cast("int").alias("cell")
    known = lexicon.where("first and c > 0")
    cells = known.groupBy(cell).agg(F.sum("c").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas()
    mass = np.ones(CELLS)
    mass[cells["cell"]] += cells["tokens"] + cells["words"]
    n_tokens, n_words = int(cells["tokens"].sum()), int(cells["words"].sum())

    n_rows = min(MAX_ROWS, max(BLOCK_ROWS, 1 << (n_tokens // WORDS_PER_ROW).bit_length()))
    model = Model.of_counts(mass, n_rows)
    learned = texts.where("training")
    observed = gradient_counts(learned, n_rows)[0]
    expected = np.empty_like(observed)
    expected[0] = observed[0].sum(axis=1, keepdims=True) * np.exp(model.class_prior)
    expected[1] = observed[1].sum(axis=1, keepdims=True) * np.repeat(np.exp(model.slot_prior), n_rows // CLASSES, axis=0)
    model.update(observed, expected, STEP)
    few = max(4, learned.rdd.getNumPartitions() // 8)
    for k in range(rounds - 1):
        part = learned.where(F.pmod(F.xxhash64("id", "text"), F.lit(rounds - 1)) == k).coalesce(few)
        model.update(*gradient_counts(part, n_rows, model), STEP)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.DataFrame, lexicon: pd.DataFrame) -> pd.DataFrame:
        model = shared.value
        lexicon = lexicon.assign(word=lexicon["word"].to_numpy().view(np.uint64)).sort_values("word")
        words, known = lexicon["word"].to_numpy(), lexicon["c"].to_numpy()
        frames = []
        for start, end, tokens in batches(texts["text"].tolist()):
            ids = tokens.ids[tokens.places]
            c = known[np.searchsorted(words, ids)]
            share = np.log(c + 1.0)
            inner = share - model.log_mass[(ids & np.uint64(CELLS - 1)).astype(np.int64)]
            first = np.cumsum(tokens.sizes) - tokens.sizes
            part = {
                "n_tokens": tokens.sizes,
                "n_known": np.add.reduceat((c > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(share - math.log(n_tokens + n_words + 1), first) / math.log(10),
                "score": np.add.reduceat(model.cell_scores(tokens) + inner, first) / math.log(10),
            }
            frames.append(texts.iloc[start:end][["id", "training"]].reset_index(drop=True).assign(**part))
        return pd.concat(frames).assign(train_tokens=n_tokens)

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.groupBy("chunk").cogroup(lexicon.select("chunk", "word", "c").groupBy("chunk")).applyInPandas(
        score, f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model that a seventh of them, chosen by checksum of the id, is held out of."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
