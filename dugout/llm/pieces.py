"""SentencePiece encoding and decoding by a Viterbi search shared between words.

White space becomes a mark, and a text is cut into marked words (marks followed by visible characters); no piece of
the vocabulary runs over a word's end, so words are encoded on their own and each distinct one only once. Sorted
distinct words are the depth-first order of their trie: a word keeps the forward states of the prefix it shares with the
one before and computes only the rest.

A forward state describes the best segmentation of a prefix by its last piece. For a unigram model the best has the
highest sum of piece scores. For a BPE model it is the one that merging would leave, and it is found the same way:
a piece can follow another exactly if merging the two side by side leaves both as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import byte_batches, table

MARK = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 2 << 20
KNOWN_WORDS = 300_000
KNOWN_CHARS = 8 << 20
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """What is encoded on its own: marks and the letters or the other characters after them, if no piece joins the two kinds.

    A few characters that count as letters stand in pieces with others, such as a raised 2; those are taken for others.
    """
    pattern, odd = MARKED_WORD, ""
    for _ in range(2):
        split = re.compile(f"{MARK}*(?:[^\\W\\d_{odd}]+|(?:[^\\w{MARK}]|[\\d_{odd}])+)|{MARK}+")
        mixed = [p for p in pieces if not split.fullmatch(p)]
        if not mixed:
            return split
        odd = "".join(sorted({re.escape(c) for p in mixed for c in p if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
    return pattern


class PieceEncoder:
    """Encodes and decodes with a SentencePiece model that keeps text as it is (identity normaliser)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model changes its input before encoding; only identity normalisers are supported")
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.bpe = proto.trainer_spec.model_type == BPE
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.scores = {p.piece: p.score for p in proto.pieces if p.piece in self.ids}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.unknown_score = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.endings = {p[k:] for p in self.ids for k in range(len(p))}
        self.word = word_pattern(self.ids)
        self.whole_texts = any(MARK in p.lstrip(MARK) for p in self.ids)
        values = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.values = [values.get(i, b"" if i != self.unknown_id else " ⁇ ".encode()) for i in range(len(proto.pieces))]
        self.codes = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.unknown = np.int32(self.unknown_id).tobytes()
        self.follows = lru_cache(maxsize=1 << 17)(self._follows)
        self.edges = lru_cache(maxsize=None)(self._edges)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def merge(self, word: str, stop: str | None = None) -> list[str]:
        """Merge neighbours into the piece of the highest score, leftmost first, until none can be merged or ``stop`` is next."""
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        options = [(-self.scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
        heapify(options)
        while options:
            _, i, joined = heappop(options)
            j = after[i]
            # Merged parts are left empty; options that name one, or a part that has grown since, are out of date.
            if not parts[i] or j == len(parts) or parts[i] + parts[j] != joined:
                continue
            if joined == stop:
                break
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and parts[left] + parts[right] in self.ids:
                    pair = parts[left] + parts[right]
                    heappush(options, (-self.scores[pair], left, pair))
        return [p for p in parts if p]

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the right and at the left edge of ``piece`` while it is merged, from the whole down to a character.

        Each part comes with the score of the merge that takes it up (minus infinity for the whole piece).
        """
        right, left = [(piece, -np.inf)], [(piece, -np.inf)]
        if len(piece) > 1:
            a, b = self.merge(piece, stop=piece)
            right += [(b, self.scores[piece]), *self.edges(b)[0][1:]]
            left += [(a, self.scores[piece]), *self.edges(a)[1][1:]]
        return right, left

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` leaves both whole: no pair of parts that meet may merge before they are taken up."""
        for a, taken_a in self.edges(left)[0]:
            for b, taken_b in self.edges(right)[1]:
                score = self.scores.get(a + b)
                if score is not None and score > taken_a and score >= taken_b:
                    return False
        return True

    def _grow_scored(self, word: str, states: list[tuple[float, str]], shared: int) -> None:
        """Add the states of ``word`` beyond its first ``shared`` characters: best score, and the last piece that gives it."""
        scores, endings, unknown = self.scores, self.endings, self.unknown_score
        for end in range(shared + 1, len(word) + 1):
            start, best = end - 1, (-np.inf, "")
            piece = word[start]
            while piece in endings or start == end - 1:
                if piece in scores or start == end - 1:
                    best = max(best, (states[start][0] + scores.get(piece, unknown), piece))
                start -= 1
                if start < 0:
                    break
                piece = word[start:end]
            states.append(best)

    def _grow_merged(self, word: str, states: list[str], shared: int) -> None:
        """Add the states of ``word`` beyond its first ``shared`` characters: the last piece that merging leaves of each prefix.

        Candidates are the pieces that end there, shortest first; the first that may follow the piece before it is the one.
        """
        ids, follows, last = self.ids, self.follows, states[-1]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            piece = word[start]
            if start and not follows(last, piece):
                start -= 1
                piece = word[start:end]
                while piece not in ids or start and not follows(states[start], piece):
                    start -= 1
                    piece = word[start:end]
            last = piece
            states.append(piece)

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Piece ids (int32) of each distinct marked word, walking their trie depth first.

        Pieces are read back from a word's last state to its first, so memory grows with the length of a word.
        """
        found, last, codes = {}, "", self.codes
        states: list = [""] if self.bpe else [(0.0, "")]
        for word in sorted(words):
            if self.bpe and word.startswith(MARK * 2):
                found[word] = self._piece_ids(self.merge(word))
                continue
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            last, end, pieces = word, len(word), []
            if self.bpe:
                self._grow_merged(word, states, shared)
                while end:
                    pieces.append(states[end])
                    end -= len(states[end])
            else:
                self._grow_scored(word, states, shared)
                while end:
                    pieces.append(states[end][1])
                    end -= len(pieces[-1])
            pieces.reverse()
            try:
                found[word] = b"".join([codes[p] for p in pieces])
            except KeyError:
                found[word] = self._piece_ids(pieces)
        return found

    def _piece_ids(self, pieces: list[str]) -> bytes:
        """Ids of pieces that may be characters the vocabulary lacks: their bytes, or one unknown id for a row of them."""
        codes: list[bytes] = []
        for piece in pieces:
            code = self.codes.get(piece)
            if code is not None:
                codes.append(code)
            elif self.byte_ids:
                codes.append(np.array([self.byte_ids[b] for b in piece.encode("utf-8", "replace")], dtype=np.int32).tobytes())
            elif not codes or codes[-1] != self.unknown:
                codes.append(self.unknown)
        return b"".join(codes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts; words are remembered from call to call, up to a bound."""
        split = [self.words(t) for t in texts]
        if len(self.known) > KNOWN_WORDS or self.known_chars > KNOWN_CHARS:
            self.known.clear()
            self.known_chars = 0
        new = set().union(*split).difference(self.known)
        self.known_chars += sum(map(len, new))
        self.known.update(self.encode_words(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def words(self, text: str) -> list[str]:
        marked = (MARK if self.dummy_prefix and text else "") + text.replace(" ", MARK)
        return [marked] * bool(marked) if self.whole_texts else self.word.findall(marked)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; the mark that encoding put in front is taken off again."""
        text = b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so tasks after the first find its words known."""
    return PieceEncoder(model)


def _shared_model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text", out: str = "piece_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with ``out``: the ids of each whole text's pieces, as the library gives them without begin and end marks.

    With ``decoded``, a column of that name holds the text the ids decode to. ``model_file`` is read on the driver and sent to
    the tasks. A null or empty text has no pieces. Existing columns of these names are replaced; all others stay.
    """
    model = _shared_model(docs, model_file)

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model.value)
        for batch in texts:
            values = batch.fillna("").tolist()
            for start, end in byte_batches([len(t) for t in values], BATCH_BYTES):
                columns = {"ids": encoder.encode(values[start:end])}
                if decoded:
                    columns["decoded"] = [encoder.decode(ids.tolist()) for ids in columns["ids"]]
                yield pd.DataFrame(columns)

    kind = "ids array<int>" + ", decoded string" * bool(decoded)
    coded = docs.withColumn("_coded", F.pandas_udf(encode, kind)(F.col(text_col)))
    columns = {out: F.col("_coded.ids")} | ({decoded: F.col("_coded.decoded")} if decoded else {})
    return coded.withColumns(columns).drop("_coded")


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with ``out``: the text of each row's piece ids, empty for null or no ids; other columns stay."""
    model = _shared_model(encoded, model_file)

    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model.value)
        for batch in ids:
            yield pd.Series([encoder.decode(x.tolist()) if x is not None else "" for x in batch], dtype=object)

    return encoded.withColumn(out, F.pandas_udf(decode, "string")(F.col(ids_col)))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, model_path(tokenizer_dir), decoded="decoded")
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
