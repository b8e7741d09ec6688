"""Token counts, SentencePiece, language and fingerprints against the libraries or plain Python."""

import os
import tracemalloc

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from dugout.llm import fingerprints, language, pieces, token_counts
from tests.llm.rows import ODD, documents, words


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


SPACED = ["a  b", " a\n  b\n", "it's  John's \t x", "x <|endoftext|> y", "<|endoftext|>", "a " * 50, "a b", "１ ２"]


def test_token_counts_match_library(spark, tokenizer_file):
    texts = [*ODD, *SPACED]
    found = token_counts.count_tokens(documents(spark, texts), tokenizer_file, batch_bytes=500).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_file)
    assert [r["n_tokens"] for r in found] == [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r["n_bytes"] for r in found] == [len((t or "").encode()) for t in texts]
    assert token_counts.count_tokens(documents(spark, []), tokenizer_file).count() == 0


def test_pieces_match_library_and_round_trip(spark):
    texts = [*ODD, *SPACED, *[" " * k + "the" for k in range(12)], "the" * 40, "<s> </s> <unk>"]
    model = pieces.model_path()
    coded = pieces.encode_pieces(documents(spark, texts), model, decoded="decoded")
    assert {"id", "row", "size", "piece_ids", "decoded"} <= set(coded.columns)
    rows = pieces.decode_pieces(coded, model, out="again").orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row, text in zip(rows, texts, strict=True):
        assert row["piece_ids"] == library.encode(text or "")
        assert row["decoded"] == row["again"] == (text or "")


@pytest.mark.parametrize("start", ["", "    "])
def test_long_texts_without_spaces_need_little_memory(start):
    """Made-up prose of 100,000 characters, in part of characters that the vocabulary lacks, with and without an indent."""
    text = start + "".join(words(9, k).replace(" ", "") + "漢字𠀀かな" for k in range(3000))[:100_000]
    assert len(text) >= 100_000
    with open(pieces.model_path(), "rb") as f:
        model = f.read()
    encoder = pieces.PieceEncoder(model)
    tracemalloc.start()
    try:
        found = encoder.encode([text])[0]
        assert tracemalloc.get_traced_memory()[1] < 200 << 20
    finally:
        tracemalloc.stop()
    assert found.tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)
    assert encoder.decode(found.tolist()) == text


def test_unigram_pieces_match_library():
    """A made-up vocabulary of a few scored pieces."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for piece, score, kind in [
        ("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL), ("▁", -3.1, kinds.NORMAL),
        ("a", -2.3, kinds.NORMAL), ("b", -2.7, kinds.NORMAL), ("ab", -3.9, kinds.NORMAL), ("▁a", -2.9, kinds.NORMAL),
        ("ba", -3.3, kinds.NORMAL), ("▁aba", -5.2, kinds.NORMAL), ("bab", -6.0, kinds.NORMAL),
    ]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = pieces.UNIGRAM
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", "a", "abab", "aba bab", "ab?!ba", "babab  abba", "?? a?", "abbabababab"]
    assert [x.tolist() for x in pieces.PieceEncoder(model).encode(texts)] == library.encode(texts)


def test_language_of_held_out_texts(spark):
    """Two made-up languages of different letters."""
    texts = [words(30, seed) if seed % 2 else words(30, seed).translate(str.maketrans("wx", "éñ")) for seed in range(60)]
    docs = documents(spark, texts, langs=("aa", "bb"))
    model = language.train_language_model(docs.where(~language.held_out()))
    assert model.languages == ("aa", "bb")
    found = language.identify_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert found.count() > 5 and found.where("lang_pred != lang").count() == 0


def test_language_of_odd_texts(spark):
    docs = documents(spark, [*ODD, "123 456", "²"])
    rows = language.identify_language(docs, language.train_language_model(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["und", "und", "und", *["en"] * 6, "und", "en", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    empty = language.train_language_model(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify_language(docs, empty).collect()} == {"und"}


def test_fingerprints_of_edited_texts(spark):
    texts = [*ODD, words(200, 3), words(200, 4)]
    rows = fingerprints.edited_fingerprints(documents(spark, texts)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, plain, strict=True)):
        cut = len(text) // 2
        assert row["edited"] == text[: len(text) - cut] + plain[(i + 1) % len(plain)][:cut]
        assert row["n_chars"] == len(text)
        assert row["next_anchors"] == rows[(i + 1) % len(plain)]["anchors"]
    assert rows[7]["anchors"] == rows[8]["anchors"] != []
    assert rows[0]["anchors"] == rows[2]["anchors"] == []
    shared = set(rows[-1]["anchors"]) & set(rows[-1]["edited_anchors"])
    assert len(shared) > 0.3 * len(set(rows[-1]["anchors"])) and not set(rows[-1]["anchors"]) & set(rows[-2]["anchors"])


def test_anchors_do_not_depend_on_context(spark):
    passage = words(60, 9)
    docs = documents(spark, [passage, words(11, 1) + " " + passage + " " + words(17, 2)])
    alone, inside = [r["a"] for r in docs.orderBy("doc_id").select(fingerprints.anchors(F.col("text")).alias("a")).collect()]
    assert any(inside[k : k + len(alone)] == alone for k in range(len(inside)))


def test_short_texts_have_anchors_of_their_own(spark):
    """Texts of 1 to 15 pieces, 20 of each length that have no word in common."""
    docs = documents(spark, [words(n, seed) for n in range(1, 16) for seed in range(20)]).orderBy("doc_id")
    found = [tuple(r["a"]) for r in docs.select(fingerprints.anchors(F.col("text")).alias("a")).collect()]
    assert all(found)
    assert all(len(set(found[k : k + 20])) == 20 for k in range(0, len(found), 20))


def test_order_of_few_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "five"), (5, "again"), (9, "nine"), (None, "none")], "doc_id long, text string")
    for range_rows in (1, 100):
        rows = fingerprints.edited_fingerprints(docs, range_rows=range_rows).collect()
        assert sorted(r["edited"] for r in rows) == ["agafi", "fini", "niag", "noag"]
    assert fingerprints.edited_fingerprints(docs.where("false")).count() == 0
