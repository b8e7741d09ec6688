"""The pipeline's stages on odd rows and empty tables."""

from collections import Counter

import corpus_pipeline
from dugout.config import stored
from dugout.llm.mixing import mix_sources
from tests.llm.rows import ODD, documents, words


def test_stages_keep_columns_and_clean_documents(spark):
    """The credential is made up for this test."""
    docs = documents(spark, [*ODD, "password = Zx81kQ0pLm42vBn7 and more"])
    # One document repeats another's id, one has no id at all.
    docs = docs.union(docs.where("doc_id = 10")).union(docs.where("doc_id = 3").selectExpr("null", *docs.columns[1:]))
    left = []
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0
        columns = docs.columns
        docs = stored(stage(spark, docs, ""), "stage")
        left.append({r["doc_id"] for r in docs.collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert left[0] == {None, 3, 4, 5, 6, 7, 8, 10, 11} and left[1] == left[2] == {None, 3, 4, 5, 7, 10, 11}
    assert left[3] == left[4] <= left[2]
    assert docs.where("not exact").count() == 0
    texts = {r["text"] for r in docs.where("doc_id = 11").collect()}
    assert texts <= {"password = [secret] and more"}


def test_rows_without_or_with_repeated_ids_are_kept_and_cleaned(spark):
    """Texts of different lengths, each with a credential made up for this test."""
    texts = [f"{words(20 + k, k)} token: Zx81kQ0pLm42v{k:03}" for k in range(12)]
    docs = documents(spark, texts).selectExpr("if(doc_id < 6, null, 7) doc_id", "text", "source", "lang", "n_chars")
    clean = stored(corpus_pipeline.without_secrets(spark, docs, ""), "clean")
    expected = {f"{words(20 + k, k)} token: [secret]" for k in range(12)}
    assert clean.count() == 12 and {r["text"] for r in clean.collect()} == expected
    copies = {r["size"]: r["copies"] for r in mix_sources(clean).collect() if r["copies"]}
    taken = corpus_pipeline.mixed(spark, clean, "").collect()
    assert Counter(len(r["text"].split()) for r in taken) == copies
    assert None in {r["doc_id"] for r in taken}
