"""Pipeline from raw documents to encoded training text.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written before the next stage reads it, so a
stage never runs twice and a lost executor costs little. All stages but the last return the columns of ``docs``; whatever
other columns ``docs`` has stay too. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import table
from dugout.llm.language import UNDETERMINED, held_out, language_of, train_language_model
from dugout.llm.mixing import mix_sources
from dugout.llm.pieces import encode_pieces, model_path
from dugout.llm.secrets import redact, scan_secrets
from dugout.llm.simhash import simhash_groups


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, labelled with it; null texts and texts without letters go."""
    model = train_language_model(docs.where(~held_out()))
    found = docs.withColumn("_found", language_of(spark, model, F.col("text")))
    return found.where(F.col("_found.lang_pred") != UNDETERMINED).withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id; rows of one id stay or go together."""
    surplus = simhash_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a mark; widely copied examples stay.

    Spans follow from the text, so they are joined back by its hash: ids may be missing or repeated.
    """
    keyed = docs.withColumn("_text", F.sha2("text", 256))
    live = scan_secrets(keyed, "_text").where(F.exists("spans", lambda s: s["live"])).dropDuplicates(["_text"])
    marked = keyed.join(live.select("_text", F.col("spans").alias("_spans")), "_text", "left")
    text = F.when(F.col("_spans").isNotNull(), redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return marked.withColumn("text", text).withColumn("n_chars", n_chars).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: a document taken twice is two rows.

    Rows are numbered and stored first, so that each gets its own copies: ids may be missing or repeated.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    copies = mix_sources(numbered, row_col="_row").where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ids of their pieces, and whether those decode to the very text."""
    coded = encode_pieces(docs, model_path(), decoded="decoded")
    return coded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("language ID", identified),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("source mix", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
