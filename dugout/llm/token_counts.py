"""Token counts of whole texts with a byte-level BPE tokenizer, without keeping the tokens.

A text may be cut before any space that follows a visible character: the tokenizer's own
split pattern always breaks there, so counts of the parts add up to the count of the text.
Every text is cut at these safe boundaries, each distinct part of a batch is encoded once in
one call, and only lengths are kept. Batches hold a bounded number of bytes, so one batch with
very long documents is no heavier than any other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import byte_batches, table

SAFE_BOUNDARY = re.compile(r"(?<=[!-~À-ɏ])(?= )")
BATCH_BYTES = 4 << 20
KNOWN_PARTS = 500_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Returns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's JSON format, read on the
    driver and sent to the tasks. Its special strings inside a text count as the library counts them by default;
    nothing is added, cut or padded. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows
    are counted each, and other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        known: dict[str, int] = {}
        for batch in batches:
            sizes = pa.compute.binary_length(batch["text"]).to_pylist()
            counts: list[int] = []
            for start, end in byte_batches(sizes, batch_bytes):
                texts = [SAFE_BOUNDARY.split(t) for t in batch["text"].slice(start, end - start).to_pylist()]
                if len(known) > KNOWN_PARTS:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                counts += [sum(map(known.__getitem__, parts)) for parts in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
