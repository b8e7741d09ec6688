"""Exact top-k search by inner product: every query is scored with every vector, in two passes.

The dimensions are cut into ``LISTS`` lists, each of which gives a partial score; the score is their sum.

1. Every block of vectors gives, for each query, the best of the entries that lead one of its lists. The k-th best of
   these over all blocks is a cutoff that the true k-th best cannot fall below.
2. The cutoff goes to all blocks with its query, and what reaches it is ranked.

Both passes compute the scores of all pairs; the cutoff bounds what leaves a block, not the arithmetic.
Queries and vectors meet in blocks of bounded size, never row by row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.config import stored
from dugout.llm.common import table

LISTS = 4
VECTOR_BLOCK = 4096
QUERY_BLOCK = 512
EXACT_IN_DOUBLE = 2.0**53


def quantised(vector: Column, scale: float) -> Column:
    """Each component x as floor(scale * x); null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, name: str, n_blocks: int, dims: int, kind: str) -> DataFrame:
    """``rows`` (id, vector, cutoff) packed into blocks by a hash of the id: columns ``name``, ids, data, cutoffs."""
    id_type = rows.schema["id"].dataType.simpleString()

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.assign(order=[tuple(v) for v in block["vector"]]).sort_values(["id", "order"]).drop_duplicates("id")
        data = np.zeros((len(block), dims), dtype=kind)
        for i, vector in enumerate(block["vector"]):
            data[i, : len(vector)] = vector
        columns = {"ids": [block["id"].tolist()], "data": [data.tobytes()], "cutoffs": [block["cutoff"].tolist()]}
        return pd.DataFrame({name: [key[0]]} | columns)

    keyed = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    return keyed.groupBy(name).applyInPandas(pack, f"{name} int, ids array<{id_type}>, data binary, cutoffs array<double>")


def _best(scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest wanted scores of each row, ties to the smaller id."""
    row, col = np.nonzero(wanted)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[place < k]


def _search(pairs: DataFrame, k: int, dims: int, kind: str, work: str, first_phase: bool) -> DataFrame:
    """The best entries (query_id, id, score) of every pair of a query block and a vector block."""
    id_type = pairs.schema["ids"].dataType.elementType.simpleString()
    shares = np.array_split(np.arange(dims), min(LISTS, dims))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                queries = np.frombuffer(pair.query_data, dtype=kind).reshape(-1, dims).astype(work)
                vectors = np.frombuffer(pair.data, dtype=kind).reshape(-1, dims).astype(work)
                query_ids, ids = np.asarray(pair.query_ids), np.asarray(pair.ids)
                other = query_ids[:, None] != ids[None, :]
                lists = [queries[:, s] @ vectors[:, s].T for s in shares]
                scores = sum(lists)
                if first_phase:
                    wanted = np.zeros(scores.shape, dtype=bool)
                    held = min(k + 1, len(ids))
                    for partial in lists:
                        np.put_along_axis(wanted, np.argpartition(-partial, held - 1, axis=1)[:, :held], True, axis=1)
                else:
                    cutoff = np.nextafter(np.asarray(pair.query_cutoffs, dtype=float), -np.inf)[:, None]
                    wanted = np.logical_or.reduce([partial * len(shares) >= cutoff for partial in lists]) & (scores >= cutoff)
                row, col = _best(scores, wanted & other, ids, k)
                yield pd.DataFrame({"query_id": query_ids[row], "id": ids[col], "score": scores[row, col].astype(np.int64)})

    return pairs.mapInPandas(search, f"query_id {id_type}, id {id_type}, score long")


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64.0,
) -> DataFrame:
    """The ``k`` vectors of the highest integer inner product with each query, other than itself.

    ``is_query`` picks the queries among the rows of ``vectors``. Returns query_id, rank (from 1), ``id_col`` and score; equal
    scores go to the smaller id, and a query with fewer than ``k`` others gets all of them. Components become floor(scale * x).
    Vectors that are null or hold a null or non-finite component take no part. Shorter vectors count as padded with
    zeros; of rows that repeat an id the smallest vector counts. Other columns are ignored.
    """
    rows = stored(
        vectors.select(F.col(id_col).alias("id"), quantised(F.col(vector_col), scale).alias("vector"), is_query.alias("is_query")).where(
            "id is not null and vector is not null"
        ),
        "vectors",
    )
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    n, n_queries, dims, top = rows.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1)), F.max(F.size("vector")), largest
    ).first()
    dims, top = max(dims or 1, 1), top or 0
    kind = next((t for t in ("int8", "int16", "int32") if top <= np.iinfo(t).max), "int64")
    work = "float64" if float(top) ** 2 * dims < EXACT_IN_DOUBLE else "int64"
    n_vector_blocks, n_query_blocks = max(1, math.ceil(n / VECTOR_BLOCK)), max(1, math.ceil(n_queries / QUERY_BLOCK))
    n_pairs = n_vector_blocks * n_query_blocks

    lowest = F.lit(float("-inf"))
    candidates = rows.select("id", "vector", lowest.alias("cutoff"))
    blocks = stored(_blocks(candidates, "vector_block", n_vector_blocks, dims, kind), "vector-blocks")
    queries = rows.where("is_query").select("id", "vector")

    def paired(cutoffs: Column, asked: DataFrame) -> DataFrame:
        packed = _blocks(asked.select("id", "vector", cutoffs.alias("cutoff")), "query_block", n_query_blocks, dims, kind)
        left = blocks.drop("cutoffs").withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
        right = packed.select(
            "query_block",
            F.col("ids").alias("query_ids"),
            F.col("data").alias("query_data"),
            F.col("cutoffs").alias("query_cutoffs"),
            F.explode(F.sequence(F.lit(0), F.lit(n_vector_blocks - 1))).alias("vector_block"),
        )
        keys = ["query_block", "vector_block"]
        return left.repartition(n_pairs, *keys).join(right.repartition(n_pairs, *keys), keys)

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    gathered = _search(paired(lowest, queries), k, dims, kind, work, first_phase=True).withColumn("rank", ranked)
    cutoffs = gathered.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reached"))
    asked = queries.join(cutoffs, "id", "left")
    entries = _search(paired(F.coalesce("reached", lowest), asked), k, dims, kind, work, first_phase=False)
    return entries.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
