"""Exact search for the k vectors with the highest inner product, in three phases.

The dimensions are dealt into slices, and each slice gives every vector a local score; the inner
product is their sum.

1. Every block of vectors lists its highest local scores of each slice. The k-th best full score
   among the vectors on these lists is a cutoff that no result can fall below.
2. The cutoff is sent out with the queries. A vector that reaches it must reach the cutoff
   divided by the number of slices in at least one slice; only such vectors are collected.
3. Their remaining local scores are added, which gives exact scores, and the k best stay.

Queries and vectors meet in blocks, as matrices, so no row is emitted for a pair unless it may be
among the k best of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.shared import keep
from tillroll.llm.vectors import matrix, usable

SLICES = 4
VECTOR_BLOCK = 8192
QUERY_BLOCK = 512
#: Sums of products stay exact in floating point below this.
EXACT = float(1 << 53)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Rows of many vectors each: ids, whole-numbered vectors and, if given, cutoffs."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            part = batch.slice(low, rows)
            numbers = np.floor(scale * matrix(part.column(1)))
            cut = part.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.tobytes()], pa.binary()) for a in (part.column(0).to_numpy(), numbers, cut)],
                names=["ids", "numbers", "cut"],
            )


def _local_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    width = -(-vectors.shape[1] // SLICES)
    if vectors.size and queries.size and np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] >= EXACT:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    return [queries[:, i : i + width] @ vectors[:, i : i + width].T for i in range(0, vectors.shape[1], width)]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, smaller ids first among equal ones."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _search(batches: Iterator[pa.RecordBatch], k: int, collect: bool) -> Iterator[pa.RecordBatch]:
    """Phase 1, or phases 2 and 3 if ``collect``: (query, vector, score) rows of each block pair."""
    for batch in batches:
        for vid, vectors, qid, queries, cut in zip(*(batch.column(i).to_pylist() for i in range(5))):
            vid, qid, cut = (np.frombuffer(b, np.int64) for b in (vid, qid, cut))
            vectors, queries = (np.frombuffer(b).reshape(len(i), -1) for b, i in ((vectors, vid), (queries, qid)))
            local = _local_scores(queries, vectors)
            out = []
            for q in range(len(qid)):
                if collect:
                    reach = local[0][q] * len(local) >= cut[q]
                    for scores in local[1:]:
                        reach |= scores[q] * len(local) >= cut[q]
                    at = np.flatnonzero(reach & (vid != qid[q]))
                else:
                    at = np.unique(np.concatenate([np.argpartition(s[q], -k - 1)[-k - 1 :] if len(vid) > k + 1 else np.arange(len(vid)) for s in local]))
                    at = at[vid[at] != qid[q]]
                score = sum(s[q][at] for s in local)
                if collect:
                    at, score = at[score >= cut[q]], score[score >= cut[q]]
                best = _best(score, vid[at], k)
                out.append((np.full(len(best), qid[q]), vid[at[best]], score[best].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def top_products(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
    k: int = 10, scale: int = 1024, size: int = 64,
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query vector.

    Components count as floor(``scale`` * x). Queries are the rows of ``vectors`` for which
    ``is_query`` holds; every row but the query itself is a candidate, repeated vectors included.
    Returns (query_id, rank, vec_id, score), ranks from 1, equal scores by smaller vec_id; all
    candidates if there are fewer than ``k``. Rows whose id or vector is null, or whose vector has
    another length than ``size`` or a null or non-finite component, take no part. Rows with an
    equal id count as one vector, the smallest.
    """
    schema = "ids binary, numbers binary, cut binary"
    lowest = F.lit(-(1 << 62)).cast("long")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"), size))
    rows = keep(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors").withColumn("cut", lowest)
    blocks = rows.select("id", "vector", "cut").mapInArrow(lambda it: _blocks(it, scale, VECTOR_BLOCK), schema).select("ids", "numbers")
    asked = rows.where("asks").select("id", "vector", "cut")

    def meet(queries: DataFrame, collect: bool) -> DataFrame:
        queries = queries.mapInArrow(lambda it: _blocks(it, scale, QUERY_BLOCK), schema)
        pairs = blocks.crossJoin(queries.toDF("query_ids", "query_numbers", "cut"))
        return pairs.mapInArrow(lambda it: _search(it, k, collect), "query_id long, vec_id long, score long")

    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    cutoffs = ranked(meet(asked, False)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reach"))
    cutoffs = keep(cutoffs, "cutoffs")
    sent = asked.join(cutoffs, "id", "left").select("id", "vector", F.coalesce("reach", "cut").alias("cut"))
    return ranked(meet(sent, True)).select("query_id", "rank", "vec_id", "score")
