"""Exact top-k search by inner product, scoring every candidate for every query.

Scores are accumulated term by term: the postings of one component (its candidates and their
weights) are multiplied by the queries' weights for it and added to dense rows of scores, one
row for each query. Every task keeps its best candidates; the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.llm.storage import stored

#: Queries that go to the executors together, and candidates scored at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192


def _leading(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the entries of each row those with the ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[first], scores[first]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and score of the ``k`` highest scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
        row, at = np.nonzero(scores >= least[:, None])
    else:
        row, at = np.nonzero(np.ones(scores.shape, bool))
    return _leading(row, ids[at], scores[row, at].astype(np.int64), k)


def scatter_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, accumulated over the postings of one component after another."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if most < 2**31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    for weights, column in zip(queries.T.astype(kind), candidates.T.astype(kind)):
        asking, posted = np.flatnonzero(weights), np.flatnonzero(column)
        everywhere = 2 * len(posted) > len(column)
        values = column if everywhere else column[posted]
        for row in asking.tolist():
            if everywhere:
                scores[row] += weights[row] * values
            else:
                scores[row, posted] += weights[row] * values
    return scores


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other rows.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers of one length; rows
    with a null id or vector must have been left out. A row is no candidate for a query of the
    same id. Ties go to the smaller id; fewer candidates than ``k`` are all returned, and a
    repeated row counts once for each time it is there. Empty tables give an empty result.
    Queries go out in blocks of bounded size; each block meets all candidates.
    """
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")) for t in (vectors, queries))
    parts = 1 + queries.count() // QUERY_BLOCK
    found = []
    for number in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == number).toArrow().sort_by("vec_id")
        if not len(rows):
            continue
        ids, size = rows["vec_id"].to_numpy(), len(rows["vector"][0])
        block = vectors.sparkSession.sparkContext.broadcast((ids, _vectors(rows["vector"].combine_chunks(), size)))

        def search(batches: Iterator[pa.RecordBatch], block=block, size=size) -> Iterator[pa.RecordBatch]:
            query_ids, weights = block.value
            held = (np.zeros(0, np.int64),) * 3
            for batch in batches:
                found = [held]
                for at in range(0, len(batch), CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    own = part["vec_id"].to_numpy()
                    order = np.argsort(own, kind="stable")
                    own, values = own[order], _vectors(part["vector"], size)[order]
                    for first in range(0, len(weights), 256):
                        asked = query_ids[first : first + 256]
                        # One more than k, as the query itself may be among them; repeats of its id are taken out first.
                        scores = scatter_scores(weights[first : first + 256], values)
                        itself = np.isin(own, asked)
                        if itself.any():
                            row, place = np.nonzero(asked[:, None] == own[None, itself])
                            scores[row, np.flatnonzero(itself)[place]] = np.iinfo(scores.dtype).min
                        row, vec_id, score = _best(scores, own, k)
                        real = vec_id != asked[row]
                        found.append((first + row[real], vec_id[real], score[real]))
                held = _leading(*map(np.concatenate, zip(*found)), k)
            yield pa.record_batch([pa.array(query_ids[held[0]]), pa.array(held[1]), pa.array(held[2])], names=["query_id", "vec_id", "score"])

        found.append(stored(vectors.mapInArrow(search, "query_id long, vec_id long, score long")))
    if not found:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score")).limit(0)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Every usable vector with each component x as ``floor(scale * x)``."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product in fixed-point arithmetic."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
