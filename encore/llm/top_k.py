"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks.  A block sorts its vectors by each dimension.  For a batch
of queries the sorted lists are read from both ends, deeper each time; vectors seen for
the first time are scored in full.  No unseen vector can score more than the sum over the
dimensions of the query's component times the value reached at the better end; a query
stops when its k-th best score exceeds that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK, BATCH = 8192, 4096, 256
FIRST_DEPTH, DEEPER = 32, 4
MISSING = -(2**62)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, shorter ones filled with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _largest_score(queries: np.ndarray, vectors: np.ndarray) -> int:
    """A bound on the size of any inner product."""
    largest = [int(np.abs(m).max(initial=0)) for m in (queries, vectors)]
    return largest[0] * largest[1] * max(1, queries.shape[1])


def _best_first(scores: np.ndarray, numbers: np.ndarray, k: int, bound: int) -> np.ndarray:
    """Places of each row's k largest scores in order, ties to smaller numbers."""
    bits = int(numbers.max(initial=0)).bit_length() + 1
    if bound << bits >= 2**61 or scores.shape[1] <= k:
        return np.lexsort((numbers, -scores), axis=1)[:, :k]
    order = (np.maximum(scores, -bound - 1) << bits) - numbers  # both in one number
    places = np.argpartition(order, -k, axis=1)[:, -k:]
    return np.take_along_axis(places, np.argsort(-np.take_along_axis(order, places, 1), axis=1), 1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Yields, for each batch of queries, its start, the numbers of their k best vectors and the scores.

    ``vectors`` are sorted by id, and equal scores go to smaller ids.  A vector with a
    query's own id is left out, so a query may get fewer; missing places hold -1.
    """
    n, largest = len(ids), _largest_score(queries, vectors)
    # The fastest number type in which every score is exact.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    order = np.argsort(vectors, axis=0, kind="stable")
    ordered = np.take_along_axis(vectors, order, axis=0).astype(np.float64)
    x = vectors.astype(kind)
    for at in range(0, len(queries), BATCH):
        q, own = queries[at : at + BATCH], query_ids[at : at + BATCH]
        best, scores = np.full((len(q), k), -1, np.int64), np.full((len(q), k), MISSING, np.int64)
        going, unseen, depth = np.arange(len(q)), np.ones(n, bool), FIRST_DEPTH
        while len(going):
            new = unseen.copy()
            if 2 * depth < n:
                new[:] = False
                new[order[:depth]] = new[order[n - depth :]] = True
                new &= unseen
            new = np.flatnonzero(new)
            unseen[new] = False
            found = (q[going].astype(kind) @ x[new].T).astype(np.int64)
            found[own[going][:, None] == ids[new]] = MISSING
            all_scores = np.concatenate([scores[going], found], axis=1)
            numbers = np.concatenate([best[going], np.broadcast_to(new, found.shape)], axis=1)
            places = _best_first(all_scores, numbers, k, largest)
            scores[going], best[going] = np.take_along_axis(all_scores, places, 1), np.take_along_axis(numbers, places, 1)
            if not unseen.any():
                break
            bound = np.maximum(q[going], 0) @ ordered[n - 1 - depth] + np.minimum(q[going], 0) @ ordered[depth]
            # An equal score may belong to an unseen vector with a smaller id.
            going = going[scores[going, k - 1] <= bound + 1e-12 * np.abs(bound)]
            depth *= DEEPER
        best[scores <= -largest - 1] = -1
        yield at, best, scores


def top_k(vectors: DataFrame, key: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    ``vector`` is an array of integers; rows where it is null take no part, and shorter
    arrays count as filled up with zeros.  ``is_query`` marks the rows searched for among
    all rows.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go to
    the smaller id.  Of rows that repeat an id, the largest vector takes part.
    """
    schema = "query_id long, vec_id long, score long"
    rows = (
        vectors.select(F.col(key).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("id is not null and vector is not null")
        .groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    )
    count = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks = -(-count["n"] // VECTORS_PER_BLOCK) or 1
    query_blocks = -(-count["asking"] // QUERIES_PER_BLOCK) or 1
    dealt = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = [
        rows.where("asks").select(dealt(query_blocks, 1).alias("query_block"), every(blocks).alias("block"), "id", "vector"),
        rows.select(every(query_blocks).alias("query_block"), dealt(blocks, 2).alias("block"), "id", "vector"),
    ]

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asking) or not len(stored):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        stored = stored.sort_by("id")
        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (asking, stored))
        query_ids, ids = asking["id"].to_numpy(), stored["id"].to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for at, best, scores in best_in_block(query_ids, _matrix(asking["vector"], width), ids, _matrix(stored["vector"], width), k):
            q, place = np.nonzero(best >= 0)
            out.append((query_ids[at + q], ids[best[q, place]], scores[q, place]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    keys = ["query_block", "block"]
    found = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
