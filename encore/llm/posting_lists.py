"""Approximate nearest neighbours by inner product, over balanced posting lists.

A bounded sample of the vectors fixes the centroids of the lists, balanced by a charge on
large ones.  Every vector is stored in the list of its nearest centroid, and a vector near a
boundary also in the next lists whose distance is almost as small.  Centroids are searched by
a neighbour graph that each task holds in memory.  A query reads the lists whose distance is
at most ``READ_RATIO`` times that of the nearest one, so clear cases read few lists and
doubtful ones many; scores are exact.

A largest inner product becomes a smallest distance by one more dimension, which gives all
stored vectors the same length.

The graph's size is bounded by ``LISTS``, not by the table.  Lists grow with the table and are
then searched in parts; raise ``lists`` with it.  Where vectors have no clusters, as random
ones, many lists are about equally near, and the search reads a large share of them.

Definitions for odd input: vectors that are null, zero, or hold a null or infinite component
take no part, nor do rows without an id.  Of rows that repeat an id, the largest vector takes
part.  Equal scores go to the smaller id.  Shorter vectors count as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import is_finite, matrix, met
from encore.operators.joins import left_join
from encore.workspace import run_folder

LISTS, SAMPLE, ROUNDS, LINKS = 128, 50_000, 12, 16
STORE_RATIO, MOST_COPIES, READ_RATIO = 1.1, 2, 1.26
ROWS_PER_PART, QUERIES_PER_PART, BATCH = 16_384, 2048, 512
BALANCE = 0.05
ROUNDING = 1e-12


def balanced_centroids(sample: np.ndarray, lists: int, length: float, seed: int = 7) -> np.ndarray:
    """Centres of ``lists`` groups of about equal size: k-means that charges a group for its size.

    All vectors have the given length, and so have the centres.
    """
    centroids = sample[np.random.default_rng(seed).choice(len(sample), min(lists, len(sample)), replace=False)]
    load = np.ones(len(centroids))
    for _ in range(ROUNDS):
        squares = _squares(sample, centroids)
        group = np.argmin(squares + BALANCE * squares.min(axis=1).mean() * load, axis=1)
        sizes = np.bincount(group, minlength=len(centroids))
        load = (load + sizes * len(centroids) / len(sample)) / 2
        order = np.argsort(group, kind="stable")
        used = np.flatnonzero(sizes)
        sums = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[used], axis=0)
        lengths = np.sqrt((sums**2).sum(axis=1))
        centroids = centroids.copy()
        centroids[used[lengths > 0]] = sums[lengths > 0] * (length / lengths[lengths > 0])[:, None]
    return centroids


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    return np.maximum((points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * points @ centroids.T, 0)


class CentroidGraph:
    """Centroids, each linked to its nearest others and to a few far ones."""

    def __init__(self, centroids: np.ndarray, seed: int = 7):
        self.centroids, n = centroids, len(centroids)
        near = np.argsort(_squares(centroids, centroids), axis=1)[:, : LINKS + 1]
        far = np.random.default_rng(seed).integers(0, n, (n, 2))  # these keep the graph in one piece
        self.links = np.concatenate([near, far], axis=1)

    def near(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances of points to the centroids within ``ratio`` times their nearest, infinite for others.

        Each step follows the links of every point's nearest centroid not yet followed, until
        that one lies beyond the ratio.
        """
        rows = np.arange(len(points))
        found = np.full((len(points), len(self.centroids)), np.inf)
        ahead = found.copy()  # found, but not followed yet
        lengths, squares = (self.centroids**2).sum(axis=1), (points**2).sum(axis=1)
        links = np.broadcast_to(self.links[0], (len(points), self.links.shape[1]))
        going = rows
        while len(going):
            dots = np.einsum("ij,ikj->ik", points[going], self.centroids[links])
            far = np.sqrt(np.maximum(squares[going, None] + lengths[links] - 2 * dots, 0))
            new = np.isinf(found[going[:, None], links])
            ahead[going[:, None], links] = np.where(new, far, ahead[going[:, None], links])
            found[going[:, None], links] = far
            following = ahead[going].argmin(axis=1)
            inside = ahead[going, following] <= ratio * found[going].min(axis=1)
            going, following = going[inside], following[inside]
            ahead[going, following] = np.inf
            links = self.links[following]
        return np.where(found <= ratio * found.min(axis=1)[:, None], found, np.inf)


@dataclass(frozen=True)
class Index:
    """Stored posting lists (``list, id, vector``) with the graph of their centroids."""

    folder: str
    graph: CentroidGraph | None
    length: float
    width: int


def lifted(x: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component, which gives them all this length."""
    return np.column_stack([x, np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1), 0))])


def aimed(x: np.ndarray, length: float) -> np.ndarray:
    """Queries scaled to the length of the stored vectors, which changes no order."""
    return np.column_stack([x * (length / np.sqrt((x**2).sum(axis=1)))[:, None], np.zeros(len(x))])


def _listed(rows: DataFrame, columns: list[str], lists_of, schema: str) -> DataFrame:
    """Each row once for every list that ``lists_of`` gives its vector."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH).select(columns)
                row, number = lists_of(batch.column("vector"))
                yield batch.take(pa.array(row)).append_column("list", pa.array(number, pa.int32()))

    return rows.select(*columns).mapInArrow(spread, schema)


def build_index(rows: DataFrame, lists: int = LISTS) -> Index:
    """Store ``rows`` (id, vector, all usable) in balanced posting lists, fitted on about ``SAMPLE`` of them."""
    folder = run_folder(rows.sparkSession, "posting-lists")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, length, width = rows.agg(F.count("*"), F.max(size), F.max(F.size("vector"))).first()
    if not n:
        return Index(folder, None, 0.0, 0)
    share = int(min(1.0, SAMPLE / n) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) < share).select("id", "vector").toArrow().sort_by("id")
    points = lifted(matrix(sample["vector"], width), length)
    graph = CentroidGraph(balanced_centroids(points, min(lists, -(-len(points) // 64)), length) if len(points) else np.zeros((1, width + 1)))

    def nearest(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        far = graph.near(lifted(matrix(vectors, width), length), STORE_RATIO)
        first = np.argsort(far, axis=1)[:, :MOST_COPIES]
        row, place = np.nonzero(np.isfinite(np.take_along_axis(far, first, 1)))
        return row, first[row, place]

    _listed(rows, ["id", "vector"], nearest, "id long, vector array<double>, list int").write.parquet(folder)
    return Index(folder, graph, length, width)


def _parts(df: DataFrame, name: str, rows_per_part: int) -> DataFrame:
    """How many parts each list's rows make; there are no more rows than lists."""
    return df.groupBy("list").agg(F.ceil(F.count("*") / rows_per_part).cast("int").alias(name))


def search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest stored rows found for each query (``key``, vector): an array ``found`` of (less, id), best first."""
    schema = "key binary, found array<struct<less: double, id: long>>"
    if index.graph is None:
        return queries.sparkSession.createDataFrame([], schema)

    def to_read(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(np.isfinite(index.graph.near(aimed(matrix(vectors, index.width), index.length), READ_RATIO)))

    stored = queries.sparkSession.read.parquet(index.folder)
    asking = _listed(queries, ["key", "vector"], to_read, "key binary, vector array<double>, list int")
    parts = _parts(stored, "parts", ROWS_PER_PART).join(_parts(asking, "groups", QUERIES_PER_PART), "list").checkpoint()
    dealt = lambda of, into: F.pmod(F.xxhash64(of), into).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = [
        asking.join(F.broadcast(parts), "list").select("list", dealt("key", F.col("groups")).alias("group"), every("parts").alias("part"), "key", "vector"),
        stored.join(F.broadcast(parts), "list").select("list", every("groups").alias("group"), dealt("id", F.col("parts")).alias("part"), "id", "vector"),
    ]

    def best(asked: pa.Table, part: pa.Table) -> pa.Table:
        q, x, ids = matrix(asked["vector"], index.width), matrix(part["vector"], index.width), part["id"].to_numpy()
        found = []
        for at in range(0, len(q), BATCH):
            scores = q[at : at + BATCH] @ x.T
            slack = ROUNDING * np.abs(scores).max(axis=1)
            least = np.partition(scores, -k, axis=1)[:, -k] - slack if len(x) > k else np.full(len(scores), -np.inf)
            for row, floor in enumerate(least):
                near = np.flatnonzero(scores[row] >= floor)
                exact = (x[near] * q[at + row]).sum(axis=1)  # the same for equal vectors, unlike the matrix product
                order = np.lexsort((ids[near], -exact))[:k]
                found.append([{"less": 0.0 - s, "id": i} for s, i in zip(exact[order].tolist(), ids[near[order]].tolist())])
        return pa.table({"key": asked["key"], "found": pa.array(found, pa.list_(pa.struct([("less", pa.float64()), ("id", pa.int64())])))})

    each = met(*sides, ["list", "group", "part"], best, schema)
    return each.groupBy("key").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("found"))


def nearest_neighbours(rows: DataFrame, key: str, vector: str, is_query: Column, k: int, lists: int = LISTS) -> DataFrame:
    """The ``k`` nearest rows found for each query row, its own id left out.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (the inner product).  Of equal
    vectors, only the ``k + 1`` smallest ids are stored, since no others can be returned, and
    they are searched for once.
    """
    usable = rows.where(F.col(key).isNotNull() & is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0))
    usable = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = usable.groupBy("id").agg(F.max(F.struct("vector", "asks")).alias("r")).select("id", "r.*")
    usable = usable.withColumn("key", F.unhex(F.md5(F.array_join(F.col("vector").cast("array<string>"), ","))))
    usable.write.parquet(folder := run_folder(rows.sparkSession, "vectors"))
    usable = rows.sparkSession.read.parquet(folder)
    copy = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    index = build_index(usable.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), lists)
    asking = usable.where("asks")
    distinct = asking.groupBy("key").agg(F.min("vector").alias("vector"))
    found = search(index, distinct, k + 1).withColumnRenamed("key", "found_key")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k)
    answered = left_join(asking.select("id", "key"), found, [("key", "found_key")])
    return answered.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "f")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias("vec_id"), (0.0 - F.col("f.less")).alias("score"))
