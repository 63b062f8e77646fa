"""Mix document sources to target weights, in shards that each hold the mix.

Every document gets a keyed hash, which puts a source's documents in a random order.  A
source's target is met in whole passes over that order and one part of a pass; where the
part ends is found by radix selection: sums of sizes by 12 bits of the hash, then by the
next 12 bits within the cell where the target falls, until that cell holds one document.

The hash order is cut into blocks.  How many blocks each source gives to each output shard
is drawn without replacement: a tree splits the exact block counts of all sources between
halves of the shards (multivariate hypergeometric draws) down to single shards.  A keyed
permutation of each source's blocks says which ones those are, so the draws are disjoint.
Tasks derive the splits from the seed; a split is worked out only where its blocks occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import free_names
from encore.workspace import shared_root

HASH_BITS, CELL_BITS = 60, 12
MOST_BLOCKS = 400_000_000  # hypergeometric draws are exact below a billion


@dataclass
class Source:
    """One source of a mix: its total size, the size wanted, and the draws that give it."""

    name: str | None
    size: int
    target: float = 0.0
    passes: int = 0  # whole passes over the source
    cut: int = 0  # documents with a hash below this are drawn once more
    blocks: int = 1

    @property
    def draws(self) -> int:
        """Blocks drawn over all passes, the last one perhaps in part."""
        return self.passes * self.blocks + ((max(self.cut, 1) - 1) * self.blocks >> HASH_BITS) + (self.cut > 0)


def share_by_weight(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total``.

    A target stops at ``most`` times its source's size; the excess is shared again by
    weight among the others until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, s in enumerate(sizes) if s > 0], total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def document_hash(key: Column, seed: int) -> Column:
    """A 60-bit keyed hash of the document's key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS)


def _find_cuts(sized: DataFrame, sources: list[Source]) -> None:
    """Set ``cut`` of each source so that the documents below it come nearest the rest of its target.

    ``sized`` has columns ``rank`` (index of the source), ``hash`` and ``size``.
    """
    wanted = [s.target - s.passes * s.size for s in sources]
    open_ = {i: 0 for i, w in enumerate(wanted) if w > 0}  # source -> cell that holds its cut, of the last width
    for shift in range(HASH_BITS - CELL_BITS, -1, -CELL_BITS):
        if not open_:
            return
        cells = F.create_map(*[F.lit(x) for pair in open_.items() for x in pair])
        inside = F.shiftright("hash", shift + CELL_BITS) == F.try_element_at(cells, F.col("rank"))
        found = (
            sized.where(inside).groupBy("rank", F.shiftright("hash", shift).alias("cell"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .orderBy("rank", "cell").collect()  # at most 2**12 cells a source
        )
        of_source = {i: list(rows) for i, rows in groupby(found, key=lambda r: r["rank"])}
        for i in list(open_):
            for row in of_source.get(i, []):
                sources[i].cut = row["cell"] << shift
                if row["size"] > wanted[i]:
                    if row["n"] > 1 and shift:
                        open_[i] = row["cell"]
                        break
                    # One document is left: it is drawn if that comes nearer the target.
                    sources[i].cut = (row["cell"] + (2 * wanted[i] >= row["size"])) << shift
                    del open_[i]
                    break
                wanted[i] -= row["size"]
                sources[i].cut = (row["cell"] + 1) << shift
            else:
                del open_[i]


class ShardTree:
    """Splits the sources' block draws among ``shards`` shards, and finds the shard of a draw."""

    def __init__(self, draws: tuple[int, ...], shards: int, seed: int) -> None:
        self.draws, self.shards, self.seed = draws, shards, seed
        self.left = lru_cache(maxsize=100_000)(self._left)

    def _left(self, first: int, count: int, quotas: tuple[int, ...]) -> tuple[int, ...]:
        """Blocks of each source that the first half of ``count`` shards gets of ``quotas``."""
        total, half = sum(quotas), count // 2
        taken = total * half // count
        random = np.random.default_rng([self.seed, first, count])
        out = []
        for q in quotas:  # one hypergeometric draw a source makes the multivariate one
            got = int(random.hypergeometric(q, total - q, taken))
            out.append(got)
            total, taken = total - q, taken - got
        return tuple(out)

    def quotas(self) -> list[tuple[int, ...]]:
        """Blocks of each source in each shard."""
        def split(first, count, quotas):
            if count == 1:
                return [quotas]
            left = self.left(first, count, quotas)
            right = tuple(q - x for q, x in zip(quotas, left))
            return split(first, count // 2, left) + split(first + count // 2, count - count // 2, right)

        return split(0, self.shards, self.draws)

    def shard(self, source: int, position: int) -> int:
        """The shard that takes the ``position``-th block of a source's permuted draws."""
        first, count, quotas = 0, self.shards, self.draws
        while count > 1:
            left = self.left(first, count, quotas)
            if position < left[source]:
                count, quotas = count // 2, left
            else:
                position -= left[source]
                first, count, quotas = first + count // 2, count - count // 2, tuple(q - x for q, x in zip(quotas, left))
        return first


def permuted(index: int, size: int, key: int) -> int:
    """Where a keyed permutation of ``range(size)`` puts ``index``.

    Four Feistel rounds over the next even number of bits; results outside the range are
    permuted again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = index >> half, index & mask
        for r in range(4):
            mixed = ((right + 1) * 0x9E3779B97F4A7C15 + key * 0xC2B2AE3D27D4EB4F + r * 0x165667B19E3779F9) & (2**64 - 1)
            mixed = (mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9 & (2**64 - 1)
            left, right = right, left ^ (mixed >> 32) & mask
        index = left << half | right
        if index < size:
            return index


def mix_sources(
    docs: DataFrame,
    key: str,
    source: str,
    size: Column,
    targets: Callable[[list[str | None], list[int]], list[float]],
    seed: int = 17,
    block_size: int = 50_000,
    shard_size: int = 20_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Draw documents so that every source comes near its target size.

    ``targets`` gets the sources' names (by code point, null last) and total sizes, and
    returns the size wanted of each.  Sources are the entries of a mix's configuration,
    so their summary goes to the driver.  Returns ``docs`` with the columns

    * ``size``, ``source_size``, ``target``: of the document, its source, and wanted of it,
    * ``shards``: the output shard of every draw of the document; empty if it isn't drawn,

    and the mix's sources as a table.  A document is drawn a whole number of times, at
    most ``target / source_size`` rounded up; the taken size misses the target by half a
    document at most.  Rows that share a key are drawn alike; a null key is a key.  Names
    already in ``docs`` get an underscore.
    """
    spark = docs.sparkSession
    rank, hash_, size_, source_size, target, shards_ = free_names(
        docs, "rank", "hash", "size", "source_size", "target", "shards")
    sized = docs.select(F.col(source).cast("string").alias("source"), document_hash(F.col(key), seed).alias("hash"), size.cast("long").alias("size"))
    shared_root(spark)
    sized = sized.checkpoint()  # a few bytes a document, read once for each step of the search
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources = [Source(r["source"], r["size"]) for r in sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))]
    wanted = targets([s.name for s in sources], [s.size for s in sources])
    block_size = max(block_size, math.ceil(sum(wanted) / MOST_BLOCKS))
    for s, t in zip(sources, wanted):
        s.target, s.passes = t, int(t // s.size) if s.size else 0
        s.blocks = max(1, math.ceil(s.size / block_size))
    table = spark.createDataFrame(pa.table({  # from Arrow, which needs no Python workers to read it
        rank: pa.array(range(len(sources)), pa.int32()), "source": pa.array([s.name for s in sources], pa.string()),
        source_size: pa.array([s.size for s in sources], pa.int64()), target: pa.array([s.target for s in sources], pa.float64()),
    }))
    ranked = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).select(F.col(rank).alias("rank"), "hash", "size")
    _find_cuts(ranked, sources)

    tree_of = (tuple(s.draws for s in sources), max(1, math.ceil(sum(s.target for s in sources) / shard_size)), seed)
    plans = [(s.passes, s.cut, s.blocks, s.draws) for s in sources]

    @F.pandas_udf("array<int>")
    def shards_of(ranks: pd.Series, hashes: pd.Series) -> pd.Series:
        tree = _tree(*tree_of)

        def drawn(i: int, h: int) -> list[int]:
            passes, cut, blocks, draws = plans[i]
            block = h * blocks >> HASH_BITS
            return [_shard(tree, i, p * blocks + block, draws) for p in range(passes + (h < cut))]

        return pd.Series([drawn(int(i), int(h)) for i, h in zip(ranks, hashes)], dtype=object)

    names = table.withColumnRenamed("source", "__source")
    out = (
        docs.join(F.broadcast(names), docs[source].cast("string").eqNullSafe(names["__source"]), "left").drop("__source")
        .withColumn(hash_, document_hash(F.col(key), seed))
        .withColumn(size_, size.cast("long"))
        .withColumn(shards_, shards_of(F.col(rank), F.col(hash_)))
    )
    return out.select(*[docs[c] for c in docs.columns], size_, source_size, target, shards_), table


@lru_cache(maxsize=4)
def _tree(draws: tuple[int, ...], shards: int, seed: int) -> ShardTree:
    return ShardTree(draws, shards, seed)


@lru_cache(maxsize=1_000_000)
def _shard(tree: ShardTree, source: int, draw: int, draws: int) -> int:
    return tree.shard(source, permuted(draw, draws, tree.seed + source))


def written_order(mixed: DataFrame, key: str, shards: str = "shards", seed: int = 17, stretches: int = 16) -> DataFrame:
    """One row per draw, each shard's rows in random order.

    A shard's order is cut into ``stretches``, so that several tasks share a shard; every
    stretch is a random part of it and is written in order.
    """
    shard, order, stretch = free_names(mixed, "shard", "order", "stretch")
    return (
        # An inner explode would add a filter on the array below it, and with it work out the shards twice.
        mixed.withColumn(shard, F.explode_outer(shards)).where(F.col(shard).isNotNull())
        .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(shard), F.col(key)))
        .withColumn(stretch, F.pmod(F.shiftright(order, 40), F.lit(stretches)))
        .repartition(F.col(shard), F.col(stretch)).sortWithinPartitions(shard, stretch, order).drop(order, stretch)
    )
