"""Hard negatives: rows of another label that score nearly as high as an anchor's best of its own.

Candidates are stored as Parquet blocks of ``BLOCK_ROWS`` vectors, in the order of their label
and of a Hilbert curve through all dimensions, so that a block holds vectors near each other.
Each block carries a zone map: the least and greatest value of every dimension, and of the
label.  Interval arithmetic on a zone map bounds the scores an anchor can reach in the block.
Blocks whose bounds miss all that an anchor looks for are not read for it.

How much that saves depends on the vectors: where all dimensions vary alike, the bounds are
wide, and nearly all blocks are read.  The result is exact either way.

Definitions for odd input: a row without id, label or vector, or with a component that is null
or not finite, takes no part.  Of rows that repeat an id, the largest vector takes part.
Shorter vectors count as filled up with zeros.  Anchors without another row of their label give
no result.  Components too large for exact scores raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.vectors import dealt, every, matrix, met
from encore.workspace import run_folder

BLOCK_ROWS, ANCHORS_PER_GROUP, ZONES_PER_GROUP = 2048, 1024, 2048
CURVE_BITS = 4
EXACT = 2**53  # whole numbers up to here are exact in double precision

BLOCK_SCHEMA = "rows int, low array<double>, high array<double>, first_label long, last_label long, ids array<long>, labels array<long>, vectors array<array<double>>"
ZONE_COLUMNS = ["block", "rows", "low", "high", "first_label", "last_label"]
FOUND = "array<struct<less: long, id: long>>"


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Places of points with coordinates from 0 to ``2**bits - 1`` on the Hilbert curve, as sortable bytes.

    The coordinates are turned into the curve's digits bit by bit, from the highest: each set
    bit flips, and each clear bit swaps, the lower bits of the first dimension.
    """
    x = points.T.astype(np.int64).copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        q, lower = 1 << bit, (1 << bit) - 1
        for d in range(dimensions):
            is_set = (x[d] & q) != 0
            swapped = np.where(is_set, 0, (x[0] ^ x[d]) & lower)
            x[0] ^= np.where(is_set, lower, swapped)
            x[d] ^= swapped
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[-1])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flips
    digits = (x.T[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None]) & 1
    return [row.tobytes() for row in np.packbits(digits.reshape(len(points), -1).astype(np.uint8), axis=1)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows packed into blocks, each with its zone map."""
    def packed(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("id")
        x, labels = matrix(rows["vector"]), rows["label"].to_numpy()
        values = [len(rows), x.min(axis=0), x.max(axis=0), labels.min(), labels.max(), rows["id"].to_numpy(), labels, list(x)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    types = [pa.int32(), *[pa.list_(pa.float64())] * 2, *[pa.int64()] * 2, *[pa.list_(pa.int64())] * 2, pa.list_(pa.list_(pa.float64()))]
    names = ["rows", "low", "high", "first_label", "last_label", "ids", "labels", "vectors"]
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            rows = pa.Table.from_batches(waiting)
            whole = len(rows) - len(rows) % BLOCK_ROWS
            for at in range(0, whole, BLOCK_ROWS):
                yield packed(rows.slice(at, BLOCK_ROWS))
            waiting = rows.slice(whole).to_batches()
    if sum(map(len, waiting)):
        yield packed(pa.Table.from_batches(waiting))


def store_blocks(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` (id, label, vector) as blocks with zone maps, and read them back."""
    spark = rows.sparkSession
    sizes = rows.select(F.array_min("vector").alias("low"), F.array_max("vector").alias("high"), F.size("vector").alias("width"))
    low, high, width = sizes.agg(F.min("low"), F.max("high"), F.max("width")).first()
    if (largest := max(abs(low or 0), abs(high or 0))) and largest**2 * width * 100 >= EXACT:
        raise ValueError("The vectors' components are too large for exact scores")
    step = ((high or 0) - (low or 0)) / 2**CURVE_BITS or 1

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.minimum((matrix(batch.column("vector"), width) - low) // step, 2**CURVE_BITS - 1)
            yield batch.append_column("place", pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary()))

    placed = rows.mapInArrow(keys, "id long, label long, vector array<double>, place binary")
    order = ["label", "place", "id"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
    ordered.mapInArrow(_blocks, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _bounds(anchors: np.ndarray, zones: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can reach in each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    low, high = (matrix(zones[c], anchors.shape[1]).T for c in ("low", "high"))
    return up @ low + down @ high, up @ high + down @ low


def _reads_for_positives(anchors: pa.Table, zones: pa.Table, k: int) -> np.ndarray:
    """Which blocks can hold one of the ``k`` best rows of each anchor's own label."""
    x, labels = matrix(anchors["vector"]), anchors["label"].to_numpy()[:, None]
    least, most = _bounds(x, zones)
    first, last, rows = (zones[c].to_numpy() for c in ("first_label", "last_label", "rows"))
    # Blocks of that label alone prove that at least so many rows score their least or more.
    sure = np.where((first == labels) & (last == labels), rows, 0)
    order = np.argsort(-least, axis=1)
    enough = np.cumsum(np.take_along_axis(sure, order, 1), axis=1) > k  # the anchor itself may be among them
    reached = np.take_along_axis(least, order, 1)[np.arange(len(x)), enough.argmax(axis=1)]
    floor = np.where(enough.any(axis=1), reached, -np.inf)
    return (first <= labels) & (labels <= last) & (most >= floor[:, None])


def _reads_for_windows(anchors: pa.Table, zones: pa.Table, k: int) -> np.ndarray:
    """Which blocks can hold a row of another label within one of each anchor's score windows."""
    x, labels = matrix(anchors["vector"]), anchors["label"].to_numpy()[:, None]
    least, most = _bounds(x, zones)
    first, last = (zones[c].to_numpy() for c in ("first_label", "last_label"))
    window = matrix(anchors["floors"]), matrix(anchors["ceilings"])
    number = np.diff(anchors["floors"].combine_chunks().offsets.to_numpy())
    wanted = np.zeros(least.shape, bool)
    for i in range(window[0].shape[1]):
        overlaps = (most >= window[0][:, i, None]) & (least <= window[1][:, i, None])
        wanted |= overlaps & (i < number)[:, None]
    return wanted & ~((first == labels) & (last == labels))


def _routed(anchors: DataFrame, groups: int, blocks: DataFrame, reads, k: int) -> tuple[DataFrame, DataFrame]:
    """Each anchor once for every block it must read, and those blocks once for every group of anchors."""
    zones, zone_groups = dealt(blocks.select(*ZONE_COLUMNS), "zone_group", "block", ZONES_PER_GROUP)

    def chosen(a: pa.Table, z: pa.Table) -> pa.Table:
        row, block = np.nonzero(reads(a, z, k))
        return a.drop_columns("zone_group").take(row).append_column("block", z["block"].take(block))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    routed = met(anchors.withColumn("zone_group", every(zone_groups)), zones.withColumn("group", every(groups)),
                 ["group", "zone_group"], chosen, f"{columns}, block long").checkpoint()
    return routed, blocks.join(routed.select("block", "group").distinct(), "block")


def _scored(anchors: pa.Table, block: pa.Table):
    """Scores of a block's rows for each anchor, best first and ties by id, with ids and labels in that order."""
    x = matrix(anchors["vector"])
    stored = matrix(block["vectors"].combine_chunks().flatten(), x.shape[1])
    x = np.pad(x, ((0, 0), (0, max(0, stored.shape[1] - x.shape[1]))))
    ids, labels = (block[c].combine_chunks().flatten().to_numpy() for c in ("ids", "labels"))
    scores = x @ stored.T
    order = np.argsort(-scores, axis=1, kind="stable")  # blocks are sorted by id
    return np.take_along_axis(scores, order, 1), ids[order], labels[order]


def _found(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int) -> list[list[dict]]:
    """The first ``k`` wanted rows of each anchor."""
    first = wanted & (np.cumsum(wanted, axis=1) <= k)
    return [[{"less": -int(s), "id": int(i)} for s, i in zip(scores[r, first[r]], ids[r, first[r]])] for r in range(len(ids))]


def _first(found: str, k: int) -> Column:
    """The ``k`` best of the rows that several blocks gave: highest scores first, ties by id."""
    return F.slice(F.array_sort(F.flatten(F.collect_list(found))), 1, k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    ``rows`` has ``id, label, vector``, the vector's components being whole numbers; rows with
    a null take no part.  ``is_anchor`` marks the anchors by ``id``.  An anchor's positives are
    the ``positives`` rows of its label with the highest inner products.  A positive's negatives
    are the first ``negatives`` rows of other labels that score at most as high, and at least
    ``least_percent`` percent of it.  Higher scores come first, ties by id.  Returns ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    """
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).dropna()
    usable = usable.groupBy("id").agg(F.max(F.struct("vector", "label")).alias("r")).select("id", "r.label", "r.vector")
    blocks = store_blocks(usable, run_folder(rows.sparkSession, "candidate-blocks"))
    anchors, groups = dealt(usable.where(is_anchor).checkpoint(), "group", "id", ANCHORS_PER_GROUP)

    def best_of_label(a: pa.Table, block: pa.Table) -> pa.Table:
        scores, ids, labels = _scored(a, block)
        own, label = (a[c].to_numpy()[:, None] for c in ("id", "label"))
        found = _found(scores, ids, (labels == label) & (ids != own), positives)
        return pa.table({"id": a["id"], "found": pa.array(found, kind)})

    def best_in_windows(a: pa.Table, block: pa.Table) -> pa.Table:
        scores, ids, labels = _scored(a, block)
        other = labels != a["label"].to_numpy()[:, None]
        floors, ceilings = matrix(a["floors"]), matrix(a["ceilings"])
        number, out = np.diff(a["floors"].combine_chunks().offsets.to_numpy()), []
        for i in range(floors.shape[1]):
            inside = other & (scores >= floors[:, i, None]) & (scores <= ceilings[:, i, None]) & (i < number)[:, None]
            out.append(pa.table({"id": a["id"], "positive": pa.array([i] * len(a), pa.int32()), "found": pa.array(_found(scores, ids, inside, negatives), kind)}))
        return pa.concat_tables(out)

    kind = pa.list_(pa.struct([("less", pa.int64()), ("id", pa.int64())]))
    routed, needed = _routed(anchors, groups, blocks, _reads_for_positives, positives)
    found = met(routed, needed, ["group", "block"], best_of_label, f"id long, found {FOUND}")
    with_positives = anchors.join(found.groupBy("id").agg(_first("found", positives).alias("positives")), "id")
    score = F.transform("positives", lambda p: -p["less"])
    windows = with_positives.where(F.size("positives") > 0).select(
        *anchors.columns, "positives", F.transform(score, lambda s: F.ceil(s * least_percent / 100).cast("double")).alias("floors"),
        score.cast("array<double>").alias("ceilings")).checkpoint()
    routed, needed = _routed(windows.drop("positives"), groups, blocks, _reads_for_windows, negatives)
    found = met(routed, needed, ["group", "block"], best_in_windows, f"id long, positive int, found {FOUND}")
    best = found.where(F.size("found") > 0).groupBy("id", "positive").agg(_first("found", negatives).alias("found"))
    return best.join(windows.select("id", "positives"), "id").select(
        F.col("id").alias("anchor_id"), F.col("positives")[F.col("positive")].alias("p"), F.posexplode("found").alias("at", "n")
    ).select("anchor_id", F.col("p.id").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
             (-F.col("p.less")).alias("positive_score"), (-F.col("n.less")).alias("negative_score"))
