"""Near-duplicate texts by SimHash, found through deletion-variant signatures.

A 64-bit fingerprint is cut into two segments.  Of three differing bits at most one falls
in one of the segments, so two fingerprints that near agree on a segment but for one bit.
Each fingerprint is indexed under both segments with every bit blanked in turn; equal keys
bring candidates together, and their full distance is verified.

Equal fingerprints are one entry throughout.  Among the fingerprints of a key only a
spanning forest of the links is kept, which joins the same groups as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.graph import linked_groups
from encore.workspace import shared_root

SEGMENT_BITS = 32
SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(min(width, len(words)))])
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    # Sums of up to 255 rows fit a byte, which numpy adds fastest.
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        counts += np.unpackbits(hashes[at : at + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, width: int = 3) -> Column:
    """Fingerprint of a text column; null counts as an empty text, whose fingerprint is 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), width) for t in texts), pa.int64())

    return prints(text)


@lru_cache(maxsize=4)
def _near_masks(distance: int) -> np.ndarray:
    """All differences of up to ``distance`` bits, as masks."""
    return np.array([sum(1 << b for b in bits) for n in range(1, distance + 1) for bits in combinations(range(64), n)], np.uint64)


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the same groups as all pairs of ``prints`` within ``distance`` bits.

    ``prints`` are distinct and sorted.  A print is compared with those not reached yet,
    or, where these are many, looked up by every possible difference.
    """
    waiting = np.ones(len(prints), bool)
    masks = _near_masks(distance) if len(prints) > 200_000 else None
    for start in range(len(prints)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            node = reached.pop()
            if masks is None:
                near = np.flatnonzero(waiting & (np.bitwise_count(prints ^ prints[node]) <= distance))
            else:
                wanted = masks ^ prints[node]
                at = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
                near = at[(prints[at] == wanted) & waiting[at]]
            waiting[near] = False
            reached.extend(near.tolist())
            yield from ((int(prints[node]), int(prints[i])) for i in near)


def _links_by_key(distance: int):
    """Reads (key, print) rows sorted by key; yields the links found within each key."""

    def emit(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch | None:
        edges = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
        found = [x for s, e in zip(starts, ends) if e - s > 1 for x in spanning_links(np.unique(prints[s:e]), distance)]
        if found:
            a, b = np.array(found, np.uint64).view(np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        return None

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_keys, open_prints = [], []  # the last key's rows may go on in the next batch
        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or (open_keys and open_keys[0][0] != keys[0]):
                out = emit(np.concatenate([*open_keys, keys[:last]]), np.concatenate([*open_prints, prints[:last]]))
                open_keys, open_prints = [], []
                if out:
                    yield out
            open_keys.append(keys[last:])
            open_prints.append(prints[last:])
        if open_keys and (out := emit(np.concatenate(open_keys), np.concatenate(open_prints))):
            yield out

    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``print``) that join all within ``distance`` bits."""
    if not 0 < distance <= 3:
        raise ValueError("two segments with one blanked bit find distances of 1 to 3 bits")
    signature = F.expr(
        f"shiftleft(cast(bit as bigint), {SEGMENT_BITS}) | "
        f"(shiftrightunsigned(print, if(bit < {SEGMENT_BITS}, 0, {SEGMENT_BITS})) & {2**SEGMENT_BITS - 1} & ~shiftleft(1L, bit % {SEGMENT_BITS}))"
    )
    return (
        prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(2 * SEGMENT_BITS - 1))).alias("bit"))
        .select(signature.alias("key"), "print")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_links_by_key(distance), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group it is linked to.

    Fingerprints link at ``distance`` or fewer differing bits, and groups follow links
    transitively.  Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest key of the group.  Null and wordless texts share fingerprint 0, which
    links like any other.  Rows that repeat a key each count as a document; a null key is
    grouped like others and is never a ``component_id`` unless its group has no other key.
    """
    shared_root(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), simhash(F.col(text), width).alias("print")).checkpoint()
    # Equal fingerprints are one node, named by their smallest key.
    nodes = prints.groupBy("print").agg(F.min("key").alias("first"))
    groups = linked_groups(near_links(nodes.select("print"), distance))
    labelled = nodes.join(groups, nodes["print"] == groups["node"], "left").select("print", "first", F.coalesce("label", "print").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    by_print = labelled.join(smallest, "label").select("print", "component_id")
    return prints.join(by_print, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
