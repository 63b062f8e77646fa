"""Joins that stay safe at scale: size-checked broadcast, else a salted shuffle join.

A broadcast is used only after measuring the small side; beyond the limit the
join shuffles both sides, and keys that are NULL (they can never match) or hot
(one key may carry a large share of the rows) are spread over ``salt_buckets``
partitions, with the matching right rows replicated to every salt.  Hot keys
are known by their hashes; keys that share a hash are merely spread too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.workspace import shared_root

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
#: A key is hot from this share of the rows on, so there are at most so many hot keys.
HOT_SHARE, MOST_HOT_KEYS, TRACKED = 0.001, 1000, 16_384


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in bytes, measured by one aggregate pass (strings by their UTF-8 length)."""
    widths = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            widths.append(F.coalesce(F.octet_length(F.to_json(F.struct(f.name))), F.lit(0)) + F.lit(8))
        else:
            widths.append(F.lit(8))
    row_width = reduce(lambda a, b: a + b, widths, F.lit(16))
    total = df.agg(F.sum(row_width.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has been measured at or below ``max_bytes``."""
    return max_bytes > 0 and measured_bytes(df) <= max_bytes


def _equalities(left: DataFrame, right: DataFrame, pairs) -> Column:
    return reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in pairs])


def frequent_keys(columns: list[str]) -> Column:
    """Aggregate: hashes of about the most frequent values of ``columns``, with their counts.

    It keeps ``TRACKED`` values at a time, so it is bounded, combines on the map side, and can
    be observed while the rows are read for something else.
    """
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return F.call_function("approx_top_k", F.when(known, F.xxhash64(*columns)), F.lit(MOST_HOT_KEYS), F.lit(TRACKED))


def hot_among(frequent: list, rows: int, hot_share: float = HOT_SHARE) -> list[int]:
    """The hashes that ``frequent_keys`` found for at least ``hot_share`` of all ``rows``."""
    return [r["item"] for r in frequent or [] if r["item"] is not None and r["count"] >= max(2, rows * hot_share)]


def left_join(
    left: DataFrame,
    right: DataFrame,
    pairs: list[tuple[str, str]],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = 64,
    hot_share: float = HOT_SHARE,
    broadcast: bool | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left.l1 = right.r1 AND ...`` (NULL never matches).

    The result has every column of ``left`` followed by every column of ``right``
    (right columns must not clash with left ones).  Row multiplicity is exact:
    a left row matching m right rows gives m rows, or one NULL-padded row.
    ``broadcast`` passes a decision the caller already measured (for example
    once before an iterative loop over same-sized tables), and ``hot`` the
    hashes of hot keys that the caller already knows.  Without it, a join too
    large to broadcast reads ``left`` once more to find them.
    """
    if broadcast is None:
        # The small side is checkpointed (to the shared checkpoint folder) so
        # measuring it and joining it read it once, with no cached copy left
        # behind in executor memory.
        shared_root(right.sparkSession)
        right = right.checkpoint(eager=True)
        broadcast = fits_broadcast(right, max_broadcast_bytes)
    if broadcast:
        return left.join(F.broadcast(right), _equalities(left, right, pairs), "left")
    keys = [l for l, _ in pairs]
    if hot is None:
        rows, frequent = left.agg(F.count(F.lit(1)), frequent_keys(keys)).first()
        hot = hot_among(frequent, rows, hot_share)
    return _salted_left_join(left, right, pairs, salt_buckets, hot)


def _salted_left_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], salt_buckets: int, hot: list[int]) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(l).isNull() for l, _ in pairs])
    alike = [F.col(r).cast(left.schema[l].dataType) for l, r in pairs]  # equal numbers of other types hash differently
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(salt_buckets))
    is_hot = lambda key: F.xxhash64(*key).isin(hot) if hot else F.lit(False)
    salted = left.withColumn("__salt", F.when(any_null | is_hot([l for l, _ in pairs]), spread).otherwise(0).cast("int"))
    every = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    copies = right.withColumn("__rsalt", F.explode(F.when(is_hot(alike), every).otherwise(F.array(F.lit(0)))))
    cond = _equalities(salted, copies, pairs) & (salted["__salt"] == copies["__rsalt"])
    return salted.join(copies, cond, "left").drop("__salt", "__rsalt")
