"""Keyed deduplication that keeps whole rows and survives hot keys.

One row per key is chosen with a single aggregate (``min`` of a struct), which
Spark pre-aggregates on each map task before the shuffle, so even a key holding
a third of all rows reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.joins import left_join


def _ascending_key(c: str, descending: bool, dtype) -> list[Column]:
    # (is NULL, value): NULLs sort last in either direction.
    col = F.col(c)
    if descending:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            col = F.unix_micros(col.cast("timestamp"))
        elif not isinstance(dtype, T.NumericType):
            raise TypeError(f"latest_first column {c} must be numeric or a timestamp")
        col = -col
    return [F.col(c).isNull(), col]


def one_row_per_key(df: DataFrame, keys: list[str], latest_first: list[str] | None = None) -> DataFrame:
    """Keep one whole row per distinct key (NULL is a key value).

    The kept row is the first in this order: the ``latest_first`` columns
    descending, then the remaining columns ascending, NULLs last throughout.
    Output columns keep the input order.
    """
    latest_first = latest_first or []
    types = {f.name: f.dataType for f in df.schema.fields}
    payload = [c for c in df.columns if c not in keys]
    ranked = latest_first + [c for c in payload if c not in latest_first]
    parts = []
    for i, c in enumerate(ranked):
        flag, value = _ascending_key(c, c in latest_first, types[c])
        parts += [flag.alias(f"n{i}"), value.alias(f"k{i}")]
    parts += [F.col(c).alias(f"v{i}") for i, c in enumerate(ranked)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    out = {k: F.col(k) for k in keys}
    for i, c in enumerate(ranked):
        out[c] = F.col(f"__best.v{i}").alias(c)
    return picked.select(*[out[c] for c in df.columns])


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together tell rows apart by ``columns``, NULL equal to NULL.

    A hash passes over NULLs, so which columns are NULL is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("__digest1"), F.xxhash64(F.lit(1), *reversed(columns), nulls).alias("__digest2")]


def distinct_by(df: DataFrame, identity: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns, which are some of ``identity``, of each distinct row by ``identity``.

    Only they and a digest of the row are shuffled and held in memory, not the row.
    """
    return df.select(*keep, *row_digest(identity)).distinct().select(*keep)


def mark_repeats(df: DataFrame, identity: list[str], name: str) -> DataFrame:
    """Add ``name``, true on every row that may have an equal in ``identity`` and NULL on rows that have none.

    Rows are counted by a hash, so that whole rows are compared only where there is a repeat.
    """
    hashed = df.withColumn("__row", row_digest(identity)[0])
    repeated = hashed.groupBy("__row").count().where("count > 1").select(F.col("__row").alias("__again"), F.lit(True).alias(name))
    return left_join(hashed, repeated, [("__row", "__again")]).drop("__row", "__again")


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of identical rows."""
    marked = mark_repeats(df, df.columns, "__repeated")
    once = marked.where(F.col("__repeated").isNull()).select(*df.columns, F.lit(1).cast("long").alias(name))
    return once.union(marked.where("__repeated").groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)))


def null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating ``cols`` with NULL equal to NULL."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
