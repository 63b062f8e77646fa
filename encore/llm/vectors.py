"""Vectors in Arrow tables as matrices, and two sets of rows met group by group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Rows of a list column as a matrix, shorter ones filled with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(lengths.max(initial=0)) if width is None else width))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def dealt(df: DataFrame, name: str, key: str, rows_per_group: int) -> tuple[DataFrame, int]:
    """``df`` with a column ``name`` that deals its rows into groups of about ``rows_per_group``, and their number."""
    groups = -(-df.count() // rows_per_group) or 1
    return df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")), groups


def every(groups: int) -> Column:
    """One copy of a row for each group."""
    return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))


def met(left: DataFrame, right: DataFrame, keys: list[str], function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``function`` applied to the rows of both sides for each value of ``keys`` that both have."""
    def both(a: pa.Table, b: pa.Table) -> pa.Table:
        return function(a, b) if len(a) and len(b) else empty

    empty = left.sparkSession.createDataFrame([], schema).toArrow()
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # both sides may come from one table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(both, schema)

