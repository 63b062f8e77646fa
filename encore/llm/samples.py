"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def even_sample(rows: DataFrame, label: str, key: str, rows_per_label: int, seed: int = 5) -> DataFrame:
    """About ``rows_per_label`` rows of each non-null label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_STEPS))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (chance < int(_STEPS * min(1.0, rows_per_label / n))))
    return rows.where(chosen)
