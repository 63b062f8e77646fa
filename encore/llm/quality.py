"""Text quality with gradient-boosted trees over document statistics.

The statistics are put into histogram bins by quantiles of the training sample.  Trees of
fixed depth are grown level by level, each split chosen from sums of gradients by bin, and
flattened into arrays by level order, so that numpy walks all texts of a batch through all
trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes counted together: one share of the text each.
BYTE_GROUPS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r", b".,;:", b"!?", b"'\"()-",
    b"|/\\_", b"#$%&*+<=>@[]^`{}~", bytes(range(128, 256)),
]
_GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _i, _group in enumerate(BYTE_GROUPS):
    _GROUP_OF[list(_group)] = _i


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text; null counts as empty, whose numbers are all 0."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * (len(BYTE_GROUPS) + 10)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(raw)
    groups = np.bincount(_GROUP_OF, counts, len(BYTE_GROUPS) + 1)[:-1] / len(raw)
    different = Counter(words)
    lines = [x for x in raw.split(b"\n") if x]
    repeated = sum(map(eq, words, words[1:]))
    return [
        *groups, len(raw), len(words), len(b"".join(words)) / len(words), -(shares * np.log2(shares)).sum(),
        len(different) / len(words), max(different.values()) / len(words), repeated / len(words),
        len(set(lines)) / len(lines), len(raw) / len(lines), sum(w.isupper() for w in different) / len(different),
    ]


@dataclass
class Trees:
    """Boosted trees of one depth: per tree, the nodes' statistic and limit, and the leaves' values."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.start)
        depth = (self.leaf.shape[1]).bit_length() - 1
        trees = np.arange(len(self.leaf))
        for at in range(0, len(x), 1000):
            part = x[at : at + 1000]
            node = np.zeros((len(part), len(trees)), np.int64)
            for _ in range(depth):
                above = part[np.arange(len(part))[:, None], self.feature[trees, node]] > self.limit[trees, node]
                node = 2 * node + 1 + above
            total[at : at + 1000] += self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


#: Scores every text 0.5, for want of labelled texts.
UNTRAINED = Trees(0.0, np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)))


def train(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Fit trees to statistics ``x`` and labels ``y`` (0 or 1) by boosting the log-odds."""
    limits = np.quantile(x, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(limits[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    flat = binned + np.arange(x.shape[1]) * bins
    size, inner = x.shape[1] * bins, 2**depth - 1
    share = np.clip(y.mean(), 0.001, 0.999)
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(x), out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * size + flat).ravel()
            sums = [np.bincount(at, np.repeat(v, x.shape[1]), width * size).reshape(width, -1, bins) for v in (slope, curve)]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            whole = [s.sum(axis=2, keepdims=True) for s in sums]
            gain = left[0] ** 2 / (left[1] + smooth) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            out.feature[t, first : first + width], out.limit[t, first : first + width] = feature, limits[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node - first]] > cut[node - first])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        total += out.leaf[t][leaf]
    return out


def statistics_of(text: Column) -> Column:
    """The text's statistics as an array column."""

    @F.pandas_udf("array<double>")
    def arrays(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return arrays(text)


def quality_score(spark: SparkSession, text: Column, trees: Trees) -> Column:
    """Probability, by the text alone, that its quality label is 1."""
    shared = spark.sparkContext.broadcast(trees)  # a few thousand numbers

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(shared.value.scores(np.array([statistics(t) for t in texts], dtype=float)))

    return score(text)
