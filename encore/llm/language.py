"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Bytes are embedded, filters of several widths
slide over them, each filter keeps its largest response in the window, and a softmax over
these gives the languages' probabilities.  A text's probabilities are the mean over its
windows.  The network is trained in numpy on a bounded
sample of labelled texts and applied to batches of windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.samples import even_sample

WINDOW, WIDTHS, FILTERS, EMBEDDED = 256, (2, 3, 4), 16, 8
WINDOWS_AT_ONCE = 128
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, the last filled up with zeros."""
    out = np.zeros(max(1, -(-len(text) // WINDOW)) * WINDOW, np.uint8)
    out[: len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Parameters of the network; ``labels`` name its outputs."""

    labels: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def new(cls, labels: list[str], seed: int = 3) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        return cls(
            labels, draw(256, EMBEDDED, scale=0.5), [draw(w * EMBEDDED, FILTERS, scale=(w * EMBEDDED) ** -0.5) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS], draw(len(WIDTHS) * FILTERS, len(labels), scale=0.1), np.zeros(len(labels), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.output, self.offset]

    def pooled(self, rows: np.ndarray, places: bool = False):
        """Each filter's largest response per window, at least 0, and on request where it is."""
        embedded = self.embedding[rows]
        responses, found = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            spans = sliding_window_view(embedded.reshape(len(rows), -1), width * EMBEDDED, axis=1)[:, ::EMBEDDED]
            response = spans.reshape(-1, width * EMBEDDED) @ filters
            response = response.reshape(len(rows), -1, FILTERS)
            responses.append(np.maximum(response.max(axis=1) + bias, 0))
            if places:
                found.append(response.argmax(axis=1))
        return (np.concatenate(responses, axis=1), found) if places else np.concatenate(responses, axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        out = [_softmax(self.pooled(rows[at : at + WINDOWS_AT_ONCE]) @ self.output + self.offset) for at in range(0, len(rows), WINDOWS_AT_ONCE)]
        return np.concatenate(out)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        n = np.arange(len(rows))
        pooled, places = self.pooled(rows, places=True)
        error = _softmax(pooled @ self.output + self.offset)
        error[n, labels] -= 1
        error /= len(rows)
        back = (error @ self.output.T) * (pooled > 0)
        embedding, filters, biases = np.zeros_like(self.embedding), [], []
        for i, (width, place) in enumerate(zip(WIDTHS, places)):
            passed = back[:, i * FILTERS : (i + 1) * FILTERS]
            spans = rows[n[:, None, None], place[:, :, None] + np.arange(width)]  # window, filter, byte
            seen = self.embedding[spans].reshape(len(rows), FILTERS, -1)
            filters.append(np.einsum("nf,nfk->kf", passed, seen))
            biases.append(passed.sum(axis=0))
            to_bytes = passed[:, :, None] * self.filters[i].T
            np.add.at(embedding, spans.ravel(), to_bytes.reshape(-1, EMBEDDED))
        return [embedding, *filters, *biases, pooled.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit a network to labelled texts by Adam steps on random batches of their windows."""
    names = sorted(set(labels))
    network, random = ByteNetwork.new(names, seed), np.random.default_rng(seed)
    cut = [windows(t) for t in texts]
    rows = np.concatenate(cut)
    wanted = np.repeat([names.index(x) for x in labels], [len(c) for c in cut])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(rows), batch)
        for p, g, (m, v) in zip(network.parameters(), network.gradients(rows[chosen], wanted[chosen]), moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def fit(docs: DataFrame, text: str, label: str, key: str, texts_per_label: int = 400, part: int = 4 * WINDOW) -> ByteNetwork | None:
    """Train on about ``texts_per_label`` texts of each label, a random part of each.

    The sample is what bounds the driver's work: at most ``part`` characters of so many
    texts.  None if no row has both a text and a label.
    """
    start = F.pmod(F.xxhash64(F.lit(1), key), F.greatest(F.length(text) - part, F.lit(0)) + 1) + 1
    sample = even_sample(docs.where(F.length(text) > 0), label, key, texts_per_label)
    rows = sample.select(F.col(label), F.substring(F.col(text), start, F.lit(part)), F.xxhash64(key)).collect()
    rows = sorted((r for r in rows if any(c.isalpha() for c in r[1])), key=lambda r: (r[2], r[0], r[1]))
    return train([r[1].encode() for r in rows], [r[0] for r in rows]) if rows else None


def identify(docs: DataFrame, text: Column, network: ByteNetwork | None) -> Column:
    """A struct ``lang, score`` for each text: its likeliest language and that one's probability.

    Null and texts without a letter get ``und`` with score 0, as all do without a network.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand numbers

    @F.arrow_udf("lang string, score double")
    def likeliest(texts: pa.Array) -> pa.Array:
        net = shared.value
        out: list[tuple[str, float]] = []
        held: list[np.ndarray] = []

        def classify() -> None:
            if held:
                chances = net.probabilities(np.concatenate(held))
                starts = np.cumsum([0, *(len(h) for h in held[:-1])])
                sums = np.add.reduceat(chances, starts, axis=0) / np.array([[len(h)] for h in held])
                out.extend((net.labels[i], float(min(s[i], 1.0))) for s, i in zip(sums, sums.argmax(axis=1)))
                held.clear()

        for t in texts:
            held.append(windows((t.as_py() or "").encode()))
            if len(held) >= 1000 or len(held[-1]) > 1000:
                classify()
        classify()
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in out], pa.string()), pa.array([score for _, score in out], pa.float64())], names=["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), likeliest(text)).otherwise(unknown)
