"""Byte-level BPE: text to token ids and back, with the vocabulary of a tokenizer JSON file.

A text is cut into chunks before every space that a visible character follows; such a
space always starts a new pre-token, so each chunk encodes the same way wherever it
stands and its result can be kept.  Within a chunk the file's own pre-tokenizer finds the
pre-tokens, and each of those is merged: a priority queue yields the lowest-ranked
neighbouring pair (the leftmost of equals), the pair is joined in a doubly linked list of
symbols, and queue entries whose symbols have changed since are skipped.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType
from tokenizers import Tokenizer

#: Chunks and pre-tokens kept in a worker's tables; longer ones aren't kept.
KEPT_CHUNKS, KEPT_PRE_TOKENS = 80_000, 250_000
LONGEST_KEPT = 100
OUTPUT_BYTES = 4 << 20

_CUT = re.compile(r" (?!\s|\Z)")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class ChunkTable(dict):
    """Results by piece of text, worked out on first sight; ``lead`` is the text before each piece.

    A full table becomes the older one, from which pieces still in use move back, and the
    rest goes when the next is full.
    """

    def __init__(self, work: Callable[[str], object], lead: str | bytes = "", size: int = KEPT_CHUNKS) -> None:
        super().__init__()
        self.work, self.lead, self.size = work, lead, size
        self.older: dict = {}

    def __missing__(self, piece: str | bytes):
        result = self.older.pop(piece, None)
        if result is None:
            result = self.work(self.lead + piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[piece] = result
        return result


class ByteLevelBPE:
    """The vocabulary, merges and added tokens of one byte-level BPE tokenizer file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.joins = {
            (self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b])
            for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_of = {i: bytes(byte_of[c] for c in s) for s, i in self.vocabulary.items()}
        self.bytes_of |= {i: s.encode() for s, i in self.added.items()}
        # Only the pre-tokenizer is needed here, so the vocabulary isn't loaded a second time.
        bare = {"version": spec["version"], "pre_tokenizer": spec["pre_tokenizer"], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.pre_tokens = Tokenizer.from_str(json.dumps(bare)).pre_tokenizer.pre_tokenize_str
        self.characters = dict(enumerate(byte_characters()))
        self._pieces = ChunkTable(self._merged, size=KEPT_PRE_TOKENS)
        self._first = ChunkTable(self._packed)
        self._inner = ChunkTable(self._packed, " ")

    def merge(self, pre_token: str) -> list[int]:
        """Token ids of one pre-token, given in the vocabulary's byte characters."""
        symbols = [self.vocabulary[c] for c in pre_token]
        end = len(symbols)
        symbols.append(-1)
        join = self.joins.get
        # A queue entry is rank * end + position, so that equal ranks come from the left.
        queue = [found[0] * end + i for i in range(end - 1) if (found := join((symbols[i], symbols[i + 1])))]
        if not queue:
            return symbols[:-1]
        before, after = list(range(-1, end)), list(range(1, end + 2))
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), end)
            j = after[i]
            found = join((symbols[i], symbols[j]))
            if not found or found[0] != rank:
                continue  # one of the two symbols has been merged since
            symbols[i] = joined = found[1]
            symbols[j] = -1
            after[i] = k = after[j]
            before[k] = i
            if found := join((joined, symbols[k])):
                heapq.heappush(queue, found[0] * end + i)
            h = before[i]
            if h >= 0 and (found := join((symbols[h], joined))):
                heapq.heappush(queue, found[0] * end + h)
        return [s for s in symbols if s >= 0]

    def split(self, chunk: str) -> list[str]:
        """Pre-tokens of a chunk, in the vocabulary's byte characters."""
        if chunk.removeprefix(" ").isalpha():  # one run of letters
            return [chunk.encode().decode("latin-1").translate(self.characters)]
        return [p for p, _ in self.pre_tokens(chunk)]

    def _merged(self, pre_token: str) -> bytes:
        ids = self.merge(pre_token)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _packed(self, chunk: str) -> bytes:
        return b"".join([self._pieces[p] for p in self.split(chunk)])

    def each_part(self, text: str):
        """The stretches of ``text`` between added tokens, and those tokens' ids, in order."""
        at = 0
        for m in self.added_pattern.finditer(text):
            yield text[at : m.start()], None
            yield "", self.added[m[0]]
            at = m.end()
        yield text[at:], None

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        packed = []
        for part, added in self.each_part(text):
            if added is not None:
                packed.append(struct.pack("<I", added))
            elif part:
                first, *inner = chunks(part)
                packed.append(self._first[first])
                packed.extend(map(self._inner.__getitem__, inner))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: their vocabulary strings put together."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def chunks(text: str) -> list[str]:
    """``text`` cut at every space that a visible character follows, without those spaces."""
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteLevelBPE:
    """The tokenizer of a JSON definition, built once per worker process."""
    return ByteLevelBPE(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _with_results(
    docs: DataFrame, column: str, path: str, work: Callable[[ByteLevelBPE, object], tuple], results: dict[str, DataType],
) -> DataFrame:
    """``docs`` with the columns ``results`` (name and type) that ``work`` makes of ``column``.

    Results leave in batches of bounded size, however long the texts of an input batch are.
    The tokenizer file (a vocabulary, so bounded) reaches tasks as a broadcast.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    at, schema = docs.columns.index(column), StructType([*docs.schema.fields, *(StructField(n, t) for n, t in results.items())])

    def piece(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        new = [pa.array(values, pa.binary() if kind == BinaryType() else pa.string()) for values, kind in zip(zip(*rows), results.values())]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition.value)
        for batch in batches:
            start, rows, size = 0, [], 0
            for value in batch.column(at):
                rows.append(work(bpe, value.as_py()))
                size += sum(len(r) for r in rows[-1] if r)
                if size >= OUTPUT_BYTES:
                    yield piece(batch.slice(start, len(rows)), rows)
                    start, rows, size = start + len(rows), [], 0
            if rows:
                yield piece(batch.slice(start), rows)

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, text: str, path: str, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of ``text`` under the byte-level BPE tokenizer file at ``path``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, without begin or end tokens;
    strings of added tokens inside a text become those tokens.  ``decoded`` names a column
    for the text that these ids decode to, for checking.  Null gives null, and an empty
    text an empty value.  The new names must not be columns of ``docs``.
    """
    def work(bpe: ByteLevelBPE, value: str | None) -> tuple:
        packed = None if value is None else bpe.encode(value)
        return (packed,) if decoded is None else (packed, None if value is None else bpe.decode(packed))

    return _with_results(docs, text, path, work, {ids: BinaryType()} | ({decoded: StringType()} if decoded else {}))


def decode_ids(docs: DataFrame, ids: str, path: str, text: str = "text") -> DataFrame:
    """Add the text of packed token ids, as ``encode_texts`` makes them; null gives null."""
    return _with_results(docs, ids, path, lambda bpe, value: (None if value is None else bpe.decode(value),), {text: StringType()})
