"""Token ids in Arrow files of equal-length sequences, open to random access.

Documents are encoded in key order and their ids written one after the other, cut into
sequences of fixed length.  A file is Arrow's stream of record batches with a footer; each
batch holds a fixed number of sequences as a fixed-size list, beside a mask that is false
on the filling after the last id.  Position and batch of any id follow by division, and a
memory-mapped file gives it without copying.  An index says where each document stands.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.bpe import KEPT_PRE_TOKENS, ChunkTable, byte_characters, read_definition

SEQUENCE, SEQUENCES_PER_BATCH = 1024, 256


def _latin_letters(s: str) -> bool:
    return s.isalpha() and max(s) <= "\xff"


class WordEncoder:
    """Ids of whole texts, for a tokenizer that drops white space and case, and joins no words.

    Words and their parts are encoded by the tokenizers library once and kept.  Latin-1
    letters have no other form than their lower case, so words of them go straight to the
    library's BPE model, and marks at their end encode apart.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        self.parts = ChunkTable(self._part, b"", KEPT_PRE_TOKENS)
        self.words = ChunkTable(self._word, b"")

    def _part(self, part: bytes) -> bytes:
        s = part.decode()
        if _latin_letters(s):
            ids = [t.id for t in self.model.tokenize(s.lower().encode().decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode(s, add_special_tokens=False).ids
        return np.array(ids, self.type).tobytes()

    def _word(self, word: bytes) -> bytes:
        letters = word.rstrip(b".,;:!?#$%&*")
        if len(letters) < len(word) and _latin_letters(letters.decode()):
            return self.parts[letters] + self.parts[word[len(letters) :]]
        return self.parts[word]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.encode().split())), self.type)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def check_word_tokenizer(definition: str) -> None:
    """Raise an error unless the tokenizer works as ``WordEncoder`` takes for granted."""
    text = " One\n\ttwo,  Über!? one "
    if WordEncoder(definition).encode(text).tolist() != Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids:
        raise ValueError("this tokenizer doesn't encode words apart, in lower case and without white space")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


class SequenceWriter:
    """Writes a stream of ids to one file, in batches of equal-length sequences."""

    def __init__(self, sink, kind) -> None:
        self.kind, self.size = kind, SEQUENCE * SEQUENCES_PER_BATCH
        fields = [("ids", pa.list_(pa.from_numpy_dtype(kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))]
        self.schema = pa.schema(fields)
        self.writer = ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.written += len(ids)
        if self.waiting >= self.size:
            ids = np.concatenate(self.held)
            whole = len(ids) // self.size * self.size
            for at in range(0, whole, self.size):
                self._batch(ids[at : at + self.size])
            self.held, self.waiting = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // SEQUENCE)
        filled = np.zeros(rows * SEQUENCE, self.kind)
        filled[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), SEQUENCE) for v in (filled, np.arange(len(filled)) < len(ids))]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._batch(np.concatenate(self.held))
        self.writer.close()


class SequenceFile:
    """Random access to the ids of one file."""

    def __init__(self, files: fs.FileSystem, path: str) -> None:
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.size = SEQUENCE * SEQUENCES_PER_BATCH
        self.last: tuple[int, np.ndarray | None] = (-1, None)

    def _ids(self, batch: int) -> np.ndarray:
        if self.last[0] != batch:
            self.last = batch, self.reader.get_batch(batch).column(0).flatten().to_numpy()
        return self.last[1]

    def read(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Views of the ids from ``start`` on, batch by batch."""
        while count > 0:
            batch, at = divmod(start, self.size)
            part = self._ids(batch)[at : at + count]
            yield part
            start, count = start + len(part), count - len(part)


def write_token_files(docs: DataFrame, key: str, text: str, path: str, end: int, folder: str) -> DataFrame:
    """Encode all texts in ascending ``key`` order into Arrow files below ``folder``.

    ``path`` is the JSON file of a tokenizer that drops white space; ``end`` is the id put
    after each document.  Null keys come first, a null text counts as empty, and rows that
    share a key are ordered by text.  Returns the stored index: ``key``, ``file``,
    ``start`` (the number of ids of all documents before this one), ``at`` (where it starts
    in its file) and ``n_tokens``.  A file belongs to the index only if its task succeeded;
    a repeated task writes under another name.
    """
    spark = docs.sparkSession
    definition = read_definition(path)
    check_word_tokenizer(definition)
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        files, top = open_folder(folder)
        files.create_dir(top, recursive=True)
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.arrow"
        with files.open_output_stream(f"{top}/{name}") as sink:
            writer = SequenceWriter(sink, encoder.type)
            tail = np.array([end], encoder.type)

            def index(batch: pa.RecordBatch) -> pa.RecordBatch:
                starts = []
                for t in batch.column(1):
                    starts.append(writer.written)
                    writer.add(np.append(encoder.encode(t.as_py() or ""), tail))
                starts = np.array([*starts, writer.written], np.int64)
                n = len(batch)
                columns = [batch.column(0), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(starts[:-1]), pa.array(np.diff(starts))]
                return pa.RecordBatch.from_arrays(columns, ["key", "part", "file", "at", "n_tokens"])

            yield index(first)
            for batch in batches:
                yield index(batch)
            writer.close()

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(write, f"key {kind}, part int, file string, at long, n_tokens long").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # One row per file: their number is that of the shuffle's partitions.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("part", before.alias("before"))
    return index.join(F.broadcast(offsets), "part").select(
        F.col("key").alias(key), "file", (F.col("before") + F.col("at")).alias("start"), "at", "n_tokens")


def read_documents(folder: str, take: Callable[[Iterator[np.ndarray]], object], kind: str) -> Callable[[Column, Column, Column], Column]:
    """A column function of an index's ``file, at, n_tokens`` that applies ``take`` to each document's ids."""

    @F.pandas_udf(kind)
    def read(names: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        files, top = open_folder(folder)
        open_, out = {}, []
        for name, start, count in zip(names, starts, counts):
            if name not in open_:
                open_ = {name: SequenceFile(files, f"{top}/{name}")}
            out.append(take(open_[name].read(start, count)))
        return pd.Series(out)

    return read


def ids_crc32(parts: Iterator[np.ndarray]) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    crc = 0
    for part in parts:
        crc = zlib.crc32(part.astype("<u4"), crc)
    return crc
