"""Exact deduplication of texts by Grace hashing.

Each input partition first joins its own copies, so a text held by a third of all rows
crosses the shuffle once per task and not once per row.  Rows are then partitioned by a
hash of their text.  A task enters them in an open-addressing table that compares complete
texts; texts that find the table full go to spill files by further bits of the hash, and
each file is treated the same way in turn.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import free_names

FAN_OUT_BITS = 4
TABLE_BYTES = 64 << 20
OUTPUT_BYTES = 8 << 20
ROWS_AT_ONCE = 100
#: An odd factor that gives the table other bits of the hash than the spill files, whose rows share some.
SCATTER = 0x9E3779B97F4A7C15


class TextTable:
    """Open-addressing hash table of rows by complete text."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.rows: list[Row] = []
        self.bytes = 0

    def find(self, row: Row) -> int:
        """Number of the entry with the row's text, or -1 - (slot free for it)."""
        mask = len(self.slots) - 1
        slot = (row[0] * SCATTER >> 24) & mask
        while (entry := self.slots[slot]) >= 0:
            if self.rows[entry][0] == row[0] and self.rows[entry][1] == row[1]:
                return entry
            slot = (slot + 1) & mask
        return -1 - slot

    def add(self, row: Row, slot: int) -> None:
        self.slots[slot] = len(self.rows)
        self.rows.append(row)
        self.bytes += len(row[1]) + 300
        if 2 * len(self.rows) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for entry, kept in enumerate(self.rows):
                self.slots[-1 - self.find(kept)] = entry


#: (hash of the text, text, copies, what the row is preferred by, all columns)
Row = tuple[int, str, int, tuple, tuple]


def _joined(a: Row, b: Row) -> Row:
    best = a if a[3] >= b[3] else b
    return (*best[:2], a[2] + b[2], *best[3:])


def one_row_per_text(rows: Iterable[Row], table_bytes: int, level: int = 0) -> Iterator[Row]:
    """Join rows of equal text; the table holds about ``table_bytes``, the rest is spilled."""
    table = TextTable()
    with ExitStack() as stack:
        files: list = []
        for row in rows:
            at = table.find(row)
            if at >= 0:
                table.rows[at] = _joined(table.rows[at], row)
            elif table.bytes < table_bytes:
                table.add(row, -1 - at)
            else:
                files = files or [stack.enter_context(tempfile.TemporaryFile()) for _ in range(1 << FAN_OUT_BITS)]
                pickle.dump(row, files[(row[0] >> 8 + level * FAN_OUT_BITS) % len(files)])
        yield from table.rows
        del table
        for file in files:
            file.seek(0)
            yield from one_row_per_text(_unpickled(file), table_bytes, level + 1)


def _unpickled(file) -> Iterator[Row]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _joined_here(rows: Iterable[Row], table_bytes: int) -> Iterator[Row]:
    """Join rows of equal text as far as one table sees them; a full table is passed on."""
    table = TextTable()
    for row in rows:
        at = table.find(row)
        if at >= 0:
            table.rows[at] = _joined(table.rows[at], row)
            continue
        if table.bytes >= table_bytes:
            yield from table.rows
            table = TextTable()
            at = table.find(row)
        table.add(row, -1 - at)
    yield from table.rows


def keep_one_per_text(
    docs: DataFrame, text: str = "text", prefer: str = "doc_id", copies: str = "copies", table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """The row with the largest ``prefer`` of each distinct text, with its number of copies.

    Texts are equal when identical; null counts as an empty text.  A null ``prefer`` is the
    smallest, and rows equal in it are chosen by a hash of their other columns, but for maps.  All
    columns of ``docs`` are kept; the count's name gets an underscore if it is taken.
    """
    copies, hash_, tie = free_names(docs, copies, "hash", "tie")
    others = [f.name for f in docs.schema.fields if f.name != text and "map<" not in f.dataType.simpleString()]
    keyed = docs.select(
        "*", F.lit(1).cast("long").alias(copies),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias(hash_), F.xxhash64(*[F.col(c) for c in others]).alias(tie))
    names = keyed.columns
    at_text, at_prefer, at_copies, at_hash, at_tie = (names.index(c) for c in (text, prefer, copies, hash_, tie))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for r in zip(*[c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns]):
                    yield r[at_hash], r[at_text] or "", r[at_copies], (r[at_prefer] is not None, r[at_prefer], r[at_tie]), r

    def written(rows: Iterable[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, content, n, _, r in rows:
            held.append((*r[:at_copies], n, *r[at_copies + 1 :]))
            size += len(content) + 100
            if size >= OUTPUT_BYTES:
                yield _batch(held, schema)
                held, size = [], 0
        if held:
            yield _batch(held, schema)

    def run(join, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            def all_batches():
                yield first
                yield from batches
            yield from written(join(read(all_batches()), table_bytes), first.schema)

    return (
        keyed.mapInArrow(lambda batches: run(_joined_here, batches), keyed.schema)
        .repartition(F.col(hash_))
        .mapInArrow(lambda batches: run(one_row_per_text, batches), keyed.schema)
        .drop(hash_, tie)
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
