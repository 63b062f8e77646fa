"""The stored star schema: Parquet tables written with replace semantics and read back.

Full loads replace a whole table in its own folder (static partition
overwrite), so loading another month leaves only that month.  Rows are counted
while they are written (``DataFrame.observe``), without a second pass.

Merges and increments write new folders beside it, which readers see only
after a snapshot names them.  A snapshot holds the folders of all tables that
are not in their own folder, and is one small file, so a load that changes
several tables takes effect in one step or not at all.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore import schemas
from encore.metrics import observed

_ROWS_PER_WRITER, _FOLDERS_PER_WRITER = 4_000_000, 2000
#: Every core writes folders if each gets so many.
_FEWEST_FOLDERS = 400
#: A task with at most so many folders writes them side by side; otherwise it sorts its rows by folder first.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "16"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{schemas.STAR_LAYOUT[table][0]}"


# Tables whose partition columns have many values (one folder per year and
# artist).  Creating folders takes longer than writing their few rows, so the
# number of writers follows from both.  Time-partitioned tables have few
# folders per task and need no extra shuffle.
_SPREAD = {"songs"}


def _dealt_to_writers(df: DataFrame, parts: list[str]) -> DataFrame:
    """Rows of a folder together in one task, but for folders with too many rows for one, which several share."""
    sizes = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.lit(1)), F.sum("n"), F.max("n")).first()
    folders, rows, largest = (int(x or 0) for x in sizes)
    cores = min(df.sparkSession.sparkContext.defaultParallelism, -(-folders // _FEWEST_FOLDERS))
    writers = max(-(-folders // _FOLDERS_PER_WRITER), -(-rows // _ROWS_PER_WRITER), cores, 1)
    if largest <= _ROWS_PER_WRITER:
        return df.repartition(writers, *parts)
    # Only folders above the limit are split; there are at most rows / limit of them.
    large = df.groupBy(*parts).agg(F.ceil(F.count(F.lit(1)) / _ROWS_PER_WRITER).alias("__shares")).where("__shares > 1")
    shares = F.broadcast(large.select(*[F.col(c).alias(f"__{c}") for c in parts], "__shares"))
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(shares[f"__{c}"]) for c in parts])
    share = F.pmod(F.xxhash64(*df.columns), F.coalesce("__shares", F.lit(1)))
    return df.join(shares, same, "left").withColumn("__share", share).repartition(writers, *parts, "__share").select(*df.columns)


_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Rows of small files that a reader hands on together.
_ROWS_PER_BATCH = 10_000


def _partition_folder(column: str, value: str | None) -> str:
    """A partition folder's name, escaped as Spark reads it."""
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "")
    return f"{column}={escaped or _NULL_FOLDER}"


def _partition_values(folders: list[str]) -> dict[str, str | None]:
    """The partition columns and values that folder names stand for."""
    named = (folder.split("=", 1) for folder in folders)
    return {column: None if value == _NULL_FOLDER else unquote(value) for column, value in named}


def _local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it is on another file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return place.toUri().getPath() if scheme == "file" else None


def _write_local_folders(df: DataFrame, parts: list[str], root: str, path: str) -> int:
    """Replace the table at ``path`` by ``df`` in a folder for each value of ``parts``; returns the number of rows written.

    On a local disk Hadoop starts two processes for every file that it creates, which takes far
    longer than writing a few rows.  So the tasks write their files themselves, to a new folder
    below ``root``.  When all are there, they take the place of the old table.
    """
    spark, staged = df.sparkSession, f"{root}/_staged-{uuid.uuid4().hex}"
    data = [c for c in df.columns if c not in parts]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, attempt = f"part-{TaskContext.get().partitionId():05d}.parquet", f"_{uuid.uuid4().hex}"
        folder, writer, sink, rows, now = "", None, None, 0, None

        def finish() -> None:
            if writer:
                writer.close()
                sink.close()
                os.replace(f"{folder}/{attempt}", f"{folder}/{name}")  # a repeated task replaces its file

        for batch in batches:
            columns, at = batch.select(data), 0
            for values, same in groupby(zip(*(batch.column(c).to_pylist() for c in parts))):
                if values != now:
                    finish()
                    now, folder = values, "/".join([staged, *map(_partition_folder, parts, values)])
                    os.makedirs(folder, exist_ok=True)
                    sink = pa.OSFile(f"{folder}/{attempt}", "wb")
                    writer = parquet.ParquetWriter(sink, columns.schema)
                count = sum(1 for _ in same)
                writer.write_batch(columns.slice(at, count))
                at += count
            rows += at
        finish()
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    # Empty and NULL values share a folder, so they have to come together.
    named = df.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in parts], *data).sortWithinPartitions(*parts)
    written = named.mapInArrow(write, "rows long").agg(F.sum("rows")).first()[0]
    nothing = spark.createDataFrame([], df.schema)
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)
    if written:
        table = _local_path(spark, path)
        for folder in os.listdir(staged):
            os.rename(f"{staged}/{folder}", f"{table}/{folder}")
        os.rmdir(staged)
    return written or 0


def _data_files(place: str) -> list[str]:
    """The data files at or below ``place``."""
    if os.path.isfile(place):
        return [place]
    return [f"{folder}/{name}" for folder, _, names in os.walk(place) for name in names if name[0] not in "._"]


def _read_local_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``_write_local_folders`` wrote to ``path``, a few rows a folder.

    Spark needs some 15 ms to open each file, however small.  So the tasks list the folders and
    read the files themselves, and hand on the rows of many files together.
    """
    wanted = to_arrow_schema(schema)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                below = [f"{folder}/{name}" for name in os.listdir(f"{path}/{folder}") if name[0] not in "._"]
                yield pa.RecordBatch.from_pydict({"place": pa.array(below, pa.string())})

    def complete(rows: pa.RecordBatch, values: dict[str, str | None]) -> pa.RecordBatch:
        columns = []
        for field in wanted:
            if field.name in values:
                columns.append(pa.repeat(pa.scalar(values[field.name], pa.string()), len(rows)).cast(field.type))
            elif field.name in rows.schema.names:
                columns.append(rows.column(field.name).cast(field.type))
            else:
                columns.append(pa.nulls(len(rows), field.type))
        return pa.RecordBatch.from_arrays(columns, schema=wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for file in (f for batch in batches for place in batch.column(0).to_pylist() for f in _data_files(f"{path}/{place}")):
            values = _partition_values(file.removeprefix(f"{path}/").split("/")[:-1])
            with pa.OSFile(file) as source:
                for rows in parquet.ParquetFile(source).iter_batches(use_threads=False):
                    held.append(complete(rows, values))
                    count += len(rows)
                    if count >= _ROWS_PER_BATCH:
                        yield pa.concat_batches(held)
                        held, count = [], 0
        if held:
            yield pa.concat_batches(held)

    top = [(name,) for name in os.listdir(path) if "=" in name]
    found = spark.createDataFrame(top, "folder string").mapInArrow(places, "place string")
    return found.repartition(spark.sparkContext.defaultParallelism, "place").mapInArrow(read, schema)


def write_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> int:
    """Replace ``table`` under ``root`` with ``df``; returns the number of rows written."""
    parts = schemas.STAR_LAYOUT[table][1] if partition_by is None else partition_by
    spread = bool(parts) and table in _SPREAD
    dealt = _dealt_to_writers(df, parts) if spread else df
    local = _local_path(df.sparkSession, root.rstrip("/")) if spread else None
    if local:
        rows = _write_local_folders(dealt, parts, local, table_path(root, table))
    else:
        rows = _write_with_spark(dealt, parts, table_path(root, table))
    if table_folders(df.sparkSession, root, table) != [_own_folder(table)]:
        switch_tables(df.sparkSession, root, {table: [_own_folder(table)]})
    return rows


def _write_with_spark(df: DataFrame, parts: list[str], path: str) -> int:
    """Replace the table at ``path`` by ``df``; returns the number of rows written."""
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    conf, (setting, files) = df.sparkSession.conf, _OPEN_FILES
    before = conf.get(setting)
    conf.set(setting, files)
    try:
        writer.parquet(path)
    finally:
        conf.set(setting, before)
    return int(observed(obs, rows=0)["rows"])


SNAPSHOTS, MOST_PARTS = "_snapshots", 32
_SNAPSHOT_SCHEMA = "number long, table string, folders array<string>"


def _snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """All snapshots of the star; None where every table is in its own folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{SNAPSHOTS}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(_SNAPSHOT_SCHEMA).parquet(path.toString())


def _newest_snapshot(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the star's newest snapshot and the folders that it gives for some tables."""
    entries = _snapshots(spark, root)
    if entries is None:
        return 0, {}
    newest = entries.where(F.col("number") == entries.select(F.max("number")).scalar()).collect()
    return newest[0]["number"], {r["table"]: r["folders"] for r in newest}


def table_folders(spark: SparkSession, root: str, table: str) -> list[str]:
    """The folders below ``root`` that hold ``table`` now."""
    return _newest_snapshot(spark, root)[1].get(table, [_own_folder(table)])


def _own_folder(table: str) -> str:
    return schemas.STAR_LAYOUT[table][0] if table in schemas.STAR_LAYOUT else f"{table}.parquet"


def switch_tables(spark: SparkSession, root: str, changes: dict[str, list[str]]) -> None:
    """Let all readers see new folders for several tables, in one step.

    The folders of all tables go into one new snapshot file, which appears whole or not at
    all.  Until then readers see the old tables; if a load fails before, they go on seeing
    them.  One load at a time may change a star.
    """
    number, folders = _newest_snapshot(spark, root)
    rows = [(number + 1, table, names) for table, names in {**folders, **changes}.items()]
    spark.createDataFrame(rows, _SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}")


def _read_folders(spark: SparkSession, root: str, folders: list[str], schema: T.StructType) -> DataFrame:
    spread = {_own_folder(table) for table in _SPREAD}

    def read(folder: str) -> DataFrame:
        path = f"{root.rstrip('/')}/{folder}"
        local = _local_path(spark, path) if folder in spread else None
        if local and os.path.isdir(local) and any("=" in name for name in os.listdir(local)):
            return _read_local_folders(spark, local, schema)
        return spark.read.schema(schema).parquet(path)

    return reduce(DataFrame.unionByName, map(read, folders))


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table as its newest snapshot has it, with its declared schema (or another, which may have more columns)."""
    return _read_folders(spark, root, table_folders(spark, root, table), schema or schemas.STORED_SCHEMAS[table])


def stored_schema(spark: SparkSession, root: str, table: str) -> T.StructType:
    """The declared schema of a stored table with whatever further columns its newest folder has."""
    folder = table_folders(spark, root, table)[-1]
    declared = schemas.STORED_SCHEMAS[table]
    found = spark.read.parquet(f"{root.rstrip('/')}/{folder}").schema
    return T.StructType(declared.fields + [f for f in found.fields if f.name not in declared.names])


def store_part(df: DataFrame, root: str, table: str, part: str) -> tuple[str, int]:
    """Write rows of ``table`` to a folder of their own that no reader sees yet; returns it and the number of rows.

    A load that failed and runs again under the same ``part`` replaces what it had written.
    """
    types = {f.name: f.dataType for f in schemas.STORED_SCHEMAS.get(table, T.StructType())}
    rows = df.select(*[F.col(c).cast(types[c]) if c in types else F.col(c) for c in df.columns])
    folder = f"{_own_folder(table).removesuffix('.parquet')}-parts/{part}"
    written = Observation(f"part_{table}")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")
    return folder, int(observed(written, rows=0)["rows"])


def store_more(df: DataFrame, root: str, table: str, part: str) -> tuple[list[str], int]:
    """Write ``df`` as a further part of ``table``; returns the table's folders with it, and the rows of ``df``.

    A table of ``MOST_PARTS`` folders is written anew as one.
    """
    spark = df.sparkSession
    folder, rows = store_part(df, root, table, part)
    folders = [f for f in table_folders(spark, root, table) if f != folder] + [folder]
    if len(folders) > MOST_PARTS:
        whole = _read_folders(spark, root, folders, schemas.STORED_SCHEMAS.get(table, df.schema))
        folders = [store_part(whole, root, table, f"{part}-whole")[0]]
    return folders, rows


def replace_table(df: DataFrame, root: str, table: str) -> int:
    """Replace a stored table, of which ``df`` may be computed, in one step for its readers; returns the rows written."""
    folder, rows = store_part(df, root, table, uuid.uuid4().hex)
    switch_tables(df.sparkSession, root, {table: [folder]})
    return rows


def empty_old_folders(spark: SparkSession, root: str, table: str) -> None:
    """Overwrite all folders that held ``table`` before its newest snapshot with empty tables."""
    entries = _snapshots(spark, root)
    if entries is None:
        return
    current = set(table_folders(spark, root, table))
    used = {name for r in entries.where(F.col("table") == table).collect() for name in r["folders"]} | {_own_folder(table)}
    nothing = spark.createDataFrame([], schemas.STORED_SCHEMAS[table])
    for folder in used - current:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root.rstrip('/')}/{folder}")
