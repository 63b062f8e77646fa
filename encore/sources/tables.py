"""Read the delivered tables (Parquet) of a data folder.

Each reader selects only the declared columns, so Parquet column pruning and
filter pushdown apply to whatever the caller does next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def _read(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def listen_events(spark: SparkSession, base: str) -> DataFrame:
    """The activity log: one row per delivered event, with its source file."""
    return _read(spark, base, "listen_events", schemas.LISTEN_EVENTS_SCHEMA)


def song_files(spark: SparkSession, base: str) -> DataFrame:
    """The catalog as delivered: one row per record file, repeats included."""
    return _read(spark, base, "song_files", schemas.SONG_FILES_SCHEMA)


def landing_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw landing zone: one row per line of each newly arrived file."""
    return _read(spark, base, "landing_lines", schemas.LANDING_SCHEMA)


def user_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The user dimension stored by an earlier load."""
    return _read(spark, base, "user_snapshot", schemas.USERS_SCHEMA)
