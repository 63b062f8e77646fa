"""Merges into stored dimensions: users from the log, songs and artists from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.dedup import null_safe_equal, one_row_per_key
from encore.operators.star import latest_attributes


def users_upsert(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Stored users merged with the log: a user seen in the log takes its latest event.

    Returns the user columns, ``last_ts`` (the time of the event they come from) and
    ``source`` ('log' or 'snapshot').  If ``stored`` has ``last_ts``, later stored users stay
    as they are, so that events may arrive in any order.  NULL and '' are keys like any other.
    """
    known = stored if "last_ts" in stored.columns else stored.withColumn("last_ts", F.lit(None).cast("long"))
    latest = latest_attributes(log).withColumnRenamed("ts", "last_ts")
    of = lambda df, source: df.select(F.struct(*schemas.USER_COLUMNS, "last_ts", F.lit(source).alias("source")).alias(source))
    new, old = of(latest, "log"), of(known, "snapshot")
    both = new.join(old, new["log.userId"].eqNullSafe(old["snapshot.userId"]), "full")
    older = F.col("log").isNull() | F.coalesce(F.col("snapshot.last_ts") > F.coalesce("log.last_ts", F.lit(-(2**63))), F.lit(False))
    return both.select(F.when(older, F.col("snapshot")).otherwise(F.col("log")).alias("user")).select("user.*")


def songs_upsert(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """The song dimension merged with catalog updates (latest ``modified_at`` wins).

    ``updates`` holds parsed catalog records with ``modified_at``.
    """
    upd = one_row_per_key(
        updates.select("song_id", "modified_at", "title", "artist_id", "year", "duration"),
        ["song_id"], latest_first=["modified_at"],
    ).select(*schemas.SONG_COLUMNS, F.lit("landing").alias("source"))
    keys = upd.select("song_id")
    kept = songs.join(keys, null_safe_equal(songs, keys, ["song_id"]), "left_anti")
    return upd.unionByName(kept.select(*schemas.SONG_COLUMNS, F.lit("catalog").alias("source")))


def artists_upsert(artists: DataFrame, updates: DataFrame) -> DataFrame:
    """The artist dimension merged with catalog updates (latest ``modified_at`` wins).

    ``updates`` holds parsed catalog records with ``modified_at``.
    """
    upd = one_row_per_key(
        updates.select("modified_at", *schemas.ARTIST_COLUMNS), ["artist_id"], latest_first=["modified_at"],
    ).select(*schemas.ARTIST_COLUMNS)
    keys = upd.select("artist_id")
    kept = artists.join(keys, null_safe_equal(artists, keys, ["artist_id"]), "left_anti")
    return upd.unionByName(kept.select(*schemas.ARTIST_COLUMNS))
