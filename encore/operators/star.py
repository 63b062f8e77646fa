"""Builders of the five star tables from the catalog and the activity log.

Defaults give the load's full fan-out: an event is paired with every event
sharing its millisecond (the time-table join) and with every catalog record
matching its artist, title and length (repeats included).  ``one_per_event=True`` gives the corrected fact
with one row per timestamped event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.metrics import observed
from encore.operators.dedup import one_row_per_key
from encore.operators.joins import DEFAULT_BROADCAST_BYTES, HOT_SHARE, fits_broadcast, frequent_keys, hot_among, left_join
from encore.workspace import shared_root

MATCH_PAIRS = [("artist", "artist_name"), ("song", "title"), ("length", "duration")]
TRACK_PAIRS = [("__track1", "__key1"), ("__track2", "__key2")]
#: About 1.5 million catalog records, which are small here: ids and the hashes of a track.
MATCH_BROADCAST_BYTES = 2 * DEFAULT_BROADCAST_BYTES


def songs(catalog: DataFrame) -> DataFrame:
    """Song dimension: one whole catalog record per song_id (NULL is one key)."""
    return one_row_per_key(catalog.select(*schemas.SONG_COLUMNS), ["song_id"])


def artists(catalog: DataFrame) -> DataFrame:
    """Artist dimension: one whole set of artist attributes per artist_id."""
    return one_row_per_key(catalog.select(*schemas.ARTIST_COLUMNS), ["artist_id"])


def latest_attributes(activity: DataFrame) -> DataFrame:
    """Per userId (NULL and '' are keys) the attributes and ``ts`` of its latest event.

    A user's events have few different attributes.  Grouping by them first leaves a row or
    two a user, and only those are compared as whole rows.
    """
    seen = activity.groupBy(*schemas.USER_COLUMNS).agg(F.max("ts").alias("ts"))
    return one_row_per_key(seen, ["userId"], latest_first=["ts"])


def users(activity: DataFrame) -> DataFrame:
    """User dimension: per userId the attributes of its latest event."""
    return latest_attributes(activity).select(*schemas.USER_COLUMNS)


def time_table(activity: DataFrame, tz: str = "UTC", distinct: bool = False) -> DataFrame:
    """Time table: calendar fields of each event's second (one row per event, or per distinct ts)."""
    ts = activity.select("ts")
    if distinct:
        ts = ts.where(F.col("ts").isNotNull()).distinct()
    fields = calendar.calendar_fields("ts", tz)
    return ts.select(
        F.col("ts").alias("milliseconds"),
        calendar.instant_seconds("ts").alias("datetime"),
        *[fields[c].alias(c) for c in ["hour", "day", "week", "month", "year", "weekday"]],
    )


def catalog_match_keys(catalog: DataFrame) -> DataFrame:
    """Catalog records usable for exact matching (all three match columns present)."""
    return catalog.where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull()
    ).select("artist_name", "title", "duration", "song_id", "artist_id")


def _track_key(artist: str, title: str, length: str, name: str) -> list[Column]:
    """``name`` 1 and 2: hashes that together stand for a track, NULL where one of its three fields is.

    They take 16 bytes in place of two texts, so that the joins hold and shuffle less.
    """
    known = F.col(artist).isNotNull() & F.col(title).isNotNull() & F.col(length).isNotNull()
    hashes = F.xxhash64(artist, title, length), F.xxhash64(F.lit(1), length, title, artist)
    return [F.when(known, h).alias(f"{name}{i}") for i, h in enumerate(hashes, 1)]


def _timed_events(activity: DataFrame, *columns: str) -> DataFrame:
    """Events with a ts: it, the ``columns`` and the key of the track played."""
    return activity.where(F.col("ts").isNotNull()).select("ts", *columns, *_track_key("artist", "song", "length", "__track"))


def _track_records(catalog: DataFrame) -> DataFrame:
    """Ids of the catalog records usable for exact matching, with the key of their track."""
    return catalog_match_keys(catalog).select(*_track_key("artist_name", "title", "duration", "__key"), "song_id", "artist_id")


def _with_share(events: DataFrame, max_broadcast_bytes: int, *figures: Column) -> tuple[DataFrame, dict]:
    """Events with ``__k``, the number of events in their millisecond, and the number of ``rows`` with further ``figures``.

    One pass counts the milliseconds and observes the figures.  Only shared milliseconds are
    kept in the lookup, and counts are combined on the map side, so that no task gathers a hot one.
    """
    shared_root(events.sparkSession)
    seen = Observation()
    counts = events.observe(seen, F.count(F.lit(1)).alias("rows"), *figures).groupBy("ts").count()
    shared = counts.where(F.col("count") > 1).select(F.col("ts").alias("__ts"), F.col("count").alias("__k")).checkpoint()
    found = observed(seen, rows=0, frequent=None)
    small = fits_broadcast(shared, max_broadcast_bytes)
    least = max(2, int(found["rows"]) * HOT_SHARE)
    hot = [] if small else [r[0] for r in shared.where(F.col("__k") >= least).select(F.xxhash64("__ts")).collect()]
    joined = left_join(events, shared, [("ts", "__ts")], broadcast=small, hot=hot)
    return joined.withColumn("__k", F.coalesce(F.col("__k"), F.lit(1))).drop("__ts"), found


def _matched(events: DataFrame, records: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Events with ``__k``, the number of events in their millisecond, and with the catalog records that match them."""
    shared_root(events.sparkSession)
    records = records.checkpoint()
    few_records = fits_broadcast(records, max_broadcast_bytes)
    # The hot tracks are needed only if the match can't be a broadcast.
    figures = [] if few_records else [frequent_keys([l for l, _ in TRACK_PAIRS]).alias("frequent")]
    counted, found = _with_share(events, max_broadcast_bytes, *figures)
    return left_join(counted, records, TRACK_PAIRS, broadcast=few_records, hot=hot_among(found.get("frequent"), int(found["rows"])))


def songplays(
    activity: DataFrame,
    catalog: DataFrame,
    tz: str = "UTC",
    one_per_event: bool = False,
    max_broadcast_bytes: int = MATCH_BROADCAST_BYTES,
) -> DataFrame:
    """Song-play fact with resolved song and artist ids and a unique positive id.

    Every event with a ts becomes ``k * max(m, 1)`` rows by default (k events
    share its millisecond, m catalog records match it exactly); with
    ``one_per_event`` it becomes one row holding one matching record's ids.
    """
    events = _timed_events(activity, "userId", "level", "sessionId", "location", "userAgent")
    records = _track_records(catalog)
    if one_per_event:
        matched = left_join(events, one_row_per_key(records, ["__key1", "__key2"]), TRACK_PAIRS, max_broadcast_bytes)
    else:
        matched = _matched(events, records, max_broadcast_bytes)
        # The millisecond fan-out depends only on the event, so it is applied
        # after the catalog join instead of joining a time table.
        matched = matched.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__k").cast("int"))))
    wall = calendar.wall_clock("ts", tz)
    fact = matched.select(
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        calendar.instant_seconds("ts").alias("start_time"),
        F.col("userId").alias("userid"),
        "level", "song_id", "artist_id", "sessionId", "location", "userAgent",
    )
    return fact.withColumn("songplays_id", F.monotonically_increasing_id() + F.lit(1))


def id_audit(fact: DataFrame) -> DataFrame:
    """Row count, distinct id count and positivity of ``songplays_id``.

    Ids count up within each task's rows.  64 neighbours share one group and a bit each, which
    counts the distinct ones exactly in little memory.
    """
    number = F.col("songplays_id")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))
    ids = fact.groupBy(F.shiftright(number, 6)).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("distinct_ids"),
        F.bool_and(number.isNotNull() & (number > 0)).alias("positive"))
    return ids.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("distinct_ids"), F.lit(0)).alias("distinct_ids"),
        F.coalesce(F.bool_and("positive"), F.lit(True)).alias("all_positive"))


def fan_out_by_month(activity: DataFrame, catalog: DataFrame, max_broadcast_bytes: int = MATCH_BROADCAST_BYTES) -> DataFrame:
    """Why the song-play fact has more rows than the log, per UTC year and month.

    ``events`` are timed log rows and ``matched`` those with a catalog record.  ``time_extra`` rows
    come from events that share a millisecond, ``catalog_extra`` from events that match several
    records.  Events are added up per track and month before they meet the catalog.
    """
    tracks, keys = zip(*TRACK_PAIRS)
    records = _track_records(catalog).groupBy(*keys).agg(F.count(F.lit(1)).alias("__m"))
    events, _ = _with_share(_timed_events(activity), max_broadcast_bytes)
    wall = calendar.wall_clock("ts")
    played = events.groupBy(*tracks, F.year(wall).alias("year"), F.month(wall).alias("month")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__k").alias("__k"))
    known = F.col("__m").isNotNull()
    return left_join(played, records, TRACK_PAIRS, max_broadcast_bytes).groupBy("year", "month").agg(
        F.sum("__n").alias("events"), F.sum(F.when(known, F.col("__n")).otherwise(0)).alias("matched"),
        F.sum(F.col("__k") - F.col("__n")).alias("time_extra"),
        F.sum(F.col("__k") * (F.coalesce("__m", F.lit(1)) - 1)).alias("catalog_extra"))


def session_play_dedup(fact: DataFrame) -> DataFrame:
    """One play per (userid, level, song_id, artist_id, sessionId), the earliest kept."""
    keys = ["userid", "level", "song_id", "artist_id", "sessionId"]
    cols = ["start_time", "year", "month", "location", "userAgent"]
    picked = fact.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c).alias(c) for c in cols])).alias("__first")
    )
    return picked.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in cols])
