"""Declared schemas of the inputs and the layout of the stored star tables.

Inputs are read with these schemas rather than inferred: inference costs a
pass over the data and silently changes types when a sample drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

# The activity log, fields as the app writes them plus the file they came in.
LOG_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S),
]
LOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LOG_FIELDS])
LISTEN_EVENTS_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("file_path", S)])

# One catalog record (one song with its credited artist).
CATALOG_FIELDS = [
    ("artist_id", S), ("artist_latitude", D), ("artist_location", S), ("artist_longitude", D),
    ("artist_name", S), ("duration", D), ("num_songs", L), ("song_id", S), ("title", S),
    ("year", L),
]
CATALOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CATALOG_FIELDS])
SONG_FILES_SCHEMA = T.StructType(CATALOG_SCHEMA.fields + [T.StructField("file_path", S)])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", S), T.StructField("line_no", L),
    T.StructField("line", S), T.StructField("modified_at", T.TimestampType()),
])

USER_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
USERS_SCHEMA = T.StructType([T.StructField(c, S) for c in USER_COLUMNS])

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
TIME_COLUMNS = ["milliseconds", "datetime", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = [
    "year", "month", "start_time", "userid", "level", "song_id", "artist_id",
    "sessionId", "location", "userAgent", "songplays_id",
]

# Stored star layout: folder name and partition columns of each table.
STAR_LAYOUT = {
    "songs": ("songs.parquet", ["year", "artist_id"]),
    "artists": ("artist.parquet", []),
    "users": ("users.parquet", []),
    "time": ("time.parquet", ["year", "month"]),
    "songplays": ("songplays.parquet", ["year", "month"]),
}

# Schemas used to read the stored tables back: partition values recovered
# from folder names come back as int (years, months) or string.
STORED_SCHEMAS = {
    "songs": T.StructType([
        T.StructField("song_id", S), T.StructField("title", S), T.StructField("duration", D),
        T.StructField("year", I), T.StructField("artist_id", S),
    ]),
    "artists": T.StructType([
        T.StructField("artist_id", S), T.StructField("artist_name", S),
        T.StructField("artist_location", S), T.StructField("artist_latitude", D),
        T.StructField("artist_longitude", D),
    ]),
    "users": USERS_SCHEMA,
    "time": T.StructType([
        T.StructField("milliseconds", L), T.StructField("datetime", T.TimestampType()),
        T.StructField("hour", I), T.StructField("day", I), T.StructField("week", I),
        T.StructField("weekday", I), T.StructField("year", I), T.StructField("month", I),
    ]),
    "songplays": T.StructType([
        T.StructField("start_time", T.TimestampType()), T.StructField("userid", S),
        T.StructField("level", S), T.StructField("song_id", S), T.StructField("artist_id", S),
        T.StructField("sessionId", L), T.StructField("location", S),
        T.StructField("userAgent", S), T.StructField("songplays_id", L),
        T.StructField("year", I), T.StructField("month", I),
    ]),
}
