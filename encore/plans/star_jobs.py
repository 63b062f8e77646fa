"""Jobs that build, store and report on the star schema.

The SQL constants state, for a DuckDB or Spark SQL engine over the delivered
tables registered under their own names, what the matching job returns; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.operators import reports, star
from encore.plans import loads
from encore.sources import star_store, tables
from encore.workspace import run_folder


# ---------------------------------------------------------------- dimensions

def songs_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per song_id from the delivered catalog records."""
    return star.songs(tables.song_files(spark, base))


def artists_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per artist_id with the attributes of one of its records."""
    return star.artists(tables.song_files(spark, base))


def users_dim(spark: SparkSession, base: str) -> DataFrame:
    """One row per userId (NULL and '' included) with the attributes of its latest event."""
    return star.users(tables.listen_events(spark, base))


def time_dim(spark: SparkSession, base: str) -> DataFrame:
    """One time row per log event, stored partitioned by year and month and read back."""
    root = run_folder(spark, "time")
    star_store.write_table(star.time_table(tables.listen_events(spark, base)), root, "time")
    return star_store.read_table(spark, root, "time").select(*schemas.TIME_COLUMNS)


def time_dim_distinct(spark: SparkSession, base: str) -> DataFrame:
    """One time row per distinct non-NULL event timestamp."""
    return star.time_table(tables.listen_events(spark, base), distinct=True)


TIME_DIM_DISTINCT_SQL = """
SELECT ts AS milliseconds,
       to_timestamp(ts // 1000) AS datetime,
       CAST(hour(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(day(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(weekofyear(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS week,
       CAST(month(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(year(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(dayofweek(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts FROM listen_events WHERE ts IS NOT NULL)
"""


# ---------------------------------------------------------------- fact

def songplays_fact(spark: SparkSession, base: str) -> DataFrame:
    """The song-play fact with the full fan-out, stored by year and month and read back."""
    root = run_folder(spark, "songplays")
    fact = star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base))
    star_store.write_table(fact, root, "songplays")
    return star_store.read_table(spark, root, "songplays").select(*schemas.SONGPLAY_COLUMNS)


def songplays_per_event(spark: SparkSession, base: str) -> DataFrame:
    """The song-play fact with one row per timestamped event."""
    return star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base), one_per_event=True)


def session_play_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One song-play per user, level, song, artist and session (the earliest)."""
    fact = star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base))
    return star.session_play_dedup(fact)


def songplay_id_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row count, distinct id count and positivity of the fact's surrogate id."""
    fact = star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base))
    return star.id_audit(fact)


SONGPLAY_ID_AUDIT_SQL = """
WITH k AS (SELECT ts, count(*) AS k FROM listen_events WHERE ts IS NOT NULL GROUP BY ts),
m AS (SELECT artist_name, title, duration, count(*) AS m FROM song_files GROUP BY ALL),
n AS (
  SELECT sum(k.k * greatest(coalesce(m.m, 0), 1)) AS n
  FROM listen_events e JOIN k ON e.ts = k.ts
  LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title AND e.length = m.duration
)
SELECT CAST(n AS BIGINT) AS rows, CAST(n AS BIGINT) AS distinct_ids, true AS all_positive FROM n
"""


def epoch_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Each event time as 'yyyy-MM-dd HH:mm:ss.SSSS' UTC text and parsed back to epoch ms."""
    ev = tables.listen_events(spark, base).where(F.col("ts").isNotNull()).select("ts")
    out = ev.select("ts", calendar.epoch_to_text("ts").alias("text"))
    out = out.withColumn("back_ms", calendar.text_to_epoch_ms(F.col("text")))
    return out.withColumn("lost_ms", F.col("ts") - F.col("back_ms"))


EPOCH_TEXT_ROUNDTRIP_SQL = """
SELECT ts,
       strftime(make_timestamp(CAST((ts - ts % 1000) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') || '.0000' AS text,
       ts - ts % 1000 AS back_ms,
       ts % 1000 AS lost_ms
FROM listen_events WHERE ts IS NOT NULL
"""


def catalog_match(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct played track: exact catalog records, distinct song ids, and plays."""
    ev = tables.listen_events(spark, base)
    played = (
        ev.where(F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull())
        .groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    )
    recs = (
        star.catalog_match_keys(tables.song_files(spark, base))
        .groupBy("artist_name", "title", "duration")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("song_id").alias("song_ids"))
    )
    # Both sides are already one row per track, so this join is track-sized.
    j = played.join(
        recs,
        (played.artist == recs.artist_name) & (played.song == recs.title) & (played.length == recs.duration),
        "left",
    )
    return j.select(
        "artist", "song", "length", "plays",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("song_ids", F.lit(0)).alias("song_ids"),
    )


CATALOG_MATCH_SQL = """
WITH p AS (
  SELECT artist, song, length, count(*) AS plays FROM listen_events
  WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL
), r AS (
  SELECT artist_name, title, duration, count(*) AS records, count(DISTINCT song_id) AS song_ids
  FROM song_files GROUP BY ALL
)
SELECT p.artist, p.song, p.length, p.plays,
       coalesce(r.records, 0) AS records, coalesce(r.song_ids, 0) AS song_ids
FROM p LEFT JOIN r ON p.artist = r.artist_name AND p.song = r.title AND p.length = r.duration
"""


# ---------------------------------------------------------------- reports

def plays_by_title(spark: SparkSession, base: str, min_plays: int = 5) -> DataFrame:
    """Song-plays per title for titles with at least ``min_plays`` plays, ascending."""
    cat = tables.song_files(spark, base)
    fact = star.songplays(tables.listen_events(spark, base), cat)
    return reports.plays_by_title(fact, star.songs(cat), min_plays)


def users_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Stored users per gender (user_snapshot is the stored user table)."""
    return reports.users_by_gender(tables.user_snapshot(spark, base))


USERS_BY_GENDER_SQL = """
SELECT count(*) AS total, gender FROM user_snapshot WHERE gender IS NOT NULL GROUP BY gender
"""


def users_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Stored users per level, over users whose userId is not NULL."""
    return reports.users_by_level(tables.user_snapshot(spark, base))


USERS_BY_LEVEL_SQL = """
SELECT count(*) AS total, level FROM user_snapshot WHERE userId IS NOT NULL GROUP BY level
"""


def users_by_gender_level(spark: SparkSession, base: str) -> DataFrame:
    """Stored users per gender and level, labelled like 'Female - paid'."""
    return reports.users_by_gender_level(tables.user_snapshot(spark, base))


USERS_BY_GENDER_LEVEL_SQL = """
SELECT count(*) AS total,
       CASE WHEN gender = 'M' THEN 'Male - ' || level WHEN gender = 'F' THEN 'Female - ' || level END AS genderbylevel
FROM user_snapshot WHERE gender IS NOT NULL GROUP BY gender, level
"""


def level_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of stored users per level, in percent (one decimal)."""
    return reports.with_share(reports.users_by_level(tables.user_snapshot(spark, base)))


LEVEL_SHARE_SQL = """
WITH r AS (SELECT count(*) AS total, level FROM user_snapshot WHERE userId IS NOT NULL GROUP BY level)
SELECT total, level, CAST(round(100.0 * total / (SELECT sum(total) FROM r), 1) AS DOUBLE) AS pct FROM r
"""


def gender_level_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of stored users per gender-and-level label, in percent (one decimal)."""
    return reports.with_share(reports.users_by_gender_level(tables.user_snapshot(spark, base)))


GENDER_LEVEL_SHARE_SQL = """
WITH r AS (
  SELECT count(*) AS total,
         CASE WHEN gender = 'M' THEN 'Male - ' || level WHEN gender = 'F' THEN 'Female - ' || level END AS genderbylevel
  FROM user_snapshot WHERE gender IS NOT NULL GROUP BY gender, level
)
SELECT total, genderbylevel, CAST(round(100.0 * total / (SELECT sum(total) FROM r), 1) AS DOUBLE) AS pct FROM r
"""


def plays_by_artist_level(spark: SparkSession, base: str) -> DataFrame:
    """Song-plays per catalog artist and level, asked in SQL over registered views."""
    cat = tables.song_files(spark, base)
    fact = star.songplays(tables.listen_events(spark, base), cat)
    fact.createOrReplaceTempView("songplays")
    star.artists(cat).createOrReplaceTempView("artists")
    return reports.plays_by_artist_level(spark, "songplays", "artists")


# ---------------------------------------------------------------- stored loads

def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    """Store songs and artists from the catalog; return songs as read back from storage."""
    root = run_folder(spark, "catalog")
    loads.load_catalog(tables.song_files(spark, base), root)
    return star_store.read_table(spark, root, "songs")


def activity_load(spark: SparkSession, base: str) -> DataFrame:
    """Store users, time and songplays; return songplays as read back, without its id."""
    root = run_folder(spark, "activity")
    loads.load_activity(tables.listen_events(spark, base), tables.song_files(spark, base), root)
    return star_store.read_table(spark, root, "songplays").drop("songplays_id")


def star_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all five star tables; return the rows written per table."""
    root = run_folder(spark, "star")
    counts = loads.refresh(tables.listen_events(spark, base), tables.song_files(spark, base), root)
    return loads.audit_frame(spark, counts)


def user_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Load the star, then erase the users who cancelled their account from it; return the audit."""
    root = run_folder(spark, "erasure")
    log = tables.listen_events(spark, base)
    loads.refresh(log, tables.song_files(spark, base), root)
    return loads.erase_users(spark, root, log.where(F.col("page") == "CancellationConfirmation").select("userId"))


def songplays_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Store the song-plays, and explain each month's stored rows by the log; raises an error if a month does not add up."""
    root = run_folder(spark, "reconciliation")
    log, catalog = tables.listen_events(spark, base), tables.song_files(spark, base)
    star_store.write_table(star.songplays(log, catalog), root, "songplays")
    stored = star_store.read_table(spark, root, "songplays").groupBy("year", "month").agg(F.count(F.lit(1)).alias("stored"))
    star.fan_out_by_month(log, catalog).join(stored, ["year", "month"], "full").write.parquet(f"{root}/audit")
    audit = spark.read.parquet(f"{root}/audit")
    wrong = audit.where(~F.col("stored").eqNullSafe(F.col("events") + F.col("time_extra") + F.col("catalog_extra")))
    if months := [f"{r['year']}-{r['month']:02}" for r in wrong.select("year", "month").collect()]:
        raise ValueError(f"Stored song-plays do not match the log in {', '.join(months)}")
    return audit


def month_reload(spark: SparkSession, base: str, month: str = "2024/12") -> DataFrame:
    """Reload users, time and songplays from one month's log files; return the audit."""
    root = run_folder(spark, "month")
    counts = loads.load_activity(tables.listen_events(spark, base), tables.song_files(spark, base), root, months=[month])
    return loads.audit_frame(spark, {k: counts[k] for k in ["users", "time", "songplays"]})


def report_pack(spark: SparkSession, base: str) -> DataFrame:
    """Load the star, store user_snapshot as its user table, and return the four reports."""
    root = run_folder(spark, "reports")
    cat = tables.song_files(spark, base)
    loads.load_catalog(cat, root)
    loads.load_activity(tables.listen_events(spark, base), cat, root)
    star_store.write_table(tables.user_snapshot(spark, base), root, "users")
    return loads.report_pack(spark, root)


# ---------------------------------------------------------------- result SQL of the builders
# The dimension builders keep, per key, the first record in the order of the
# remaining columns (ascending, NULLs last); the user dimension takes the
# latest event first.  The fact helpers below repeat the fan-out rules.

SONGS_DIM_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
    ORDER BY title NULLS LAST, artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
  FROM song_files
) WHERE rn = 1
"""

ARTISTS_DIM_SQL = """
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
    ORDER BY artist_name NULLS LAST, artist_location NULLS LAST, artist_latitude NULLS LAST,
             artist_longitude NULLS LAST) AS rn
  FROM song_files
) WHERE rn = 1
"""

USERS_DIM_SQL = """
SELECT userId, firstName, lastName, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId
    ORDER BY ts DESC NULLS LAST, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn
  FROM listen_events
) WHERE rn = 1
"""

TIME_DIM_SQL = """
SELECT ts AS milliseconds,
       to_timestamp(ts // 1000) AS datetime,
       CAST(hour(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(day(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(weekofyear(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS week,
       CAST(month(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(year(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(dayofweek(to_timestamp(ts // 1000) AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday
FROM listen_events
"""

_FACT_ROWS_SQL = """
k AS (SELECT ts, count(*) AS k FROM listen_events WHERE ts IS NOT NULL GROUP BY ts),
m AS (SELECT artist_name, title, duration, song_id, artist_id FROM song_files
      WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL),
fact AS (
  SELECT CAST(year(to_timestamp(e.ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(to_timestamp(e.ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS month,
         to_timestamp(e.ts // 1000) AS start_time, e.userId AS userid, e.level, m.song_id, m.artist_id,
         e.sessionId, e.location, e.userAgent
  FROM listen_events e JOIN k ON e.ts = k.ts
  CROSS JOIN LATERAL (SELECT unnest(range(k.k))) AS copies(c)
  LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title AND e.length = m.duration
)"""

ACTIVITY_LOAD_SQL = "WITH " + _FACT_ROWS_SQL + """
SELECT start_time, userid, level, song_id, artist_id, sessionId, location, userAgent, year, month FROM fact
"""

SONGPLAYS_PER_EVENT_SQL = """
WITH m AS (
  SELECT artist_name, title, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_name, title, duration
      ORDER BY song_id NULLS LAST, artist_id NULLS LAST) AS rn
    FROM song_files WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
  ) WHERE rn = 1
)
SELECT CAST(year(to_timestamp(e.ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(e.ts // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       to_timestamp(e.ts // 1000) AS start_time, e.userId AS userid, e.level, m.song_id, m.artist_id,
       e.sessionId, e.location, e.userAgent
FROM listen_events e LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title AND e.length = m.duration
WHERE e.ts IS NOT NULL
"""

PLAYS_BY_TITLE_SQL = "WITH " + _FACT_ROWS_SQL + """,
songs AS (""" + SONGS_DIM_SQL + """)
SELECT count(*) AS total, songs.title FROM fact JOIN songs ON fact.song_id = songs.song_id
GROUP BY songs.title HAVING count(*) >= 5
"""

PLAYS_BY_ARTIST_LEVEL_SQL = "WITH " + _FACT_ROWS_SQL + """,
artists AS (""" + ARTISTS_DIM_SQL + """)
SELECT fact.artist_id, artists.artist_name, fact.level, count(*) AS plays
FROM fact JOIN artists ON fact.artist_id = artists.artist_id
GROUP BY fact.artist_id, artists.artist_name, fact.level
"""

SESSION_PLAY_DEDUP_SQL = "WITH " + _FACT_ROWS_SQL + """
SELECT userid, level, song_id, artist_id, sessionId, start_time, year, month, location, userAgent FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, level, song_id, artist_id, sessionId
    ORDER BY start_time NULLS FIRST, year NULLS FIRST, month NULLS FIRST, location NULLS FIRST,
             userAgent NULLS FIRST) AS rn
  FROM fact
) WHERE rn = 1
"""

STAR_REFRESH_SQL = "WITH " + _FACT_ROWS_SQL + """
SELECT 'songs' AS table_name, count(DISTINCT coalesce(song_id, '<null>')) AS row_count FROM song_files
UNION ALL SELECT 'artists', count(DISTINCT coalesce(artist_id, '<null>')) FROM song_files
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userId FROM listen_events))
UNION ALL SELECT 'time', count(*) FROM listen_events
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
"""

SONGPLAYS_RECONCILIATION_SQL = """
WITH k AS (SELECT ts, count(*) AS k FROM listen_events WHERE ts IS NOT NULL GROUP BY ts),
m AS (SELECT artist_name, title, duration, count(*) AS m FROM song_files GROUP BY ALL),
e AS (SELECT epoch_ms(e.ts) AS t, k, m FROM listen_events e JOIN k ON e.ts = k.ts
      LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title AND e.length = m.duration)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(*) AS events, count(m) AS matched,
       CAST(sum(k - 1) AS BIGINT) AS time_extra, CAST(sum(k * (coalesce(m, 1) - 1)) AS BIGINT) AS catalog_extra,
       CAST(sum(k * coalesce(m, 1)) AS BIGINT) AS stored
FROM e GROUP BY 1, 2
"""

USER_ERASURE_SQL = "WITH " + _FACT_ROWS_SQL + """,
gone AS (SELECT DISTINCT userId FROM listen_events WHERE page = 'CancellationConfirmation' AND userId <> '')
SELECT 'users' AS table_name, (SELECT count(*) FROM gone) AS erased,
       (SELECT count(*) FROM (SELECT DISTINCT userId FROM listen_events)) - (SELECT count(*) FROM gone) AS stored
UNION ALL
SELECT 'songplays', count(*) FILTER (WHERE userid IN (SELECT userId FROM gone)), count(*) FROM fact
"""

CATALOG_LOAD_SQL = """
SELECT song_id, title, duration, CAST(year AS INTEGER) AS year, nullif(artist_id, '') AS artist_id
FROM (""" + SONGS_DIM_SQL + """)
"""


REPORT_PACK_SQL = "WITH " + _FACT_ROWS_SQL + """,
songs AS (""" + SONGS_DIM_SQL + """)
SELECT 'plays_by_title' AS report, songs.title AS label, count(*) AS total
FROM fact JOIN songs ON fact.song_id = songs.song_id GROUP BY songs.title HAVING count(*) >= 5
UNION ALL SELECT 'users_by_gender', gender, count(*) FROM user_snapshot WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'users_by_level', level, count(*) FROM user_snapshot WHERE userId IS NOT NULL GROUP BY level
UNION ALL SELECT 'users_by_gender_level',
       CASE WHEN gender = 'M' THEN 'Male - ' || level WHEN gender = 'F' THEN 'Female - ' || level END, count(*)
FROM user_snapshot WHERE gender IS NOT NULL GROUP BY gender, level
"""

MONTH_RELOAD_SQL = """
WITH sel AS (SELECT * FROM listen_events WHERE starts_with(file_path, 'log_data/2024/12/')),
k AS (SELECT ts, count(*) AS k FROM sel WHERE ts IS NOT NULL GROUP BY ts),
m AS (SELECT artist_name, title, duration, count(*) AS m FROM song_files GROUP BY ALL)
SELECT 'users' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT userId FROM sel)) AS row_count
UNION ALL SELECT 'time', (SELECT count(*) FROM sel)
UNION ALL SELECT 'songplays', CAST((
  SELECT sum(k.k * greatest(coalesce(m.m, 0), 1)) FROM sel e JOIN k ON e.ts = k.ts
  LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title AND e.length = m.duration) AS BIGINT)
"""
