"""Jobs over the activity log: usage metrics, lifecycle, sessions and data quality.

The SQL constants state, for DuckDB over the delivered tables registered under
their own names, what the matching job returns; the tests compare against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import lifecycle, listeners, listening, quality, sequences, usage
from encore.sources import tables


def _log(spark, base):
    return tables.listen_events(spark, base)


# ---------------------------------------------------------------- usage

def top_songs_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ten most played tracks of each UTC day."""
    return usage.top_songs_daily(_log(spark, base))


TOP_SONGS_DAILY_SQL = """
WITH d AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day, artist, song, count(*) AS plays
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
  GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, artist, song, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, artist COLLATE "binary", song COLLATE "binary") AS rank FROM d
) WHERE rank <= 10
"""


def top_artists(spark: SparkSession, base: str) -> DataFrame:
    """The 50 artists with the most plays, with their distinct listeners."""
    return usage.top_artists(_log(spark, base))


TOP_ARTISTS_SQL = """
WITH a AS (
  SELECT artist, count(*) AS plays,
         count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL GROUP BY artist
)
SELECT CAST(rank AS INTEGER) AS rank, artist, plays, listeners FROM (
  SELECT *, row_number() OVER (ORDER BY plays DESC, artist) AS rank FROM a
) WHERE rank <= 50
"""


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily active users, sessions and plays."""
    return usage.daily_active_users(_log(spark, base))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS active_users,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
"""


def weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users per ISO week (weeks start on Monday, UTC)."""
    return usage.weekly_active_users(_log(spark, base))


WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS active_users
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
"""


def monthly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Monthly active users and how many of them were paying."""
    return usage.monthly_active_users(_log(spark, base))


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month_start,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' AND level = 'paid' THEN userId END) AS paid_users
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
"""


def plays_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Plays per local hour of day in America/New_York, with their share."""
    return usage.plays_by_hour(_log(spark, base), "America/New_York")


PLAYS_BY_HOUR_SQL = """
WITH h AS (
  SELECT CAST(hour(timezone('America/New_York', to_timestamp(ts // 1000))) AS INTEGER) AS hour, count(*) AS plays
  FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
)
SELECT hour, plays, plays / (SELECT sum(plays) FROM h) AS share FROM h
"""


def plays_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per UTC day of week (Sunday = 1)."""
    return usage.plays_by_weekday(_log(spark, base))


PLAYS_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday, count(*) AS plays,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""


def plays_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per client platform read from the user agent."""
    return usage.plays_by_platform(_log(spark, base))


PLAYS_BY_PLATFORM_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'iPad') THEN 'iPad'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""


def plays_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Plays and listeners per region code from the user location."""
    return usage.plays_by_region(_log(spark, base))


PLAYS_BY_REGION_SQL = """
SELECT CASE WHEN contains(location, ', ') THEN trim(regexp_extract(location, '^.*, (.*)$', 1)) END AS region,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""


def song_popularity_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Plays per track split by free, paid and other levels."""
    return usage.song_popularity_by_level(_log(spark, base))


SONG_POPULARITY_BY_LEVEL_SQL = """
SELECT artist, song,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS other_plays
FROM listen_events
WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
"""


def artist_reach(spark: SparkSession, base: str) -> DataFrame:
    """Plays, distinct listeners and sessions of every played artist."""
    return usage.artist_reach(_log(spark, base))


ARTIST_REACH_SQL = """
SELECT artist, count(*) AS plays,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners,
       count(DISTINCT sessionId) AS sessions
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL GROUP BY artist
"""


def rolling_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users per day and over the seven days ending on it."""
    return usage.rolling_active_users(_log(spark, base))


ROLLING_ACTIVE_USERS_SQL = """
WITH r AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM listen_events WHERE ts IS NOT NULL),
days AS (SELECT DISTINCT day FROM r),
ud AS (SELECT DISTINCT day, userId FROM r WHERE userId IS NOT NULL AND userId <> '')
SELECT d.day,
       (SELECT count(*) FROM ud WHERE ud.day = d.day) AS active_1d,
       (SELECT count(DISTINCT userId) FROM ud WHERE ud.day BETWEEN d.day - 6 AND d.day) AS active_7d
FROM days d
"""


def advert_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Daily adverts and adverts per active free user."""
    return usage.advert_exposure(_log(spark, base))


ADVERT_EXPOSURE_SQL = """
SELECT day, adverts, free_users, CASE WHEN free_users > 0 THEN adverts / free_users END AS per_free_user FROM (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day,
         count(*) FILTER (WHERE page = 'Advert') AS adverts,
         count(DISTINCT CASE WHEN level = 'free' AND userId IS NOT NULL AND userId <> '' THEN userId END) AS free_users
  FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
)
"""


def error_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly requests, failed requests and their share."""
    return usage.error_rate_by_hour(_log(spark, base))


ERROR_RATE_BY_HOUR_SQL = """
SELECT hour_start, requests, errors, errors / requests AS rate FROM (
  SELECT epoch_ms(ts - ts % 3600000) AS hour_start, count(*) AS requests,
         count(*) FILTER (WHERE status >= 400) AS errors
  FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
)
"""


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per app session."""
    return usage.session_summary(_log(spark, base))


SESSION_SUMMARY_SQL = """
SELECT sessionId, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS tracks,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, (max(ts) - min(ts)) / 1000.0 AS seconds
FROM listen_events WHERE ts IS NOT NULL GROUP BY sessionId
"""


def user_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-user events, plays, sessions, active days, first and last activity."""
    return usage.user_engagement(_log(spark, base))


USER_ENGAGEMENT_SQL = """
SELECT userId, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days,
       epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen
FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> '' GROUP BY userId
"""


# ---------------------------------------------------------------- lifecycle

def new_vs_returning_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily first-time and returning active users."""
    return lifecycle.new_vs_returning_users(_log(spark, base))


NEW_VS_RETURNING_USERS_SQL = """
WITH r AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM listen_events WHERE ts IS NOT NULL),
f AS (SELECT userId, min(day) AS first_day FROM r WHERE userId <> '' GROUP BY userId),
ud AS (SELECT DISTINCT day, userId FROM r WHERE userId <> '')
SELECT d.day,
       count(ud.userId) FILTER (WHERE ud.day = f.first_day) AS new_users,
       count(ud.userId) FILTER (WHERE ud.day > f.first_day) AS returning_users
FROM (SELECT DISTINCT day FROM r) d LEFT JOIN ud ON ud.day = d.day LEFT JOIN f ON f.userId = ud.userId
GROUP BY d.day
"""


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohorts of first-seen users and their activity n weeks later."""
    return lifecycle.retention_cohorts(_log(spark, base))


RETENTION_COHORTS_SQL = """
WITH uw AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM listen_events WHERE ts IS NOT NULL AND userId <> ''
), c AS (SELECT userId, min(week) AS cohort_week FROM uw GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM uw JOIN c USING (userId) JOIN s USING (cohort_week)
GROUP BY 1, 2
"""


def level_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Weekly users who upgraded to or downgraded from paid."""
    return lifecycle.level_conversions(_log(spark, base))


LEVEL_CONVERSIONS_SQL = """
SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start,
       count(DISTINCT userId) FILTER (WHERE page = 'SubmitUpgrade') AS upgrades,
       count(DISTINCT userId) FILTER (WHERE page = 'SubmitDowngrade') AS downgrades
FROM listen_events
WHERE ts IS NOT NULL AND userId <> '' AND page IN ('SubmitUpgrade', 'SubmitDowngrade')
GROUP BY 1
"""


def time_to_upgrade(spark: SparkSession, base: str) -> DataFrame:
    """Time from first activity to first upgrade, and plays before it."""
    return lifecycle.time_to_upgrade(_log(spark, base))


TIME_TO_UPGRADE_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
u AS (
  SELECT userId, min(ts) AS f, min(ts) FILTER (WHERE page = 'SubmitUpgrade') AS up
  FROM r GROUP BY userId HAVING up IS NOT NULL
)
SELECT u.userId, epoch_ms(u.f) AS first_seen, epoch_ms(u.up) AS upgraded_at, (u.up - u.f) / 86400000.0 AS days,
       (SELECT count(*) FROM r WHERE r.userId = u.userId AND r.page = 'NextSong' AND r.ts < u.up) AS plays_before
FROM u
"""


def churned_users(spark: SparkSession, base: str) -> DataFrame:
    """Users who cancelled, with their listening before cancelling."""
    return lifecycle.churned_users(_log(spark, base))


CHURNED_USERS_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(ts) AS c FROM r WHERE page = 'CancellationConfirmation' GROUP BY userId)
SELECT c.userId, epoch_ms(c.c) AS cancelled_at,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.c) AS plays_before,
       count(DISTINCT r.sessionId) AS sessions,
       coalesce(bool_or(r.level = 'paid'), false) AS paid_before
FROM c JOIN r ON r.userId = c.userId AND r.ts <= c.c
GROUP BY c.userId, c.c
"""


def listening_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each user's longest run of consecutive play days."""
    return lifecycle.listening_streaks(_log(spark, base))


LISTENING_STREAKS_SQL = """
WITH d AS (
  SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
), g AS (
  SELECT userId, day, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INTEGER) AS grp FROM d
), s AS (SELECT userId, count(*) AS len, min(day) AS start FROM g GROUP BY userId, grp)
SELECT userId, CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start,
       CAST(sum(len) AS BIGINT) AS play_days
FROM s GROUP BY userId
"""


def gap_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions re-derived from 30-minute inactivity gaps, against the app's session ids."""
    return lifecycle.gap_sessions(_log(spark, base))


GAP_SESSIONS_SQL = """
WITH r AS (SELECT userId, ts, page, sessionId FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
p AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 1800000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM p)
SELECT userId, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS app_sessions
FROM s GROUP BY userId, n
"""


def user_level_history(spark: SparkSession, base: str) -> DataFrame:
    """Each user's free and paid periods as validity intervals."""
    return lifecycle.user_level_history(_log(spark, base))


USER_LEVEL_HISTORY_SQL = """
WITH c AS (SELECT userId, ts, level, count(*) AS n FROM listen_events
           WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL),
m AS (SELECT userId, ts, count(*) AS kinds, max(level) AS last FROM c GROUP BY userId, ts),
k AS (SELECT *, max(CASE WHEN kinds <> 2 THEN ts END) OVER (PARTITION BY userId ORDER BY ts) AS known FROM m),
t AS (SELECT k.*, b.last AS level_known,
             count(*) FILTER (WHERE k.kinds = 2) OVER (PARTITION BY k.userId, k.known ORDER BY k.ts) AS turn
      FROM k LEFT JOIN m b ON b.userId = k.userId AND b.ts = k.known),
r AS (SELECT c.*, CASE WHEN t.kinds <> 2 THEN c.level
                       WHEN (coalesce(t.level_known, '') = t.last) = (t.turn % 2 = 1) THEN CASE WHEN c.level = t.last THEN '0' ELSE '1' END
                       ELSE CASE WHEN c.level = t.last THEN '1' ELSE '0' END END AS place
      FROM c JOIN t ON c.userId = t.userId AND c.ts = t.ts),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, place) AS prev FROM r),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                 OVER (PARTITION BY userId ORDER BY ts, place ROWS UNBOUNDED PRECEDING) AS run FROM p),
runs AS (SELECT userId, run, any_value(level) AS level, min(ts) AS start, CAST(sum(n) AS BIGINT) AS events FROM g GROUP BY userId, run)
SELECT userId, level, epoch_ms(start) AS valid_from,
       epoch_ms(lead(start) OVER (PARTITION BY userId ORDER BY run)) AS valid_to, events
FROM runs
"""


# ---------------------------------------------------------------- sequences

def song_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often one track directly follows another within a session."""
    return sequences.song_transitions(_log(spark, base))


_SESSION_PLAYS_SQL = """
WITH p AS (
  SELECT sessionId, itemInSession, first(artist ORDER BY artist, song) AS artist, first(song ORDER BY artist, song) AS song
  FROM listen_events
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
  GROUP BY sessionId, itemInSession
), s AS (
  SELECT *, lag(artist) OVER (PARTITION BY sessionId ORDER BY itemInSession) AS prev_artist,
            lag(song) OVER (PARTITION BY sessionId ORDER BY itemInSession) AS prev_song
  FROM p
)"""

SONG_TRANSITIONS_SQL = "WITH " + _SESSION_PLAYS_SQL.strip()[len("WITH "):] + """
SELECT prev_artist AS from_artist, prev_song AS from_song, artist AS to_artist, song AS to_song, count(*) AS transitions
FROM s WHERE prev_artist IS NOT NULL GROUP BY 1, 2, 3, 4
"""

REPEAT_LISTENS_SQL = "WITH " + _SESSION_PLAYS_SQL.strip()[len("WITH "):] + """
SELECT artist, song, count(*) AS repeats, count(DISTINCT sessionId) AS sessions
FROM s WHERE prev_artist = artist AND prev_song = song GROUP BY 1, 2
"""


def repeat_listens(spark: SparkSession, base: str) -> DataFrame:
    """Tracks most often played again straight after themselves within a session."""
    return sequences.repeat_listens(_log(spark, base))


# ---------------------------------------------------------------- quality

def event_validation(spark: SparkSession, base: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Rows breaking each data rule of the log; with ``limits``, fail when a rule exceeds its limit."""
    counts = quality.event_validation(_log(spark, base))
    if limits:
        quality.enforce_limits(counts, limits)
    return counts


EVENT_VALIDATION_SQL = """
UNPIVOT (
  SELECT count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE ts IS NOT NULL AND (ts < 1729468800000 OR ts >= 1736899200000)) AS ts_outside_span,
         count(*) FILTER (WHERE userId IS NULL OR userId = '') AS no_user,
         count(*) FILTER (WHERE page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL)) AS play_without_track,
         count(*) FILTER (WHERE (page IS NULL OR page <> 'NextSong') AND (artist IS NOT NULL OR song IS NOT NULL OR length IS NOT NULL)) AS track_without_play,
         count(*) FILTER (WHERE length IS NOT NULL AND length <= 0) AS bad_length,
         count(*) FILTER (WHERE level IS NULL) AS null_level
  FROM listen_events
) ON COLUMNS(*) INTO NAME rule VALUE rows
"""


def exact_duplicate_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct log rows with their number of identical copies."""
    return quality.exact_duplicate_events(_log(spark, base))


EXACT_DUPLICATE_EVENTS_SQL = """
SELECT *, count(*) AS copies FROM listen_events GROUP BY ALL
"""


def redelivered_events(spark: SparkSession, base: str) -> DataFrame:
    """Events delivered in more than one file."""
    return quality.redelivered_events(_log(spark, base))


REDELIVERED_EVENTS_SQL = """
SELECT sessionId, itemInSession, ts, count(DISTINCT file_path) AS files,
       min(file_path) AS first_file, max(file_path) AS last_file
FROM listen_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(DISTINCT file_path) >= 2
"""


def catalog_artist_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Artists whose catalog records disagree on name, location or coordinates."""
    return quality.catalog_artist_conflicts(tables.song_files(spark, base))


CATALOG_ARTIST_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT artist_id, count(*) AS records, count(DISTINCT row(artist_name)) AS names,
         count(DISTINCT row(artist_location)) AS locations,
         count(DISTINCT row(artist_latitude, artist_longitude)) AS coords
  FROM song_files WHERE artist_id IS NOT NULL GROUP BY artist_id
) WHERE names > 1 OR locations > 1 OR coords > 1
"""


def song_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """song_ids delivered with differing records."""
    return quality.song_id_conflicts(tables.song_files(spark, base))


SONG_ID_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT song_id, count(*) AS records, count(DISTINCT row(title, artist_id, year, duration)) AS variants,
         count(DISTINCT row(year)) AS years, count(DISTINCT row(duration)) AS durations
  FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id
) WHERE variants >= 2
"""


def late_filed_events(spark: SparkSession, base: str) -> DataFrame:
    """Rows per file day and days between event day and file day."""
    return quality.late_filed_events(_log(spark, base))


LATE_FILED_EVENTS_SQL = """
SELECT fd AS file_date, CAST(fd - CAST(epoch_ms(ts) AS DATE) AS INTEGER) AS lag_days, count(*) AS rows FROM (
  SELECT ts, CAST(substr(regexp_extract(file_path, '[^/]*$'), 1, 10) AS DATE) AS fd
  FROM listen_events WHERE ts IS NOT NULL
) GROUP BY 1, 2
"""


def match_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of plays matching the catalog exactly."""
    return quality.match_rate_by_day(_log(spark, base), tables.song_files(spark, base))


MATCH_RATE_BY_DAY_SQL = """
WITH k AS (SELECT DISTINCT artist_name, title, duration FROM song_files)
SELECT day, plays, matched, matched / plays AS rate FROM (
  SELECT CAST(epoch_ms(e.ts) AS DATE) AS day, count(*) AS plays, count(k.title) AS matched
  FROM listen_events e LEFT JOIN k ON e.artist = k.artist_name AND e.song = k.title AND e.length = k.duration
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL GROUP BY 1
)
"""


def unmatched_tracks(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most played artist-and-title pairs that never match the catalog."""
    return quality.unmatched_tracks(_log(spark, base), tables.song_files(spark, base))


UNMATCHED_TRACKS_SQL = """
WITH k AS (SELECT DISTINCT artist_name, title, duration FROM song_files)
SELECT e.artist, e.song, count(*) AS plays, count(DISTINCT e.length) AS lengths
FROM listen_events e ANTI JOIN k ON e.artist = k.artist_name AND e.song = k.title AND e.length = k.duration
WHERE e.artist IS NOT NULL AND e.song IS NOT NULL AND e.length IS NOT NULL
GROUP BY 1, 2 ORDER BY plays DESC, e.artist COLLATE "binary", e.song COLLATE "binary" LIMIT 100
"""


def catalog_match_relaxed(spark: SparkSession, base: str) -> DataFrame:
    """Exact versus relaxed catalog matches of each played track."""
    return quality.catalog_match_relaxed(_log(spark, base), tables.song_files(spark, base))


CATALOG_MATCH_RELAXED_SQL = """
WITH t AS (
  SELECT DISTINCT artist, song, length FROM listen_events
  WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
), c AS (
  SELECT song_id, artist_name, title, duration,
         lower(trim(nfc_normalize(artist_name), ' \t\n\r\x0b\x0c')) AS na,
         lower(trim(nfc_normalize(title), ' \t\n\r\x0b\x0c')) AS nt
  FROM song_files WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
)
SELECT t.artist, t.song, t.length,
       (SELECT count(DISTINCT song_id) FROM c WHERE c.artist_name = t.artist AND c.title = t.song AND c.duration = t.length) AS exact_songs,
       (SELECT count(DISTINCT song_id) FROM c
        WHERE c.na = lower(trim(nfc_normalize(t.artist), ' \t\n\r\x0b\x0c'))
          AND c.nt = lower(trim(nfc_normalize(t.song), ' \t\n\r\x0b\x0c'))
          AND abs(c.duration - t.length) <= 0.001) AS relaxed_songs
FROM t
"""


# ---------------------------------------------------------------- capacity and payouts

def peak_concurrent_plays(spark: SparkSession, base: str) -> DataFrame:
    """Each day's greatest number of songs playing at once."""
    return listening.peak_concurrent_plays(_log(spark, base))


_DISTINCT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (file_path) FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)"""

PEAK_CONCURRENT_PLAYS_SQL = _DISTINCT_PLAYS_SQL + """,
runs AS (SELECT ts AS s, ts + CAST(ceil(length) AS BIGINT) * 1000 AS e FROM p WHERE length > 0 AND isfinite(length)),
days AS (SELECT DISTINCT unnest(generate_series(s // 86400000, (e - 1) // 86400000)) AS day FROM runs),
steps AS (SELECT s AS t, 1 AS step FROM runs UNION ALL SELECT e, -1 FROM runs UNION ALL SELECT day * 86400000, 0 FROM days),
moments AS (SELECT t, sum(step) AS step FROM steps GROUP BY t),
running AS (SELECT t, sum(step) OVER (ORDER BY t) AS n FROM moments)
SELECT CAST(epoch_ms(t) AS DATE) AS day, CAST(n AS BIGINT) AS peak, epoch_ms(t) AS peak_at FROM (
  SELECT *, row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) AS rn FROM running WHERE n > 0
) WHERE rn = 1
"""


def artist_payout_shares(spark: SparkSession, base: str) -> DataFrame:
    """Every artist's share of each month's fees, split over what the paying users played."""
    return listening.artist_payout_shares(_log(spark, base), tables.song_files(spark, base))


ARTIST_PAYOUT_SHARES_SQL = _DISTINCT_PLAYS_SQL + """,
a AS (SELECT artist_name, title, duration, min(artist_id) AS artist_id FROM song_files GROUP BY ALL),
paid AS (
  SELECT CAST(date_trunc('month', epoch_ms(p.ts)) AS DATE) AS month, p.userId, a.artist_id
  FROM p LEFT JOIN a ON p.artist = a.artist_name AND p.song = a.title AND p.length = a.duration
  WHERE p.level = 'paid' AND p.userId <> ''
), fees AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, userId) AS fee FROM paid),
users AS (SELECT month, count(DISTINCT userId) AS n FROM paid GROUP BY month)
SELECT fees.month, artist_id, count(*) AS plays, count(DISTINCT userId) AS listeners, sum(fee) / any_value(n) AS share
FROM fees JOIN users ON fees.month = users.month GROUP BY fees.month, artist_id
"""


# ---------------------------------------------------------------- single listeners

def listener_recap(spark: SparkSession, base: str) -> DataFrame:
    """Every listener's plays, minutes and favourites."""
    return listeners.listener_recap(_log(spark, base))


LISTENER_RECAP_SQL = _DISTINCT_PLAYS_SQL + """,
u AS (SELECT *, CASE WHEN length > 0 AND NOT isnan(length) THEN length ELSE 0 END AS s FROM p
      WHERE userId <> '' AND artist IS NOT NULL AND song IS NOT NULL),
a AS (SELECT userId, artist, count(*) AS n FROM u GROUP BY ALL),
ar AS (SELECT *, rank() OVER (PARTITION BY artist ORDER BY n DESC) AS fan_rank,
              row_number() OVER (PARTITION BY userId ORDER BY n DESC, artist) AS place FROM a),
t AS (SELECT userId, artist, song, row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, artist, song) AS place
      FROM u GROUP BY userId, artist, song)
SELECT u.userId, count(*) AS plays, sum(s) / 60 AS minutes, any_value(ar.artist) AS top_artist, any_value(ar.n) AS top_artist_plays,
       any_value(fan_rank) AS fan_rank, any_value(t.song) AS top_song, any_value(t.artist) AS top_song_artist
FROM u JOIN ar ON u.userId = ar.userId AND ar.place = 1 JOIN t ON u.userId = t.userId AND t.place = 1 GROUP BY u.userId
"""


def upgrade_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Weekly way of listeners from the first advert to the upgrade."""
    return listeners.upgrade_funnel(_log(spark, base))


UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT userId, ts, page FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
a AS (SELECT userId, min(ts) AS t FROM e WHERE page = 'Advert' GROUP BY userId),
o AS (SELECT e.userId, min(ts) AS t FROM e JOIN a ON e.userId = a.userId WHERE page = 'Upgrade' AND ts > t GROUP BY e.userId),
s AS (SELECT e.userId, min(ts) AS t FROM e JOIN o ON e.userId = o.userId WHERE page = 'SubmitUpgrade' AND ts > t GROUP BY e.userId)
SELECT CAST(date_trunc('week', epoch_ms(a.t)) AS DATE) AS week_start, count(*) AS saw_advert, count(o.t) AS opened_upgrade, count(s.t) AS upgraded
FROM a LEFT JOIN o ON a.userId = o.userId LEFT JOIN s ON a.userId = s.userId GROUP BY 1
"""


def shared_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that play in two sessions at once."""
    return listeners.shared_accounts(_log(spark, base))


SHARED_ACCOUNTS_SQL = _DISTINCT_PLAYS_SQL + """,
r AS (SELECT userId, sessionId, ts AS s, ts + CAST(ceil(length) AS BIGINT) * 1000 AS e FROM p
      WHERE userId <> '' AND length > 0 AND isfinite(length)),
b AS (SELECT a.userId, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e, a.sessionId
      FROM r a JOIN r b ON a.userId = b.userId AND a.sessionId <> b.sessionId AND a.s < b.e AND b.s < a.e),
m AS (SELECT userId, s, e, max(e) OVER (PARTITION BY userId ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done FROM b)
SELECT m.userId, CAST(sum(greatest(0, e - greatest(s, coalesce(done, s)))) AS BIGINT) AS shared_ms, any_value(n) AS sessions, epoch_ms(min(s)) AS first_at
FROM m JOIN (SELECT userId, count(DISTINCT sessionId) AS n FROM b GROUP BY userId) c ON m.userId = c.userId GROUP BY m.userId
"""


def track_feedback(spark: SparkSession, base: str) -> DataFrame:
    """How every track is received: plays, likes, dislikes and playlist additions."""
    return listeners.track_feedback(_log(spark, base))


TRACK_FEEDBACK_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (file_path) FROM listen_events WHERE page IN ('NextSong', 'Like', 'Dislike', 'AddToPlaylist')),
f AS (SELECT sessionId, itemInSession AS item, artist, song, row_number() OVER (PARTITION BY sessionId, itemInSession
        ORDER BY artist NULLS LAST, song NULLS LAST) AS place FROM e WHERE page = 'NextSong'),
c AS (SELECT e.page, f.artist, f.song FROM (SELECT * FROM e WHERE page <> 'NextSong') e
      ASOF LEFT JOIN (SELECT * FROM f WHERE place = 1) f ON e.sessionId = f.sessionId AND e.itemInSession > f.item
      UNION ALL SELECT page, artist, song FROM e WHERE page = 'NextSong')
SELECT CASE WHEN song IS NOT NULL THEN artist END AS artist, CASE WHEN artist IS NOT NULL THEN song END AS song,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Like') AS likes,
       count(*) FILTER (WHERE page = 'Dislike') AS dislikes, count(*) FILTER (WHERE page = 'AddToPlaylist') AS playlist_adds
FROM c GROUP BY 1, 2
"""
