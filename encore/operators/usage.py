"""Usage metrics over the activity log: plays, active users, reach, shares and rankings.

All metrics are plain grouped aggregates (pre-aggregated on each map task) over
the log; distinct counts run Spark's two-phase distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar, text

PLAY_PAGE = "NextSong"


def is_user() -> Column:
    """A real user: userId neither NULL nor ''."""
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def user_or_null() -> Column:
    """userId when it names a real user, else NULL (so distinct counts skip it)."""
    return F.when(is_user(), F.col("userId"))


def plays(log: DataFrame) -> DataFrame:
    """Play rows: page 'NextSong' with a timestamp; repeated rows count as delivered."""
    return log.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())


def track_plays(log: DataFrame) -> DataFrame:
    """Plays of an identifiable track (artist and song present)."""
    return plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())


def timed(log: DataFrame) -> DataFrame:
    """Rows with a timestamp, with their UTC day."""
    return log.where(F.col("ts").isNotNull()).withColumn("day", calendar.utc_date("ts"))


def _share(df: DataFrame, count_col: str, name: str) -> DataFrame:
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(name, F.col(count_col) / total)


def top_songs_daily(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played (artist, song) pairs of each UTC day, ranked without gaps."""
    daily = (
        track_plays(log).withColumn("day", calendar.utc_date("ts"))
        .groupBy("day", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("day").orderBy(F.col("plays").desc(), "artist", "song")
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "artist", "song", "plays")


def top_artists(log: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` artists with the most plays, with distinct listeners."""
    per_artist = (
        plays(log).where(F.col("artist").isNotNull()).groupBy("artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(user_or_null()).alias("listeners"))
    )
    top = per_artist.orderBy(F.col("plays").desc(), "artist").limit(n)
    w = Window.orderBy(F.col("plays").desc(), "artist")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist", "plays", "listeners")


def daily_active_users(log: DataFrame) -> DataFrame:
    return timed(log).groupBy("day").agg(
        F.count_distinct(user_or_null()).alias("active_users"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
    )


def weekly_active_users(log: DataFrame) -> DataFrame:
    return (
        timed(log).withColumn("week_start", calendar.week_monday(F.col("day")))
        .groupBy("week_start").agg(F.count_distinct(user_or_null()).alias("active_users"))
    )


def monthly_active_users(log: DataFrame) -> DataFrame:
    return (
        timed(log).withColumn("month_start", calendar.month_first(F.col("day")))
        .groupBy("month_start").agg(
            F.count_distinct(user_or_null()).alias("active_users"),
            F.count_distinct(F.when(F.col("level") == "paid", user_or_null())).alias("paid_users"),
        )
    )


def plays_by_hour(log: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Plays per local hour of day in ``tz`` (daylight saving applied) and their share."""
    per_hour = (
        plays(log).withColumn("hour", F.hour(calendar.wall_clock("ts", tz)))
        .groupBy("hour").agg(F.count(F.lit(1)).alias("plays"))
    )
    return _share(per_hour, "plays", "share").select(F.col("hour").cast("int"), "plays", "share")


def _plays_and_listeners(log: DataFrame, key: str, expr: Column) -> DataFrame:
    return (
        plays(log).withColumn(key, expr).groupBy(key)
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(user_or_null()).alias("listeners"))
    )


def plays_by_weekday(log: DataFrame) -> DataFrame:
    return _plays_and_listeners(log, "weekday", F.dayofweek(calendar.utc_date("ts")).cast("int"))


def plays_by_platform(log: DataFrame) -> DataFrame:
    return _plays_and_listeners(log, "platform", text.platform("userAgent"))


def plays_by_region(log: DataFrame) -> DataFrame:
    return _plays_and_listeners(log, "region", text.region("location"))


def song_popularity_by_level(log: DataFrame) -> DataFrame:
    lvl = F.col("level")
    return track_plays(log).groupBy("artist", "song").agg(
        F.count(F.when(lvl == "free", 1)).alias("free_plays"),
        F.count(F.when(lvl == "paid", 1)).alias("paid_plays"),
        F.count(F.when(lvl.isNull() | ~lvl.isin("free", "paid"), 1)).alias("other_plays"),
    )


def artist_reach(log: DataFrame) -> DataFrame:
    return plays(log).where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(user_or_null()).alias("listeners"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def rolling_active_users(log: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users on each day and over the ``days`` days ending on it."""
    t = timed(log)
    present = t.select("day").distinct()
    user_days = t.where(is_user()).select("userId", "day").distinct()
    one = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("active_1d"))
    # Each (user, day) counts towards the window of that day and the next days - 1.
    spread = user_days.select(
        "userId", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day")
    )
    seven = spread.groupBy("day").agg(F.count_distinct("userId").alias(f"active_{days}d"))
    out = present.join(one, "day", "left").join(seven, "day", "left")
    return out.select(
        "day",
        F.coalesce("active_1d", F.lit(0)).alias("active_1d"),
        F.coalesce(f"active_{days}d", F.lit(0)).alias(f"active_{days}d"),
    )


def advert_exposure(log: DataFrame) -> DataFrame:
    daily = timed(log).groupBy("day").agg(
        F.count(F.when(F.col("page") == "Advert", 1)).alias("adverts"),
        F.count_distinct(F.when(F.col("level") == "free", user_or_null())).alias("free_users"),
    )
    return daily.withColumn(
        "per_free_user", F.when(F.col("free_users") > 0, F.col("adverts") / F.col("free_users"))
    )


def error_rate_by_hour(log: DataFrame) -> DataFrame:
    hourly = (
        log.where(F.col("ts").isNotNull()).withColumn("hour_start", calendar.hour_start("ts"))
        .groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        )
    )
    return hourly.withColumn("rate", F.col("errors") / F.col("requests"))


def session_summary(log: DataFrame) -> DataFrame:
    """One row per app session: events, plays, distinct tracks, start, end and length."""
    is_track = (F.col("page") == PLAY_PAGE) & F.col("artist").isNotNull() & F.col("song").isNotNull()
    per = log.where(F.col("ts").isNotNull()).groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
        F.count_distinct(F.when(is_track, F.struct("artist", "song"))).alias("tracks"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
    )
    return per.select(
        "sessionId", "events", "plays", "tracks",
        calendar.instant_millis("__first").alias("started"),
        calendar.instant_millis("__last").alias("ended"),
        ((F.col("__last") - F.col("__first")) / F.lit(1000.0)).alias("seconds"),
    )


def user_engagement(log: DataFrame) -> DataFrame:
    per = timed(log).where(is_user()).groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct("day").alias("active_days"),
        F.min("ts").alias("__first"),
        F.max("ts").alias("__last"),
    )
    return per.select(
        "userId", "events", "plays", "sessions", "active_days",
        calendar.instant_millis("__first").alias("first_seen"),
        calendar.instant_millis("__last").alias("last_seen"),
    )
