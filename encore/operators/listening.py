"""How many songs play at once, and how paying users' fees are shared among the artists they play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.operators.dedup import distinct_by
from encore.operators.joins import left_join
from encore.operators.star import MATCH_PAIRS, catalog_match_keys
from encore.operators.usage import PLAY_PAGE, is_user


def distinct_plays(events: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of timed plays; an event delivered again, in any file, is the same play."""
    fields = [name for name, _ in schemas.LOG_FIELDS]
    return distinct_by(events.where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()), fields, list(keep))


def play_runs(events: DataFrame, *keys: str) -> DataFrame:
    """Plays with a length, as ``keys`` and the milliseconds from ``start`` to before ``end`` (whole seconds, rounded up)."""
    timed = (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf")) & ~F.isnan("length")
    return events.where(timed).select(*keys, F.col("ts").alias("start"), (F.col("ts") + F.ceil("length") * 1000).alias("end"))


def hour_of(at: Column | str) -> Column:
    """The full hour of a time in milliseconds."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(calendar.MS_PER_HOUR))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day the greatest number of plays running at one moment, and the first such moment.

    A play runs for its length in whole seconds, rounded up.  Starts and ends are summed in
    order within each hour.  A play still running at an hour's start is carried into it, so
    hours are counted apart from each other, and no task sees more than one hour's moments.
    """
    runs = play_runs(distinct_plays(events, "page", "ts", "length"))
    step = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("step"))
    first, last = hour_of("start") + calendar.MS_PER_HOUR, hour_of(F.col("end") - 1)
    carried = F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last), F.lit(calendar.MS_PER_HOUR)), lambda at: step(at, 1)))
    ends = F.when(F.col("end") % calendar.MS_PER_HOUR != 0, F.array(step(F.col("end"), -1)))
    # All moments of a play come from one row, so the plays are told apart only once.
    none = F.array().cast("array<struct<at: long, step: int>>")
    moments = runs.select(F.inline(F.concat(F.array(step(F.col("start"), 1)), F.coalesce(ends, none), F.coalesce(carried, none))))
    moments = moments.groupBy("at").agg(F.sum("step").alias("step")).withColumn("hour", hour_of("at"))
    running = F.sum("step").over(Window.partitionBy("hour").orderBy("at"))
    best = F.max(F.struct(F.col("running"), (-F.col("at")).alias("before"))).alias("best")
    per_day = moments.withColumn("running", running).where("running > 0").groupBy(calendar.utc_date("hour").alias("day")).agg(best)
    return per_day.select("day", F.col("best.running").alias("peak"), F.timestamp_millis(-F.col("best.before")).alias("peak_at"))


def artist_payout_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and artist: paid plays, listeners, and the part of the month's fees that goes to the artist.

    Each user with a paid play in a month has one equal fee, split equally over the user's paid
    plays.  A play belongs to the artist of the catalog record that matches it exactly, the
    smallest id if there are several; NULL is a group for plays without one.
    """
    month = F.trunc(calendar.utc_date("ts"), "month").alias("month")
    paid = distinct_plays(events.where((F.col("level") == "paid") & is_user()), "ts", "userId", *[l for l, _ in MATCH_PAIRS])
    played = paid.groupBy(month, "userId", *[l for l, _ in MATCH_PAIRS]).agg(F.count(F.lit(1)).alias("plays"))
    artist = catalog_match_keys(catalog).groupBy(*[r for _, r in MATCH_PAIRS]).agg(F.min("artist_id").alias("artist_id"))
    per_user = left_join(played, artist, MATCH_PAIRS).groupBy("month", "userId", "artist_id").agg(F.sum("plays").alias("plays"))
    # By now a user has one row per artist and month.
    fee = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "userId"))
    shares = per_user.withColumn("fee", fee).groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("fee").alias("fees"))
    months = shares.groupBy("month").agg(F.sum("fees").alias("all_fees"))
    return shares.join(months, "month").select("month", "artist_id", "plays", "listeners", (F.col("fees") / F.col("all_fees")).alias("share"))
