"""What single listeners do: their favourites, their way to the paid level, accounts used by several, and reactions to songs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.operators.dedup import distinct_by
from encore.operators.joins import left_join
from encore.operators.listening import distinct_plays, hour_of, play_runs
from encore.operators.ordered import with_running_max
from encore.operators.usage import PLAY_PAGE, is_user
from encore.workspace import shared_root

REACTIONS = {"Like": "likes", "Dislike": "dislikes", "AddToPlaylist": "playlist_adds"}


def _most(*of: Column) -> Column:
    """The struct of ``of`` with the most plays, the first in order if several have as many."""
    return F.min(F.struct((-F.col("plays")).alias("less"), *of))


def listener_recap(events: DataFrame) -> DataFrame:
    """Per user with a play: plays, minutes, favourite artist and track, and rank among the artist's listeners.

    Plays are counted per user and track first, which leaves little of a busy user.  An artist's
    listeners are ranked by how many have each number of plays, so that no task sorts them all.
    """
    length = F.when((F.col("length") > 0) & ~F.isnan("length"), F.col("length")).otherwise(0.0)
    plays = distinct_plays(events.where(is_user() & F.col("artist").isNotNull() & F.col("song").isNotNull()), "userId", "artist", "song", "length")
    tracks = plays.groupBy("userId", "artist", "song").agg(F.count(F.lit(1)).alias("plays"), F.sum(length).alias("seconds"))
    shared_root(events.sparkSession)
    artists = tracks.groupBy("userId", "artist").agg(
        F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"), _most("song").alias("track")).checkpoint()
    users = artists.groupBy("userId").agg(
        F.sum("plays").alias("all_plays"), F.sum("seconds").alias("seconds"), _most("artist").alias("artist"),
        F.min(F.struct("track.less", "artist", "track.song")).alias("track"))
    levels = artists.groupBy("artist", "plays").agg(F.count(F.lit(1)).alias("users"))
    above = Window.partitionBy("artist").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(F.col("artist").alias("of_artist"), F.col("plays").alias("at_plays"), (F.coalesce(F.sum("users").over(above), F.lit(0)) + 1).alias("fan_rank"))
    recap = users.select(
        "userId", F.col("all_plays").alias("plays"), (F.col("seconds") / 60).alias("minutes"), F.col("artist.artist").alias("top_artist"),
        (-F.col("artist.less")).alias("top_artist_plays"), F.col("track.song").alias("top_song"), F.col("track.artist").alias("top_song_artist"))
    ranked = left_join(recap, ranks, [("top_artist", "of_artist"), ("top_artist_plays", "at_plays")])
    return ranked.select("userId", "plays", "minutes", "top_artist", "top_artist_plays", "fan_rank", "top_song", "top_song_artist")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per week of users' first advert: how many saw it, later opened the upgrade page, and later upgraded."""
    rows = events.where(is_user() & F.col("ts").isNotNull())

    def after(reached: DataFrame, page: str) -> DataFrame:
        """Each user's first ``page`` after the last stage."""
        opened = left_join(rows.where(F.col("page") == page).select("userId", "ts"), reached.select(F.col("userId").alias("__user"), F.col("at").alias("__at")), [("userId", "__user")])
        return opened.where(F.col("ts") > F.col("__at")).groupBy("userId").agg(F.min("ts").alias("at"))

    saw = rows.where(F.col("page") == "Advert").groupBy("userId").agg(F.min("ts").alias("at"))
    opened = after(saw, "Upgrade")
    upgraded = after(opened, "SubmitUpgrade").select("userId", F.lit(1).alias("upgraded"))
    stages = saw.join(opened.select("userId", F.lit(1).alias("opened")), "userId", "left").join(upgraded, "userId", "left")
    week = calendar.week_monday(calendar.utc_date("at")).alias("week_start")
    return stages.groupBy(week).agg(F.count(F.lit(1)).alias("saw_advert"), F.count("opened").alias("opened_upgrade"), F.count("upgraded").alias("upgraded"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users with plays of two sessions running at one moment: for how long, in how many sessions, and since when.

    Plays are cut at full hours, and each user's hours are scanned apart, so a user with a large
    part of the log is not one task.  In an hour, a session's plays are joined to stretches; what
    a stretch has in common with the time covered by earlier ones is shared.
    """
    hour = F.explode(F.sequence(hour_of("start"), hour_of(F.col("end") - 1), F.lit(calendar.MS_PER_HOUR))).alias("hour")
    runs = play_runs(events.where(is_user()), "userId", "sessionId").select("*", hour).select(
        "userId", "hour", "sessionId", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + calendar.MS_PER_HOUR).alias("end"))

    session = Window.partitionBy("userId", "hour", "sessionId").orderBy("start", "end")
    begins = F.when(F.col("start") > F.coalesce(F.max("end").over(session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)), F.col("start"))
    stretches = runs.withColumn("begins", begins).withColumn("begins", F.max("begins").over(session.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("userId", "hour", "sessionId", F.col("begins").alias("start")).agg(F.max("end").alias("end"))

    user = Window.partitionBy("userId", "hour").orderBy("start", "end", "sessionId")
    before = user.rowsBetween(Window.unboundedPreceding, -1)
    shared_until = F.least("end", F.max("end").over(before))
    scanned = stretches.withColumn("until", F.when(F.max("end").over(before) > F.col("start"), shared_until)) \
        .withColumn("counted", F.max("until").over(before)).withColumn("next", F.lead("start").over(user))
    added = F.greatest(F.lit(0), F.col("until") - F.greatest("start", "counted"))
    is_shared = F.col("until").isNotNull() | (F.col("next") < F.col("end"))
    return scanned.where(is_shared).groupBy("userId").agg(
        F.sum(added).alias("shared_ms"), F.count_distinct("sessionId").alias("sessions"),
        F.timestamp_millis(F.min(F.when(F.col("until").isNotNull(), F.col("start")))).alias("first_at"))


def track_feedback(events: DataFrame) -> DataFrame:
    """Per track its plays and the likes, dislikes and playlist additions that followed it.

    A reaction belongs to the last play before it in its session.  Sessions are scanned in
    stretches of 1,000 items.  Plays and reactions without a track make one more row.
    """
    fields = [name for name, _ in schemas.LOG_FIELDS]
    place, one = ["sessionId", "itemInSession"], F.lit(1).cast("long").alias("n")
    first = F.min(F.struct(F.col("artist").isNull(), "artist", F.col("song").isNull(), "song"))
    played = events.where(F.col("page") == PLAY_PAGE)
    # Repeats of a play don't change which track comes first.
    started = played.where(F.col("sessionId").isNotNull()).groupBy(*place).agg(first.alias("track"))
    plays = distinct_by(played, fields, ["artist", "song"]).select("*", F.lit(PLAY_PAGE).alias("page"), one)
    rows = distinct_by(events.where(F.col("page").isin(*REACTIONS)), fields, [*place, "page"])

    # A play comes after the reactions with its own number, which belong to an earlier one.  The
    # scan passes on numbers only; the track is looked up for the plays that had a reaction.
    scanned = played.select(*place, F.lit(1).alias("order"), F.lit(None).cast("string").alias("page"), F.col("itemInSession").alias("last"))
    reactions = rows.select(*place, F.lit(0).alias("order"), "page", F.lit(None).cast("long").alias("last"))
    in_session = scanned.unionByName(reactions).where(F.col("sessionId").isNotNull())
    credited = with_running_max(in_session, ["sessionId"], ["itemInSession", "order"], F.floor(F.col("itemInSession") / 1000), F.col("last"), "since")
    found = credited.where(F.col("page").isNotNull()).groupBy("sessionId", F.col("since").alias("itemInSession"), "page").agg(F.count(F.lit(1)).alias("n"))
    liked = found.join(started, place, "left").select("track.artist", "track.song", "page", "n")
    lost = rows.where(F.col("sessionId").isNull()).select(*[F.lit(None).cast("string").alias(c) for c in ("artist", "song")], "page", one)

    known = F.col("artist").isNotNull() & F.col("song").isNotNull()
    named = [F.when(known, F.col(c)).alias(c) for c in ("artist", "song")]
    counted = {PLAY_PAGE: "plays", **REACTIONS}
    return plays.union(liked).union(lost).select(*named, "page", "n").groupBy("artist", "song").agg(
        *[F.sum(F.when(F.col("page") == page, F.col("n")).otherwise(0)).alias(name) for page, name in counted.items()])
