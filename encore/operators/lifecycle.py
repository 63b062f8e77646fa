"""User lifecycle over the log: first days, cohorts, upgrades, churn, streaks and level history.

Per-user facts (first day, first upgrade, cancellation) are one row per user
and reach the events through the size-checked join; ordered per-user scans use
the bucketed ordered scans so a very active user is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar
from encore.operators.joins import left_join
from encore.operators.ordered import with_previous, with_running_max
from encore.operators.usage import PLAY_PAGE, is_user, timed
from encore.workspace import shared_root

HOUR_MS = 3_600_000


def _user_rows(log: DataFrame) -> DataFrame:
    return timed(log).where(is_user())


def _first_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("userId").agg(F.min("ts").alias("__first_ts")).select(
        F.col("userId").alias("__u"), calendar.utc_date("__first_ts").alias("first_day")
    )


def new_vs_returning_users(log: DataFrame) -> DataFrame:
    t = timed(log)
    present = t.select("day").distinct()
    user_days = t.where(is_user()).select("userId", "day").distinct()
    tagged = left_join(user_days, _first_day(t.where(is_user())), [("userId", "__u")])
    counts = tagged.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_users"),
    )
    out = present.join(counts, "day", "left")
    return out.select(
        "day",
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("returning_users", F.lit(0)).alias("returning_users"),
    )


def retention_cohorts(log: DataFrame) -> DataFrame:
    rows = _user_rows(log)
    user_weeks = rows.select("userId", calendar.week_monday(F.col("day")).alias("week")).distinct()
    cohorts = user_weeks.groupBy("userId").agg(F.min("week").alias("cohort_week")).select(
        F.col("userId").alias("__u"), "cohort_week"
    )
    tagged = left_join(user_weeks, cohorts, [("userId", "__u")])
    tagged = tagged.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    active = tagged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def level_conversions(log: DataFrame) -> DataFrame:
    rows = _user_rows(log).where(F.col("page").isin("SubmitUpgrade", "SubmitDowngrade"))
    return (
        rows.withColumn("week_start", calendar.week_monday(F.col("day")))
        .groupBy("week_start").agg(
            F.count_distinct(F.when(F.col("page") == "SubmitUpgrade", F.col("userId"))).alias("upgrades"),
            F.count_distinct(F.when(F.col("page") == "SubmitDowngrade", F.col("userId"))).alias("downgrades"),
        )
    )


def time_to_upgrade(log: DataFrame) -> DataFrame:
    rows = _user_rows(log)
    per_user = rows.groupBy("userId").agg(
        F.min("ts").alias("__first"),
        F.min(F.when(F.col("page") == "SubmitUpgrade", F.col("ts"))).alias("__up"),
    ).where(F.col("__up").isNotNull())
    marks = per_user.select(F.col("userId").alias("__u"), F.col("__up").alias("__mark"))
    play_rows = rows.where(F.col("page") == PLAY_PAGE).select("userId", "ts")
    before = (
        left_join(play_rows, marks, [("userId", "__u")])
        .where(F.col("ts") < F.col("__mark"))
        .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before"))
        .withColumnRenamed("userId", "__u")
    )
    out = per_user.join(before, per_user.userId == before.__u, "left")
    return out.select(
        "userId",
        calendar.instant_millis("__first").alias("first_seen"),
        calendar.instant_millis("__up").alias("upgraded_at"),
        ((F.col("__up") - F.col("__first")) / F.lit(86_400_000.0)).alias("days"),
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
    )


def churned_users(log: DataFrame) -> DataFrame:
    rows = _user_rows(log)
    cancels = (
        rows.where(F.col("page") == "CancellationConfirmation")
        .groupBy("userId").agg(F.min("ts").alias("__mark"))
        .withColumnRenamed("userId", "__u")
    )
    tagged = left_join(rows.select("userId", "ts", "page", "sessionId", "level"), cancels, [("userId", "__u")])
    upto = F.col("ts") <= F.col("__mark")
    per = tagged.where(F.col("__mark").isNotNull() & upto).groupBy("userId").agg(
        F.first("__mark").alias("__mark"),
        F.count(F.when((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("__mark")), 1)).alias("plays_before"),
        F.count_distinct("sessionId").alias("sessions"),
        F.bool_or(F.col("level") == "paid").alias("paid_before"),
    )
    return per.select(
        "userId",
        calendar.instant_millis("__mark").alias("cancelled_at"),
        "plays_before",
        "sessions",
        F.coalesce("paid_before", F.lit(False)).alias("paid_before"),
    )


def listening_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per user (windows span days, not events)."""
    days = (
        _user_rows(log).where(F.col("page") == PLAY_PAGE)
        .select("userId", "day").distinct()
    )
    w = Window.partitionBy("userId").orderBy("day")
    islands = days.withColumn("__grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("userId", "__grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("day").alias("start")
    )
    best = streaks.groupBy("userId").agg(
        F.max(F.struct(F.col("len"), (-F.unix_date("start")).alias("neg"))).alias("__b"),
        F.sum("len").alias("play_days"),
    )
    return best.select(
        "userId",
        F.col("__b.len").cast("int").alias("longest_streak"),
        F.date_from_unix_date(-F.col("__b.neg")).alias("streak_start"),
        F.col("play_days").cast("long").alias("play_days"),
    )


def gap_sessions(log: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions per user split at inactivity gaps of ``gap_ms`` or more."""
    rows = _user_rows(log).select(
        "userId", "ts", "page", "sessionId", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("__tb")
    )
    prev = with_previous(rows, ["userId"], ["ts"], "__tb", ["ts"], prefix="prev_")
    starts = F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") >= gap_ms), F.col("ts"))
    marked = with_running_max(prev, ["userId"], ["ts"], "__tb", starts, "__start")
    per = marked.groupBy("userId", "__start").agg(
        F.min("ts").alias("__first"), F.max("ts").alias("__last"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == PLAY_PAGE, 1)).alias("plays"),
        F.count_distinct("sessionId").alias("app_sessions"),
    )
    return per.select(
        "userId",
        calendar.instant_millis("__first").alias("started"),
        calendar.instant_millis("__last").alias("ended"),
        "events", "plays", "app_sessions",
    )


def user_level_history(log: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Validity intervals of each user's account level, one row per run of equal level.

    Where rows of one millisecond have two levels, those that continue the current level come
    first, so a user has at most one new run at any moment.
    """
    rows = _user_rows(log).where(F.col("level").isNotNull())
    rows = rows.select("userId", "ts", "level", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("__tb"))
    # Most buckets have one level, and count as one moment.
    levels = rows.groupBy("userId", "__tb", "level").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
    levels = levels.withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("userId", "__tb")))
    plain = levels.where("kinds = 1").select("userId", "__tb", "ts", F.array(F.struct("level", "n")).alias("levels"))
    mixed = rows.join(levels.where("kinds > 1").select("userId", "__tb"), ["userId", "__tb"], "left_semi")
    shared_root(log.sparkSession)
    moments = plain.unionByName(
        mixed.groupBy("userId", "__tb", "ts", "level").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("userId", "__tb", "ts").agg(F.array_sort(F.collect_list(F.struct("level", "n"))).alias("levels"))
    ).checkpoint()  # by now a row or two an hour; the scans below read it several times
    # A moment with two levels turns the current one over; any other leaves its last.
    tied = F.size("levels") == 2
    left = F.when(~tied, F.struct("ts", F.element_at("levels", -1)["level"].alias("level")))
    known = with_running_max(moments, ["userId"], ["ts"], "__tb", left, "__known")
    turns = F.row_number().over(Window.partitionBy("userId", "__known.ts").orderBy("ts")) - F.col("__known").isNotNull().cast("int")
    second_first = F.coalesce(F.col("__known.level") == F.col("levels")[1]["level"], F.lit(False)) != (turns % 2 == 0)
    ordered = known.withColumn("__swap", tied & second_first).select(
        "userId", "ts", "__tb", F.posexplode(F.when(F.col("__swap"), F.reverse("levels")).otherwise(F.col("levels"))).alias("pos", "l")
    ).select("userId", "ts", "__tb", "pos", "l.level", "l.n")
    prev = with_previous(ordered, ["userId"], ["ts", "pos"], "__tb", ["level"], prefix="prev_")
    starts = F.when(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")), F.struct("ts", "pos", "level"))
    marked = with_running_max(prev, ["userId"], ["ts", "pos"], "__tb", starts, "__run")
    runs = marked.groupBy("userId", "__run").agg(F.sum("n").alias("events"))
    w = Window.partitionBy("userId").orderBy("__run.ts", "__run.pos")
    start = calendar.instant_millis(F.col("__run.ts"))
    return runs.select("userId", F.col("__run.level").alias("level"), start.alias("valid_from"), F.lead(start).over(w).alias("valid_to"), "events")
