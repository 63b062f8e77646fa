"""Data-quality audits of the log and the catalog, and catalog-coverage measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import calendar, text
from encore.operators.dedup import count_copies, mark_repeats
from encore.operators.joins import left_join
from encore.operators.star import catalog_match_keys
from encore.operators.usage import PLAY_PAGE, plays

LOG_SPAN = (dt.datetime(2024, 10, 21, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc))


def _epoch_ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def event_rule_checks(span=LOG_SPAN) -> list[tuple[str, object]]:
    """The log's data rules as (name, condition that a row breaks it)."""
    start, end = (_epoch_ms(t) for t in span)
    ts, page = F.col("ts"), F.col("page")
    track_cols = [F.col("artist"), F.col("song"), F.col("length")]
    any_missing = track_cols[0].isNull() | track_cols[1].isNull() | track_cols[2].isNull()
    any_present = track_cols[0].isNotNull() | track_cols[1].isNotNull() | track_cols[2].isNotNull()
    return [
        ("null_ts", ts.isNull()),
        ("ts_outside_span", ts.isNotNull() & ((ts < start) | (ts >= end))),
        ("no_user", F.col("userId").isNull() | (F.col("userId") == "")),
        ("play_without_track", (page == PLAY_PAGE) & any_missing),
        ("track_without_play", (page.isNull() | (page != PLAY_PAGE)) & any_present),
        ("bad_length", F.col("length").isNotNull() & (F.col("length") <= 0)),
        ("null_level", F.col("level").isNull()),
    ]


def event_validation(log: DataFrame, span=LOG_SPAN) -> DataFrame:
    """Rows breaking each rule, all rules counted in one pass; zero counts included."""
    rules = event_rule_checks(span)
    counts = log.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, rows)")


class RuleViolation(Exception):
    """Raised when a load breaks a data rule more often than allowed."""


def enforce_limits(rule_counts: DataFrame, limits: dict[str, int]) -> None:
    """Fail the load when a chosen rule's count exceeds its limit (reads the small audit only)."""
    over = {
        r["rule"]: r["rows"]
        for r in rule_counts.where(F.col("rule").isin(list(limits))).collect()
        if r["rows"] > limits[r["rule"]]
    }
    if over:
        raise RuleViolation(f"rules over their limits: {over}")


def exact_duplicate_events(log: DataFrame) -> DataFrame:
    return count_copies(log, "copies")


def redelivered_events(log: DataFrame) -> DataFrame:
    identity = [c for c in log.columns if c != "file_path"]
    repeats = mark_repeats(log, identity, "__repeated").where("__repeated")
    per = repeats.groupBy(*identity).agg(
        F.count_distinct("file_path").alias("files"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
    )
    return per.where(F.col("files") >= 2).select("sessionId", "itemInSession", "ts", "files", "first_file", "last_file")


def _distinct_with_null(*cols) -> object:
    # A struct is never NULL, so NULL inside it counts as one more distinct value.
    return F.count_distinct(F.struct(*cols))


def catalog_artist_conflicts(catalog: DataFrame) -> DataFrame:
    per = catalog.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_with_null("artist_name").alias("names"),
        _distinct_with_null("artist_location").alias("locations"),
        _distinct_with_null("artist_latitude", "artist_longitude").alias("coords"),
    )
    return per.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coords") > 1))


def song_id_conflicts(catalog: DataFrame) -> DataFrame:
    per = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_with_null("title", "artist_id", "year", "duration").alias("variants"),
        _distinct_with_null("year").alias("years"),
        _distinct_with_null("duration").alias("durations"),
    )
    return per.where(F.col("variants") >= 2)


def file_date(path_col) -> object:
    """The 'YYYY-MM-DD' date at the start of a log file's name."""
    name = F.substring_index(F.col(path_col), "/", -1)
    return F.to_date(F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_filed_events(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("ts").isNotNull()).select(
        file_date("file_path").alias("file_date"), calendar.utc_date("ts").alias("__event_date")
    )
    return (
        rows.withColumn("lag_days", F.datediff("file_date", "__event_date").cast("int"))
        .groupBy("file_date", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
    )


def _catalog_key_flags(catalog: DataFrame) -> DataFrame:
    return (
        catalog_match_keys(catalog).select(
            F.col("artist_name").alias("__a"), F.col("title").alias("__t"), F.col("duration").alias("__d")
        ).distinct().withColumn("__hit", F.lit(True))
    )


_KEY_PAIRS = [("artist", "__a"), ("song", "__t"), ("length", "__d")]


def match_rate_by_day(log: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = plays(log).select("ts", "artist", "song", "length")
    flagged = left_join(rows, _catalog_key_flags(catalog), _KEY_PAIRS)
    daily = flagged.groupBy(calendar.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("__hit").alias("matched")
    )
    return daily.withColumn("rate", F.col("matched") / F.col("plays"))


def unmatched_tracks(log: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    rows = log.where(F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull())
    # Pre-aggregate to one row per (artist, song, length) before the catalog lookup.
    tracks = rows.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("n"))
    missing = left_join(tracks, _catalog_key_flags(catalog), _KEY_PAIRS).where(F.col("__hit").isNull())
    per = missing.groupBy("artist", "song").agg(
        F.sum("n").alias("plays"), F.count_distinct("length").alias("lengths")
    )
    return per.orderBy(F.col("plays").desc(), "artist", "song").limit(n)


def catalog_match_relaxed(log: DataFrame, catalog: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Exact versus relaxed (NFC, trimmed, lower case, |length difference| <= tolerance) matches.

    The tolerance band is joined through duration buckets of width ``tolerance``
    (each record is offered to its own bucket and two on either side, which
    covers any rounding of the bucket boundaries), so only
    near-equal lengths are ever compared.
    """
    tracks = log.where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()
    ).select("artist", "song", "length").distinct()
    recs = catalog_match_keys(catalog)
    exact = (
        recs.groupBy("artist_name", "title", "duration").agg(F.count_distinct("song_id").alias("exact_songs"))
    )
    with_exact = tracks.join(
        exact,
        (tracks.artist == exact.artist_name) & (tracks.song == exact.title) & (tracks.length == exact.duration),
        "left",
    ).select("artist", "song", "length", F.coalesce("exact_songs", F.lit(0)).alias("exact_songs"))

    keyed_tracks = with_exact.select(
        "artist", "song", "length", "exact_songs",
        text.match_key("artist").alias("__na"), text.match_key("song").alias("__nt"),
        F.floor(F.col("length") / F.lit(tolerance)).alias("__b"),
    )
    keyed_recs = recs.select(
        "song_id", "duration",
        text.match_key("artist_name").alias("__ra"), text.match_key("title").alias("__rt"),
        F.explode(F.array(*[F.floor(F.col("duration") / F.lit(tolerance)) + F.lit(o) for o in (-2, -1, 0, 1, 2)])).alias("__rb"),
    )
    near = keyed_tracks.join(
        keyed_recs,
        (keyed_tracks.__na == keyed_recs.__ra) & (keyed_tracks.__nt == keyed_recs.__rt)
        & (keyed_tracks.__b == keyed_recs.__rb)
        & (F.abs(keyed_recs.duration - keyed_tracks.length) <= F.lit(tolerance)),
        "left",
    )
    return near.groupBy("artist", "song", "length", "exact_songs").agg(
        F.count_distinct("song_id").alias("relaxed_songs")
    ).select("artist", "song", "length", "exact_songs", "relaxed_songs")
