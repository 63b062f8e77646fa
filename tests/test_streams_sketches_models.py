"""Streaming equals batch, sketches stay inside their error bounds, models give sane outputs,
and landing loads are idempotent."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows, rows_of
from encore.operators import sketches, upserts, usage
from encore.plans import landing_jobs
from encore.sources import star_store, tables


def test_listener_estimates_within_five_percent(spark, sf01):
    log = tables.listen_events(spark, sf01)
    est = {(r["artist"], r["song"]): (r["plays"], r["listeners"]) for r in sketches.approx_listeners_per_song(log).collect()}
    exact = duck_rows(sf01, """
        SELECT artist, song, count(*), count(DISTINCT CASE WHEN userId <> '' THEN userId END) FROM listen_events
        WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2""")
    assert len(est) == len(exact)
    for a, s, plays, users in exact:
        p, l = est[(a, s)]
        assert p == plays
        assert (l == 0) if users == 0 else abs(l - users) <= 0.05 * users


def test_session_length_quantiles_within_rank_bounds(spark, sf01):
    log = tables.listen_events(spark, sf01)
    secs = sorted(r[0] for r in usage.session_summary(log).select("seconds").collect())
    n = len(secs)
    for q, v, sessions in rows_of(sketches.approx_session_length_quantiles(log)):
        assert sessions == n
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(secs) if abs(x - v) < 1e-9]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_stratified_sample_within_bounds(spark, sf01):
    log = tables.listen_events(spark, sf01)
    sample = sketches.level_stratified_sample(log)
    plays = usage.track_plays(log)
    for level, rate in [("free", 0.01), ("paid", 0.10)]:
        n = plays.where(F.col("level") == level).count()
        k = sample.where(F.col("level") == level).count()
        assert abs(k - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate))
        assert sample.where(F.col("level") == level).select(F.min("weight"), F.max("weight")).first() == (1 / rate, 1 / rate)
    cols = ["sessionId", "itemInSession", "ts", "userId", "level", "artist", "song"]
    a, b = sample.select(*cols), plays.select(*cols)
    assert a.join(b, [a[c].eqNullSafe(b[c]) for c in cols], "left_anti").count() == 0


def test_landing_batch_keeps_the_star_whole(spark, sf001, tmp_path):
    root, cat, log = str(tmp_path), tables.song_files(spark, sf001), tables.listen_events(spark, sf001)
    landing_jobs.start_star(spark, log, cat.limit(20), tables.user_snapshot(spark, sf001), root)
    counts = landing_jobs.apply_landing_batch(spark, tables.landing_lines(spark, sf001), cat, root, "b")
    plays, times = (star_store.read_table(spark, root, t) for t in ("songplays", "time"))
    assert counts["songplays_appended"] > 0
    assert plays.count() == plays.select("songplays_id").distinct().count()
    assert plays.join(times, plays["start_time"] == times["datetime"], "left_anti").count() == 0
    songs, artists = (star_store.read_table(spark, root, t) for t in ("songs", "artists"))
    assert songs.where("artist_id IS NOT NULL").join(artists, "artist_id", "left_anti").count() == 0


def test_users_upsert_laws(spark, odd):
    snap, log = tables.user_snapshot(spark, odd), tables.listen_events(spark, odd)
    merged = upserts.users_upsert(snap, log)
    keys = snap.select("userId").union(log.select("userId")).distinct().count()
    assert merged.count() == keys
    latest = log.where(F.col("ts").isNotNull()).groupBy("userId").agg(F.max("ts").alias("mts"))
    joined = merged.where(F.col("source") == "log").join(latest, "userId")
    lv = joined.join(log.select("userId", "ts", F.col("level").alias("l2")),
                     (joined.userId == log.userId) & (joined.mts == log.ts), "left")
    assert lv.where(~F.col("level").eqNullSafe(F.col("l2"))).select(joined.userId).distinct().subtract(
        lv.where(F.col("level").eqNullSafe(F.col("l2"))).select(joined.userId).distinct()).count() == 0


def test_songs_upsert_takes_valid_updates(spark, sf01):
    out = landing_jobs.songs_upsert(spark, sf01)
    assert out.count() == out.select("song_id").distinct().count()
    assert out.where(F.col("source") == "landing").count() > 0


def test_incremental_load_rerun_adds_nothing(spark, sf001):
    audit = {(r["run"], r["step"]): r["rows"] for r in landing_jobs.landing_incremental_load(spark, sf001).collect()}
    assert audit[("first", "lines")] == tables.landing_lines(spark, sf001).count()
    assert audit[("rerun", "lines")] == 0 and audit[("rerun", "songplays_appended")] == 0
    assert audit[("first", "songplays_appended")] > 0


def test_rule_limits_reject_a_load(spark, sf001):
    from encore.operators import quality

    counts = quality.event_validation(tables.listen_events(spark, sf001))
    quality.enforce_limits(counts, {"bad_length": 10**9})
    worst = max(r["rows"] for r in counts.collect())
    rule = [r["rule"] for r in counts.collect() if r["rows"] == worst][0]
    with pytest.raises(quality.RuleViolation):
        quality.enforce_limits(counts, {rule: worst - 1})
