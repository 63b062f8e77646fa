"""Approximate answers for dashboards: distinct listeners, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.usage import session_summary, track_plays, user_or_null


def approx_listeners_per_song(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact plays and sketched distinct listeners per track.

    Uses DataSketches HLL sketches (2^``lg_k`` buckets, about 0.8% standard
    error at lg_k 14): small groups stay in the sketch's exact list mode and
    a large group's sketch is a few kilobytes, merged map-side before the shuffle.
    """
    return track_plays(log).groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user_or_null(), lg_k)).alias("listeners"),
    )


def approx_session_length_quantiles(log: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length (rank error at most n / ``accuracy``)."""
    secs = session_summary(log).select("seconds")
    stats = secs.agg(
        F.percentile_approx("seconds", list(qs), accuracy).alias("v"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return stats.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v", "sessions"
    ).select("q", F.col("v")[F.col("i")].alias("seconds"), "sessions")


def heavy_hitter_tracks(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Tracks holding at least ``share`` of all plays.

    Counts come from a map-side combined aggregation, so they are exact
    (within any approximate-count guarantee) and a hot track costs one row per
    map task; the threshold is a scalar subquery over the same plays.
    """
    plays = track_plays(log)
    per = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays_est"))
    total = plays.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("plays_est") >= total * F.lit(share))


def level_stratified_sample(log: DataFrame, rates=None, seed: int = 20250101) -> DataFrame:
    """Bernoulli sample of plays per level stratum, each row weighted by 1 / rate."""
    rates = rates or {"free": 0.01, "paid": 0.10}
    plays = track_plays(log).select("sessionId", "itemInSession", "ts", "userId", "level", "artist", "song")
    sample = plays.where(F.col("level").isin(list(rates))).sampleBy("level", rates, seed)
    weight = F.lit(None).cast("double")
    for lvl, r in rates.items():
        weight = F.when(F.col("level") == lvl, F.lit(1.0 / r)).otherwise(weight)
    return sample.withColumn("weight", weight)
