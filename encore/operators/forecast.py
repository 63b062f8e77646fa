"""Expected plays per region and hour, from the weekly pattern of recent weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import calendar, text
from encore.operators.listening import hour_of
from encore.operators.usage import PLAY_PAGE

WEEK_HOURS = 168
WEEK_MS = WEEK_HOURS * calendar.MS_PER_HOUR


def plays_forecast(events: DataFrame, start_ms: int, weeks: int = 2, learn_weeks: int = 8, common_weeks: float = 3.0) -> DataFrame:
    """Plays that every region can expect in each hour of the ``weeks`` from ``start_ms`` on.

    Only plays before ``start_ms`` count, of the last ``learn_weeks``.  An hour's expectation is
    the region's mean in that hour of the week.  A small region has few plays in any one hour,
    so the mean is drawn towards the pattern of all regions at the region's own level, as if
    that had been seen for ``common_weeks``.  Regions with older plays only are expected to have
    none.
    """
    plays = events.where((F.col("page") == PLAY_PAGE) & (F.col("ts") < start_ms)).select(text.region("location").alias("region"), "ts")
    slot = (F.pmod(hour_of("ts") - start_ms, F.lit(WEEK_MS)) / calendar.MS_PER_HOUR).cast("int").alias("slot")
    recent = F.count_if(F.col("ts") >= start_ms - learn_weeks * WEEK_MS).alias("n")
    counts = plays.groupBy("region", slot).agg(recent)
    per_region = counts.groupBy("region").agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("own"))
    common = dict(counts.groupBy("slot").agg(F.sum("n")).collect())  # at most one row for each hour of a week
    total = sum(common.values()) or 1
    shares = F.array(*[F.lit(common.get(i, 0) / total) for i in range(WEEK_HOURS)])
    hours = per_region.select("region", "all", "own", F.explode(F.sequence(F.lit(0), F.lit(weeks * WEEK_HOURS - 1))).alias("hour"))
    slot = F.col("hour") % WEEK_HOURS
    own, usual = F.coalesce(F.try_element_at("own", slot), F.lit(0)), F.col("all") / learn_weeks * shares[slot]
    expected = (own + common_weeks * usual) / (learn_weeks + common_weeks)
    return hours.select("region", F.timestamp_millis(F.lit(start_ms) + F.col("hour") * calendar.MS_PER_HOUR).alias("hour_start"), expected.alias("expected"))
