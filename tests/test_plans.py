"""Physical plans: pushed filters, pruned scans, no Cartesian products or per-row Python."""

import pytest

from encore.operators import star, usage
from encore.plans import star_jobs, usage_jobs
from encore.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("job", [
    star_jobs.songs_dim, star_jobs.users_dim, star_jobs.songplays_per_event, star_jobs.plays_by_title,
    star_jobs.catalog_match, usage_jobs.daily_active_users, usage_jobs.gap_sessions,
    usage_jobs.song_transitions, usage_jobs.top_songs_daily, usage_jobs.retention_cohorts,
])
def test_no_cartesian_products_or_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(usage.daily_active_users(tables.listen_events(spark, sf001)))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    read = scan[scan.index("ReadSchema"):]
    assert "artist" not in read and "userAgent" not in read and "ts:bigint" in read


def test_fact_is_built_without_a_shuffle_when_lookups_are_small(spark, sf001):
    plan = _plan(star.songplays(tables.listen_events(spark, sf001), tables.song_files(spark, sf001)))
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2
