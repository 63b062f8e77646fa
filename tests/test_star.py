"""Star builders, reports and stored loads on a hand-sized edge-case set and on the odd tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_scalar, rows_of
from encore import schemas
from encore.operators import reports, star
from encore.plans import  star_jobs
from encore.sources import tables

# Made-up catalog records: an exact repeat, two songs sharing a title, and an
# artist credited two ways.
CATALOG = [
    {"song_id": "S1", "title": "Echo", "artist_id": "A1", "year": 2001, "duration": 200.5, "artist_name": "Ana",
     "artist_location": "Oslo", "artist_latitude": 59.9, "artist_longitude": 10.7},
    {"song_id": "S1", "title": "Echo", "artist_id": "A1", "year": 2001, "duration": 200.5, "artist_name": "Ana",
     "artist_location": "Oslo", "artist_latitude": 59.9, "artist_longitude": 10.7},
    {"song_id": "S2", "title": "Echo", "artist_id": "A2", "year": 0, "duration": 180.25, "artist_name": "Bo",
     "artist_location": ""},
    {"song_id": "S3", "title": "Tide", "artist_id": "A1", "year": 2003, "duration": 99.0, "artist_name": "Ana feat. Bo",
     "artist_location": "Oslo"},
]

# Made-up events: shared milliseconds, a near-miss length, a case mismatch,
# no track, empty and NULL users, an unlabelled gender and a NULL ts.
EVENTS = [
    {"ts": 1541325600250, "userId": "1", "gender": "F", "level": "free", "sessionId": 10, "artist": "Ana", "song": "Echo", "length": 200.5},
    {"ts": 1541325600250, "userId": "2", "gender": "M", "level": "paid", "sessionId": 20, "artist": "Bo", "song": "Echo", "length": 180.25},
    {"ts": 1541325600750, "userId": "1", "gender": "F", "level": "free", "sessionId": 10, "artist": "Ana", "song": "Echo", "length": 200.50001},
    {"ts": 1543622399999, "userId": "1", "gender": "F", "level": "paid", "sessionId": 11, "artist": "ana", "song": "Echo", "length": 200.5},
    {"ts": 1543622400000, "userId": "", "level": "free", "sessionId": 30},
    {"ts": 1546257600000, "userId": "3", "gender": "X", "level": "free", "sessionId": 40, "artist": "Ana feat. Bo", "song": "Tide", "length": 99.0},
    {"ts": 1546257900000, "level": "free", "sessionId": 50},
    {"userId": "4", "gender": "M", "sessionId": 60, "artist": "Bo", "song": "Echo", "length": 180.25},
]


def _frame(spark, rows, schema, path_of):
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    for r, raw in zip(full, rows):
        r["file_path"] = path_of(raw)
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def catalog(spark):
    return _frame(spark, CATALOG, schemas.SONG_FILES_SCHEMA, lambda r: "song_data/A/A/A/TR1.json")


@pytest.fixture(scope="module")
def activity(spark):
    def path(r):
        ts = r.get("ts")
        return "log_data/2018/12/2018-12-01.json" if ts is None or ts >= 1543622400000 else "log_data/2018/11/2018-11-04.json"
    return _frame(spark, EVENTS, schemas.LISTEN_EVENTS_SCHEMA, path)


def test_dimensions(spark, catalog, activity):
    assert star.songs(catalog).count() == 3
    arts = {r["artist_id"]: r["artist_name"] for r in star.artists(catalog).collect()}
    assert arts == {"A1": "Ana", "A2": "Bo"}
    users = {r["userId"]: r["level"] for r in star.users(activity).collect()}
    assert len(users) == 6 and users["1"] == "paid" and None in users and "" in users
    assert star.time_table(activity).count() == 8
    assert star.time_table(activity, distinct=True).count() == 6


def test_time_fields_follow_iso_week_and_calendar_year(spark):
    # 2024-12-30 12:00 UTC is in ISO week 1 of 2025 but calendar year 2024, a Monday.
    df = spark.createDataFrame([(1735560000123,)], "ts long")
    r = star.time_table(df).first()
    assert (r["week"], r["year"], r["month"], r["day"], r["weekday"], r["hour"]) == (1, 2024, 12, 30, 2, 12)
    assert r["milliseconds"] == 1735560000123


def test_time_fields_do_not_depend_on_session_zone(spark, sf001):
    log = tables.listen_events(spark, sf001)
    def snapshot():
        t = star.time_table(log).select(F.unix_millis("datetime").alias("d"), "hour", "day", "week", "month", "year", "weekday")
        return sorted(rows_of(t), key=str)
    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_songplays_fan_out(spark, catalog, activity):
    fact = star.songplays(activity, catalog)
    assert fact.count() == 11
    assert fact.where(F.col("song_id").isNotNull()).count() == 7
    per_event = star.songplays(activity, catalog, one_per_event=True)
    assert per_event.count() == 7
    assert per_event.where(F.col("song_id").isNotNull()).count() == 3
    ids = [r[0] for r in fact.select("songplays_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_reports_on_edge_cases(spark, catalog, activity):
    fact = star.songplays(activity, catalog)
    assert rows_of(reports.plays_by_title(fact, star.songs(catalog))) == [(6, "Echo")]
    per_event = star.songplays(activity, catalog, one_per_event=True)
    assert reports.plays_by_title(per_event, star.songs(catalog)).count() == 0
    users = star.users(activity)
    assert sorted(rows_of(reports.users_by_gender(users))) == [(1, "F"), (1, "X"), (2, "M")]
    lv = rows_of(reports.with_share(reports.users_by_level(users)))
    assert sorted(lv, key=str) == sorted([(2, "free", 40.0), (2, "paid", 40.0), (1, None, 20.0)], key=str)
    gl = rows_of(reports.users_by_gender_level(users))
    assert sorted(gl, key=str) == sorted([(1, "Female - paid"), (1, "Male - paid"), (1, None), (1, None)], key=str)


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([(1, "a"), (15, "b")], "total long, level string")
    assert sorted(rows_of(reports.with_share(df))) == [(1, "a", 6.3), (15, "b", 93.8)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dimension_laws(spark, request, folder):
    base = request.getfixturevalue(folder)
    cat = tables.song_files(spark, base)
    for built, key, cols in [
        (star.songs(cat), "song_id", schemas.SONG_COLUMNS),
        (star.artists(cat), "artist_id", schemas.ARTIST_COLUMNS),
    ]:
        assert built.count() == cat.select(key).distinct().count()
        assert built.join(cat.select(*cols), [built[c].eqNullSafe(cat[c]) for c in cols], "left_anti").count() == 0
    log = tables.listen_events(spark, base)
    users = star.users(log)
    assert users.count() == log.select("userId").distinct().count()
    ucols = schemas.USER_COLUMNS
    assert users.join(log.select(*ucols), [users[c].eqNullSafe(log[c]) for c in ucols], "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_size_equals_fan_out_law(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = duck_scalar(base, star_jobs.SONGPLAY_ID_AUDIT_SQL)
    fact = star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base))
    assert fact.count() == expected
    per_event = star.songplays(tables.listen_events(spark, base), tables.song_files(spark, base), one_per_event=True)
    assert per_event.count() == duck_scalar(base, "SELECT count(*) FROM listen_events WHERE ts IS NOT NULL")


def test_session_play_dedup_keeps_earliest(spark, catalog, activity):
    dedup = star.session_play_dedup(star.songplays(activity, catalog))
    keys = ["userid", "level", "song_id", "artist_id", "sessionId"]
    assert dedup.count() == dedup.select(*keys).distinct().count()
    assert dedup.where((F.col("userid") == "1") & (F.col("sessionId") == 10) & F.col("song_id").isNull()).count() == 1


def _write_json(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


@pytest.mark.parametrize("limit", [0, 10**6])
def test_fan_out_by_month_explains_every_added_row(spark, catalog, activity, limit):
    months = star.fan_out_by_month(activity, catalog, max_broadcast_bytes=limit)
    assert sorted(rows_of(months)) == [(2018, 11, 4, 2, 2, 2), (2018, 12, 3, 1, 0, 0)]


@pytest.mark.parametrize("one_per_event", [False, True])
def test_long_titles_do_not_make_the_log_shuffle(spark, catalog, activity, one_per_event):
    # Made-up titles of 5,000 letters: the catalog is above the limit, its ids are not.
    long = lambda df, title: df.withColumn(title, F.rpad(title, 5000, "x"))
    fact = star.songplays(long(activity, "song"), long(catalog, "title"), one_per_event=one_per_event, max_broadcast_bytes=2000)
    assert "SortMergeJoin" not in fact._jdf.queryExecution().toString()
    assert fact.where("song_id is not null").count() == (3 if one_per_event else 7)


def test_id_audit_counts_distinct_ids_without_holding_them(spark):
    ids = [1, 2, 64, 64, 65, 2**33 + 1, 0, -5, None, None]
    audit = star.id_audit(spark.createDataFrame([(i,) for i in ids], "songplays_id long"))
    assert rows_of(audit) == [(10, 7, False)]
    assert rows_of(star.id_audit(spark.range(1, 1001).select(F.col("id").alias("songplays_id")))) == [(1000, 1000, True)]
