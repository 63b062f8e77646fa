"""Concurrent plays, shared accounts, reactions, levels and forecasts on small made-up logs, against brute force."""

import datetime as dt
import random

import pytest

from conftest import duck_rows, rows_of, same_bag
from encore import schemas
from encore.operators import lifecycle, listeners, listening, quality

DAY = 86_400_000
MIDNIGHT = 1_736_035_200_000  # 2025-01-05 00:00 UTC


def log_of(spark, rows):
    full = {f.name: None for f in schemas.LISTEN_EVENTS_SCHEMA.fields} | {"page": "NextSong", "file_path": "log_data/x.json"}
    return spark.createDataFrame([{**full, **r} for r in rows], schemas.LISTEN_EVENTS_SCHEMA)


def play(user, session, start, seconds, **more):
    return dict(userId=user, sessionId=session, ts=MIDNIGHT + start, length=seconds, itemInSession=0, **more)


def at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def random_plays(seed, hours, n):
    pick = random.Random(seed)
    return [play(str(pick.randint(1, 4)), pick.randint(1, 3), pick.randint(-hours * 3_600_000, hours * 3_600_000), pick.choice([0.0, 3.2, 900.0, 4000.5])) for _ in range(n)]


@pytest.mark.parametrize("extra", [[], [play("9", 1, 5, 3 * 86_400.0)]])
def test_peaks_equal_counting_at_every_start(spark, extra):
    plays = random_plays(1, 30, 300) + extra
    runs = [(p["ts"], p["ts"] + -int(-p["length"] // 1) * 1000) for p in {tuple(sorted(p.items())): p for p in plays}.values() if p["length"] > 0]
    want = {}
    for day in range(min(s for s, _ in runs) // DAY, max(e - 1 for _, e in runs) // DAY + 1):
        moments = sorted({max(s, day * DAY) for s, e in runs if s < (day + 1) * DAY and e > day * DAY})
        if moments:
            best = max(moments, key=lambda t: (sum(s <= t < e for s, e in runs), -t))
            want[dt.date(1970, 1, 1) + dt.timedelta(days=day)] = (sum(s <= best < e for s, e in runs), at(best))
    got = {r["day"]: (r["peak"], r["peak_at"]) for r in listening.peak_concurrent_plays(log_of(spark, plays + plays[:9])).collect()}
    assert got == want


def test_plays_that_end_as_others_start_are_not_concurrent(spark):
    rows = [play("1", 1, 0, 10.0), play("2", 2, 10_000, 10.0), play("3", 3, -5_000, 5.0)]
    assert [r["peak"] for r in listening.peak_concurrent_plays(log_of(spark, rows)).collect()] == [1, 1]


def test_shared_accounts_equal_counting_every_second(spark):
    plays = [{**p, "ts": p["ts"] - p["ts"] % 1000} for p in random_plays(2, 3, 60)]
    want = {}
    for user in {p["userId"] for p in plays}:
        running = {}
        for p in (p for p in plays if p["userId"] == user and p["length"]):
            for second in range(p["ts"], p["ts"] + -int(-p["length"] // 1) * 1000, 1000):
                running.setdefault(second, set()).add(p["sessionId"])
        shared = {t: s for t, s in running.items() if len(s) > 1}
        if shared:
            want[user] = (1000 * len(shared), len(set.union(*shared.values())), at(min(shared)))
    got = {r["userId"]: tuple(r)[1:] for r in listeners.shared_accounts(log_of(spark, plays + plays[:5])).collect()}
    assert got == want and len(got) > 1


def test_reactions_belong_to_the_last_play_before_them(spark):
    def row(item, page="NextSong", song=None, session=1):
        return dict(sessionId=session, itemInSession=item, page=page, song=song, artist=song and "A", ts=item)

    rows = [row(0, "Like"), row(1, song="x"), row(1, "Dislike"), row(2, "Like"), row(2, "Like"), row(3, song="y"), row(4, "AddToPlaylist"),
            row(2500, "Like"), row(2501), row(2502, "Dislike"), row(1, "Like", session=2)]
    got = {r["song"]: tuple(r)[2:] for r in listeners.track_feedback(log_of(spark, rows)).collect()}
    assert got == {"x": (1, 1, 0, 0), "y": (1, 1, 0, 1), None: (1, 2, 2, 0)}


def test_tied_levels_start_one_run_at_a_moment(spark):
    steps = [(1, "paid"), (5, "free"), (5, "paid"), (6, "paid"), (7, "free"), (7, "paid"), (7, "paid"), (8, "free"), (9, "free"), (9, "paid")]
    rows = [dict(userId="1", ts=1000 * t, level=level) for t, level in steps]
    got = [(r["level"], r["valid_from"].second, r["valid_to"] and r["valid_to"].second, r["events"]) for r in lifecycle.user_level_history(log_of(spark, rows)).orderBy("valid_from").collect()]
    assert got == [("paid", 1, 5, 2), ("free", 5, 6, 1), ("paid", 6, 7, 3), ("free", 7, 9, 3), ("paid", 9, None, 1)]


def test_recap_of_repeated_rows(spark, odd):
    from encore.plans import usage_jobs
    assert same_bag(rows_of(usage_jobs.listener_recap(spark, odd)), duck_rows(odd, usage_jobs.LISTENER_RECAP_SQL))


def groups_whole_events(df):
    """Whether some aggregate of the plan groups by the long texts of an event."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("Aggregate" in line and "userAgent" in line for line in plan.splitlines())


def test_peak_groups_plays_by_digest(spark):
    log = log_of(spark, [play("1", 1, 0, 100.0), play("1", 1, 0, 100.0), play("1", 1, 0, 100.0, song="S"), play("1", 1, 0, 100.0, artist="S")])
    peak = listening.peak_concurrent_plays(log)
    assert not groups_whole_events(peak)
    assert [r["peak"] for r in peak.collect()] == [3]


def test_recap_groups_plays_by_digest(spark):
    track = dict(artist="A", song="S")
    log = log_of(spark, [play("1", 1, 0, 60.0, **track), play("1", 1, 0, 60.0, **track), play("1", 1, 0, 60.0, auth="x", **track), play("1", 1, 0, 60.0, method="x", **track)])
    recap = listeners.listener_recap(log)
    assert not groups_whole_events(recap)
    assert [(r["plays"], r["minutes"]) for r in recap.collect()] == [(3, 3.0)]


def test_feedback_groups_events_by_digest(spark):
    row = play("1", 1, 0, 60.0, artist="A", song="S")
    like = dict(play("1", 1, 5, None), page="Like", itemInSession=1)
    feedback = listeners.track_feedback(log_of(spark, [row, row, like, like, dict(like, itemInSession=2), dict(like, itemInSession=0)]))
    assert not groups_whole_events(feedback)
    assert sorted((str(r["song"]), r["plays"], r["likes"]) for r in feedback.collect()) == [("None", 0, 1), ("S", 1, 2)]


def hashed_first(df):
    """Whether rows without a repeat are known by their hash, and so left out of the grouping of whole rows."""
    return "xxhash64" in df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_rows_are_grouped_whole(spark):
    row = play("1", 1, 0, 60.0)
    copies = quality.exact_duplicate_events(log_of(spark, [row, row, dict(row, auth="x"), dict(row, method="x"), dict(row, file_path="log_data/y.json")]))
    assert hashed_first(copies)
    assert sorted(r["copies"] for r in copies.collect()) == [1, 1, 1, 2]


def test_only_repeated_events_are_searched_for_files(spark):
    row = play("1", 1, 0, 60.0)
    found = quality.redelivered_events(log_of(spark, [row, row, dict(row, ts=1), dict(row, file_path="log_data/y.json"), dict(row, ts=2), dict(row, ts=2)]))
    assert hashed_first(found)
    assert [(r["files"], r["first_file"], r["last_file"]) for r in found.collect()] == [(2, "log_data/x.json", "log_data/y.json")]
