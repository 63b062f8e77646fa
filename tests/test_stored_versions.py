"""Stored tables that change under their readers: merges, landing batches that fail half-way, and erasure."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows_of, same_bag
from encore import schemas
from encore.operators import star
from encore.plans import landing_jobs, star_jobs
from encore.sources import star_store, tables

USERS = [("1", "Ada", "A", "F", "free"), ("", None, None, None, "free"), (None, None, None, None, "paid")]


@pytest.fixture
def root(spark, tmp_path):
    star_store.write_table(spark.createDataFrame(USERS, schemas.USERS_SCHEMA), str(tmp_path), "users")
    return str(tmp_path)


def test_readers_see_a_table_change_in_one_step(spark, root):
    stored = lambda: sorted(rows_of(star_store.read_table(spark, root, "users")), key=str)
    before = stored()
    fewer = star_store.read_table(spark, root, "users").where("userId = '1'")
    folder, rows = star_store.store_part(fewer, root, "users", "x")
    assert rows == 1 and stored() == before
    star_store.switch_tables(spark, root, {"users": [folder]})
    assert stored() == [USERS[0]]
    assert star_store.replace_table(star_store.read_table(spark, root, "users").withColumn("level", F.lit("paid")), root, "users") == 1
    assert stored() == [(*USERS[0][:4], "paid")]
    star_store.write_table(spark.createDataFrame(USERS, schemas.USERS_SCHEMA), root, "users")  # a full load counts again
    assert stored() == before


def test_many_parts_become_one(spark, root, monkeypatch):
    monkeypatch.setattr(star_store, "MOST_PARTS", 3)
    for i in range(6):
        more = spark.createDataFrame([(str(10 + i), "x", "y", "M", "free")], schemas.USERS_SCHEMA)
        folders, rows = star_store.store_more(more, root, "users", f"p{i}")
        star_store.switch_tables(spark, root, {"users": folders})
        assert rows == 1 and len(folders) <= 3
        assert star_store.read_table(spark, root, "users").count() == len(USERS) + i + 1


def test_large_folders_are_shared_among_writers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(star_store, "_ROWS_PER_WRITER", 50)
    songs = spark.range(400).select(
        F.col("id").cast("string").alias("song_id"), F.lit("t").alias("title"), F.when(F.col("id") < 300, "A").otherwise((F.col("id") % 7).cast("string")).alias("artist_id"),
        F.lit(0).cast("long").alias("year"), F.lit(1.0).alias("duration"))
    assert star_store.write_table(songs, str(tmp_path), "songs") == 400
    assert star_store.read_table(spark, str(tmp_path), "songs").count() == 400
    files = glob.glob(f"{tmp_path}/songs.parquet/year=0/artist_id=A/*.parquet")
    assert len(files) > 2 and sum(pq.ParquetFile(f).metadata.num_rows for f in files) == 300


def test_small_files_are_read_together(spark, tmp_path):
    artists = ["", None, "a/b=c", "50%41", "é ü", "_x", "7"]
    songs = spark.createDataFrame(
        [(f"S{i}", "t" if i % 5 else None, artists[i % 7], None if i % 11 == 0 else i % 80, i / 8) for i in range(300)],
        "song_id string, title string, artist_id string, year long, duration double")
    assert star_store.write_table(songs, str(tmp_path), "songs") == 300
    read = star_store.read_table(spark, str(tmp_path), "songs")
    assert read.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism  # not one for every few files
    by_spark = spark.read.schema(schemas.STORED_SCHEMAS["songs"]).parquet(f"{tmp_path}/songs.parquet")
    expected = songs.select("song_id", "title", "duration", F.col("year").cast("int"), F.when(F.col("artist_id") != "", F.col("artist_id")).alias("artist_id"))
    assert read.columns == by_spark.columns
    assert same_bag(rows_of(read), rows_of(by_spark)) and same_bag(rows_of(read), rows_of(expected))
    star_store.write_table(songs, str(tmp_path), "songs", partition_by=["year"])
    assert same_bag(rows_of(star_store.read_table(spark, str(tmp_path), "songs").drop("artist_id")), rows_of(expected.drop("artist_id")))
    star_store.write_table(songs, str(tmp_path), "songs", partition_by=[])
    assert star_store.read_table(spark, str(tmp_path), "songs").count() == 300


# ------------------------------------------------------------------ landing batches

@pytest.fixture(scope="module")
def landing(spark, sf001):
    return tables.landing_lines(spark, sf001), tables.song_files(spark, sf001)


def test_a_batch_that_fails_half_way_leaves_no_repeats(spark, sf001, landing, tmp_path, monkeypatch):
    lines, catalog = landing
    root, log = str(tmp_path), tables.listen_events(spark, sf001)
    landing_jobs.start_star(spark, log, catalog, tables.user_snapshot(spark, sf001), root)
    sizes = lambda: {t: star_store.read_table(spark, root, t).count() for t in schemas.STAR_LAYOUT}
    start = sizes()

    def fail(*_):
        raise OSError("made-up failure before the switch")

    with monkeypatch.context() as broken:
        broken.setattr(star_store, "switch_tables", fail)
        with pytest.raises(OSError):
            landing_jobs.apply_landing_batch(spark, lines, catalog, root, "b1")
    assert sizes() == start
    first = landing_jobs.apply_landing_batch(spark, lines, catalog, root, "b1")
    good = landing_jobs.landing.with_reason(lines).where("reason is null and startswith(file_path, 'log_data/')").count()
    assert first["lines"] == lines.count() and first["songplays_appended"] == first["time_appended"] == good
    after = sizes()
    assert after["songplays"] == start["songplays"] + good and after["time"] == start["time"] + good
    again = landing_jobs.apply_landing_batch(spark, lines, catalog, root, "b2")
    assert again["lines"] == again["songplays_appended"] == again["quarantined"] == 0 and sizes() == after
    plays, users = (star_store.read_table(spark, root, t) for t in ("songplays", "users"))
    assert plays.join(users, plays["userid"].eqNullSafe(users["userId"]), "left_anti").count() == 0
    assert plays.select("songplays_id").distinct().count() == after["songplays"]


def test_a_late_batch_keeps_newer_users(spark):
    event = {f.name: None for f in schemas.LOG_SCHEMA.fields}
    frame = lambda *rows: spark.createDataFrame([{**event, **r} for r in rows], schemas.LOG_SCHEMA)
    upsert = landing_jobs.upserts.users_upsert
    stored = upsert(spark.createDataFrame(USERS, schemas.USERS_SCHEMA), frame(dict(userId="1", level="paid", ts=50), dict(userId="2", level="free", ts=None)))
    late = upsert(stored.drop("source"), frame(dict(userId="1", level="free", ts=40), dict(userId="2", level="paid", ts=1)))
    assert {r["userId"]: (r["level"], r["last_ts"]) for r in late.collect()} == {"1": ("paid", 50), "2": ("paid", 1), "": ("free", None), None: ("paid", None)}


# ------------------------------------------------------------------ erasure


# ------------------------------------------------------------------ the large fact join

def test_fact_without_broadcasts_reads_the_log_twice(spark, sf001):
    log, catalog = tables.listen_events(spark, sf001).checkpoint(), tables.song_files(spark, sf001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    got = rows_of(star.songplays(log.mapInArrow(counted, log.schema), catalog, max_broadcast_bytes=0).drop("songplays_id"))
    assert read.value <= 2 * log.count()
    assert same_bag(got, rows_of(star.songplays(log, catalog).drop("songplays_id")))


def test_titles_come_in_ascending_order_of_plays(spark, sf01):
    totals = [r["total"] for r in star_jobs.plays_by_title(spark, sf01).collect()]
    assert totals == sorted(totals) and len(totals) > 5


def test_songs_are_stored_in_spark_named_folders_without_hadoop_files(spark, tmp_path):
    # Made-up ids with characters that a folder's name can't hold.
    ids = ["a/b=c", "100%", "{x}[y]^", "quote'\"#?:*\\", "tab\there", "ü 1", None]
    rows = [(f"s{i}", "t", a, 1990 + i, 1.0) for i, a in enumerate(ids)] + [("n", None, "a", None, None)]
    songs = spark.createDataFrame(rows, "song_id string, title string, artist_id string, year long, duration double")
    for _ in range(2):  # the second load replaces the first
        assert star_store.write_table(songs, str(tmp_path), "songs") == len(rows)
    stored = star_store.read_table(spark, str(tmp_path), "songs").select(*songs.columns)
    assert sorted(map(tuple, stored.collect())) == sorted(rows)
    assert (tmp_path / "songs.parquet" / "year=1990" / "artist_id=a%2Fb%3Dc").is_dir()
    # Hadoop would start processes for each file, and leave a check sum beside it.
    assert not list((tmp_path / "songs.parquet").glob("*/*/.*.crc"))
    assert [p.name for p in tmp_path.iterdir()] == ["songs.parquet"]


def test_an_empty_catalog_replaces_the_stored_songs(spark, tmp_path):
    songs = spark.createDataFrame([("s", "t", "a", 1990, 1.0)], "song_id string, title string, artist_id string, year long, duration double")
    star_store.write_table(songs, str(tmp_path), "songs")
    assert star_store.write_table(songs.limit(0), str(tmp_path), "songs") == 0
    assert star_store.read_table(spark, str(tmp_path), "songs").count() == 0


def test_many_small_folders_share_a_writer(spark):
    folders = spark.range(20_000).select((F.col("id") % 50).alias("year"), F.col("id").cast("string").alias("artist_id"))
    cores = spark.sparkContext.defaultParallelism
    assert star_store._dealt_to_writers(folders, ["year", "artist_id"]).rdd.getNumPartitions() == max(10, min(cores, 50))
