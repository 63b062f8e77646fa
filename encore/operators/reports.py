"""The standard usage reports over the star tables, and their percentage shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def plays_by_title(fact: DataFrame, songs: DataFrame, min_plays: int = 5, ordered: bool = True) -> DataFrame:
    """Song-plays per title (titles with at least ``min_plays``), ascending by total.

    Plays are counted per song_id before the join, so the join sees one row per
    song rather than one per play; the sum per title equals the per-play count.
    """
    per_song = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    titled = per_song.join(songs.select("song_id", "title"), "song_id")
    out = (
        titled.groupBy("title").agg(F.sum("n").alias("total"))
        .where(F.col("total") >= min_plays)
        .select(F.col("total").cast("long").alias("total"), "title")
    )
    return out.orderBy("total", "title") if ordered else out


def users_by_gender(users: DataFrame) -> DataFrame:
    """Users per gender; users without a gender are left out."""
    return (
        users.where(F.col("gender").isNotNull()).groupBy("gender")
        .agg(F.count(F.lit(1)).alias("total")).select("total", "gender")
    )


def users_by_level(users: DataFrame) -> DataFrame:
    """Users per level among users whose userId is not NULL; a NULL level is a group."""
    return (
        users.where(F.col("userId").isNotNull()).groupBy("level")
        .agg(F.count(F.lit(1)).alias("total")).select("total", "level")
    )


def gender_level_label(gender, level):
    """'Male - <level>' / 'Female - <level>'; NULL for other genders or a NULL level."""
    return (
        F.when(gender == "M", F.concat(F.lit("Male - "), level))
        .when(gender == "F", F.concat(F.lit("Female - "), level))
    )


def users_by_gender_level(users: DataFrame) -> DataFrame:
    """Users per (gender, level) with a readable label; grouped before labelling."""
    grouped = users.where(F.col("gender").isNotNull()).groupBy("gender", "level").agg(
        F.count(F.lit(1)).alias("total")
    )
    return grouped.select("total", gender_level_label(F.col("gender"), F.col("level")).alias("genderbylevel"))


def with_share(report: DataFrame, total_col: str = "total", name: str = "pct") -> DataFrame:
    """Add each row's percentage of the grand total, rounded half up to one decimal.

    The grand total is a scalar subquery, so no row is moved to a single task.
    """
    grand = report.select(F.sum(total_col).cast("decimal(38,0)")).scalar()
    pct = F.round(F.col(total_col).cast("decimal(38,0)") * F.lit(100) / grand, 1)
    return report.withColumn(name, pct.cast("double"))


PLAYS_BY_ARTIST_LEVEL_SQL_TEXT = """
SELECT p.artist_id, a.artist_name, p.level, p.plays
FROM (
  SELECT artist_id, level, count(*) AS plays
  FROM {songplays}
  WHERE artist_id IS NOT NULL
  GROUP BY artist_id, level
) p
JOIN {artists} a ON p.artist_id = a.artist_id
"""


def plays_by_artist_level(spark: SparkSession, songplays_view: str, artists_view: str) -> DataFrame:
    """Song-plays per artist and level, as SQL over registered views (counted before the join)."""
    return spark.sql(PLAYS_BY_ARTIST_LEVEL_SQL_TEXT.format(songplays=songplays_view, artists=artists_view))


# The four standard reports as Spark SQL over views named songs, songplays and users.
STANDARD_REPORTS_SQL = {
    "plays_by_title": """
        SELECT 'plays_by_title' AS report, s.title AS label, sum(p.n) AS total
        FROM (SELECT song_id, count(*) AS n FROM {songplays} WHERE song_id IS NOT NULL GROUP BY song_id) p
        JOIN {songs} s ON s.song_id = p.song_id
        GROUP BY s.title HAVING sum(p.n) >= {min_plays}""",
    "users_by_gender": """
        SELECT 'users_by_gender' AS report, gender AS label, count(*) AS total
        FROM {users} WHERE gender IS NOT NULL GROUP BY gender""",
    "users_by_level": """
        SELECT 'users_by_level' AS report, level AS label, count(*) AS total
        FROM {users} WHERE userId IS NOT NULL GROUP BY level""",
    "users_by_gender_level": """
        SELECT 'users_by_gender_level' AS report,
               CASE WHEN gender = 'M' THEN concat('Male - ', level)
                    WHEN gender = 'F' THEN concat('Female - ', level) END AS label,
               count(*) AS total
        FROM {users} WHERE gender IS NOT NULL GROUP BY gender, level""",
}


def standard_reports(spark: SparkSession, songs: str = "songs", songplays: str = "songplays",
                     users: str = "users", min_plays: int = 5) -> DataFrame:
    """The four standard reports stacked as (report, label, total), asked in SQL over views."""
    parts = [
        spark.sql(text.format(songs=songs, songplays=songplays, users=users, min_plays=int(min_plays)))
        for text in STANDARD_REPORTS_SQL.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "label", F.col("total").cast("long").alias("total"))
