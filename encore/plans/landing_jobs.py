"""Jobs over the landing zone: parsing, quarantine, schema inference, upserts and incremental loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import star, upserts
from encore.plans import loads
from encore.sources import landing, star_store, tables
from encore.workspace import run_folder

logger = logging.getLogger(__name__)


def _with(schema: T.StructType, **more: T.DataType) -> T.StructType:
    """``schema`` with further columns."""
    return T.StructType(schema.fields + [T.StructField(n, t) for n, t in more.items()])


# ---------------------------------------------------------------- result SQL (DuckDB JSON functions)

def _fits_sql(kind: str, dtype) -> str:
    name = dtype.simpleString()
    if name == "bigint":
        return f"{kind} IN ('BIGINT', 'UBIGINT')"
    if name == "double":
        return f"{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"{kind} = 'VARCHAR'"


def _value_sql(field: str, dtype) -> str:
    kind = f"json_type(line, '$.\"{field}\"')"
    name = dtype.simpleString()
    value = (f"line ->> '$.\"{field}\"'" if name == "string"
             else f"TRY_CAST(json_extract(line, '$.\"{field}\"') AS {'BIGINT' if name == 'bigint' else 'DOUBLE'})")
    return f"CASE WHEN obj AND {_fits_sql(kind, dtype)} THEN {value} END AS {field}"


def _wrong_sql(fields) -> str:
    parts = []
    for n, t in fields:
        kind = f"json_type(line, '$.\"{n}\"')"
        parts.append(f"coalesce({kind} <> 'NULL' AND NOT ({_fits_sql(kind, t)}), false)")
    return " OR ".join(parts)


_CHECKED_LINES_SQL = f"""
WITH v AS (
  SELECT file_path, line_no, line, modified_at, CASE WHEN json_valid(line) THEN line END AS j
  FROM landing_lines
), l AS (
  SELECT file_path, line_no, modified_at, j AS line,
         regexp_full_match(coalesce(v.line, ''), '[ \\t\\n\\x0B\\f\\r]*') AS blank,
         coalesce(json_type(j) = 'OBJECT', false) AS obj,
         starts_with(file_path, 'log_data/') AS is_log, starts_with(file_path, 'song_data/') AS is_cat
  FROM v
), c AS (
  SELECT *, CASE
    WHEN blank THEN 'empty'
    WHEN NOT obj THEN 'malformed'
    WHEN (is_log AND ({_wrong_sql(schemas.LOG_FIELDS)})) OR (is_cat AND ({_wrong_sql(schemas.CATALOG_FIELDS)})) THEN 'bad_type'
    WHEN (is_log AND coalesce(json_type(line, '$.ts'), 'NULL') = 'NULL')
      OR (is_cat AND (coalesce(json_type(line, '$.song_id'), 'NULL') = 'NULL' OR line ->> '$.song_id' = '')) THEN 'missing_key'
  END AS reason FROM l
)"""

LANDING_QUARANTINE_SQL = _CHECKED_LINES_SQL + """
SELECT file_path, line_no, reason FROM c WHERE reason IS NOT NULL
"""

LANDING_PARSE_SQL = _CHECKED_LINES_SQL + f"""
SELECT file_path, line_no, {", ".join(_value_sql(n, t) for n, t in schemas.LOG_FIELDS)}
FROM c WHERE is_log AND NOT blank
"""

STREAMED_LOG_FIELDS = ["ts", "userId", "sessionId", "itemInSession", "page", "level", "song", "artist", "length"]

LANDING_STREAM_RESTART_SQL = _CHECKED_LINES_SQL + f"""
SELECT file_path, line_no, {", ".join(_value_sql(n, dict(schemas.LOG_FIELDS)[n]) for n in STREAMED_LOG_FIELDS)}
FROM c WHERE is_log AND reason IS NULL
"""


def _schema_sql(prefix: str) -> str:
    return f"""
WITH v AS (
  SELECT CASE WHEN json_valid(line) THEN line END AS line FROM landing_lines WHERE starts_with(file_path, '{prefix}')
), o AS (SELECT line FROM v WHERE coalesce(json_type(line) = 'OBJECT', false)
), f AS (SELECT unnest(json_keys(line)) AS field, line FROM o),
k AS (SELECT field, json_type(line, '$."' || field || '"') AS k FROM f)
SELECT field, CASE
  WHEN count(*) FILTER (WHERE k <> 'NULL') = 0 THEN 'string'
  WHEN count(*) FILTER (WHERE k <> 'NULL') = count(*) FILTER (WHERE k IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
  WHEN count(*) FILTER (WHERE k <> 'NULL') = count(*) FILTER (WHERE k IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
  WHEN count(*) FILTER (WHERE k <> 'NULL') = count(*) FILTER (WHERE k = 'BOOLEAN') THEN 'boolean'
  ELSE 'string' END AS type
FROM k GROUP BY field
"""


LOG_SCHEMA_INFER_SQL = _schema_sql("log_data/")
CATALOG_SCHEMA_INFER_SQL = _schema_sql("song_data/A/A/A/")


def landing_parse(spark: SparkSession, base: str) -> DataFrame:
    """Activity lines of the landing zone parsed with the declared log schema."""
    return landing.parse_log_lines(tables.landing_lines(spark, base))


def landing_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Landing lines that must be quarantined, with the first rule each breaks.

    Each line is checked once.  The failing ones are written to a quarantine table, and the
    others to the table that loads go on with.
    """
    return split_lines(tables.landing_lines(spark, base), run_folder(spark, "quarantine"))[0].select("file_path", "line_no", "reason")


def split_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Check landing lines and store them below ``root``: failing lines with their ``reason``, and the lines to load."""
    checked = landing.with_reason(lines).withColumn("passed", F.col("reason").isNull())
    checked.write.partitionBy("passed").parquet(f"{root}/checked-lines")
    stored = lines.sparkSession.read.schema(f"{_ddl(lines)}, reason string, passed boolean").parquet(f"{root}/checked-lines")
    return stored.where(~F.col("passed")).drop("passed"), stored.where("passed").drop("passed", "reason")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def log_inferred_load(spark: SparkSession, base: str) -> DataFrame:
    """Activity lines of the landing zone loaded with inferred types: values whose type drifted survive."""
    lines = tables.landing_lines(spark, base).where(F.col("file_path").startswith(landing.LOG_PREFIX))
    rows, read = landing.parse_with_inferred_types(lines, schemas.LOG_FIELDS)
    logger.info("%d lines read", read)
    return rows


def catalog_schema_infer(spark: SparkSession, base: str) -> DataFrame:
    """Field types of the catalog records in the sample folder song_data/A/A/A."""
    lines = tables.landing_lines(spark, base).where(F.col("file_path").startswith("song_data/A/A/A/"))
    return landing.infer_field_types(lines)


def log_schema_infer(spark: SparkSession, base: str) -> DataFrame:
    """Field types of the landing activity lines, from a full pass (shows drifted types)."""
    lines = tables.landing_lines(spark, base).where(F.col("file_path").startswith(landing.LOG_PREFIX))
    return landing.infer_field_types(lines)


def _catalog_updates(lines: DataFrame) -> DataFrame:
    """Catalog records among valid landing lines, with the time their file arrived."""
    records = lines.where(F.col("file_path").startswith(landing.CATALOG_PREFIX))
    parsed = landing.parse_records(records, schemas.CATALOG_FIELDS)
    return parsed.join(records.select("file_path", "line_no", "modified_at"), ["file_path", "line_no"])


def songs_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored songs, replaced by their merge with the valid catalog updates of the landing zone."""
    root = run_folder(spark, "songs-upsert")
    star_store.replace_table(star.songs(tables.song_files(spark, base)), root, "songs")
    lines = tables.landing_lines(spark, base).where(F.col("file_path").startswith(landing.CATALOG_PREFIX))
    _, good = split_lines(lines, root)
    merged = upserts.songs_upsert(star_store.read_table(spark, root, "songs"), _catalog_updates(good))
    star_store.replace_table(merged, root, "songs")
    stored = star_store.read_table(spark, root, "songs", _with(schemas.STORED_SCHEMAS["songs"], source=T.StringType()))
    return stored.select("song_id", "title", "artist_id", F.col("year").cast("long").alias("year"), "duration", "source")


def users_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored users, replaced by their merge with the log (latest event wins)."""
    root = run_folder(spark, "users-upsert")
    star_store.write_table(tables.user_snapshot(spark, base), root, "users")
    merged = upserts.users_upsert(star_store.read_table(spark, root, "users"), tables.listen_events(spark, base))
    star_store.replace_table(merged, root, "users")
    return star_store.read_table(spark, root, "users", _with(schemas.USERS_SCHEMA, source=T.StringType()))


USERS_UPSERT_SQL = """
WITH l AS (
  SELECT userId, firstName, lastName, gender, level FROM (
    SELECT *, row_number() OVER (PARTITION BY userId
      ORDER BY ts DESC NULLS LAST, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn
    FROM listen_events
  ) WHERE rn = 1
)
SELECT *, 'log' AS source FROM l
UNION ALL
SELECT s.*, 'snapshot' FROM user_snapshot s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.userId IS NOT DISTINCT FROM s.userId)
"""


LEDGER_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())])


def apply_landing_batch(spark: SparkSession, lines: DataFrame, catalog: DataFrame, root: str, batch: str) -> dict[str, int]:
    """Apply one landing batch to the star stored at ``root``; reruns add nothing.

    Lines that the star's ledger holds are skipped, failing lines go to the quarantine, new
    activity becomes songplays (one per event, under ids above the stored ones) and time
    rows, and users, songs and artists are merged.  All of it is written to folders of this
    ``batch``, and takes effect when one snapshot names them: a run that fails before leaves the
    star as it was, and the next run starts over.
    """
    seen = star_store.read_table(spark, root, "loaded_lines", LEDGER_SCHEMA)
    new = lines.join(seen, ["file_path", "line_no"], "left_anti")
    bad, good = split_lines(new, run_folder(spark, "landing-batch"))
    events = landing.parse_records(good.where(F.col("file_path").startswith(landing.LOG_PREFIX)), schemas.LOG_FIELDS)
    records = _catalog_updates(good)
    read = lambda table, **more: star_store.read_table(spark, root, table, _with(schemas.STORED_SCHEMAS[table], **more))

    highest = read("songplays").agg(F.max("songplays_id")).first()[0] or 0
    plays = star.songplays(events, catalog, one_per_event=True).withColumn("songplays_id", F.col("songplays_id") + F.lit(highest))
    more = {
        "quarantine": bad.drop("modified_at"),
        "songplays": plays,
        "time": star.time_table(events),
        "loaded_lines": new.select("file_path", "line_no"),
    }
    merged = {
        "users": upserts.users_upsert(read("users", last_ts=T.LongType()), events).drop("source"),
        "songs": upserts.songs_upsert(read("songs").select(*schemas.SONG_COLUMNS), records).drop("source"),
        "artists": upserts.artists_upsert(read("artists"), records),
    }
    added = {table: star_store.store_more(df, root, table, batch) for table, df in more.items()}
    replaced = {table: star_store.store_part(df, root, table, batch) for table, df in merged.items()}
    star_store.switch_tables(spark, root, {t: f for t, (f, _) in added.items()} | {t: [f] for t, (f, _) in replaced.items()})
    return {
        "lines": added["loaded_lines"][1],
        "quarantined": added["quarantine"][1],
        "songplays_appended": added["songplays"][1],
        "time_appended": added["time"][1],
        **{f"{table}_stored": rows for table, (_, rows) in replaced.items()},
    }


def start_star(spark: SparkSession, log: DataFrame, catalog: DataFrame, users: DataFrame, root: str) -> None:
    """Store a star that landing batches can be applied to: one songplay per event, and all users of snapshot and log."""
    loads.load_catalog(catalog, root)
    star_store.write_table(star.songplays(log, catalog, one_per_event=True), root, "songplays")
    star_store.write_table(star.time_table(log), root, "time")
    star_store.write_table(upserts.users_upsert(users, log).drop("source"), root, "users")
    nothing = {"loaded_lines": LEDGER_SCHEMA, "quarantine": _with(LEDGER_SCHEMA, line=T.StringType(), reason=T.StringType())}
    empty = {t: [star_store.store_part(spark.createDataFrame([], schema), root, t, "start")[0]] for t, schema in nothing.items()}
    star_store.switch_tables(spark, root, empty)


def landing_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the star, apply the landing batch twice, and return both runs' audits.

    The second run finds every line in the ledger and adds nothing.
    """
    root = run_folder(spark, "incremental")
    catalog, lines = tables.song_files(spark, base), tables.landing_lines(spark, base)
    start_star(spark, tables.listen_events(spark, base), catalog, tables.user_snapshot(spark, base), root)
    rows = [(run, step, n) for run in ("first", "rerun") for step, n in apply_landing_batch(spark, lines, catalog, root, run).items()]
    return spark.createDataFrame(rows, "run string, step string, rows long")


SONGS_UPSERT_SQL = _CHECKED_LINES_SQL + f"""
, upd AS (
  SELECT {", ".join(_value_sql(n, dict(schemas.CATALOG_FIELDS)[n]) for n in ["song_id", "title", "artist_id", "year", "duration"])},
         modified_at
  FROM c WHERE is_cat AND reason IS NULL
), latest AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC NULLS LAST, title NULLS LAST,
                                 artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
    FROM upd
  ) WHERE rn = 1
), songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id
      ORDER BY title NULLS LAST, artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
    FROM song_files
  ) WHERE rn = 1
)
SELECT *, 'landing' AS source FROM latest
UNION ALL
SELECT *, 'catalog' FROM songs s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.song_id IS NOT DISTINCT FROM s.song_id)
"""
