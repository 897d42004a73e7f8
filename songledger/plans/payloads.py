"""Jobs over landed service responses: videos, content pages, albums,
track plays and credits, artist genres and the works chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.functions.html import unescape_entities
from songledger.operators import payloads as P
from songledger.session import run_folder, warehouse_table
from songledger.sinks.files import (append_table, ensure_table, quarantine_errors, write_and_reload, write_report,
                                    write_result)
from songledger.sources.tables import read_table

RESPONSES = "landed_responses"

VIDEO_TABLE_COLUMNS = ["video_id", "video_url", "video_title", "published_at", "view_count"]


def _responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, RESPONSES)


def flatten_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Videos of every valid channel with channel statistics; failed or
    unparsable responses are quarantined to an error table."""
    responses = _responses(spark, sf_dir)
    root = run_folder(spark, "flatten_videos")
    quarantine_errors(P.failed_video_responses(responses), f"{root}/errors")
    return write_and_reload(P.flatten_videos(responses), spark, "flatten_videos")


def insert_new(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append batch rows whose URL the target table lacks, one row per URL
    (the lowest video id), and return the appended rows.

    The target's schema is checked first and drift fails the job.  Rows
    already in the target are never changed, so a rerun appends nothing.
    """
    rows = batch.select(*VIDEO_TABLE_COLUMNS)
    ensure_table(spark, target, rows.schema, on_drift="fail")
    existing = spark.read.parquet(target).select("video_url")
    unique = rows.groupBy("video_url").agg(F.min_by(F.struct(*VIDEO_TABLE_COLUMNS), "video_id").alias("r"))
    new = unique.join(existing, "video_url", "left_anti").select("r.*")
    staged = write_and_reload(new, spark, "insert_new_videos_batch")
    append_table(staged, target)
    return staged


TARGET_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def insert_new_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the video table from responses fetched before 2025-01-01 UTC,
    then append from all responses only videos whose URL it lacks."""
    responses = _responses(spark, sf_dir)
    target = f"{run_folder(spark, 'insert_new_videos')}/videos"
    early = responses.where(F.col("fetched_at") < F.lit(TARGET_CUTOFF))
    first = P.flatten_videos(early).select(*VIDEO_TABLE_COLUMNS)
    first_rows = first.groupBy("video_url").agg(F.min_by(F.struct(*VIDEO_TABLE_COLUMNS), "video_id").alias("r"))
    write_result(first_rows.select("r.*"), target)
    return insert_new(spark, P.flatten_videos(responses), target)


def incremental_video_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landed responses into the video table and return it.

    The table is read as a stream of its Parquet files; the video table and
    the stream's checkpoint have a stable location per source, so a rerun
    resumes where the last one stopped.  See
    :func:`songledger.streaming.videos.run_video_ingest`.
    """
    from songledger.streaming.videos import run_video_ingest

    root = warehouse_table(spark, "video_ingest", sf_dir)
    return run_video_ingest(spark, f"{sf_dir.rstrip('/')}/{RESPONSES}.parquet", root)


def flatten_content_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of asset and claim pages per owner; failed pages go to the
    error table and drop their owner's endpoint; results are written per
    endpoint."""
    items, errors = P.content_pages(_responses(spark, sf_dir))
    root = run_folder(spark, "flatten_content_pages")
    quarantine_errors(errors, f"{root}/errors")
    write_result(items, f"{root}/items", partition_by=["endpoint"])
    stored = spark.read.parquet(f"{root}/items")
    return stored.select("endpoint", "owner", "page", "position", "item_id", "item_type", "item_status")


def flatten_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct albums per artist from the primary discography feed, with the public feed as fallback."""
    return P.flatten_albums(_responses(spark, sf_dir))


TRACK_PLAYS_SCHEMA = ("album_id string, position int, album_name string, artist_name string, track_name string, "
                      "playcount bigint, uri string, uid string, release_date string, snapshot timestamp, "
                      "track_id string")


def flatten_track_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track plays of the latest fetch of each album, appended to the plays
    table (created if absent, drift fails); returns the appended rows."""
    responses = _responses(spark, sf_dir)
    plays = P.flatten_track_plays(responses, P.flatten_albums(responses))
    root = run_folder(spark, "flatten_track_plays")
    target = warehouse_table(spark, "track_plays", sf_dir)
    schema = spark.createDataFrame([], TRACK_PLAYS_SCHEMA).schema
    ensure_table(spark, target, schema, on_drift="fail")
    staged = write_and_reload(plays.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                              spark, "flatten_track_plays_batch")
    loaded = append_table(staged, target)
    write_report(spark, root, rows_appended=loaded)
    return staged


def enrich_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song name, album label and performer, writer and producer credits for each played track."""
    responses = _responses(spark, sf_dir)
    plays = P.flatten_track_plays(responses, P.flatten_albums(responses))
    return P.enrich_tracks(plays, responses)


def lookup_artist_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The genres of the first search hit for each searched artist name (latest fetch)."""
    return P.artist_genres(_responses(spark, sf_dir))


def works_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every country's works chart from the fetched chart pages (not written)."""
    return P.chart_rows(_responses(spark, sf_dir), unescape_entities)


def works_chart_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The works chart of each country, written one folder per country."""
    chart = works_chart(spark, sf_dir)
    return write_and_reload(chart, spark, "works_chart_extract", partition_by=["country"])


def chart_works_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chart rows marked 'found' when the work id is a song code of the
    income lines.  The chart (small) is broadcast against the income scan,
    so the income table is filtered in place and never shuffled; only the
    matched ids are aggregated."""
    chart = works_chart(spark, sf_dir)
    stored = write_and_reload(chart, spark, "chart_works")
    ids = stored.select(F.col("work_id").alias("song_code")).distinct()
    income = read_table(spark, sf_dir, "income_lines").select("song_code").where(F.col("song_code").isNotNull())
    found = income.join(ids, "song_code", "left_semi").distinct().withColumn("found", F.lit(True))
    out = (stored.join(found.withColumnRenamed("song_code", "work_id"), "work_id", "left")
           .select("country", "page", "rank", "work_id",
                   F.when(F.col("found"), F.lit("found")).otherwise(F.lit("not found")).alias("status")))
    return write_and_reload(out, spark, "chart_works_status", partition_by=["country", "status"])


# --- result SQL (DuckDB) -------------------------------------------------------------------------

LOOKUP_ARTIST_GENRES_SQL = """
WITH r AS (
  SELECT request_key, body,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM landed_responses WHERE endpoint = 'artist_search' AND status = 200)
SELECT request_key AS artist_name,
       coalesce(CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.artists.items[0].genres') AS VARCHAR[]) END,
                []::VARCHAR[]) AS genres
FROM r WHERE rn = 1
"""

FLATTEN_CONTENT_PAGES_SQL = """
WITH r AS (
  SELECT endpoint, request_key AS owner, page, status, fetched_at, response_id,
         CASE WHEN json_valid(body) AND json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items') END AS items
  FROM landed_responses WHERE endpoint IN ('assets', 'claims')),
failed AS (SELECT DISTINCT endpoint, owner FROM r WHERE status <> 200 OR items IS NULL),
good AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, owner, page ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE status = 200 AND items IS NOT NULL),
kept AS (SELECT g.* FROM good g ANTI JOIN failed f USING (endpoint, owner) WHERE g.rn = 1),
it AS (SELECT endpoint, owner, page, i, json_extract(items, '$[' || (i - 1) || ']') AS item
       FROM kept, range(1, CAST(json_array_length(items) AS BIGINT) + 1) AS t(i))
SELECT endpoint, owner, CAST(page AS INTEGER) AS page, CAST(i AS INTEGER) AS position,
       json_extract_string(item, '$.id') AS item_id, json_extract_string(item, '$.type') AS item_type,
       json_extract_string(item, '$.status') AS item_status
FROM it
"""

FLATTEN_ALBUMS_SQL = """
WITH prim AS (
  SELECT request_key AS artist_id, page, response_id, i AS pos,
         json_extract(body, '$.data.artist.discography.albums.items[' || (i - 1) || ']') AS it
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.artist.discography.albums.items') END AS items
        FROM landed_responses WHERE endpoint = 'artist_albums' AND status = 200) r,
       range(1, CAST(coalesce(json_array_length(items), 0) AS BIGINT) + 1) AS t(i)),
pub AS (
  SELECT request_key AS artist_id, page, response_id, i AS pos,
         json_extract(body, '$.items[' || (i - 1) || ']') AS it
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
        FROM landed_responses WHERE endpoint = 'artist_albums_public' AND status = 200) r,
       range(1, CAST(coalesce(json_array_length(items), 0) AS BIGINT) + 1) AS t(i)),
p AS (SELECT artist_id, page, response_id, pos, json_extract_string(it, '$.id') AS album_id,
             json_extract_string(it, '$.name') AS album_name, json_extract_string(it, '$.date.isoString') AS release_date,
             json_extract_string(it, '$.artists.items[*].profile.name') AS names, 'primary' AS source
      FROM prim),
f AS (SELECT artist_id, page, response_id, pos, json_extract_string(it, '$.id') AS album_id,
             json_extract_string(it, '$.name') AS album_name, json_extract_string(it, '$.release_date') AS release_date,
             json_extract_string(it, '$.artists[*].name') AS names, 'fallback' AS source
      FROM pub),
both_ AS (SELECT * FROM p WHERE album_id IS NOT NULL
          UNION ALL
          SELECT * FROM f WHERE album_id IS NOT NULL
            AND artist_id NOT IN (SELECT artist_id FROM p WHERE album_id IS NOT NULL)),
firsts AS (SELECT *, row_number() OVER (PARTITION BY artist_id, album_id ORDER BY page, response_id, pos) AS rn
           FROM both_)
SELECT artist_id, album_id, album_name, release_date,
       array_to_string(list_filter(list_filter(coalesce(names, []::VARCHAR[]), lambda x: x IS NOT NULL),
                                   lambda x, i: list_position(list_filter(coalesce(names, []::VARCHAR[]),
                                                                          lambda y: y IS NOT NULL), x) = i), ', ')
         AS artists,
       source
FROM firsts WHERE rn = 1
"""

FLATTEN_TRACK_PLAYS_SQL = f"""
WITH a AS ({FLATTEN_ALBUMS_SQL}),
info AS (SELECT album_id, arg_min(album_name, artist_id) AS album_name, arg_min(artists, artist_id) AS artist_name,
                arg_min(release_date, artist_id) AS release_date FROM a GROUP BY album_id),
latest AS (
  SELECT request_key AS album_id, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.data.album.tracks.items') END AS items,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM landed_responses WHERE endpoint = 'album_tracks' AND status = 200),
t AS (SELECT album_id, fetched_at, i, json_extract(items, '$[' || (i - 1) || ']') AS it
      FROM latest, range(1, CAST(coalesce(json_array_length(items), 0) AS BIGINT) + 1) AS r(i) WHERE rn = 1),
f AS (SELECT album_id, fetched_at, i, json_extract_string(it, '$.uid') AS uid,
             json_extract_string(it, '$.track.uri') AS uri, json_extract_string(it, '$.track.name') AS name,
             regexp_replace(json_extract_string(it, '$.track.playcount'), '^\\s+|\\s+$', '', 'g') AS pc
      FROM t)
SELECT f.album_id, CAST(i AS INTEGER) AS position, info.album_name, info.artist_name,
       coalesce(name, 'Name not available') AS track_name,
       CASE WHEN regexp_full_match(pc, '[+-]?[0-9]+') THEN TRY_CAST(pc AS BIGINT) ELSE 0 END AS playcount,
       coalesce(uri, 'URI not available') AS uri, coalesce(uid, 'UID not available') AS uid, info.release_date,
       CAST(fetched_at AS TIMESTAMP) AS snapshot,
       CASE WHEN uri IS NOT NULL AND len(string_split(uri, ':')) = 3 AND string_split(uri, ':')[2] = 'track'
            THEN string_split(uri, ':')[3] ELSE '' END AS track_id
FROM f LEFT JOIN info USING (album_id)
"""


def _whole_count_sql(x: str) -> str:
    t = f"regexp_replace(replace({x}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _duration_sql(x: str) -> str:
    pattern = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"

    def part(i):
        return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '{pattern}', {i}), '') AS BIGINT), 0)"
    ok = f"(regexp_matches({x}, '{pattern}') AND {x} <> 'P' AND NOT suffix({x}, 'T'))"
    return (f"(CASE WHEN {ok} THEN printf('%02d:%02d:%02d', {part(1)} * 24 + {part(2)}, {part(3)}, {part(4)}) "
            f"ELSE {x} END)")


def _first_item_sql(endpoint: str, key: str, responses: str = "landed_responses") -> str:
    return f"""
  SELECT request_key AS {key}, json_extract(body, '$.items[0]') AS it,
         row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM {responses}
  WHERE endpoint = '{endpoint}' AND status = 200 AND json_valid(body)
    AND json_type(body, '$.items') = 'ARRAY' AND json_type(body, '$.items[0]') = 'OBJECT'"""


def _flatten_videos_sql(responses: str = "landed_responses") -> str:
    return f"""
WITH ch AS ({_first_item_sql('channel', 'channel_id', responses)}),
c AS (SELECT channel_id,
             regexp_replace(json_extract_string(it, '$.snippet.title'), '[^\\x00-\\x7F]', ' ', 'g') AS channel_name,
             coalesce(json_extract_string(it, '$.snippet.country'), 'N/A') AS country,
             {_whole_count_sql("json_extract_string(it, '$.statistics.viewCount')")} AS total_views,
             {_whole_count_sql("json_extract_string(it, '$.statistics.subscriberCount')")} AS subscribers,
             {_whole_count_sql("json_extract_string(it, '$.statistics.videoCount')")} AS total_videos,
             json_extract_string(it, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id
      FROM ch WHERE rn = 1),
pl AS (SELECT DISTINCT request_key AS playlist_id, unnest(json_extract_string(body, '$.items[*].snippet.resourceId.videoId')) AS video_id
       FROM {responses} WHERE endpoint = 'playlist_items' AND status = 200 AND json_valid(body)),
vr AS ({_first_item_sql('video', 'video_id', responses)}),
v AS (SELECT video_id, it FROM vr WHERE rn = 1)
SELECT v.video_id, c.channel_name, c.country, c.total_views, c.subscribers, c.total_videos,
       regexp_replace(json_extract_string(it, '$.snippet.title'), '[^\\x00-\\x7F]', ' ', 'g') AS video_title,
       CAST(TRY_CAST(json_extract_string(it, '$.snippet.publishedAt') AS TIMESTAMPTZ) AS TIMESTAMP) AS published_at,
       '{P.WATCH_PAGE}' || v.video_id AS video_url,
       coalesce({_whole_count_sql("json_extract_string(it, '$.statistics.viewCount')")}, 0) AS view_count,
       coalesce({_whole_count_sql("json_extract_string(it, '$.statistics.likeCount')")}, 0) AS like_count,
       coalesce({_whole_count_sql("json_extract_string(it, '$.statistics.dislikeCount')")}, 0) AS dislike_count,
       coalesce({_whole_count_sql("json_extract_string(it, '$.statistics.commentCount')")}, 0) AS comment_count,
       {_duration_sql("coalesce(json_extract_string(it, '$.contentDetails.duration'), 'PT0S')")} AS duration,
       coalesce(json_extract_string(it, '$.snippet.categoryId'), 'N/A') AS category_id,
       coalesce(json_extract_string(it, '$.contentDetails.caption'), 'false') AS captions
FROM c JOIN pl USING (playlist_id) JOIN v USING (video_id)
WHERE pl.video_id IS NOT NULL
"""


FLATTEN_VIDEOS_SQL = _flatten_videos_sql()

INCREMENTAL_VIDEO_INGEST_SQL = f"SELECT video_id, video_url, published_at FROM ({FLATTEN_VIDEOS_SQL})"

INSERT_NEW_VIDEOS_SQL = f"""
WITH target AS ({_flatten_videos_sql(
    "(SELECT * FROM landed_responses WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')")}),
batch AS ({FLATTEN_VIDEOS_SQL}),
fresh AS (SELECT *, row_number() OVER (PARTITION BY video_url ORDER BY video_id) AS rn
          FROM batch WHERE video_url NOT IN (SELECT video_url FROM target))
SELECT video_id, video_url, video_title, published_at, view_count FROM fresh WHERE rn = 1
"""


def _latest_body_sql(endpoint: str, key: str, value: str, name: str) -> str:
    return f"""
  SELECT {key}, {name} FROM (
    SELECT request_key AS {key}, CASE WHEN json_valid(body) THEN {value} END AS {name},
           row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM landed_responses WHERE endpoint = '{endpoint}' AND status = 200) WHERE rn = 1"""


def _ordered_distinct_sql(x: str) -> str:
    kept = f"list_filter({x}, lambda v: v IS NOT NULL)"
    return f"list_filter({kept}, lambda v, i: list_position({kept}, v) = i)"


ENRICH_TRACKS_SQL = f"""
WITH tp AS ({FLATTEN_TRACK_PLAYS_SQL}),
base AS (SELECT album_id, position, track_id FROM tp WHERE track_id <> ''),
trk AS (SELECT track_id, json_extract_string(j, '$.name') AS song_name, json_extract_string(j, '$.album.id') AS meta_album_id
        FROM ({_latest_body_sql('track', 'track_id', 'body', 'j')})),
alb AS ({_latest_body_sql('album', 'meta_album_id', "json_extract_string(body, '$.label')", 'label')}),
crl AS ({_latest_body_sql('credits', 'track_id', "json_extract(body, '$.roleCredits')", 'rc')}),
items AS (
  SELECT track_id, i, json_extract(rc, '$[' || (i - 1) || ']') AS credit
  FROM crl, range(1, CAST(coalesce(json_array_length(rc), 0) AS BIGINT) + 1) AS r(i)),
roles AS (
  SELECT track_id, i, lower(json_extract_string(credit, '$.roleTitle')) AS t,
         json_extract_string(credit, '$.artists[*].name') AS names
  FROM items),
mapped AS (
  SELECT track_id, i, names,
         CASE WHEN contains(t, 'performer') OR contains(t, 'artist') THEN 'performed_by'
              WHEN contains(t, 'writer') OR contains(t, 'composer') OR contains(t, 'lyricist') THEN 'written_by'
              WHEN contains(t, 'producer') THEN 'produced_by' END AS role
  FROM roles),
agg AS (SELECT track_id, role, flatten(list(names ORDER BY i)) AS nm FROM mapped WHERE role IS NOT NULL
        GROUP BY track_id, role),
joined AS (SELECT track_id, role, nullif(array_to_string({_ordered_distinct_sql('nm')}, ', '), '') AS names FROM agg),
piv AS (SELECT track_id,
               max(names) FILTER (WHERE role = 'performed_by') AS performed_by,
               max(names) FILTER (WHERE role = 'written_by') AS written_by,
               max(names) FILTER (WHERE role = 'produced_by') AS produced_by
        FROM joined GROUP BY track_id)
SELECT b.album_id, b.position, b.track_id,
       CASE WHEN trk.track_id IS NOT NULL THEN coalesce(trk.song_name, 'Not Found') ELSE 'Not Found' END AS song_name,
       CASE WHEN trk.track_id IS NOT NULL THEN coalesce(alb.label, '') ELSE '' END AS label,
       CASE WHEN trk.track_id IS NOT NULL AND crl.track_id IS NOT NULL THEN coalesce(piv.performed_by, '-') ELSE '-' END
         AS performed_by,
       CASE WHEN trk.track_id IS NOT NULL AND crl.track_id IS NOT NULL THEN coalesce(piv.written_by, '-') ELSE '-' END
         AS written_by,
       CASE WHEN trk.track_id IS NOT NULL AND crl.track_id IS NOT NULL THEN coalesce(piv.produced_by, '-') ELSE '-' END
         AS produced_by
FROM base b LEFT JOIN trk USING (track_id) LEFT JOIN alb ON alb.meta_album_id = trk.meta_album_id
     LEFT JOIN crl ON crl.track_id = b.track_id LEFT JOIN piv ON piv.track_id = b.track_id
"""
