"""Landed service payloads (JSON bodies and HTML pages) turned into tables.

Bodies are parsed with ``from_json`` against explicit schemas, so a
truncated or malformed body yields null instead of failing the job; nested
lists are flattened with ``posexplode``.  "Latest fetch" choices are partial
aggregates (``max_by`` on fetch time, then response id), never a sort of
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songledger.functions.numbers import INTEGER_PATTERN
from songledger.functions.text import blank_non_ascii, format_iso_duration, strip_ws

CHANNEL_SCHEMA = ("items array<struct<snippet:struct<title:string,country:string>,"
                  "statistics:struct<viewCount:string,subscriberCount:string,videoCount:string>,"
                  "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>")
PLAYLIST_SCHEMA = "items array<struct<snippet:struct<resourceId:struct<videoId:string>>>>"
VIDEO_SCHEMA = ("items array<struct<snippet:struct<title:string,publishedAt:string,categoryId:string>,"
                "statistics:struct<viewCount:string,likeCount:string,dislikeCount:string,commentCount:string>,"
                "contentDetails:struct<duration:string,caption:string>>>")
ITEMS_SCHEMA = "items array<struct<id:string,type:string,status:string>>"
PRIMARY_ALBUMS_SCHEMA = ("data struct<artist:struct<discography:struct<albums:struct<items:array<struct<"
                         "id:string,name:string,date:struct<isoString:string>,"
                         "artists:struct<items:array<struct<profile:struct<name:string>>>>>>>>>>")
PUBLIC_ALBUMS_SCHEMA = "items array<struct<id:string,name:string,release_date:string,artists:array<struct<name:string>>>>"
ALBUM_TRACKS_SCHEMA = ("data struct<album:struct<tracks:struct<items:array<struct<uid:string,"
                       "track:struct<uri:string,playcount:string,name:string>>>>>>")
TRACK_SCHEMA = "name string, album struct<id:string>"
ALBUM_SCHEMA = "label string"
CREDITS_SCHEMA = "roleCredits array<struct<roleTitle:string,artists:array<struct<name:string>>>>"
SEARCH_SCHEMA = "artists struct<items:array<struct<genres:array<string>>>>"

# The video service's public watch-page address.
WATCH_PAGE = "https://video.example/watch?v="


def endpoint(responses: DataFrame, name: str, ok_only: bool = True) -> DataFrame:
    out = responses.where(F.col("endpoint") == name)
    return out.where(F.col("status") == 200) if ok_only else out


def latest_per_key(df: DataFrame, keys: list[str], value: Column | None = None) -> DataFrame:
    """The latest-fetched row per key (ties to the higher response id)."""
    order = F.struct("fetched_at", "response_id")
    packed = F.struct(*[c for c in df.columns if c not in keys])
    return df.groupBy(*keys).agg(F.max_by(packed, order).alias("_l")).select(*keys, "_l.*")


def whole_count(c: Column) -> Column:
    t = strip_ws(F.replace(c, F.lit(","), F.lit("")))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def join_distinct(names: Column, sep: str = ", ") -> Column:
    """Distinct non-null names in first-seen order, joined."""
    return F.array_join(F.array_distinct(F.filter(names, lambda x: x.isNotNull())), sep)


# --- videos ------------------------------------------------------------------------------

def channel_responses(responses: DataFrame) -> DataFrame:
    """Every valid fetch of a channel: channel_id, fetched_at, response_id, c."""
    return endpoint(responses, "channel").select(
        F.col("request_key").alias("channel_id"), "fetched_at", "response_id",
        F.get(F.from_json("body", CHANNEL_SCHEMA)["items"], 0).alias("c")).where(F.col("c").isNotNull())


def channels(responses: DataFrame) -> DataFrame:
    latest = latest_per_key(channel_responses(responses), ["channel_id"])
    c = F.col("c")
    return latest.select(
        "channel_id", blank_non_ascii(c["snippet"]["title"]).alias("channel_name"),
        F.coalesce(c["snippet"]["country"], F.lit("N/A")).alias("country"),
        whole_count(c["statistics"]["viewCount"]).alias("total_views"),
        whole_count(c["statistics"]["subscriberCount"]).alias("subscribers"),
        whole_count(c["statistics"]["videoCount"]).alias("total_videos"),
        c["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlist_id"))


def listed_videos(responses: DataFrame) -> DataFrame:
    """(playlist_id, video_id) of every entry of the playlist pages."""
    items = F.from_json("body", PLAYLIST_SCHEMA)["items"]
    return (endpoint(responses, "playlist_items")
            .select(F.col("request_key").alias("playlist_id"), F.explode_outer(items).alias("i"))
            .select("playlist_id", F.col("i.snippet.resourceId.videoId").alias("video_id"))
            .where(F.col("video_id").isNotNull()))


def video_responses(responses: DataFrame) -> DataFrame:
    """Every valid fetch of a video: video_id, fetched_at, response_id, v."""
    return endpoint(responses, "video").select(
        F.col("request_key").alias("video_id"), "fetched_at", "response_id",
        F.get(F.from_json("body", VIDEO_SCHEMA)["items"], 0).alias("v")).where(F.col("v").isNotNull())


def published_at(video: Column) -> Column:
    return F.try_to_timestamp(video["snippet"]["publishedAt"])


def video_url(video_id: Column, watch_page: str = WATCH_PAGE) -> Column:
    return F.concat(F.lit(watch_page), video_id)


def flatten_videos(responses: DataFrame, watch_page: str = WATCH_PAGE) -> DataFrame:
    """One row per video listed in a valid channel's uploads playlist that
    has a valid video response."""
    v = F.col("v")

    def count(field):
        return F.coalesce(whole_count(v["statistics"][field]), F.lit(0)).cast("bigint")

    joined = (channels(responses).join(listed_videos(responses).distinct(), "playlist_id")
              .join(latest_per_key(video_responses(responses), ["video_id"]), "video_id"))
    return joined.select(
        "video_id", "channel_name", "country", "total_views", "subscribers", "total_videos",
        blank_non_ascii(v["snippet"]["title"]).alias("video_title"),
        published_at(v).alias("published_at"),
        video_url(F.col("video_id"), watch_page).alias("video_url"),
        count("viewCount").alias("view_count"), count("likeCount").alias("like_count"),
        count("dislikeCount").alias("dislike_count"), count("commentCount").alias("comment_count"),
        format_iso_duration(F.coalesce(v["contentDetails"]["duration"], F.lit("PT0S"))).alias("duration"),
        F.coalesce(v["snippet"]["categoryId"], F.lit("N/A")).alias("category_id"),
        F.coalesce(v["contentDetails"]["caption"], F.lit("false")).alias("captions"))


def failed_video_responses(responses: DataFrame) -> DataFrame:
    """Failed or unparsable responses of the video feeds, as error rows."""
    schemas = {"channel": CHANNEL_SCHEMA, "playlist_items": PLAYLIST_SCHEMA, "video": VIDEO_SCHEMA}
    bad = None
    for name, schema in schemas.items():
        rows = endpoint(responses, name, ok_only=False)
        items = F.from_json("body", schema)["items"]
        failed = rows.where((F.col("status") != 200) | items.isNull()).select(
            F.current_timestamp().alias("error_time"), "endpoint",
            F.when(F.col("status") != 200, F.format_string("HTTP status %d", F.col("status")))
            .otherwise(F.lit("unparsable body")).alias("message"), F.col("body").alias("response"))
        bad = failed if bad is None else bad.unionByName(failed)
    return bad


# --- content pages ---------------------------------------------------------------------------

def content_pages(responses: DataFrame, endpoints=("assets", "claims")) -> tuple[DataFrame, DataFrame]:
    """Items of all pages per (endpoint, owner), and the failed pages.

    An owner's endpoint with any failed page yields no items.
    """
    rows = responses.where(F.col("endpoint").isin(*endpoints)).select(
        "endpoint", F.col("request_key").alias("owner"), "page", "status", "fetched_at", "response_id", "body",
        F.from_json("body", ITEMS_SCHEMA)["items"].alias("items"))
    failed_cond = (F.col("status") != 200) | F.col("items").isNull()
    failed = rows.where(failed_cond)
    good = latest_per_key(rows.where(~failed_cond).select("endpoint", "owner", "page", "fetched_at",
                                                          "response_id", "items"), ["endpoint", "owner", "page"])
    kept = good.join(failed.select("endpoint", "owner").distinct(), ["endpoint", "owner"], "left_anti")
    items = kept.select("endpoint", "owner", F.col("page").cast("int").alias("page"),
                        F.posexplode("items").alias("i", "it")).select(
        "endpoint", "owner", "page", (F.col("i") + 1).cast("int").alias("position"),
        F.col("it.id").alias("item_id"), F.col("it.type").alias("item_type"),
        F.col("it.status").alias("item_status"))
    errors = failed.select(
        F.current_timestamp().alias("error_time"), "endpoint",
        F.when(F.col("status") != 200, F.format_string("HTTP status %d for %s page %d", F.col("status"),
                                                       F.col("owner"), F.col("page")))
        .otherwise(F.format_string("no items list in %s page %d", F.col("owner"), F.col("page"))).alias("message"),
        F.col("body").alias("response"))
    return items, errors


# --- albums, tracks and credits ----------------------------------------------------------------

def flatten_albums(responses: DataFrame) -> DataFrame:
    """Distinct albums per artist from the primary feed, the fallback feed
    only for artists without a primary album; first item per album wins."""
    def items(name, schema, path):
        parsed = endpoint(responses, name).select(
            F.col("request_key").alias("artist_id"), "page", "response_id",
            path(F.from_json("body", schema)).alias("items"))
        return parsed.select("artist_id", "page", "response_id", F.posexplode("items").alias("pos", "it"))

    primary = items("artist_albums", PRIMARY_ALBUMS_SCHEMA,
                    lambda j: j["data"]["artist"]["discography"]["albums"]["items"]).select(
        "artist_id", "page", "response_id", "pos", F.col("it.id").alias("album_id"),
        F.col("it.name").alias("album_name"), F.col("it.date.isoString").alias("release_date"),
        join_distinct(F.transform(F.col("it.artists.items"), lambda a: a["profile"]["name"])).alias("artists"),
        F.lit("primary").alias("source"))
    fallback = items("artist_albums_public", PUBLIC_ALBUMS_SCHEMA, lambda j: j["items"]).select(
        "artist_id", "page", "response_id", "pos", F.col("it.id").alias("album_id"),
        F.col("it.name").alias("album_name"), F.col("it.release_date").alias("release_date"),
        join_distinct(F.transform(F.col("it.artists"), lambda a: a["name"])).alias("artists"),
        F.lit("fallback").alias("source"))
    primary = primary.where(F.col("album_id").isNotNull())
    fallback = (fallback.where(F.col("album_id").isNotNull())
                .join(primary.select("artist_id").distinct(), "artist_id", "left_anti"))
    both = primary.unionByName(fallback)
    order = F.struct("page", "response_id", "pos")
    first = both.groupBy("artist_id", "album_id").agg(
        F.min_by(F.struct("album_name", "release_date", "artists", "source"), order).alias("f"))
    return first.select("artist_id", "album_id", "f.*")


def track_id_from_uri(uri: Column) -> Column:
    parts = F.split(uri, ":")
    ok = (F.size(parts) == 3) & (F.get(parts, 1) == "track")
    return F.when(uri.isNotNull() & ok, F.get(parts, 2)).otherwise(F.lit(""))


def flatten_track_plays(responses: DataFrame, albums: DataFrame) -> DataFrame:
    fetched = endpoint(responses, "album_tracks").select(
        F.col("request_key").alias("album_id"), "fetched_at", "response_id",
        F.from_json("body", ALBUM_TRACKS_SCHEMA)["data"]["album"]["tracks"]["items"].alias("items"))
    latest = latest_per_key(fetched, ["album_id"])
    tracks = latest.select("album_id", F.col("fetched_at").alias("snapshot"),
                           F.posexplode("items").alias("i", "it"))
    info = albums.groupBy("album_id").agg(
        F.min_by(F.struct("album_name", F.col("artists").alias("artist_name"), "release_date"), "artist_id")
        .alias("a")).select("album_id", "a.*")
    t = F.col("it.track")
    pc = strip_ws(t["playcount"])
    return (tracks.join(info, "album_id", "left").select(
        "album_id", (F.col("i") + 1).cast("int").alias("position"), "album_name", "artist_name",
        F.coalesce(t["name"], F.lit("Name not available")).alias("track_name"),
        F.coalesce(F.when(pc.rlike(INTEGER_PATTERN), pc.try_cast("bigint")), F.lit(0)).cast("bigint").alias("playcount"),
        F.coalesce(t["uri"], F.lit("URI not available")).alias("uri"),
        F.coalesce(F.col("it.uid"), F.lit("UID not available")).alias("uid"),
        "release_date", "snapshot", track_id_from_uri(t["uri"]).alias("track_id")))


CREDIT_ROLES = [("performed_by", ["performer", "artist"]), ("written_by", ["writer", "composer", "lyricist"]),
                ("produced_by", ["producer"])]


def credit_role(title: Column) -> Column:
    t = F.lower(title)
    out = None
    for role, words in CREDIT_ROLES:
        cond = None
        for w in words:
            c = F.coalesce(t.contains(w), F.lit(False))
            cond = c if cond is None else cond | c
        out = F.when(cond, F.lit(role)) if out is None else out.when(cond, F.lit(role))
    return out


def credits(responses: DataFrame) -> DataFrame:
    latest = latest_per_key(endpoint(responses, "credits").select(
        F.col("request_key").alias("track_id"), "fetched_at", "response_id",
        F.from_json("body", CREDITS_SCHEMA)["roleCredits"].alias("rc")), ["track_id"])
    roles = F.transform("rc", lambda r: F.struct(credit_role(r["roleTitle"]).alias("role"),
                                                 F.transform(r["artists"], lambda a: a["name"]).alias("names")))
    out = latest.select("track_id", roles.alias("r"))

    def names(role):
        picked = F.flatten(F.transform(F.filter("r", lambda x: x["role"] == role), lambda x: F.coalesce(x["names"], F.array().cast("array<string>"))))
        joined = join_distinct(F.coalesce(picked, F.array().cast("array<string>")))
        return F.when(joined == "", F.lit("-")).otherwise(joined).alias(role)
    return out.select("track_id", *[names(role) for role, _ in CREDIT_ROLES])


def enrich_tracks(plays: DataFrame, responses: DataFrame) -> DataFrame:
    track = latest_per_key(endpoint(responses, "track").select(
        F.col("request_key").alias("track_id"), "fetched_at", "response_id",
        F.from_json("body", TRACK_SCHEMA).alias("t")), ["track_id"]).select(
        "track_id", F.col("t.name").alias("song_name"), F.col("t.album.id").alias("meta_album_id"))
    album = latest_per_key(endpoint(responses, "album").select(
        F.col("request_key").alias("meta_album_id"), "fetched_at", "response_id",
        F.from_json("body", ALBUM_SCHEMA)["label"].alias("label")), ["meta_album_id"]).select(
        "meta_album_id", "label")
    cred = credits(responses).withColumn("has_credits", F.lit(True))
    base = plays.where(F.col("track_id") != "").select("album_id", "position", "track_id")
    j = (base.join(track.withColumn("has_track", F.lit(True)), "track_id", "left")
         .join(album, "meta_album_id", "left").join(cred, "track_id", "left"))
    has_track = F.coalesce(F.col("has_track"), F.lit(False))
    has_credits = has_track & F.coalesce(F.col("has_credits"), F.lit(False))

    def credit(role):
        return F.when(has_credits, F.col(role)).otherwise(F.lit("-")).alias(role)
    return j.select("album_id", "position", "track_id",
                    F.when(has_track, F.coalesce("song_name", F.lit("Not Found"))).otherwise(F.lit("Not Found"))
                    .alias("song_name"),
                    F.when(has_track, F.coalesce("label", F.lit(""))).otherwise(F.lit("")).alias("label"),
                    *[credit(role) for role, _ in CREDIT_ROLES])


def artist_genres(responses: DataFrame) -> DataFrame:
    latest = latest_per_key(endpoint(responses, "artist_search").select(
        F.col("request_key").alias("artist_name"), "fetched_at", "response_id",
        F.get(F.from_json("body", SEARCH_SCHEMA)["artists"]["items"], 0)["genres"].alias("g")), ["artist_name"])
    return latest.select("artist_name", F.coalesce("g", F.array().cast("array<string>")).alias("genres"))


# --- chart pages ------------------------------------------------------------------------------------

CELL = r"(?s)<t[dh][^>]*>(.*?)</t[dh]>"


def _tag_text(c: Column) -> Column:
    return F.regexp_replace(c, r"(?s)<[^>]*>", "")


def chart_rows(responses: DataFrame, unescape) -> DataFrame:
    """Rows of the first table of every chart page up to each country's
    first page without a data row."""
    pages = latest_per_key(endpoint(responses, "chart_page").select(
        F.col("request_key").alias("country"), "page", "fetched_at", "response_id",
        F.regexp_extract("body", r"(?s)<table.*?</table>", 0).alias("table")), ["country", "page"])
    pages = pages.select("country", F.col("page").cast("int").alias("page"),
                         F.regexp_extract_all("table", F.lit(r"(?s)<tr.*?</tr>"), F.lit(0)).alias("rows"))
    # a page without a table (or without a body) has no data row either
    ends = (pages.where(F.coalesce(F.size("rows"), F.lit(0)) <= 1)
            .groupBy("country").agg(F.min("page").alias("end_page")))
    kept = pages.join(ends, "country", "left").where(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    rows = (kept.select("country", "page", F.posexplode("rows").alias("i", "row")).where(F.col("i") > 0)
            .select("country", "page", F.regexp_extract_all("row", F.lit(CELL), F.lit(1)).alias("cells"))
            .where(F.size("cells") >= 5))
    def cell(n):
        return F.get(F.col("cells"), n)
    test_id = F.regexp_extract(cell(1), r'data-test-id="([^"]*)"', 1)
    has_test_id = cell(1).rlike(r'data-test-id="[^"]+"')
    href = F.regexp_extract(cell(1), r'href="([^"]*)"', 1)
    digits = F.when(has_test_id, F.regexp_extract(test_id, r"TRN(\d+)", 1)).otherwise(
        F.regexp_extract(href, r"TRN(\d+)", 1))
    link_text = F.regexp_extract(cell(1), r"(?s)<a[^>]*>(.*?)</a>", 1)
    return rows.select(
        "country", "page", strip_ws(_tag_text(cell(0))).try_cast("int").alias("rank"),
        F.when(digits != "", digits).otherwise(F.lit("N/A")).alias("work_id"),
        unescape(_tag_text(link_text)).alias("title"),
        F.replace(unescape(_tag_text(cell(2))), F.lit("\n"), F.lit(", ")).alias("writers"),
        whole_count(_tag_text(cell(3))).alias("recordings"),
        whole_count(_tag_text(cell(4))).alias("streams"))
