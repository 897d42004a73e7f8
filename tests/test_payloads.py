"""Payload flattening checked against plain-Python readings of the bodies."""

import datetime
import html
import json
import os
import re

import pandas as pd
import pytest

from songledger.operators import payloads as P
from songledger.plans import payloads as PL
from tests.oracle import assert_same_rows


def _responses(folder):
    return pd.read_parquet(os.path.join(folder, "landed_responses.parquet"))


def _json(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _latest(rows):
    """Latest fetch per key: rows are (key, fetched_at, response_id, value)."""
    best = {}
    for key, at, rid, value in rows:
        if key not in best or (at, rid) > best[key][0]:
            best[key] = ((at, rid), value)
    return {k: v for k, (_, v) in best.items()}


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _count(v):
    if v is None:
        return None
    t = str(v).replace(",", "").strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def _first_item(body):
    j = _json(body)
    items = j.get("items") if isinstance(j, dict) else None
    return items[0] if isinstance(items, list) and items else None


def _duration(d):
    m = re.fullmatch(r"P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?", d)
    if not m or d == "P" or d.endswith("T"):
        return d
    days, h, mi, s = (int(x) if x else 0 for x in m.groups())
    return f"{days * 24 + h:02d}:{mi:02d}:{s:02d}"


def _utc(text):
    """ISO 8601 text as a naive UTC datetime (Spark returns session-time
    values without zone; the session zone is UTC); unparsable gives None."""
    import datetime as dt
    if not text:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _ascii(s):
    return None if s is None else re.sub(r"[^\x00-\x7f]", " ", s)


def test_flatten_videos(spark, folder):
    r = _responses(folder)
    ok = r[r.status == 200]
    chans = _latest((x.request_key, x.fetched_at, x.response_id, _first_item(x.body))
                    for x in ok[ok.endpoint == "channel"].itertuples() if _first_item(x.body) is not None)
    vids = _latest((x.request_key, x.fetched_at, x.response_id, _first_item(x.body))
                   for x in ok[ok.endpoint == "video"].itertuples() if _first_item(x.body) is not None)
    playlist = {}
    for x in ok[ok.endpoint == "playlist_items"].itertuples():
        j = _json(x.body)
        for it in (j or {}).get("items") or []:
            vid = (((it or {}).get("snippet") or {}).get("resourceId") or {}).get("videoId")
            if vid:
                playlist.setdefault(x.request_key, set()).add(vid)
    want = []
    for c in chans.values():
        up = ((c.get("contentDetails") or {}).get("relatedPlaylists") or {}).get("uploads")
        st = c.get("statistics") or {}
        sn = c.get("snippet") or {}
        for vid in playlist.get(up, ()):
            v = vids.get(vid)
            if v is None:
                continue
            vs, vst, vc = v.get("snippet") or {}, v.get("statistics") or {}, v.get("contentDetails") or {}
            want.append((vid, _ascii(sn.get("title")), sn.get("country") or "N/A", _count(st.get("viewCount")),
                         _count(st.get("subscriberCount")), _count(st.get("videoCount")), _ascii(vs.get("title")),
                         _utc(vs.get("publishedAt")),
                         f"https://video.example/watch?v={vid}",
                         *[_count(vst.get(k)) or 0 for k in ("viewCount", "likeCount", "dislikeCount", "commentCount")],
                         _duration(vc.get("duration") or "PT0S"), vs.get("categoryId") or "N/A",
                         vc.get("caption") or "false"))
    got = PL.flatten_videos(spark, folder)
    assert_same_rows(got, want)


def test_content_pages(spark, folder):
    r = _responses(folder)
    r = r[r.endpoint.isin(["assets", "claims"])]
    failed, pages = set(), []
    for x in r.itertuples():
        j = _json(x.body)
        items = j.get("items") if isinstance(j, dict) else None
        if x.status != 200 or not isinstance(items, list):
            failed.add((x.endpoint, x.request_key))
        else:
            pages.append(((x.endpoint, x.request_key, x.page), x.fetched_at, x.response_id, items))
    want = []
    for (ep, owner, page), items in _latest(pages).items():
        if (ep, owner) in failed:
            continue
        for i, it in enumerate(items, start=1):
            want.append((ep, owner, page, i, *[None if it.get(k) is None else str(it.get(k))
                                               for k in ("id", "type", "status")]))
    assert_same_rows(PL.flatten_content_pages(spark, folder), want)


def _albums(r):
    ok = r[r.status == 200].sort_values(["page", "response_id"])
    prim, fall = {}, {}
    for x in ok[ok.endpoint == "artist_albums"].itertuples():
        j = _json(x.body) or {}
        items = ((((j.get("data") or {}).get("artist") or {}).get("discography") or {}).get("albums") or {}).get("items") or []
        for it in items:
            if it.get("id") is None:
                continue
            names = [(a.get("profile") or {}).get("name") for a in ((it.get("artists") or {}).get("items") or [])]
            prim.setdefault(x.request_key, {}).setdefault(it["id"], (
                it.get("name"), (it.get("date") or {}).get("isoString"),
                ", ".join(dict.fromkeys(n for n in names if n is not None)), "primary"))
    for x in ok[ok.endpoint == "artist_albums_public"].itertuples():
        j = _json(x.body) or {}
        for it in j.get("items") or []:
            if it.get("id") is None or x.request_key in prim:
                continue
            names = [a.get("name") for a in it.get("artists") or []]
            fall.setdefault(x.request_key, {}).setdefault(it["id"], (
                it.get("name"), it.get("release_date"), ", ".join(dict.fromkeys(n for n in names if n is not None)),
                "fallback"))
    return [(a, al, *v) for src in (prim, fall) for a, d in src.items() for al, v in d.items()]


def test_albums_and_track_plays(spark, folder):
    r = _responses(folder)
    albums = _albums(r)
    assert_same_rows(PL.flatten_albums(spark, folder), albums)
    info = {}
    for a, al, name, date, artists, _ in sorted(albums):
        info.setdefault(al, (name, artists, date))
    ok = r[(r.status == 200) & (r.endpoint == "album_tracks")]
    latest = _latest((x.request_key, x.fetched_at, x.response_id, (x.fetched_at, x.body)) for x in ok.itertuples())
    want = []
    for al, (at, body) in latest.items():
        j = _json(body) or {}
        items = (((j.get("data") or {}).get("album") or {}).get("tracks") or {}).get("items") or []
        for i, it in enumerate(items, start=1):
            t = it.get("track") or {}
            pc = str(t.get("playcount")).strip() if t.get("playcount") is not None else ""
            uri = t.get("uri")
            parts = uri.split(":") if uri else []
            name, artists, date = info.get(al, (None, None, None))
            want.append((al, i, name, artists, t.get("name") or "Name not available",
                         int(pc) if re.fullmatch(r"[+-]?[0-9]+", pc) else 0, uri or "URI not available",
                         it.get("uid") or "UID not available", date,
                         parts[2] if len(parts) == 3 and parts[1] == "track" else ""))
    got = PL.flatten_track_plays(spark, folder).drop("snapshot")
    assert_same_rows(got, want)


def test_artist_genres(spark, folder):
    r = _responses(folder)
    ok = r[(r.status == 200) & (r.endpoint == "artist_search")]
    latest = _latest((x.request_key, x.fetched_at, x.response_id, x.body) for x in ok.itertuples())
    want = []
    for name, body in latest.items():
        items = ((_json(body) or {}).get("artists") or {}).get("items") or []
        want.append((name, list(items[0].get("genres") or []) if items else []))
    assert_same_rows(PL.lookup_artist_genres(spark, folder), want)


def test_chart(spark, folder):
    r = _responses(folder)
    ok = r[(r.status == 200) & (r.endpoint == "chart_page")]
    latest = _latest(((x.request_key, x.page), x.fetched_at, x.response_id, x.body) for x in ok.itertuples())
    pages = {}
    for (country, page), body in latest.items():
        m = re.search(r"(?s)<table.*?</table>", body or "")
        rows = re.findall(r"(?s)<tr.*?</tr>", m.group(0)) if m else []
        pages[(country, page)] = rows
    ends = {}
    for (country, page), rows in pages.items():
        if len(rows) <= 1:
            ends[country] = min(ends.get(country, page), page)
    want = []
    for (country, page), rows in pages.items():
        if country in ends and page >= ends[country]:
            continue
        for row in rows[1:]:
            cells = re.findall(r"(?s)<t[dh][^>]*>(.*?)</t[dh]>", row)
            if len(cells) < 5:
                continue
            text = [re.sub(r"(?s)<[^>]*>", "", c) for c in cells]
            tid = re.search(r'data-test-id="([^"]*)"', cells[1])
            src = tid.group(1) if tid and tid.group(1) else (re.search(r'href="([^"]*)"', cells[1]) or [None, ""])[1]
            digits = re.search(r"TRN(\d+)", src or "")
            link = re.search(r"(?s)<a[^>]*>(.*?)</a>", cells[1])
            want.append((country, page, int(text[0].strip()), digits.group(1) if digits else "N/A",
                         html.unescape(re.sub(r"(?s)<[^>]*>", "", link.group(1) if link else "")),
                         html.unescape(text[2]).replace("\n", ", "), _count(text[3]), _count(text[4])))
    got = PL.works_chart_extract(spark, folder)
    assert_same_rows(got, want)
    codes = set(pd.read_parquet(os.path.join(folder, "income_lines.parquet")).song_code.dropna())
    status = [(c, p, k, w, "found" if w in codes else "not found") for c, p, k, w, *_ in want]
    assert_same_rows(PL.chart_works_status(spark, folder), status)


def test_insert_twice_appends_nothing(spark, sf001, tmp_path):
    responses = spark.read.parquet(os.path.join(sf001, "landed_responses.parquet"))
    target = str(tmp_path / "videos")
    first = PL.insert_new(spark, P.flatten_videos(responses), target)
    again = PL.insert_new(spark, P.flatten_videos(responses), target)
    assert first.count() == P.flatten_videos(responses).select("video_url").distinct().count()
    assert again.count() == 0
    assert spark.read.parquet(target).count() == first.count()


def test_stream_equals_batch(spark, sf001):
    streamed = PL.incremental_video_ingest(spark, sf001)
    batch = P.flatten_videos(spark.read.parquet(os.path.join(sf001, "landed_responses.parquet")))
    assert_same_rows(streamed, batch.select("video_id", "video_url", "published_at").collect())


def test_enrich_tracks_defaults(spark, sf001):
    out = PL.enrich_tracks(spark, sf001).collect()
    assert out
    for row in out:
        if row["song_name"] == "Not Found":
            assert (row["performed_by"], row["written_by"], row["produced_by"]) == ("-", "-", "-")
            assert row["label"] == ""
        assert row["track_id"] != ""


def test_stream_over_many_arrivals_equals_batch(spark, sf001, tmp_path):
    from songledger.streaming.videos import run_video_ingest
    responses = spark.read.parquet(os.path.join(sf001, "landed_responses.parquet"))
    landing = str(tmp_path / "landing")
    # replay the table as eight arrival files in response_id order
    responses.repartitionByRange(8, "response_id").sortWithinPartitions("response_id").write.parquet(landing)
    streamed = run_video_ingest(spark, landing, str(tmp_path / "ingest"), files_per_trigger=1, restarts=2)
    batch = P.flatten_videos(responses)
    assert_same_rows(streamed, batch.select("video_id", "video_url", "published_at").collect())


def test_stream_replays_a_failed_batch_without_duplicates(spark, sf001, tmp_path, monkeypatch):
    from songledger.streaming import videos as V
    responses = spark.read.parquet(os.path.join(sf001, "landed_responses.parquet"))
    landing = str(tmp_path / "landing")
    responses.repartitionByRange(6, "response_id").sortWithinPartitions("response_id").write.parquet(landing)
    original = V._write_changes
    failed = []

    def crash_after_append(changes, batch_id, target):
        original(changes, batch_id, target)
        if batch_id == 3 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure after the append, before the batch is committed")

    monkeypatch.setattr(V, "_write_changes", crash_after_append)
    root = str(tmp_path / "ingest")
    with pytest.raises(Exception):
        V.run_video_ingest(spark, landing, root, files_per_trigger=1, restarts=0)
    streamed = V.run_video_ingest(spark, landing, root, files_per_trigger=1, restarts=0)
    assert failed == [3]
    urls = [r["video_url"] for r in streamed.collect()]
    assert len(urls) == len(set(urls))
    batch = P.flatten_videos(responses).select("video_id", "video_url", "published_at")
    assert_same_rows(streamed, batch.collect())


def test_stream_follows_a_channel_to_its_new_playlist(spark, tmp_path):
    from songledger.streaming.videos import run_video_ingest
    # Made-up responses; each list arrives by itself.
    channel = lambda i, uploads, day: (i, "channel", "c1", day, f'{{"items": [{{"contentDetails": {{"relatedPlaylists": {{"uploads": "{uploads}"}}}}}}]}}')
    page = lambda i, playlist, *videos: (i, "playlist_items", playlist, 1, '{"items": [%s]}' % ", ".join(
        f'{{"snippet": {{"resourceId": {{"videoId": "{v}"}}}}}}' for v in videos))
    video = lambda i, name, year: (i, "video", name, 1, f'{{"items": [{{"snippet": {{"publishedAt": "{year}-01-01T00:00:00Z"}}}}]}}')
    arrivals = [[video(1, "a", 2020), channel(2, "p1", 5)], [page(3, "p1", "a", "b"), page(4, "p2", "b", "c")], [video(5, "b", 2021), video(6, "c", 2022)],
                [channel(7, "p2", 9), video(8, "b", 2023)], [channel(9, "p1", 7)]]
    seen, rows = [], []
    for n, arrival in enumerate(arrivals):
        rows += [(i, e, k, 1, 200, datetime.datetime(2025, 1, day), body) for i, e, k, day, body in arrival]
        batch = spark.createDataFrame(rows[-len(arrival):], "response_id long, endpoint string, request_key string, page int, status int, fetched_at timestamp, body string")
        batch.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        table = run_video_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "ingest"), restarts=0)
        seen.append({r.video_id: r.published_at.year for r in table.collect()})
        assert set(seen[-1]) == {r.video_id for r in P.flatten_videos(spark.read.parquet(str(tmp_path / "landing"))).collect()}
    # A late response of the channel changes nothing, nor does a later one of a video.
    assert seen == [{}, {"a": 2020}, {"a": 2020, "b": 2021}, {"b": 2021, "c": 2022}, {"b": 2021, "c": 2022}]


@pytest.mark.parametrize("job,sql", [(PL.lookup_artist_genres, PL.LOOKUP_ARTIST_GENRES_SQL),
                                     (PL.flatten_content_pages, PL.FLATTEN_CONTENT_PAGES_SQL)])
@pytest.mark.parametrize("base", ["sf0001", "sf001", "odd"])
def test_payload_jobs_match_result_sql(spark, request, job, sql, base):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(base)
    assert_matches_sql(job(spark, folder), sql, folder)


@pytest.mark.parametrize("base", ["sf0001", "sf001", "odd"])
def test_albums_match_result_sql(spark, request, base):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(base)
    assert_matches_sql(PL.flatten_albums(spark, folder), PL.FLATTEN_ALBUMS_SQL, folder)


@pytest.mark.parametrize("base", ["sf0001", "sf001", "odd"])
def test_track_plays_match_result_sql(spark, request, base):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(base)
    assert_matches_sql(PL.flatten_track_plays(spark, folder), PL.FLATTEN_TRACK_PLAYS_SQL, folder)


@pytest.mark.parametrize("base", ["sf0001", "sf001", "odd"])
def test_videos_match_result_sql(spark, request, base):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(base)
    assert_matches_sql(PL.flatten_videos(spark, folder), PL.FLATTEN_VIDEOS_SQL, folder)


@pytest.mark.parametrize("base", ["sf0001", "sf001", "odd"])
def test_enrich_tracks_match_result_sql(spark, request, base):
    from tests.oracle import assert_matches_sql
    folder = request.getfixturevalue(base)
    assert_matches_sql(PL.enrich_tracks(spark, folder), PL.ENRICH_TRACKS_SQL, folder)
