"""Exact-match jobs over the catalog exports, usage lines, party schedule
and claim sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.functions.text import hms_seconds, minutes_seconds_text
from songledger.operators.components import connected_components
from songledger.operators.tables import column_difference as column_difference_op
from songledger.operators.tables import first_non_null_per_key, forward_fill, key_occurrences
from songledger.sinks.files import write_and_reload, write_result
from songledger.session import run_folder
from songledger.sources.tables import read_table, require_columns

CATALOG = "catalog_works"
USAGE = "usage_lines"


def _catalog(spark, sf_dir):
    return read_table(spark, sf_dir, CATALOG)


def _usage(spark, sf_dir):
    return read_table(spark, sf_dir, USAGE)


def column_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog rows restricted to the columns the usage table lacks."""
    return column_difference_op(_catalog(spark, sf_dir), _usage(spark, sf_dir))


COLUMN_DIFFERENCE_SQL = """
SELECT catalog_row, catalog, work_code, composers, publishers, main_artist FROM catalog_works
"""


def map_codes_by_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage lines left-joined to catalog rows with a byte-equal title."""
    usage = _usage(spark, sf_dir).select("input_index", "title")
    cat = _catalog(spark, sf_dir).select("title", "catalog_row", "work_code").where(F.col("title").isNotNull())
    return usage.join(cat, "title", "left").select("input_index", "title", "catalog_row", "work_code")


MAP_CODES_BY_TITLE_SQL = """
SELECT u.input_index, u.title, c.catalog_row, c.work_code
FROM usage_lines u LEFT JOIN catalog_works c ON u.title = c.title
"""


def map_codes_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One code and composer per usage line: the catalog is first collapsed
    to one row per title with the first non-null value of each column."""
    first = first_non_null_per_key(_catalog(spark, sf_dir), "title", ["work_code", "composers"], "catalog_row")
    usage = _usage(spark, sf_dir).select("input_index", "title")
    return usage.join(first, "title", "left").select("input_index", "title", "work_code", "composers")


MAP_CODES_FIRST_SQL = """
WITH f AS (
  SELECT title,
         arg_min(work_code, catalog_row) FILTER (WHERE work_code IS NOT NULL) AS work_code,
         arg_min(composers, catalog_row) FILTER (WHERE composers IS NOT NULL) AS composers
  FROM catalog_works WHERE title IS NOT NULL GROUP BY title)
SELECT u.input_index, u.title, f.work_code, f.composers FROM usage_lines u LEFT JOIN f ON u.title = f.title
"""


def duplicate_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every catalog row whose exact title is held by two or more rows."""
    cat = _catalog(spark, sf_dir).select("catalog_row", "title", "work_code")
    counted = key_occurrences(cat, "title", "title_rows")
    return counted.where(F.col("title_rows") > 1).select("catalog_row", "title", "work_code", "title_rows")


DUPLICATE_TITLES_SQL = """
SELECT catalog_row, title, work_code, title_rows FROM (
  SELECT catalog_row, title, work_code, CAST(count(*) OVER (PARTITION BY title) AS BIGINT) AS title_rows
  FROM catalog_works WHERE title IS NOT NULL) WHERE title_rows > 1
"""


MERGE_KEYS = ["work_code", "title", "composers"]


def merge_catalogs_frame(catalog: DataFrame) -> DataFrame:
    """Main and legacy exports fully outer-joined on code, title and
    composers with nulls equal; shared columns take the main value unless it
    is null (rows found only in the legacy export keep their own values)."""
    main = catalog.where(F.col("catalog") == "main").select(
        *[F.col(k).alias(f"m_{k}") for k in MERGE_KEYS], F.col("publishers").alias("m_pub"),
        F.col("main_artist").alias("m_art"), F.col("catalog_row").alias("main_row"))
    legacy = catalog.where(F.col("catalog") == "legacy").select(
        *[F.col(k).alias(f"l_{k}") for k in MERGE_KEYS], F.col("publishers").alias("l_pub"),
        F.col("main_artist").alias("l_art"), F.col("catalog_row").alias("legacy_row"))
    cond = None
    for k in MERGE_KEYS:
        c = F.col(f"m_{k}").eqNullSafe(F.col(f"l_{k}"))
        cond = c if cond is None else cond & c
    joined = main.join(legacy, cond, "full_outer")
    present = F.col("main_row").isNotNull()
    return joined.select(
        *[F.when(present, F.col(f"m_{k}")).otherwise(F.col(f"l_{k}")).alias(k) for k in MERGE_KEYS],
        F.coalesce("m_pub", "l_pub").alias("publishers"), F.coalesce("m_art", "l_art").alias("main_artist"),
        "main_row", "legacy_row")


def merge_catalogs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One merged catalog from the main and legacy exports."""
    return merge_catalogs_frame(_catalog(spark, sf_dir))


MERGE_CATALOGS_SQL = """
WITH m AS (SELECT * FROM catalog_works WHERE catalog = 'main'),
     l AS (SELECT * FROM catalog_works WHERE catalog = 'legacy')
SELECT CASE WHEN m.catalog_row IS NOT NULL THEN m.work_code ELSE l.work_code END AS work_code,
       CASE WHEN m.catalog_row IS NOT NULL THEN m.title ELSE l.title END AS title,
       CASE WHEN m.catalog_row IS NOT NULL THEN m.composers ELSE l.composers END AS composers,
       coalesce(m.publishers, l.publishers) AS publishers, coalesce(m.main_artist, l.main_artist) AS main_artist,
       m.catalog_row AS main_row, l.catalog_row AS legacy_row
FROM m FULL OUTER JOIN l ON m.work_code IS NOT DISTINCT FROM l.work_code AND m.title IS NOT DISTINCT FROM l.title
  AND m.composers IS NOT DISTINCT FROM l.composers
"""


FIELD_ORDER = ["composer", "publisher", "artist"]
SUBSETS = [["composer"], ["publisher"], ["artist"], ["composer", "publisher"], ["composer", "artist"],
           ["publisher", "artist"], ["composer", "publisher", "artist"]]


def write_match_projections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For usage lines and the merged catalog, id and title plus each
    non-empty subset of composer, publisher and artist, one folder each.

    Both sides are read once and checkpointed, so the 14 writes scan
    stored data instead of recomputing the merge.  A missing input column is
    an error; a catalog subset with a missing column is skipped.
    """
    usage = _usage(spark, sf_dir)
    input_cols = {"id": "input_index", "title": "title", "composer": "composer", "publisher": "publisher",
                  "artist": "artist"}
    require_columns(usage, list(input_cols.values()), "usage lines")
    catalog = merge_catalogs_frame(_catalog(spark, sf_dir))
    catalog_cols = {"id": "work_code", "title": "title", "composer": "composers", "publisher": "publishers",
                    "artist": "main_artist"}
    root = run_folder(spark, "write_match_projections")
    sides = [("input", usage.select(*input_cols.values()), input_cols),
             ("catalog", catalog.select(*catalog_cols.values()), catalog_cols)]
    written = []
    for side, frame, cols in sides:
        base = f"{root}/{side}/_all"
        write_result(frame, base)
        stored = spark.read.parquet(base)
        for subset in SUBSETS:
            name = "_".join(subset)
            needed = [cols["id"], cols["title"]] + [cols[f] for f in subset]
            if any(c not in stored.columns for c in needed):
                continue
            path = f"{root}/{side}/{name}"
            write_result(stored.select(*needed), path)
            written.append((side, name, path))
    counts = None
    for side, name, path in written:
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(side).alias("side"), F.lit(name).alias("subset"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _projections_sql() -> str:
    parts = []
    for side, table in (("input", "(SELECT * FROM usage_lines)"), ("catalog", f"({MERGE_CATALOGS_SQL})")):
        for subset in SUBSETS:
            parts.append(f"SELECT '{side}' AS side, '{'_'.join(subset)}' AS subset, "
                         f"CAST(count(*) AS BIGINT) AS rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


WRITE_MATCH_PROJECTIONS_SQL = _projections_sql()


# --- party schedule ------------------------------------------------------------------

def rollup_parties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per work title: the first row's song, and the distinct publishers
    (role ``P``) and composers (every other role, null included), sorted and
    comma-joined; written sorted by title."""
    sched = read_table(spark, sf_dir, "party_schedule")
    require_columns(sched, ["song", "work_title", "interested_party", "role"], "party schedule")
    party = F.col("interested_party")
    is_pub = F.coalesce(F.col("role") == "P", F.lit(False))
    out = (sched.where(F.col("work_title").isNotNull())
           .groupBy("work_title")
           .agg(F.min_by("song", "schedule_row").alias("song"),
                F.array_join(F.sort_array(F.collect_set(F.when(is_pub, party))), ", ").alias("publishers"),
                F.array_join(F.sort_array(F.collect_set(F.when(~is_pub, party))), ", ").alias("composers")))
    return write_and_reload(out.orderBy("work_title"), spark, "rollup_parties")


ROLLUP_PARTIES_SQL = """
SELECT work_title, arg_min_null(song, schedule_row) AS song,
  coalesce(array_to_string(list_sort(list_distinct(list(interested_party) FILTER (WHERE role = 'P'))), ', '), '')
    AS publishers,
  coalesce(array_to_string(list_sort(list_distinct(list(interested_party)
           FILTER (WHERE role IS NULL OR role <> 'P'))), ', '), '') AS composers
FROM party_schedule WHERE work_title IS NOT NULL GROUP BY work_title
"""


# --- claim sheet ----------------------------------------------------------------------

RANGE_PATTERN = r"^\s*(\S+)\s+to\s+(\S+)\s*$"


def claim_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One claim per video URL under its first row's code, with that code's
    time ranges in sheet order.

    URLs are filled down in sheet order without putting the sheet in one
    partition.  Later rows of a URL under another or null code are written
    to a skipped table with their reason, as are rows before any URL.
    """
    sheet = read_table(spark, sf_dir, "claim_rows").select("sheet_row", "video_url", "time_range", "cp_code")
    filled = forward_fill(sheet, "video_url", "sheet_row")
    firsts = (filled.where(F.col("video_url").isNotNull()).groupBy("video_url")
              .agg(F.min("sheet_row").alias("first_row"),
                   F.min_by("cp_code", "sheet_row").alias("claim_code")))
    rows = filled.join(firsts, "video_url", "left")
    claimed = rows.where(F.col("video_url").isNotNull() & (
        (F.col("sheet_row") == F.col("first_row")) | F.col("cp_code").eqNullSafe(F.col("claim_code"))
        & F.col("cp_code").isNotNull()))
    skipped = rows.where(~(F.col("video_url").isNotNull() & (
        (F.col("sheet_row") == F.col("first_row")) | F.col("cp_code").eqNullSafe(F.col("claim_code"))
        & F.col("cp_code").isNotNull())))
    skipped = skipped.select("sheet_row", "video_url", "time_range", "cp_code",
                             F.when(F.col("video_url").isNull(), F.lit("no video URL yet"))
                             .when(F.col("cp_code").isNull(), F.lit("no code on a later row"))
                             .otherwise(F.lit("URL already claimed under another code")).alias("reason"))
    root = run_folder(spark, "claim_worklist")
    write_result(skipped, f"{root}/skipped")
    start = F.regexp_extract("time_range", RANGE_PATTERN, 1)
    end = F.regexp_extract("time_range", RANGE_PATTERN, 2)
    ok = hms_seconds(start).isNotNull() & hms_seconds(end).isNotNull()
    s_sec, e_sec = F.when(ok, hms_seconds(start)), F.when(ok, hms_seconds(end))
    rng = F.struct(s_sec.alias("start_seconds"), e_sec.alias("end_seconds"),
                   minutes_seconds_text(s_sec).alias("start"), minutes_seconds_text(e_sec).alias("end"))
    work = (claimed.groupBy("video_url", "first_row", "claim_code")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("sheet_row").alias("_o"), rng.alias("r"))))
                 .alias("_rs"))
            .select("video_url", F.col("claim_code").alias("cp_code"), "first_row",
                    F.transform("_rs", lambda x: x["r"]).alias("ranges")))
    return write_and_reload(work, spark, "claim_worklist")


def _seconds_sql(t: str) -> str:
    return (f"(CASE WHEN regexp_matches({t}, '^\\d+:\\d{{1,2}}:\\d{{1,2}}$') THEN "
            f"CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({t}, ':', 2) AS INTEGER) * 60 "
            f"+ CAST(split_part({t}, ':', 3) AS INTEGER) END)")


_START = r"regexp_extract(time_range, '^\s*(\S+)\s+to\s+(\S+)\s*$', 1)"
_END = r"regexp_extract(time_range, '^\s*(\S+)\s+to\s+(\S+)\s*$', 2)"
_OK = f"({_seconds_sql(_START)} IS NOT NULL AND {_seconds_sql(_END)} IS NOT NULL)"


def _mmss(sec: str) -> str:
    return f"(CASE WHEN {sec} IS NOT NULL THEN CAST({sec} // 60 AS VARCHAR) || '.' || lpad(CAST({sec} % 60 AS VARCHAR), 2, '0') END)"


_S = f"(CASE WHEN {_OK} THEN {_seconds_sql(_START)} END)"
_E = f"(CASE WHEN {_OK} THEN {_seconds_sql(_END)} END)"

CLAIM_WORKLIST_SQL = f"""
WITH f AS (
  SELECT sheet_row, time_range, cp_code,
         last_value(video_url IGNORE NULLS) OVER (ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS video_url
  FROM claim_rows),
fr AS (SELECT video_url, min(sheet_row) AS first_row, arg_min_null(cp_code, sheet_row) AS claim_code
       FROM f WHERE video_url IS NOT NULL GROUP BY video_url),
c AS (SELECT f.*, fr.first_row, fr.claim_code FROM f JOIN fr USING (video_url)
      WHERE f.sheet_row = fr.first_row OR (f.cp_code IS NOT NULL AND f.cp_code = fr.claim_code))
SELECT video_url, claim_code AS cp_code, first_row,
       list({{'start_seconds': {_S}, 'end_seconds': {_E}, 'start': {_mmss(_S)}, 'end': {_mmss(_E)}}}
            ORDER BY sheet_row) AS ranges
FROM c GROUP BY video_url, claim_code, first_row
"""


# --- one id per work ---------------------------------------------------------------------

def unify_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each catalog row with the id and size of its work.

    Rows are one work if they share a code, or a title and a composer, or are
    joined by a chain of such rows.  Each key links its rows to its lowest
    row, so a key with many rows gives as many links, not all pairs.
    """
    rows = read_table(spark, sf_dir, "catalog_works")
    tidy = lambda text: F.trim(F.regexp_replace(text, r"\s+", " "))
    title = tidy(F.replace(F.upper("title"), F.lit(" *JRM*"), F.lit("")))
    names = F.transform(F.split(F.upper("composers"), "[/,]"), tidy)
    composers = F.array_distinct(F.filter(names, lambda n: ~n.isin("", "UNKNOWN WRITER")))
    by_code = rows.where("work_code is not null").select("catalog_row", F.struct(F.lit(None).cast("string").alias("title"), F.col("work_code").alias("value")).alias("key"))
    by_title = (rows.select("catalog_row", title.alias("title"), F.explode(composers).alias("value")).where("title != ''")
                .select("catalog_row", F.struct("title", "value").alias("key")))
    keys = by_code.unionByName(by_title).select("catalog_row", F.xxhash64("key").alias("hash"), "key")
    lowest = keys.groupBy("hash", "key").agg(F.min("catalog_row").alias("b"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    links = keys.alias("k").join(lowest.alias("l"), (F.col("k.hash") == F.col("l.hash")) & F.col("k.key").eqNullSafe(F.col("l.key")))
    works = connected_components(links.select(F.col("catalog_row").alias("a"), "b"))
    sizes = works.groupBy("component").agg(F.count(F.lit(1)).alias("work_rows"))
    linked = works.join(sizes, "component").select(F.col("id").alias("catalog_row"), "component", "work_rows")
    return (rows.select("catalog_row").join(linked, "catalog_row", "left")
            .select("catalog_row", F.coalesce("component", "catalog_row").alias("work_id"), F.coalesce("work_rows", F.lit(1)).cast("long").alias("work_rows")))
