"""Jobs over the work-registration sheets and the ISRC registry.

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  Jobs whose output is a report also write it, under a fresh run
folder of the session's output location, and return what they wrote.  The
``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.functions.text import clean_song_code as clean_code_expr
from songledger.functions.text import fold_to_ascii, isrc_key, isrc_trim_upper, ISRC_PATTERN
from songledger.operators import rights, validation
from songledger.operators.tables import first_row_per_key, row_ordinal as row_ordinal_op
from songledger.plans.sqlbits import blank, dec, isrc_key as sql_isrc_key, nonblank, strip, sum0
from songledger.sinks.files import write_and_reload
from songledger.sources.tables import read_table, require_columns
from songledger.sources.workbooks import header_key, read_workbooks

REGISTRATIONS = "work_registrations"
REGISTRY = "recording_registry"


def _regs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, REGISTRATIONS)


def _registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, REGISTRY)


# --- duplicate recordings -----------------------------------------------------------

REPORT_FIELDS = {
    "cwr_index": "cwr_index",
    "song_title": "song_title",
    "display_artist": "recording_1_display_artist",
    "album_title": "recording_1_album_title",
    "release_date": "recording_1_release_date_cwr",
    "label_name": "recording_1_label_name",
}


def duplicate_isrc_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ISRCs (stripped, upper-cased, hyphens kept) held by two or more rows
    of all sheets, with the first row's fields (by file, then row) and the
    sorted distinct files; written sorted by ISRC."""
    regs = _regs(spark, sf_dir)
    require_columns(regs, ["source_file", "row_number", "recording_1_isrc", *REPORT_FIELDS.values()],
                    "registration sheets")
    keyed = regs.select(isrc_trim_upper("recording_1_isrc").alias("isrc"), "source_file", "row_number",
                        *[F.col(src).alias(dst) for dst, src in REPORT_FIELDS.items()])
    keyed = keyed.where(F.col("isrc").isNotNull())
    first = F.min(F.struct("source_file", "row_number", "cwr_index", F.struct(*REPORT_FIELDS).alias("row")))
    report = (keyed.groupBy("isrc")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.array_join(F.sort_array(F.collect_set("source_file")), ", ").alias("files"),
                   first.alias("_first"))
              .where(F.col("occurrences") > 1)
              .select("isrc", "occurrences", "files", "_first.row.*"))
    return write_and_reload(report.orderBy("isrc"), spark, "duplicate_isrc_report")


DUPLICATE_ISRC_REPORT_SQL = f"""
WITH k AS (
  SELECT CASE WHEN upper({strip('recording_1_isrc')}) <> '' THEN upper({strip('recording_1_isrc')}) END AS isrc,
         source_file, row_number, cwr_index, song_title,
         recording_1_display_artist AS display_artist, recording_1_album_title AS album_title,
         recording_1_release_date_cwr AS release_date, recording_1_label_name AS label_name
  FROM work_registrations),
r AS (
  SELECT *, row_number() OVER (PARTITION BY isrc ORDER BY source_file, row_number, cwr_index) AS rn,
         count(*) OVER (PARTITION BY isrc) AS occurrences
  FROM k WHERE isrc IS NOT NULL),
f AS (SELECT isrc, array_to_string(list_sort(list_distinct(list(source_file))), ', ') AS files
      FROM k WHERE isrc IS NOT NULL GROUP BY isrc)
SELECT r.isrc, CAST(occurrences AS BIGINT) AS occurrences, files, cwr_index, song_title, display_artist,
       album_title, release_date, label_name
FROM r JOIN f USING (isrc) WHERE rn = 1 AND occurrences > 1
"""


# --- labels and registry -------------------------------------------------------------

NO_MATCH = "No Match Found"


def fill_missing_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing label names come from the first registry row (lowest
    registry_row) with the same normalised ISRC; ``No Match Found`` when that
    row has no label, nothing matches or the ISRC is blank."""
    regs = _regs(spark, sf_dir)
    registry = _registry(spark, sf_dir)
    require_columns(regs, ["recording_1_label_name", "recording_1_isrc"], "registration sheets")
    require_columns(registry, ["isrc", "main_album_label", "registry_row"], "label catalog")
    first = first_row_per_key(
        registry.select(isrc_key("isrc").alias("_k"), "registry_row", "main_album_label")
        .where(F.col("_k").isNotNull()), "_k", ["registry_row"])
    label = F.col("recording_1_label_name")
    kept = label.isNotNull() & (label != "")
    out = (regs.select("cwr_index", F.col("recording_1_isrc").alias("isrc"), label,
                       isrc_key("recording_1_isrc").alias("_k"))
           .join(first.select("_k", "main_album_label"), "_k", "left")
           .select("cwr_index", "isrc",
                   F.when(kept, label).otherwise(F.coalesce(F.col("main_album_label"), F.lit(NO_MATCH)))
                   .alias("label_name"),
                   (~kept).alias("filled")))
    return write_and_reload(out, spark, "fill_missing_labels")


FILL_MISSING_LABELS_SQL = f"""
WITH first_label AS (
  SELECT k, main_album_label FROM (
    SELECT {sql_isrc_key('isrc')} AS k, main_album_label,
           row_number() OVER (PARTITION BY {sql_isrc_key('isrc')} ORDER BY registry_row) AS rn
    FROM recording_registry) WHERE k IS NOT NULL AND rn = 1)
SELECT cwr_index, recording_1_isrc AS isrc,
       CASE WHEN recording_1_label_name IS NOT NULL AND recording_1_label_name <> '' THEN recording_1_label_name
            ELSE coalesce(f.main_album_label, '{NO_MATCH}') END AS label_name,
       NOT (recording_1_label_name IS NOT NULL AND recording_1_label_name <> '') AS filled
FROM work_registrations w LEFT JOIN first_label f ON f.k = {sql_isrc_key('w.recording_1_isrc')}
"""


def lookup_isrc_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All registry song codes per normalised ISRC, in registry order."""
    return validation.registry_codes(_registry(spark, sf_dir))


LOOKUP_ISRC_REGISTRY_SQL = f"""
SELECT isrc, list(coalesce(song_code, '') ORDER BY registry_row) AS codes, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {sql_isrc_key('isrc')} AS isrc, song_code, registry_row FROM recording_registry)
WHERE isrc IS NOT NULL GROUP BY isrc
"""


def normalize_isrc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comparable ISRC per registry row and whether it is well formed."""
    k = isrc_key("isrc")
    return _registry(spark, sf_dir).select(
        "registry_row", "isrc", k.alias("isrc_key"), F.coalesce(k.rlike(ISRC_PATTERN), F.lit(False)).alias("valid"))


NORMALIZE_ISRC_SQL = f"""
SELECT registry_row, isrc, {sql_isrc_key('isrc')} AS isrc_key,
       coalesce(regexp_matches({sql_isrc_key('isrc')}, '{ISRC_PATTERN}'), false) AS valid
FROM recording_registry
"""


def clean_song_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suffixed codes discarded, do-not-import codes unwrapped, notes dropped."""
    return _regs(spark, sf_dir).select("cwr_index", "cp_song_code",
                                       clean_code_expr("cp_song_code").alias("clean_code"))


CLEAN_SONG_CODE_SQL = r"""
SELECT cwr_index, cp_song_code,
  CASE WHEN cp_song_code IS NULL THEN NULL
       WHEN contains(cp_song_code, '_') THEN ''
       WHEN contains(cp_song_code, 'DNI//') THEN replace(cp_song_code, 'DNI//', '')
       ELSE trim(regexp_replace(cp_song_code, '\([^)]*\)', '', 'g')) END AS clean_code
FROM work_registrations
"""


def fold_registrations_to_ascii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text cell of the sheets folded to ASCII with the house map."""
    regs = _regs(spark, sf_dir)
    text_cols = {f.name for f in regs.schema.fields if f.dataType.simpleString() == "string"}
    keep = {"cwr_index", "source_file"}
    return regs.select(*[fold_to_ascii(c).alias(c) if c in text_cols and c not in keep else F.col(c)
                         for c in regs.columns])


# --- slots, ordinals ----------------------------------------------------------------

def nest_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbered composer and publisher columns as one row per filled slot."""
    return rights.nest_slots(_regs(spark, sf_dir))


def _nest_slots_sql() -> str:
    parts = []
    for n in rights.WRITER_SLOTS:
        share = f"composer_{n}_share" if n not in rights.OTHER_SLOTS else "NULL"
        linked = f"composer_{n}_linked_publisher" if n not in rights.OTHER_SLOTS else "NULL"
        client = f"composer_{n}_associated_client" if n in rights.CONTROLLED_SLOTS else "NULL"
        cols = [f"composer_{n}_first_name", f"composer_{n}_surname", share, linked, client]
        filled = " OR ".join(f"{c} IS NOT NULL" for c in cols if c != "NULL")
        parts.append(
            f"SELECT cwr_index, 'composer' AS role, {n} AS slot, composer_{n}_first_name AS first_name, "
            f"composer_{n}_surname AS surname, CAST(NULL AS VARCHAR) AS name, CAST({share} AS VARCHAR) AS share, "
            f"CAST({linked} AS VARCHAR) AS linked_publisher, CAST({client} AS VARCHAR) AS client, "
            f"CAST(NULL AS VARCHAR) AS us_society, CAST(NULL AS VARCHAR) AS affiliation "
            f"FROM work_registrations WHERE {filled}")
    for n in rights.PUBLISHER_SLOTS:
        cols = [f"publisher_{n}_{f}" for f in ("name", "mo_share", "linked_publisher", "us_society", "affiliation")]
        filled = " OR ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT cwr_index, 'publisher' AS role, {n} AS slot, CAST(NULL AS VARCHAR) AS first_name, "
            f"CAST(NULL AS VARCHAR) AS surname, publisher_{n}_name AS name, publisher_{n}_mo_share AS share, "
            f"publisher_{n}_linked_publisher AS linked_publisher, CAST(NULL AS VARCHAR) AS client, "
            f"publisher_{n}_us_society AS us_society, publisher_{n}_affiliation AS affiliation "
            f"FROM work_registrations WHERE {filled}")
    return "\nUNION ALL\n".join(parts)


NEST_SLOTS_SQL = _nest_slots_sql()


def row_ordinal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense 1-based id in sheet order (file, row, key), key kept."""
    regs = _regs(spark, sf_dir).select("cwr_index", "source_file", "row_number")
    return row_ordinal_op(regs, ["source_file", "row_number", "cwr_index"], "id").select("id", "cwr_index")


ROW_ORDINAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, row_number, cwr_index) AS BIGINT) AS id, cwr_index
FROM work_registrations
"""


# --- shares --------------------------------------------------------------------------

_TITLED = f"WHERE {nonblank('song_title')}"


def _named(n: int) -> str:
    return f"({nonblank(f'composer_{n}_first_name')} OR {nonblank(f'composer_{n}_surname')})"


def _name(n: int) -> str:
    return strip(f"coalesce({strip(f'composer_{n}_first_name')}, '') || ' ' || "
                 f"coalesce({strip(f'composer_{n}_surname')}, '')")


def _share(n: int) -> str:
    return "CAST(NULL AS DOUBLE)" if n in rights.OTHER_SLOTS else dec(f"composer_{n}_share")


def _shared_sum() -> str:
    return sum0([_share(n) for n in rights.SHARED_SLOTS])


def _controlled_sum() -> str:
    return sum0([_share(n) for n in rights.CONTROLLED_SLOTS])


def _named_others() -> str:
    return "(" + " + ".join(f"(CASE WHEN {_named(n)} THEN 1 ELSE 0 END)" for n in rights.OTHER_SLOTS) + ")"


def _pub_sum() -> str:
    return sum0([dec(f"publisher_{n}_mo_share") for n in rights.PUBLISHER_SLOTS]
                + [_share(n) for n in rights.OUTSIDE_SLOTS])


def writer_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capacity, control flag and PO/PC/MO/MC shares of each named writer."""
    return rights.writer_shares(_regs(spark, sf_dir))


def _writer_shares_sql() -> str:
    parts = []
    for n in rights.WRITER_SLOTS:
        if n in rights.OTHER_SLOTS:
            po = f"((100.0 - {_shared_sum()}) / {_named_others()})"
            publisher = "'Publisher Unknown'"
        else:
            po = f"({_share(n)} / 2)"
            publisher = f"composer_{n}_linked_publisher"
        controlled = "true" if n in rights.CONTROLLED_SLOTS else "false"
        parts.append(
            f"SELECT cwr_index, {n} AS slot, {_name(n)} AS name, 'CA' AS capacity, {controlled} AS controlled, "
            f"CAST({publisher} AS VARCHAR) AS publisher, {_share(n)} AS share, CAST({po} AS DOUBLE) AS po, "
            f"CAST({po} AS DOUBLE) AS pc, 0.0::DOUBLE AS mo, 0.0::DOUBLE AS mc "
            f"FROM work_registrations {_TITLED} AND {_named(n)}")
    return "\nUNION ALL\n".join(parts)


WRITER_SHARES_SQL = _writer_shares_sql()


def publisher_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Original, administrator and outside publisher entries with shares."""
    return rights.publisher_shares(_regs(spark, sf_dir))


def _publisher_shares_sql() -> str:
    parts = []
    cols = "cwr_index, slot, name, capacity, controlled, mo, mc, po, pc"
    for n in rights.PUBLISHER_SLOTS:
        mo = dec(f"publisher_{n}_mo_share")
        po = f"(CASE WHEN {_named(n)} THEN {_share(n)} / 2 END)"
        pc = (f"(CASE WHEN {_named(n)} THEN (CASE WHEN {nonblank(f'publisher_{n}_linked_publisher')} "
              f"THEN 0.0 ELSE {po} END) END)")
        parts.append(
            f"SELECT cwr_index, {n} AS slot, publisher_{n}_name AS name, "
            f"CAST(CASE WHEN {_named(n)} THEN 'OP' END AS VARCHAR) AS capacity, CAST(NULL AS BOOLEAN) AS controlled, "
            f"{mo} AS mo, {mo} AS mc, CAST({po} AS DOUBLE) AS po, CAST({pc} AS DOUBLE) AS pc "
            f"FROM work_registrations {_TITLED} AND {nonblank(f'publisher_{n}_name')}")
    for n in rights.ADMIN_SLOTS:
        b = n - 10
        mo = dec(f"publisher_{b}_mo_share")
        parts.append(
            f"SELECT cwr_index, {n} AS slot, publisher_{b}_linked_publisher AS name, 'AM' AS capacity, "
            f"CAST(NULL AS BOOLEAN) AS controlled, 0.0::DOUBLE AS mo, {mo} AS mc, 0.0::DOUBLE AS po, "
            f"{mo} / 2 AS pc FROM work_registrations {_TITLED} AND {nonblank(f'publisher_{b}_linked_publisher')}")
    for n in rights.OUTSIDE_SLOTS:
        share = _share(n)
        linked = f"composer_{n}_linked_publisher"
        name = f"(CASE WHEN {blank(linked)} AND {share} > 0 THEN 'Publisher Unknown' ELSE {linked} END)"
        parts.append(
            f"SELECT cwr_index, {n} AS slot, {name} AS name, 'OP' AS capacity, false AS controlled, "
            f"{share} AS mo, {share} AS mc, {share} / 2 AS po, {share} / 2 AS pc "
            f"FROM work_registrations {_TITLED} AND {nonblank(name)}")
    return f"SELECT {cols} FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


PUBLISHER_SHARES_SQL = _publisher_shares_sql()


def share_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entered, composer, publisher and controlled share totals."""
    return rights.share_totals(_regs(spark, sf_dir))


SHARE_TOTALS_SQL = f"""
SELECT cwr_index, {_shared_sum()} AS comp_sum_short,
       CASE WHEN {_named_others()} > 0 THEN {_shared_sum()} + (100.0 - {_shared_sum()}) ELSE {_shared_sum()} END
         AS comp_sum,
       {_pub_sum()} AS pub_sum, {_controlled_sum()} AS imported_controlled
FROM work_registrations {_TITLED}
"""


def residual_publisher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catch-all publisher entry for unallocated publisher share."""
    return rights.residual_publisher(_regs(spark, sf_dir))


RESIDUAL_PUBLISHER_SQL = f"""
SELECT cwr_index, CASE WHEN pub_sum < 99.97 THEN 'Publisher Unknown' END AS name,
       100.0 - pub_sum AS mo, 100.0 - pub_sum AS mc, (100.0 - pub_sum) / 2 AS po, (100.0 - pub_sum) / 2 AS pc,
       'OP' AS capacity, false AS controlled
FROM (SELECT cwr_index, {_pub_sum()} AS pub_sum FROM work_registrations {_TITLED})
WHERE pub_sum < 100
"""


def party_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Controlled writers, publishers and clients, and all writer names."""
    return rights.party_summaries(_regs(spark, sf_dir))


def _distinct_join(values) -> str:
    arr = "[" + ", ".join(values) + "]"
    kept = f"list_filter({arr}, lambda v: v IS NOT NULL AND {strip('v')} <> '')"
    # keep the first occurrence of each value, in slot order
    first = (f"list_filter({kept}, lambda v, i: list_position({kept}, v) = i)")
    return f"array_to_string({first}, '|')"


PARTY_SUMMARIES_SQL = f"""
SELECT cwr_index,
  array_to_string(list_filter([{', '.join(f'CASE WHEN {_named(n)} THEN {_name(n)} END' for n in rights.WRITER_SLOTS)}],
                              lambda v: v IS NOT NULL), ' ') AS all_writers,
  {_distinct_join([f'CASE WHEN {_named(n)} THEN {_name(n)} END' for n in rights.CONTROLLED_SLOTS])}
    AS controlled_composers,
  {_distinct_join([f'composer_{n}_linked_publisher' for n in rights.CONTROLLED_SLOTS])} AS controlled_publishers,
  {_distinct_join([f'composer_{n}_associated_client' for n in rights.CONTROLLED_SLOTS])} AS controlled_clients
FROM work_registrations {_TITLED}
"""


# --- validation ------------------------------------------------------------------------

def row_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blank-IP, DNI-misuse and share-total flags per registration."""
    return validation.row_warnings(_regs(spark, sf_dir))


def _any_named() -> str:
    return "(" + " OR ".join(_named(n) for n in rights.WRITER_SLOTS) + ")"


ROW_WARNINGS_SQL = f"""
SELECT cwr_index,
  ({_controlled_sum()} = 0 AND (cp_song_code IS NULL OR cp_song_code = '')) AS no_ip,
  (coalesce(contains(cp_song_code, 'DNI'), false) AND {_any_named()}) AS dni_misuse,
  coalesce({dec('entered_writer_share_total')} > {validation.SHARE_LIMIT}, false) AS over_100
FROM work_registrations {_TITLED}
"""


def slot_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing-data, share-without-writer, society and client warnings per slot."""
    return validation.slot_warnings(_regs(spark, sf_dir))


def _slot_rule_sql(rule: str, n: int) -> str:
    share = _share(n)
    if rule == "missing_data":
        return (f"({_named(n)} AND ({blank(f'composer_{n}_linked_publisher')} OR "
                f"{blank(f'composer_{n}_associated_client')} OR {blank(f'publisher_{n}_name')} OR "
                f"coalesce({share} <= 0, false)))")
    if rule == "share_without_writer":
        return f"(coalesce({share} > 0, false) AND NOT {_named(n)})"
    if rule == "society":
        return (f"({_named(n)} AND ({blank(f'publisher_{n}_affiliation')} OR NOT "
                f"coalesce(publisher_{n}_us_society IN ('ASCAP', 'BMI', 'SESAC'), false)))")
    return f"coalesce(client_{n}_name = '#N/A', false)"


def _slot_warnings_sql() -> str:
    parts = []
    for n in rights.CONTROLLED_SLOTS:
        for rule in validation.SLOT_RULES:
            msg = validation.slot_message(rule, n).replace("'", "''")
            parts.append(f"SELECT cwr_index, {n} AS slot, '{rule}' AS rule, '{msg}' AS message "
                         f"FROM work_registrations {_TITLED} AND {_slot_rule_sql(rule, n)}")
    return "\nUNION ALL\n".join(parts)


SLOT_WARNINGS_SQL = _slot_warnings_sql()


def registration_duplicate_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose ISRC or song code is used by more than one row."""
    return validation.duplicate_flags(_regs(spark, sf_dir))


REGISTRATION_DUPLICATE_FLAGS_SQL = f"""
WITH t AS (SELECT cwr_index, {sql_isrc_key('recording_1_isrc')} AS k, cp_song_code
           FROM work_registrations {_TITLED}),
c AS (SELECT *, CASE WHEN k IS NOT NULL THEN count(*) OVER (PARTITION BY k) END AS isrc_rows,
             CASE WHEN cp_song_code IS NOT NULL THEN count(*) OVER (PARTITION BY cp_song_code) END AS code_rows
      FROM t)
SELECT cwr_index, CAST(isrc_rows AS BIGINT) AS isrc_rows, coalesce(isrc_rows > 1, false) AS duplicate_isrc,
       CAST(code_rows AS BIGINT) AS code_rows,
       coalesce(cp_song_code <> '' AND NOT contains(cp_song_code, 'DNI') AND NOT contains(cp_song_code, 'CWR')
                AND code_rows > 1, false) AS code_repeated
FROM c
"""


def isrc_in_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registrations whose ISRC is already registered, with its codes."""
    return validation.isrc_in_registry(_regs(spark, sf_dir), _registry(spark, sf_dir))


ISRC_IN_REGISTRY_SQL = f"""
WITH codes AS (
  SELECT isrc, list(coalesce(song_code, '') ORDER BY registry_row) AS codes
  FROM (SELECT {sql_isrc_key('isrc')} AS isrc, song_code, registry_row FROM recording_registry)
  WHERE isrc IS NOT NULL GROUP BY isrc)
SELECT w.cwr_index, c.isrc, c.codes,
       '{validation.MSG_REGISTRY}[' || array_to_string(list_transform(c.codes, lambda x: '''' || x || ''''), ', ')
         || ']' AS warning
FROM (SELECT cwr_index, {sql_isrc_key('recording_1_isrc')} AS k FROM work_registrations {_TITLED}) w
JOIN codes c ON c.isrc = w.k
"""


def registration_warnings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ordered warning list of every titled registration."""
    return validation.registration_warnings(_regs(spark, sf_dir), _registry(spark, sf_dir))


# --- sheets as delivered: a folder of workbooks ----------------------------------------------

def sheet_columns() -> list[str]:
    """Every text column the registration jobs read, by slot layout."""
    cols = ["song_title", "cp_song_code", "entered_writer_share_total", "recording_1_isrc",
            "recording_1_display_artist", "recording_1_album_title", "recording_1_release_date_cwr",
            "recording_1_label_name"]
    for n in rights.WRITER_SLOTS:
        cols += [f"composer_{n}_first_name", f"composer_{n}_surname"]
        if n not in rights.OTHER_SLOTS:
            cols += [f"composer_{n}_share", f"composer_{n}_linked_publisher"]
        if n in rights.CONTROLLED_SLOTS:
            cols.append(f"composer_{n}_associated_client")
    for n in rights.PUBLISHER_SLOTS:
        cols += [f"publisher_{n}_{f}" for f in ("name", "mo_share", "linked_publisher", "us_society", "affiliation")]
        cols.append(f"client_{n}_name")
    return cols


def registration_sheets(spark: SparkSession, folder: str, header_row: int = 2, name_glob: str = "*.xlsx") -> DataFrame:
    """Registration workbooks of a folder as the registration table: one
    row per sheet row, keyed by file and row, headers conformed to the
    column names and absent slot columns null."""
    raw = read_workbooks(spark, folder, name_glob=name_glob, header_row=header_row)
    by_key = {header_key(c): c for c in raw.columns if c not in ("source_file", "row_number")}
    file_name = F.regexp_extract("source_file", r"([^/]+)$", 1)
    return raw.select(
        F.concat_ws(":", file_name, F.col("row_number").cast("string")).alias("cwr_index"),
        file_name.alias("source_file"), "row_number",
        *[(F.col(f"`{by_key[c]}`") if c in by_key else F.lit(None).cast("string")).alias(c)
          for c in sheet_columns()])


def conform_sheet(rows: DataFrame) -> DataFrame:
    """Workbook rows (source_file, row_number, cells by column name) as the
    registration table; columns without a heading are null."""
    return rows.select("source_file", "row_number", F.col("cells")["cwrindex"].alias("cwr_index"),
                       *[F.col("cells")[c].alias(c) for c in sheet_columns()])


def workbook_warnings(spark: SparkSession, folder: str, registry_dir: str, header_row: int = 2) -> DataFrame:
    """The ordered warning list of every titled row of a folder of
    registration workbooks, checked against the ISRC registry table."""
    sheets = registration_sheets(spark, folder, header_row)
    return validation.registration_warnings(sheets, _registry(spark, registry_dir))
