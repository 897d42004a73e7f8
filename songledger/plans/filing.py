"""The registration file: works that pass every check, ready to be registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songledger.functions.text import clean_song_code, non_blank
from songledger.operators import rights, validation
from songledger.plans import registrations as R
from songledger.session import run_folder
from songledger.sinks.files import write_and_reload, write_result
from songledger.sources.tables import read_table

KEY = "cwr_index"
PARTY_COLUMNS = ["role", "slot", "name", "capacity", "controlled", "mo", "mc", "po", "pc"]
#: Slot of the publisher that takes what the named ones leave.
RESIDUAL_SLOT = 21
MSG_NO_TITLE = "Song Title Left Blank"


def work_parties(works: DataFrame) -> DataFrame:
    """Writers, then publishers of every registration with their shares, one
    row each, numbered from 1 (``party``) in slot order."""
    parts = (("writer", rights.writer_shares(works, KEY)), ("publisher", rights.publisher_shares(works, KEY)),
             ("publisher", rights.residual_publisher(works, KEY).withColumn("slot", F.lit(RESIDUAL_SLOT))))
    rows = None
    for role, part in parts:
        part = part.withColumn("role", F.lit(role)).select(KEY, *PARTY_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    place = Window.partitionBy(KEY).orderBy(F.desc("role"), "slot")
    return rows.withColumn("party", F.row_number().over(place))


def registration_file(spark: SparkSession, tables: str) -> DataFrame:
    """Every party of every registration without a warning, written as the
    run's ``works``; the others are written as ``held_back``, each with its
    warnings.

    Checks see all registrations, so one that is held back can still make
    another a duplicate.
    """
    regs, root = read_table(spark, tables, R.REGISTRATIONS), run_folder(spark, "registration_file")
    warned = write_and_reload(R.registration_warnings(spark, tables), spark, "registration_file_checks")
    untitled = regs.where(~non_blank("song_title")).select(KEY, F.array(F.lit(MSG_NO_TITLE)).alias("warnings"))
    write_result(warned.where(F.size("warnings") > 0).unionByName(untitled), f"{root}/held_back")

    passed = write_and_reload(regs.join(warned.where(F.size("warnings") == 0), KEY, "left_semi"), spark, "registration_file_passed")
    titles = passed.select(KEY, clean_song_code("cp_song_code").alias("song_code"), "song_title")
    rows = work_parties(passed).join(titles, KEY).select(KEY, "party", "song_code", "song_title", *PARTY_COLUMNS)
    write_result(rows, f"{root}/works")
    return spark.read.schema(rows.schema).parquet(f"{root}/works")


REGISTRATION_FILE_SQL = f"""
WITH failed AS (
  SELECT cwr_index FROM ({R.ROW_WARNINGS_SQL}) WHERE no_ip OR dni_misuse OR over_100
  UNION SELECT cwr_index FROM ({R.SLOT_WARNINGS_SQL})
  UNION SELECT cwr_index FROM ({R.REGISTRATION_DUPLICATE_FLAGS_SQL}) WHERE duplicate_isrc OR code_repeated
  UNION SELECT cwr_index FROM ({R.ISRC_IN_REGISTRY_SQL})),
parties AS (
  SELECT cwr_index, 'writer' AS role, slot, name, capacity, controlled, mo, mc, po, pc FROM ({R.WRITER_SHARES_SQL})
  UNION ALL SELECT cwr_index, 'publisher', slot, name, capacity, controlled, mo, mc, po, pc FROM ({R.PUBLISHER_SHARES_SQL})
  UNION ALL SELECT cwr_index, 'publisher', {RESIDUAL_SLOT}, name, capacity, controlled, mo, mc, po, pc FROM ({R.RESIDUAL_PUBLISHER_SQL}))
SELECT cwr_index, CAST(row_number() OVER (PARTITION BY cwr_index ORDER BY role DESC, slot) AS INTEGER) AS party,
       clean_code AS song_code, song_title, role, slot, name, capacity, controlled, mo, mc, po, pc
FROM parties JOIN ({R.CLEAN_SONG_CODE_SQL}) USING (cwr_index) JOIN (SELECT cwr_index, song_title FROM work_registrations) USING (cwr_index)
WHERE cwr_index NOT IN (SELECT cwr_index FROM failed)
"""
