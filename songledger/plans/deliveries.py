"""Jobs over files as clients and services deliver them.

Delivered files are kept whole in a table: headed tab-separated files as text,
catalog exports and registration workbooks as bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.operators.history import extend_history
from songledger.operators.validation import registration_warnings
from songledger.plans.registrations import conform_sheet
from songledger.session import run_folder, warehouse_table
from songledger.sinks.files import write_and_reload, write_result
from songledger.sinks.versions import read_current, replace_table
from songledger.sources.contents import separated
from songledger.sources.tables import read_table
from songledger.sources.workbooks import workbook_rows

#: Headings that each input column of the matcher may have, the first preferred.
USAGE_HEADINGS = {
    "input_index": ("INPUTINDEX", "Master Group"),
    "title": ("Input_Title", "Song Title"),
    "composer": ("Input_Composer", "Song Composers"),
    "publisher": ("Input_Publisher", "Publisher"),
    "artist": ("Input_Artist", "Artist"),
}


def load_delivered_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Append every ``.tsv`` file to the table named after it and report, for
    each column of each table, how many values this load filled.

    All files go in one write.  Tables may differ in columns, so a row keeps
    its values as (name, value) cells.  Files with records left out are
    listed in the run's ``left_out`` report.
    """
    files = read_table(spark, tables, "feed_files").where(F.col("path").endswith(".tsv"))
    named = files.select("path", F.regexp_extract("path", r"([^/]*)\.tsv$", 1).alias("table_name"), "content")
    parsed = write_and_reload(separated(named), spark, "load_delivered_tables")
    write_result(parsed.where("left_out > 0").select("path", "left_out"), f"{run_folder(spark, 'load_delivered_tables')}/left_out")

    target, load_id = warehouse_table(spark, "delivered", tables), uuid.uuid4().hex
    rows = (parsed.select("table_name", "path", "headings", F.posexplode("records").alias("record", "fields"))
            .select("path", "record", F.arrays_zip(F.col("headings").alias("name"), F.col("fields").alias("value")).alias("cells"),
                    F.lit(load_id).alias("load_id"), "table_name"))
    rows.write.mode("append").partitionBy("load_id", "table_name").parquet(target)
    loaded = spark.read.schema(rows.schema).parquet(target).where(F.col("load_id") == load_id)

    filled = (loaded.select("table_name", F.inline("cells")).groupBy("table_name", F.col("name").alias("column_name"))
              .agg(F.count("value").alias("filled"), F.count_distinct("value").alias("distinct_values")))
    columns = parsed.select("table_name", F.explode("headings").alias("column_name")).where("column_name is not null").distinct()
    sizes = parsed.groupBy("table_name").agg(F.count(F.lit(1)).alias("files"), F.sum(F.size("records")).alias("records"))
    return (columns.join(sizes, "table_name").join(filled, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "files", "records", F.coalesce("filled", F.lit(0)).alias("filled"),
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def conform_usage_files(spark: SparkSession, tables: str) -> DataFrame:
    """Usage files with differing headings as the matcher's input table.

    A file that lacks a required column gives no rows; the run's ``rejected``
    report names it with its missing columns.
    """
    files = read_table(spark, tables, "feed_files").where(F.col("path").rlike(r"(?:^|/)usage[^/]*\.tsv$"))
    parsed = separated(files.select("path", "content"))
    place = {column: F.coalesce(*[F.nullif(F.array_position("headings", name), F.lit(0)) for name in names])
             for column, names in USAGE_HEADINGS.items()}
    placed = write_and_reload(parsed.withColumns({f"_{column}": at.cast("int") for column, at in place.items()}), spark, "conform_usage_files")
    missing = F.filter(F.array(*[F.when(F.col(f"_{c}").isNull(), F.lit(c)) for c in USAGE_HEADINGS]), lambda c: c.isNotNull())
    write_result(placed.select("path", missing.alias("missing")).where(F.size("missing") > 0), f"{run_folder(spark, 'conform_usage_files')}/rejected")
    rows = placed.where(F.size(missing) == 0).select("*", F.posexplode("records").alias("_at", "_fields"))
    return rows.select("path", (F.col("_at") + 1).cast("long").alias("record"),
                       *[F.coalesce(F.get("_fields", F.col(f"_{c}") - 1), F.lit("")).alias(c) for c in USAGE_HEADINGS])


def workbook_warnings(spark: SparkSession, tables: str) -> DataFrame:
    """The ordered warning list of every titled row of the delivered
    registration workbooks, written as the run's warnings file.

    Files that can't be read are listed in the run's ``unreadable`` report.
    """
    name = F.col("file_name")
    books = read_table(spark, tables, "registration_workbooks").where(name.endswith(".xlsx") & name.contains("CWR"))
    cells = write_and_reload(workbook_rows(books), spark, "workbook_rows")
    write_result(cells.where("error is not null").select("source_file", "error"), f"{run_folder(spark, 'workbook_warnings')}/unreadable")
    sheets = conform_sheet(cells.where("error is null")).withColumn("_row", F.struct("source_file", "row_number", "cwr_index"))
    warned = registration_warnings(sheets, read_table(spark, tables, "recording_registry"), key="_row")
    return write_and_reload(warned.select("_row.*", "warnings"), spark, "workbook_warnings")


#: Headings of a catalog export, by column of the history.
EXPORT_HEADINGS = {"work_code": "Code", "title": "Title", "composers": "Composer", "publishers": "Publishers", "main_artist": "Main Artist"}


def catalog_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every work in the dated catalog exports, with the dates
    from which and until which it was valid.

    The history of all older exports is written first and then brought up to
    date with the newest, as each later delivery is.  Files with records left
    out are listed in the run's ``left_out`` report.
    """
    files = read_table(spark, tables, "catalog_exports").select("file_name", "exported_on", F.decode("content", "ISO-8859-1").alias("content"))
    parsed = write_and_reload(separated(files, ","), spark, "catalog_exports")
    write_result(parsed.where("left_out > 0").select("file_name", "left_out"), f"{run_folder(spark, 'catalog_history')}/left_out")

    values = [c for c in EXPORT_HEADINGS if c != "work_code"]
    value = lambda heading: F.get("_fields", F.nullif(F.array_position("headings", F.lit(heading)), F.lit(0)).cast("int") - 1)
    records = (parsed.select("file_name", "exported_on", "headings", F.posexplode("records").alias("_at", "_fields"))
               .select("exported_on", "file_name", "_at", *[value(heading).alias(c) for c, heading in EXPORT_HEADINGS.items()])
               .where("work_code is not null"))
    # The first record of an export counts.
    first = (records.groupBy("work_code", "exported_on").agg(F.min_by(F.struct(*values), F.struct("file_name", "_at")).alias("v"))
             .select("work_code", "exported_on", "v.*"))
    dates = sorted(r.exported_on for r in files.select("exported_on").distinct().collect())  # one per export
    target = warehouse_table(spark, "catalog_history", tables)
    known, history = [], None
    for added in filter(None, (dates[:-1], dates[-1:])):
        replace_table(extend_history(history, known, first.where(F.col("exported_on").isin(added)), added, "work_code", values), target)
        known, history = known + added, read_current(spark, target)
    return history
