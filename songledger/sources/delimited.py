"""Delimited files with a header, and conforming their columns.

Source files arrive as CSV, TSV or TXT, in UTF-8 or Latin-1.  Spark's CSV
reader splits large files by block, so a folder of many gigabytes is read in
parallel; every column is read as text unless types are asked for.  A
multi-file read aligns columns by position, so files with different headers
are read one header group at a time and stacked by name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.operators.tables import union_by_name

# Encoding names as users write them, mapped to names the JVM accepts.
ENCODINGS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
             "utf8": "UTF-8", "utf-8": "UTF-8"}


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", encoding: str = "UTF-8",
                   header: bool = True, infer_types: bool = False, quote: str | None = '"',
                   with_source: bool = True) -> DataFrame:
    """Read delimited files; every value is text unless ``infer_types``.

    ``quote=None`` turns quoting off (a quote is then an ordinary
    character).  With ``with_source`` each row carries its file path as
    ``source_file``.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("encoding", ENCODINGS.get(encoding.lower(), encoding))
              .option("escape", '"').option("inferSchema", infer_types).option("mode", "PERMISSIVE"))
    reader = reader.option("quote", "\u0000" if quote is None else quote)
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_delimited_groups(spark: SparkSession, groups: Sequence[Sequence[str]], **options) -> DataFrame:
    """Read each group of files that share a header, then stack the groups
    by column name (missing columns are null)."""
    return union_by_name([read_delimited(spark, list(g), **options) for g in groups])


class MissingColumnsError(ValueError):
    """A source lacks columns the job needs."""


def conform_columns(df: DataFrame, renames: Mapping[str, str], required: Sequence[str]) -> DataFrame:
    """Rename source headers to the job's names where present, keep the
    required columns in order, and fail listing every one that is missing."""
    present = {renames.get(c, c): c for c in df.columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df.select(*[F.col(f"`{present[c]}`").alias(c) for c in required])


def list_files(spark: SparkSession, folder: str, pattern: str = "*.tsv") -> list[str]:
    """Paths of the files under ``folder`` (recursively) whose name matches
    ``pattern``; only names reach the driver."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True) \
        .load(folder).select("path")
    return sorted(r["path"] for r in df.collect())


def first_lines(spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8") -> dict[str, str]:
    """The header line of each file, read through the cluster's file
    system (one short read per file)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        stream = p.getFileSystem(conf).open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, ENCODINGS.get(encoding.lower(),
                                                                                                   encoding)))
            out[path] = reader.readLine() or ""
        finally:
            stream.close()
    return out


def header_groups(spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8") -> list[list[str]]:
    """Files grouped by identical header line, so each group can be read in
    one scan without misaligned columns."""
    groups: dict[str, list[str]] = {}
    for path, header in first_lines(spark, paths, encoding).items():
        groups.setdefault(header, []).append(path)
    return list(groups.values())
