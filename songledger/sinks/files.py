"""Writing results: report files, warehouse tables and error tables.

A warehouse table here is a Parquet folder under the session's output
location (``songledger.output.dir``), so the same code runs on a cluster's
shared storage.  Writes are Spark jobs with task retry and a job commit; a
failed write raises instead of being reported as a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from songledger.session import run_folder


class SchemaDriftError(ValueError):
    """The target table exists with other columns or types."""


def write_and_reload(df: DataFrame, spark: SparkSession, job: str, fmt: str = "parquet",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh run folder of ``job`` and return what was
    written, read back (which also cuts the lineage)."""
    path = run_folder(spark, job)
    write_result(df, path, fmt=fmt, partition_by=partition_by)
    return read_result(spark, path, fmt, df.schema)


def write_result(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                 mode: str = "errorifexists") -> str:
    """Write a result with a header (CSV) or as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def read_result(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).schema(schema).csv(path)
    out = spark.read.parquet(path)
    if schema is not None:
        have = {f.name: f.dataType.simpleString() for f in out.schema.fields}
        out = out.select(*[F.col(f.name) if have.get(f.name) == f.dataType.simpleString()
                           else F.col(f.name).cast(f.dataType) for f in schema.fields])
    return out


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as the JVM's objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _existing_schema(spark: SparkSession, path: str) -> StructType | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).schema


def ensure_table(spark: SparkSession, path: str, schema: StructType, on_drift: str = "fail") -> bool:
    """Create the table if absent; on drift fail (ordered names and types
    compared) or recreate (name sets compared).  Returns whether it existed."""
    existing = _existing_schema(spark, path)
    if existing is None:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        return False
    if on_drift == "fail":
        want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        have = [(f.name, f.dataType.simpleString()) for f in existing.fields]
        if want != have:
            raise SchemaDriftError(f"table at {path} has schema {have}, expected {want}")
    elif {f.name for f in existing.fields} != {f.name for f in schema.fields}:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return True


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Append rows and return how many were loaded (counted by an
    observation of the write itself, not a second pass)."""
    from pyspark.sql import Observation

    obs = Observation("loaded")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(*partition_by).parquet(path)
    return int(obs.get["rows"])


ERROR_SCHEMA = "error_time timestamp, endpoint string, message string, response string"


def quarantine_errors(errors: DataFrame, path: str) -> int:
    """Append one row per failure (time, endpoint, message, response text)."""
    return append_table(errors.select("error_time", "endpoint", "message", "response"), path)


def write_report(spark: SparkSession, folder: str, **figures) -> None:
    """Record a job's control figures (rows loaded, lines rejected, ...):
    logged, and written as a one-row ``report`` table in the run folder."""
    import logging

    logging.getLogger("songledger").info("%s: %s", folder, figures)
    names = ", ".join(f"{k} bigint" if isinstance(v, int) else f"{k} double" if isinstance(v, float)
                      else f"{k} string" for k, v in figures.items())
    spark.createDataFrame([tuple(figures.values())], names).write.mode("overwrite").parquet(f"{folder}/report")
