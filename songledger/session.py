"""Session construction and shared storage locations.

Jobs never pick a machine-local folder.  Intermediate results that cut
lineage go under ``spark.checkpoint.dir`` (the shared folder a cluster
names); job outputs go under ``songledger.output.dir`` when set, else under
the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "songledger.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "songledger",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI.

    ``master`` and ``shuffle_partitions`` are left to the cluster (or
    ``spark-submit``) unless given, as tests and local runs do.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A session without ``spark.checkpoint.dir`` (a local test session) gets
    one under its warehouse directory.
    """
    path = _conf(spark, CHECKPOINT_DIR_KEY)
    if path is None:
        path = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    return _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their files and tables."""
    return (_conf(spark, OUTPUT_DIR_KEY) or warehouse_dir(spark).rstrip("/") + "/songledger").rstrip("/")


def source_tag(source: str) -> str:
    """A short stable name for an input folder: its last path part and a
    hash of the whole path, so tables built from different folders never
    mix."""
    import hashlib
    import re

    path = source.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rsplit("/", 1)[-1]) or "root"
    return f"{last}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def warehouse_table(spark: SparkSession, name: str, source: str) -> str:
    """The stable location of a warehouse table built from ``source``:
    reruns replace or append to the same table."""
    return f"{output_root(spark)}/tables/{name}/{source_tag(source)}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so reruns never collide."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
