"""Tables that are replaced as a whole, without a moment in which they are gone.

Every replacement writes a folder of its own.  Only when that is complete does
an empty file of the same name, numbered one higher than the last, make it the
current version.  So a failed write changes nothing, and whoever reads the
table meanwhile keeps the version they began with.  Of two writers that finish
at once, one wins.  Old versions stay; a retention job may remove all but the
latest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from songledger.sinks.files import hadoop_path


def _current(spark: SparkSession, path: str) -> str | None:
    """Folder name of the current version, if there is one."""
    folder, fs = hadoop_path(spark, f"{path}/versions")
    return max((s.getPath().getName() for s in fs.listStatus(folder)), default=None) if fs.exists(folder) else None


def replace_table(df: DataFrame, path: str) -> int:
    """Make ``df`` the table's contents; returns rows written.  ``df`` may read
    the table itself."""
    spark = df.sparkSession
    before = _current(spark, path)
    name = f"{int(before[:12]) + 1 if before else 1:012d}-{uuid.uuid4().hex[:12]}"
    loaded = Observation("replaced")
    df.observe(loaded, F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/{name}")
    version, fs = hadoop_path(spark, f"{path}/versions/{name}")
    fs.create(version, False).close()
    return int(loaded.get["rows"])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    name = _current(spark, path)
    if name is None:
        raise FileNotFoundError(f"no version of a table at {path}")
    return spark.read.parquet(f"{path}/{name}")
