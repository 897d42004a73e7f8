"""Reading the stored tables a job works on.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reads are lazy, so the projection and filters of the job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Fail, naming every missing column, when ``df`` lacks a required one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
