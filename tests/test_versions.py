"""Replaced tables keep their old rows until the new ones are complete."""

import pytest
from pyspark.sql import functions as F

from songledger.sinks.versions import read_current, replace_table


def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    assert replace_table(spark.range(5), path) == 5
    reader = read_current(spark, path)
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(broken, path)
    assert read_current(spark, path).count() == 5
    assert replace_table(read_current(spark, path).where("id > 2"), path) == 2  # from the table itself
    assert sorted(r.id for r in read_current(spark, path).collect()) == [3, 4]
    assert reader.count() == 5  # begun before the replacement
