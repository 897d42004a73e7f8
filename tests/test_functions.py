"""Column helpers on hand-worked cases (made-up values)."""

import pytest
from pyspark.sql import functions as F

from songledger.functions import numbers as N
from songledger.functions import text as T


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,want", [("A_1", ""), ("DNI//77", "77"), ("77 (old)", "77"), (None, None),
                                      ("DNI//1_2", ""), ("12 (a) (b) ", "12")])
def test_clean_song_code(spark, raw, want):
    assert _one(spark, T.clean_song_code, raw) == want


@pytest.mark.parametrize("raw,want", [("PT54M53S", "00:54:53"), ("P1DT2H3M4S", "26:03:04"), ("PT100H", "100:00:00"),
                                      ("PT0S", "00:00:00"), ("P", "P"), ("PT", "PT"), ("soon", "soon")])
def test_format_iso_duration(spark, raw, want):
    assert _one(spark, T.format_iso_duration, raw) == want


def test_time_range_parts(spark):
    row = spark.createDataFrame([("01:02:03",), ("1:2",), ("",)], "t string").select(
        T.hms_seconds("t").alias("s")).collect()
    assert [r["s"] for r in row] == [3723, None, None]
    assert _one(spark, T.minutes_seconds_text, 3723, "int") == "62.03"


@pytest.mark.parametrize("raw,want", [("Œuvre ½ ×2", "CEuvre 1/2 x2"), ("  Zoë\tß ", "Zoe B"),
                                      ("a’b  c", "a'b c"), ("#N/A", ""), ("日本", "")])
def test_fold_to_ascii(spark, raw, want):
    assert _one(spark, T.fold_to_ascii, raw) == want


@pytest.mark.parametrize("raw,want", [(" us-q00-2512477 ", "USQ002512477"), ("", None), (None, None)])
def test_isrc_key(spark, raw, want):
    assert _one(spark, T.isrc_key, raw) == want


@pytest.mark.parametrize("raw,want", [("1,234.50", 1234.5), (" 7 ", 7.0), ("-", None), ("nan", None), (None, None),
                                      ("1e3", None)])
def test_parse_amount(spark, raw, want):
    assert _one(spark, N.parse_amount, raw) == want


def test_letters_of_all_scripts_are_decomposed(spark):
    from songledger.functions.text import slug
    df = spark.createDataFrame([("ガ É",), (None,), ("ﬁn",)], "t string")
    assert [r[0] for r in df.select(slug("t")).collect()] == ["カ e", None, "fin"]
