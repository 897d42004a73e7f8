"""Inputs that real data will hold, with the expected values written out.
All rows are made up for these tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from songledger.functions import text
from songledger.functions.html import lyrics_text
from songledger.operators import payloads
from songledger.plans import lyrics


def _value(spark, expression, value):
    return spark.createDataFrame([(value,)], "t string").select(expression("t")).first()[0]


@pytest.mark.parametrize("given, want", [("PT90S", "00:01:30"), ("PT75M", "01:15:00"), ("P1W", "168:00:00"), ("PT1.5S", "00:00:01"),
                                         ("P1DT2H", "26:00:00"), ("PT", "PT"), ("soon", "soon")])
def test_durations_carry_over(spark, given, want):
    assert _value(spark, text.format_iso_duration, given) == want


@pytest.mark.parametrize("given, want", [("01:02:03", 3723), ("999999:00:00", None), ("00:75:00", None), ("00:00:61", None), ("", None)])
def test_times_outside_the_clock_are_null(spark, given, want):
    assert _value(spark, text.hms_seconds, given) == want


def test_open_tags_do_not_leak_text():
    page = '<div class="lyrics"><p>one</div><div>footer</div>'
    assert lyrics_text(page) == "one"


def test_a_role_without_artists_leaves_the_others(spark):
    body = '{"roleCredits": [{"roleTitle": "Writers", "artists": [{"name": "Ann"}]}, {"roleTitle": "Composers"}]}'
    rows = spark.createDataFrame([(1, "credits", "t1", 0, 200, datetime.datetime(2025, 1, 1), body)],
                                 "response_id long, endpoint string, request_key string, page int, status int, fetched_at timestamp, body string")
    assert "Ann" in payloads.credits(rows).first().asDict().values()


def test_every_predicted_genre_has_a_name(spark):
    rows = spark.createDataFrame([(f"t{i}", ("love heart " if i % 2 else "road truck ") * 4, ("Pop", "Rock")[i % 2]) for i in range(40)],
                                 "track_id string, lyrics string, genre string")
    predictions, _, _ = lyrics.genre_predictions(spark, rows, rows)
    assert predictions.where(F.col("genre").isNull()).count() == 0 and predictions.count() == 80
