"""Models work in a session that has observed a write."""

from songledger.plans import lyrics
from songledger.sinks.versions import replace_table


def test_two_genres_after_an_observed_write(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path / "table"))
    rows = spark.createDataFrame([(f"t{i}", ("love heart " if i % 2 else "road truck ") * 4, ("Pop", "Rock")[i % 2]) for i in range(40)],
                                 "track_id string, lyrics string, genre string")
    predictions, _, _ = lyrics.genre_predictions(spark, rows, rows)
    assert predictions.count() == 80
