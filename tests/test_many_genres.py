"""Genre searches with far more genres than the reference table has, against
plain Python, on rows that the test makes up."""

import random

import numpy as np
from pyspark.sql import functions as F

from songledger.operators import corpus


def test_ten_thousand_genres(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcd") for _ in range(rng.randrange(2, 6)))
    vector = lambda: [round(rng.gauss(0, 1), 3) for _ in range(4)]
    genres = [{"genre": f"g{i:05d}", "keywords": [word() for _ in range(4)], "min_hits": rng.choice([2, 3, 4]), "prototypes": [vector() for _ in range(i % 3)]}
              for i in range(10_000)]
    genres[7] |= {"keywords": None, "min_hits": 0}
    genres[8] |= {"keywords": ["", "abc"], "min_hits": 1}
    songs = [(i, " ".join(word().title() for _ in range(30)), vector()) for i in range(12)] + [(50, None, None), (51, "", [0.0] * 4), (52, "zzz", [1.0])]
    rows = spark.createDataFrame(songs, "id int, lyrics string, embedding array<float>")
    got = {r.id: r for r in rows.select("id", corpus.keyword_hits(F.col("lyrics"), genres).alias("hits"),
                                        corpus.prototype_ranking(F.col("embedding"), genres).alias("top")).collect()}
    for i, lyrics, embedding in songs:
        text = (lyrics or "").lower()
        hits = [(g["genre"], sum(k in text for k in set(g["keywords"] or [])), g["min_hits"]) for g in genres] if text else []
        assert [tuple(h) for h in got[i].hits] == [h for h in hits if h[1] >= h[2]]
        if embedding is None or len(embedding) != 4:
            assert got[i].top is None
            continue
        e = np.array(embedding, np.float32).astype(float)
        cosine = lambda p: e @ np.array(p) / (np.linalg.norm(e) * np.linalg.norm(p)) if e.any() else 0.0
        best = sorted((-np.mean([cosine(p) for p in g["prototypes"]]), g["genre"]) for g in genres if g["prototypes"])[:3]
        assert [t.genre for t in got[i].top] == [name for _, name in best]
        assert np.allclose([t.similarity for t in got[i].top], [-s for s, _ in best])
