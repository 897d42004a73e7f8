"""Term rankings against plain counts, on texts that the tests make up."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from songledger.operators.terms import informative_terms, leading_terms
from songledger.plans import lyrics


def made_up(seed):
    rng = random.Random(seed)
    texts = [(i % 3, [f"w{min(int(rng.expovariate(0.2)), 30) + 4 * (i % 3)}" for _ in range(rng.randrange(30))] + ["everywhere"]) for i in range(90)]
    return texts, {t for _, words in texts for t in words}


def test_leading_terms_have_the_highest_mean_weight(spark):
    texts, vocabulary = made_up(1)
    weight = lambda t, g: sum(w.count(t) for c, w in texts if c == g) * math.log((len(texts) + 1) / (sum(t in w for _, w in texts) + 1))
    want = {g: [t for _, t in sorted((-round(weight(t, g), 9), t) for t in vocabulary if weight(t, g) > 0)[:5]] for g in range(3)}
    got = leading_terms(spark.createDataFrame(texts, "cluster int, terms array<string>"), 5).collect()
    assert {r.cluster: r.top_terms for r in got} == want


def test_informative_terms_have_the_highest_chi_squared(spark):
    texts, vocabulary = made_up(2)
    n, labels = len(texts), Counter(g for g, _ in texts)

    def chi_squared(term):
        have = Counter(g for g, w in texts if term in w)
        total = sum(have.values())
        cells = [(o, e * labels[g] / n) for g in labels for o, e in ((have[g], total), (labels[g] - have[g], n - total))]
        return sum((o - e) ** 2 / e for o, e in cells)

    scores = {t: chi_squared(t) for t in vocabulary - {"everywhere"}}
    got = informative_terms(spark.createDataFrame(texts, "label_text int, words array<string>"), 12)
    assert [round(scores[t], 6) for t in got] == [round(s, 6) for s in sorted(scores.values(), reverse=True)[:12]]


def test_a_few_informative_terms_predict_as_well_as_all(spark, monkeypatch):
    rng = random.Random(3)
    common = [f"word{i}" for i in range(300)]
    rows = [(f"t{i}", " ".join(rng.choices(common, k=40) + [("heart", "truck")[i % 2]]), ("Pop", "Rock")[i % 2]) for i in range(200)]
    songs = spark.createDataFrame(rows, "track_id string, lyrics string, genre string")
    accuracy = []
    for terms in (10_000, 10):
        monkeypatch.setattr(lyrics, "MODEL_TERMS", terms)
        predictions, model, right = lyrics.genre_predictions(spark, songs, songs)
        assert model.stages[-1].numFeatures <= terms and predictions.where(F.col("rank") == 1).count() == 200
        accuracy.append(right)
    assert accuracy[1] >= max(accuracy[0], 0.95)
