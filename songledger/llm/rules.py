"""Quality rules whose cutoffs carry a guarantee.

A rule rejects documents whose measure exceeds a cutoff.  Documents labelled
good show how many good ones each cutoff would lose.  A cutoff may be used
only if an exact binomial test shows, in every length stratum for itself,
that it loses at most its part of ``risk``, the share of good documents that
all rules together may lose.  The cutoffs of a rule are tested from the loosest
to the strictest up to the first failure, so the error level is divided by
rules and strata only.  The strictest proven cutoff is taken, and a rule
without any rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from songledger.llm.grams import gram_hashes, words_of
from songledger.llm.lines import WHITE_SPACE
from songledger.llm.storage import stored
from songledger.operators.tables import with_computed

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Cutoffs tried for each rule; a document fails above the cutoff.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.3],
    "dup_line_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeat_word_share": [0.02, 0.04, 0.06, 0.08, 0.1, 0.12, 0.14, 0.16, 0.18],
    "word_length": [8.0, 9.0, 10.0, 12.0, 14.0, 17.0, 20.0, 25.0, 30.0],
}
#: Strata by number of words: below 100, below 1,000, longer.
STRATA = (100, 1000)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with five counts of each whole text (a null text has none):
    words, code points in words, symbols, repeated lines, and words in
    5-word runs that the text holds twice or more."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    counted = with_computed(docs.drop(*COUNTS), _words=words_of(F.col(text_col)), _lines=lines,
                            n_symbols=F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"))
    hashed = with_computed(counted, _runs=F.when(F.size("_words") >= 5, gram_hashes(F.col("_words"), 5)).otherwise(F.array().cast("array<long>")))
    # Most texts repeat nothing, and only the others are sorted.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ordered = with_computed(hashed, _sorted=F.when(repeats, F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: (F.get("_sorted", i - 1)["h"] == x["h"]) | (F.get("_sorted", i + 1)["h"] == x["h"])
    starts = F.array_sort(F.filter("_sorted", lambda x, i: F.coalesce(same(x, i), F.lit(False)))["i"])
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("total"), F.lit(-5).alias("last")),
                          lambda a, i: F.struct((a["total"] + F.least(F.lit(5), i - a["last"])).alias("total"), i.alias("last")), lambda a: a["total"])
    return (ordered.withColumns({"n_words": F.size("_words").cast("long"),
                                 "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                                 "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                                 "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
            .drop("_words", "_lines", "_runs", "_sorted"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / words, "repeat_word_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def _stratum() -> Column:
    return sum((F.col("n_words") >= n).cast("int") for n in STRATA)


def binomial_tail(lost: Column, n: Column, risk: float) -> Column:
    """Probability of at most ``lost`` losses among ``n`` at rate ``risk``."""
    odds = math.log(risk / (1 - risk))
    first = n * math.log(1 - risk)
    step = lambda a, i: F.struct((a["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
                                 (a["total"] + F.exp(a["term"] + F.log((n - i + 1) / i) + odds)).alias("total"))
    total = F.aggregate(F.when(lost > 0, F.sequence(F.lit(1), lost)).otherwise(F.array().cast("array<bigint>")),
                        F.struct(first.alias("term"), F.exp(first).alias("total")), step, lambda a: a["total"])
    # At or above the rate the test can't succeed; its sum would only be long.
    return F.when(lost < n * risk, total).otherwise(F.lit(1.0))


def safe_cutoffs(good: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of each rule and stratum, from measured
    documents labelled good: one row per stratum, null where none is proven."""
    risk = risk / len(CUTOFFS)
    # A stricter cutoff never loses fewer documents, so the strictest one that
    # passes is where tests in order from the loosest would end.
    tests = (len(STRATA) + 1) * len(CUTOFFS)
    measures = _measures()
    lost = good.groupBy(_stratum().alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *[
        F.array(*[F.struct(F.lit(c).alias("cutoff"), F.sum((measures[rule] > c).cast("long")).alias("lost")) for c in cutoffs]).alias(rule)
        for rule, cutoffs in CUTOFFS.items()])
    return lost.select("stratum", *[
        F.array_min(F.filter(rule, lambda x: binomial_tail(x["lost"], F.col("n"), risk) <= error / tests)["cutoff"]).alias(rule)
        for rule in CUTOFFS])


def apply_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", risk: float = 0.02, error: float = 0.05,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's counts, ``base_failed`` (fewer than 10 words, or over
    20 percent of them in repeated runs) and ``kept`` (neither that nor above
    a proven cutoff of its stratum).

    Rows keep their id, also a null or repeated one; labels of other values
    than 1 and of unknown documents play no part.
    """
    measured = stored(measure(docs.select(id_col, text_col), text_col).drop(text_col), "measured")
    good = measured.join(labels.where(F.col(label) == 1).select(id_col).distinct(), id_col, "left_semi")
    cutoffs = stored(safe_cutoffs(good, risk, error), "cutoffs")  # a row per stratum
    above = [F.coalesce(value > F.col(f"_limits.{rule}"), F.lit(False)) for rule, value in _measures().items()]
    judged = measured.withColumn("stratum", _stratum()).join(
        F.broadcast(cutoffs.select("stratum", F.struct(*CUTOFFS).alias("_limits"))), "stratum", "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = above[0] | above[1] | above[2] | above[3]
    return judged.select(id_col, *COUNTS, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
