"""Terms that tell groups of texts apart.

A vocabulary grows with the corpus, so it is counted and ranked where the texts
are, and only as many terms as asked for are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leading_terms(texts: DataFrame, k: int, group: str = "cluster", terms: str = "terms") -> DataFrame:
    """The ``k`` terms of each group with the highest mean TF-IDF over its
    texts, best first, ties by term: (group, top_terms).  Terms that every text
    has weigh nothing and are left out, and so are groups without others."""
    n = texts.count()
    used = F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("uses"), F.lit(0).alias("texts")))
    held = F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(0).alias("uses"), F.lit(1).alias("texts")))
    counts = texts.select(group, F.inline(F.concat(used, held))).groupBy(group, "term").agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
    everywhere = F.sum("texts").over(Window.partitionBy("term"))
    weighed = counts.withColumn("weight", F.col("uses") * F.log((n + 1) / (everywhere + 1))).where("weight > 0")
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("weight"), "term"))
    best = weighed.withColumn("place", place).where(F.col("place") <= k)
    return best.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("top_terms"))


def informative_terms(texts: DataFrame, most: int, label: str = "label_text", terms: str = "words") -> list[str]:
    """The ``most`` terms whose presence in a text depends most on its label, by
    the chi-squared statistic of the table of presence and label."""
    n = texts.count()
    labels = texts.groupBy(label).agg(F.count(F.lit(1)).alias("labelled"))
    held = texts.select(label, F.explode(F.array_distinct(terms)).alias("term")).groupBy("term", label).agg(F.count(F.lit(1)).alias("n"))
    sums = held.join(labels, label).groupBy("term").agg(F.sum("n").alias("texts"), F.sum(F.col("n") * F.col("n") / F.col("labelled")).alias("squares"))
    # Cells of absent labels need no rows: observed and expected counts have equal sums.
    chi_squared = (n * F.col("squares") / F.col("texts") - F.col("texts")) * n / (n - F.col("texts"))
    ranked = sums.where(F.col("texts") < n).select("term", chi_squared.alias("score")).orderBy(F.desc("score"), "term")
    return [r.term for r in ranked.limit(most).collect()]
