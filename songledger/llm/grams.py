"""Word lists and word n-grams as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from songledger.llm.lines import WHITE_SPACE


def words_of(text: Column, lower: bool = False) -> Column:
    """The words of a text; none for a null text or one of white space."""
    text = F.lower(text) if lower else text
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def gram_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash for every run of ``size`` words, in text order.  Fewer
    words give one hash of them all, no words none.  ``words`` must be a
    column, not a longer expression, since it is read once per run."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return (F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<long>")))


def gram_texts(words: Column, size: Column) -> Column:
    """The same runs as distinct texts."""
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), lambda i: F.array_join(F.slice(words, i + 1, size), " "))
    return F.when(F.size(words) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))
