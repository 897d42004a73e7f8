"""The text-preparation operators applied to the stored tables.

Each function takes a session and the folder of tables and returns one row
per document (or per piece or pair, where it says so).
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession, functions as F

from songledger.llm import chat, decontamination, jaccard, likelihood, lines, packing, pii, quality, rules, secrets, toxicity, whitening
from songledger.llm.labelled import held_out
from songledger.operators.tables import with_computed
from songledger.sources.tables import read_table


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model fitted without the fourth of
    the labelled documents that ``held_out`` marks."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return _scored(docs, 4, 2, toxicity.toxicity_score(model, F.col("text"), docs))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, by a model fitted without the fifth of the
    labelled documents that ``held_out`` marks."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return _scored(docs, 5, 0, quality.quality_score(model, F.col("text"), docs))


def _scored(docs: DataFrame, folds: int, fold: int, score) -> DataFrame:
    return (docs.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def drop_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts of every document and a digest of its text after lines
    shared by five or more documents are gone from all but one."""
    cleaned = lines.drop_repeated_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 2048 tokens: one row per packed piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer, end_id=1, length=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def link_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents connected by near-equal texts."""
    return jaccard.similar_components(read_table(spark, tables, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items: one row per such pair."""
    return decontamination.contained_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def judge_by_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.apply_rules(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by kind and all their places."""
    found = secrets.scan_secrets(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    found = with_computed(found.select("doc_id", "secrets"), all=F.col("secrets")).select("doc_id", F.col("all"))
    count = lambda kind: F.size(F.filter("all", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("all", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))


def replace_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text.

    The session's ``songledger.pii.secret`` gives equal surrogates in every
    run; without it each run has a secret of its own, which is then lost.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, secret=spark.conf.get("songledger.pii.secret", None) or token_hex(32))


def format_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations with legal turns, rendered turn by turn."""
    return chat.format_chats(read_table(spark, tables, "conversations"))


def score_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model, fitted
    without the fifth of the documents that ``held_out`` marks."""
    docs, apart = read_table(spark, tables, "documents"), held_out(F.col("doc_id"), 5, 1)
    return likelihood.text_likelihood(docs, ~apart).withColumn("held_out", apart)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the four leading principal components.  A
    deviation beyond 64 bits is null."""
    whitened = whitening.whiten(read_table(spark, tables, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
