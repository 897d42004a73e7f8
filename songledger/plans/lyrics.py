"""Jobs that tag the lyrics corpus: lookup addresses, page extraction,
sentiment, keyword and embedding genres, themes, clusters and a genre model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, HashingTF, IDF, Normalizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songledger.functions.html import lyrics_from_page
from songledger.functions.text import slug, word_tokens
from songledger.operators import corpus
from songledger.operators.tables import with_computed
from songledger.operators.terms import informative_terms, leading_terms
from songledger.session import run_folder
from songledger.sinks.files import write_and_reload, write_result
from songledger.sources.tables import read_table

LYRICS_SITE = "https://lyrics.example/"
UNKNOWN = "Unknown"


def _lyrics(spark, sf_dir):
    return read_table(spark, sf_dir, "lyrics_corpus")


def _docs(spark, sf_dir):
    return corpus.documents(_lyrics(spark, sf_dir))


def _lexicon(spark, sf_dir):
    return read_table(spark, sf_dir, "lexicon")


def _genres(spark, sf_dir):
    return corpus.genre_rows(read_table(spark, sf_dir, "genres"))


# --- lookup and extraction -------------------------------------------------------------

def lookup_urls(tracks: DataFrame, site: str = LYRICS_SITE) -> DataFrame:
    """Three ranked page addresses per track from slugs of artist and title:
    spaces as '-', kept, or removed."""
    text = F.concat(slug("artist"), F.lit(" "), slug("title"))
    styles = F.array(F.replace(text, F.lit(" "), F.lit("-")), text, F.replace(text, F.lit(" "), F.lit("")))
    return (tracks.where(F.col("artist").isNotNull() & F.col("title").isNotNull())
            .select("track_id", F.posexplode(styles).alias("i", "text"))
            .select("track_id", (F.col("i") + 1).cast("int").alias("url_rank"),
                    F.concat(F.lit(site), "text", F.lit("-lyrics")).alias("url")))


def lyrics_lookup_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three ranked lyrics-page addresses per track, from slugs of its artist and title (spaces as '-',
    kept, removed)."""
    return lookup_urls(_lyrics(spark, sf_dir))


def extracted_lyrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lyrics of each track from its best-ranked fetched page that yields
    text; of several fetches of a page, the latest that yields any."""
    urls = lookup_urls(_lyrics(spark, sf_dir))
    pages = (read_table(spark, sf_dir, "landed_responses")
             .where((F.col("endpoint") == "lyrics_page") & (F.col("status") == 200))
             .select(F.col("request_key").alias("url"), "body", "fetched_at", "response_id"))
    texts = (pages.join(urls, "url")
             .select("track_id", "url_rank", (-F.unix_micros("fetched_at")).alias("age"), (-F.col("response_id")).alias("order"), lyrics_from_page(F.col("body")).alias("lyrics"))
             .where(F.col("lyrics").isNotNull()))
    best = texts.groupBy("track_id").agg(F.min_by(F.struct("url_rank", "lyrics"), F.struct("url_rank", "age", "order")).alias("b"))
    return best.select("track_id", "b.url_rank", "b.lyrics")


def extract_lyrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lyrics text per track from its best-ranked fetched lyrics page that yields text; tracks without
    one are left out."""
    return extracted_lyrics(spark, sf_dir)


# --- sentiment -----------------------------------------------------------------------------

def sentiment_polarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean lexicon polarity and subjectivity of each track's lyrics over the tokens the lexicon
    scores."""
    return corpus.polarity(_docs(spark, sf_dir), _lexicon(spark, sf_dir))


def sentiment_valence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shares of negative, neutral and positive tokens and the compound valence of each track's lyrics."""
    return corpus.valence(_docs(spark, sf_dir), _lexicon(spark, sf_dir))


def sentiment_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each track's polarity as a label from 'Very Negative' to 'Very Positive'."""
    p = sentiment_polarity(spark, sf_dir)
    return p.select("track_id", "polarity", corpus.sentiment_label(F.col("polarity")).alias("label"))


# --- genres ------------------------------------------------------------------------------------

def keyword_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genres whose keywords occur in a track's lyrics at least their minimum number of times, in genre
    table order."""
    hits = corpus.keyword_hits(F.col("lyrics"), _genres(spark, sf_dir))
    return with_computed(_lyrics(spark, sf_dir).select("track_id", "lyrics"), k=hits).select(
        "track_id", F.transform("k", lambda x: x["genre"]).alias("genres"),
        F.transform("k", lambda x: x["hits"]).alias("hits"))


def rank_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first three keyword genres of each track weighted by rank to total 100 (floor 10); 'Unknown'
    when none."""
    kg = keyword_genres(spark, sf_dir)
    labels = F.slice("genres", 1, 3)
    weighted = kg.select("track_id", labels.alias("g"), corpus.rank_weight_array(labels).alias("w"))
    with_unknown = weighted.select(
        "track_id",
        F.when(F.size("g") > 0, F.arrays_zip("g", "w"))
        .otherwise(F.array(F.struct(F.lit(UNKNOWN).alias("g"), F.lit(100.0).alias("w")))).alias("z"))
    return with_unknown.select("track_id", F.posexplode("z").alias("i", "x")).select(
        "track_id", F.col("x.g").alias("genre"), (F.col("i") + 1).cast("int").alias("rank"),
        F.col("x.w").alias("weight"))


def prototype_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three genres whose reference embeddings are closest (mean cosine) to each track's embedding,
    weighted to total 100."""
    top = corpus.prototype_ranking(F.col("embedding"), _genres(spark, sf_dir))
    ranked = with_computed(_lyrics(spark, sf_dir).select("track_id", "embedding"), top=top)
    return (ranked.select("track_id", F.posexplode(corpus.similarity_weights(F.col("top"))).alias("i", "x"))
            .select("track_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("x.genre").alias("genre"),
                    F.col("x.similarity").alias("similarity"), F.col("x.weight").alias("weight")))


# --- themes and features --------------------------------------------------------------------------

def theme_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most frequent nouns, verbs and adjectives of each track after stop words, with counts."""
    return corpus.theme_words(_docs(spark, sf_dir), _lexicon(spark, sf_dir))


def linguistic_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per track: shares of verbs, nouns and adjectives, mean word length, lexical diversity and
    polarity."""
    docs, lex = _docs(spark, sf_dir), _lexicon(spark, sf_dir)
    return corpus.linguistic_features(docs, lex, corpus.polarity(docs, lex).select("track_id", "polarity"))


CLUSTERS = 3
TOP_TERMS = 5
MOOD_LIMIT = 0.5
#: Width of the vectors that are clustered; terms share their places by hash.
THEME_FEATURES = 1 << 15


def cluster_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three k-means clusters of TF-IDF weights.

    Each cluster is named after the longest of its five terms with the
    highest mean TF-IDF; a track whose polarity is beyond +-0.5 gets the
    prefix 'Positive' or 'Intense'.  Only the cluster centres reach the
    driver, whose width doesn't depend on the vocabulary.
    """
    docs = _docs(spark, sf_dir)
    text = docs.where(corpus.has_text("lyrics")).select("track_id", word_tokens("lyrics").alias("words"))
    pipeline = Pipeline(stages=[
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=THEME_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="unit"),
        KMeans(featuresCol="unit", predictionCol="cluster", k=CLUSTERS, seed=42),
    ])
    assigned = pipeline.fit(text).transform(text).select("track_id", "cluster", "terms")
    longest = F.array_max(F.transform("top_terms", lambda t, i: F.struct(F.length(t).alias("n"), (-i).alias("i"), t.alias("t"))))["t"]
    named = leading_terms(assigned, TOP_TERMS).select("cluster", "top_terms", F.initcap(longest).alias("name"))
    pol = corpus.polarity(docs, _lexicon(spark, sf_dir)).select("track_id", "polarity")
    p = F.col("polarity")
    prefix = F.when(p > MOOD_LIMIT, "Positive ").when(p < -MOOD_LIMIT, "Intense ").otherwise("")
    # One row per cluster.
    return (assigned.select("track_id", "cluster").join(F.broadcast(named), "cluster", "left").join(pol, "track_id", "left")
            .select("track_id", "cluster", F.coalesce("top_terms", F.array().cast("array<string>")).alias("top_terms"),
                    F.concat(prefix, F.coalesce("name", F.lit("Unclassified"))).alias("theme")))


MODEL_VOCABULARY = 5_000
MODEL_TOKENS = 200
#: Terms of the model that reads whole texts: it has one weight per genre and term.
MODEL_TERMS = 20_000
HOLDOUT_BUCKETS = 5


def _model_words(docs: DataFrame, tokens: int | None) -> DataFrame:
    words = word_tokens("lyrics")
    return docs.select("*", words.alias("all_words"), (F.slice(words, 1, tokens) if tokens else words).alias("words"))


def genre_predictions(spark: SparkSession, labelled: DataFrame, scored: DataFrame, top: int = 3,
                      vocabulary: int | None = None, tokens: int | None = None):
    """Fit the genre model on ``labelled`` (track_id, lyrics, genre) and
    return the top predictions for ``scored`` (track_id, lyrics), the model
    and the held-out accuracy.

    Features are the IDF-weighted counts of the ``vocabulary`` most frequent
    words of the training texts among a track's first ``tokens`` tokens; by
    default of the ``MODEL_TERMS`` words that tell most about the genre, in the
    whole text.  A fifth of the labelled tracks, chosen by a hash
    of the track id, is held out; the hash keeps the split the same whatever
    the partitioning.
    """
    rows = (labelled.where(corpus.has_text("lyrics"))
            .select("track_id", "lyrics", F.coalesce("genre", F.lit(UNKNOWN)).alias("label_text")))
    rows = _model_words(rows, tokens)
    holdout = F.pmod(F.xxhash64("track_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    train, test = rows.where(~holdout), rows.where(holdout)
    if vocabulary:
        counts = CountVectorizer(inputCol="all_words", outputCol="tf", vocabSize=vocabulary).fit(train).setInputCol("words")
    else:
        counts = CountVectorizerModel.from_vocabulary(informative_terms(train, MODEL_TERMS), "words", "tf")
    index = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        counts,
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           family="multinomial"),
    ])
    # A fitted model keeps its training summary, which holds the session.  Tasks
    # can't take that along once the session observes writes; a stored model has none.
    path = f"{run_folder(spark, 'genre_model')}/model"
    pipeline.fit(index.transform(train)).write().save(path)
    model = PipelineModel.load(path)
    names = F.array(*[F.lit(x) for x in index.labelsArray[0]])
    right = F.get(names, F.col("prediction").cast("int")) == F.col("label_text")
    acc_row = model.transform(test).agg(F.avg(right.cast("double")).alias("a")).first()
    accuracy = None if acc_row is None else acc_row["a"]
    probs = model.transform(_model_words(scored.where(corpus.has_text("lyrics")), tokens)).select(
        "track_id", vector_to_array("probability").alias("p"))
    structs = F.zip_with(F.col("p"), names, lambda prob, g: F.struct(
        (-prob).alias("neg"), g.alias("genre"), prob.alias("probability")))
    ranked = probs.select("track_id", F.slice(F.sort_array(structs), 1, top).alias("t"))
    out = ranked.select("track_id", F.posexplode("t").alias("i", "x")).select(
        "track_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("x.genre").alias("genre"),
        F.col("x.probability").alias("probability"))
    return out, model, accuracy


def genre_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top three genres per track with lyrics from a model trained on the
    labelled corpus; the model and its held-out accuracy are saved."""
    lyrics = _lyrics(spark, sf_dir).select("track_id", "lyrics", "genre")
    preds, model, accuracy = genre_predictions(spark, lyrics, lyrics, vocabulary=MODEL_VOCABULARY, tokens=MODEL_TOKENS)
    root = run_folder(spark, "genre_classifier")
    model.write().save(f"{root}/model")
    write_result(spark.createDataFrame([(accuracy,)], "heldout_accuracy double"), f"{root}/report")
    return write_and_reload(preds, spark, "genre_classifier")


MOOD_GENRES_POSITIVE = ["Romance", "Pop"]
MOOD_GENRES_NEGATIVE = ["Blues", "Rock"]
LEAD_GENRE = "Hip Hop"


def combined_genres(keyword: DataFrame, polarity_df: DataFrame, predicted: DataFrame) -> DataFrame:
    """Keyword genres, then mood genres (Romance and Pop above +0.5
    polarity, Blues and Rock below -0.5), then model genres; distinct, the
    first three, Hip Hop moved first; 'Unknown' when none."""
    model_lists = (predicted.where(F.col("genre") != UNKNOWN).groupBy("track_id")
                   .agg(F.array_sort(F.collect_list(F.struct("rank", "genre"))).alias("r"))
                   .select("track_id", F.transform("r", lambda x: x["genre"]).alias("model")))
    p = F.col("polarity")
    mood = (F.when(p > 0.5, F.array(*[F.lit(g) for g in MOOD_GENRES_POSITIVE]))
            .when(p < -0.5, F.array(*[F.lit(g) for g in MOOD_GENRES_NEGATIVE]))
            .otherwise(F.array().cast("array<string>")))
    empty = F.array().cast("array<string>")
    joined = keyword.join(polarity_df, "track_id", "left").join(model_lists, "track_id", "left")
    three = F.slice(F.array_distinct(F.concat(F.coalesce("genres", empty), mood,
                                              F.coalesce("model", empty))), 1, 3)
    lead = F.when(F.array_contains(three, LEAD_GENRE),
                  F.concat(F.array(F.lit(LEAD_GENRE)), F.filter(three, lambda g: g != LEAD_GENRE))).otherwise(three)
    return joined.select("track_id", F.when(F.size(three) > 0, lead)
                         .otherwise(F.array(F.lit(UNKNOWN))).alias("genres"))


def combine_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to three genres per track from keywords, mood (polarity) and the genre model, Hip Hop first."""
    lyrics = _lyrics(spark, sf_dir).select("track_id", "lyrics", "genre")
    preds, _, _ = genre_predictions(spark, lyrics, lyrics)
    return combined_genres(keyword_genres(spark, sf_dir), sentiment_polarity(spark, sf_dir), preds)


def lyrics_tagging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One tag row per track: lyrics from the corpus, or else from its
    fetched lyrics page; sentiment, compound valence, combined genres, the
    keyword genres weighted with Hip Hop leading, the top theme words and
    the weight of each theme kind; written as one table."""
    base = _lyrics(spark, sf_dir).select("track_id", "lyrics", "genre")
    pages = extracted_lyrics(spark, sf_dir).select("track_id", F.col("lyrics").alias("page_lyrics"))
    merged = base.join(pages, "track_id", "left").select(
        "track_id", "genre",
        F.when(corpus.has_text("lyrics"), F.col("lyrics")).otherwise(F.col("page_lyrics")).alias("lyrics"),
        F.when(corpus.has_text("lyrics"), F.lit("corpus"))
        .when(F.col("page_lyrics").isNotNull(), F.lit("page")).alias("lyrics_source"))
    docs = corpus.documents(merged)
    lex = _lexicon(spark, sf_dir)
    pol = corpus.polarity(docs, lex)
    val = corpus.valence(docs, lex).select("track_id", "compound")
    hits = corpus.keyword_hits(F.col("lyrics"), _genres(spark, sf_dir))
    keyword = with_computed(merged.select("track_id", "lyrics"), k=hits).select(
        "track_id", F.transform("k", lambda x: x["genre"]).alias("genres"))
    preds, _, _ = genre_predictions(spark, base, merged.select("track_id", "lyrics"))
    genres = combined_genres(keyword, pol.select("track_id", "polarity"), preds)
    words = corpus.theme_words(docs, lex)
    themes = (words.groupBy("track_id")
              .agg(F.array_sort(F.collect_list(F.struct("part", "rank", "theme"))).alias("t"))
              .select("track_id", F.transform("t", lambda x: x["theme"]).alias("themes")))
    weights = corpus.theme_weights(words, pol)
    keyword_weights = keyword.select("track_id", corpus.lead_genre_weights(F.col("genres")).alias("keyword_genre_weights"))
    out = (merged.select("track_id", "lyrics_source").join(pol, "track_id", "left").join(val, "track_id", "left")
           .join(genres, "track_id", "left").join(keyword_weights, "track_id", "left")
           .join(themes, "track_id", "left").join(weights, "track_id", "left")
           .select("track_id", "lyrics_source", "polarity", "subjectivity",
                   corpus.sentiment_label(F.col("polarity")).alias("sentiment"), "compound", "genres",
                   "keyword_genre_weights", "themes", "theme_weights"))
    return write_and_reload(out, spark, "lyrics_tagging")


# --- result SQL (DuckDB) for the sentiment jobs ---------------------------------------

_TOKENS_SQL = r"""
WITH docs AS (SELECT track_id, lyrics, lyrics IS NOT NULL AND lyrics <> '' AS ok FROM lyrics_corpus),
toks AS (
  SELECT track_id, unnest(list_filter(string_split_regex(regexp_replace(lower(lyrics), '[^a-z\s]', '', 'g'),
                                                         '\s+'), lambda t: t <> '')) AS token
  FROM docs WHERE ok),
tagged AS (SELECT t.track_id, l.polarity, l.subjectivity, coalesce(l.valence, 0.0) AS v
           FROM toks t LEFT JOIN lexicon l ON l.word = t.token)
"""

SENTIMENT_POLARITY_SQL = _TOKENS_SQL + """,
agg AS (SELECT track_id, avg(polarity) AS p, avg(subjectivity) AS s, count(polarity) AS n FROM tagged GROUP BY 1)
SELECT d.track_id,
       CASE WHEN d.ok THEN coalesce(a.p, 0.0) END AS polarity,
       CASE WHEN d.ok THEN coalesce(a.s, 0.0) END AS subjectivity,
       CASE WHEN d.ok THEN CAST(coalesce(a.n, 0) AS BIGINT) END AS scored_tokens
FROM docs d LEFT JOIN agg a USING (track_id)
"""

SENTIMENT_VALENCE_SQL = _TOKENS_SQL + """,
agg AS (SELECT track_id, count(*) AS n, sum(v) AS s, count(*) FILTER (WHERE v > 0) AS npos,
               count(*) FILTER (WHERE v < 0) AS nneg FROM tagged GROUP BY 1)
SELECT d.track_id,
       CASE WHEN d.ok THEN a.nneg / a.n END AS neg,
       CASE WHEN d.ok THEN (a.n - a.npos - a.nneg) / a.n END AS neu,
       CASE WHEN d.ok THEN a.npos / a.n END AS pos,
       CASE WHEN d.ok THEN coalesce(a.s, 0.0) / sqrt(coalesce(a.s, 0.0) * coalesce(a.s, 0.0) + 15.0) END AS compound
FROM docs d LEFT JOIN agg a USING (track_id)
"""

SENTIMENT_LABEL_SQL = f"""
SELECT track_id, polarity,
       CASE WHEN polarity IS NULL THEN NULL WHEN polarity <= -0.5 THEN 'Very Negative'
            WHEN polarity < 0 THEN 'Negative' WHEN polarity = 0 THEN 'Neutral'
            WHEN polarity >= 0.5 THEN 'Very Positive' ELSE 'Positive' END AS label
FROM ({SENTIMENT_POLARITY_SQL})
"""

KEYWORD_GENRES_SQL = """
WITH g AS (SELECT row_number() OVER () AS gi, genre, keywords, min_hits FROM genres),
t AS (SELECT track_id, lower(lyrics) AS x, lyrics IS NOT NULL AND lyrics <> '' AS ok FROM lyrics_corpus),
h AS (SELECT t.track_id, g.gi, g.genre, g.min_hits,
             CAST(len(list_filter(list_distinct(g.keywords), lambda k: contains(t.x, k))) AS INTEGER) AS hits
      FROM t JOIN g ON t.ok)
SELECT t.track_id,
       coalesce(list(h.genre ORDER BY h.gi) FILTER (WHERE h.hits >= h.min_hits), []::VARCHAR[]) AS genres,
       coalesce(list(h.hits ORDER BY h.gi) FILTER (WHERE h.hits >= h.min_hits), []::INTEGER[]) AS hits
FROM t LEFT JOIN h USING (track_id) GROUP BY t.track_id
"""

RANK_WEIGHTS_SQL = f"""
WITH k AS ({KEYWORD_GENRES_SQL}),
l AS (SELECT track_id, genres[1:3] AS g FROM k),
e AS (SELECT track_id, unnest(g) AS genre, generate_subscripts(g, 1) AS i, len(g) AS n FROM l WHERE len(g) > 0),
w AS (SELECT track_id, genre, i, greatest(10.0, round(100.0 * (n - i + 1) / (n * (n + 1) / 2.0), 2)) AS w FROM e),
t AS (SELECT track_id, sum(w) FILTER (WHERE i > 1) AS rest FROM w GROUP BY track_id)
SELECT w.track_id, genre, CAST(i AS INTEGER) AS rank,
       CASE WHEN i = 1 THEN round(100.0 - coalesce(t.rest, 0.0), 2) ELSE w END AS weight
FROM w JOIN t USING (track_id)
UNION ALL
SELECT track_id, 'Unknown' AS genre, 1 AS rank, 100.0 AS weight FROM l WHERE len(g) = 0
"""

THEME_WORDS_SQL = r"""
WITH toks AS (
  SELECT track_id, unnest(tl) AS token, generate_subscripts(tl, 1) - 1 AS pos
  FROM (SELECT track_id, list_filter(string_split_regex(regexp_replace(lower(lyrics), '[^a-z\s]', '', 'g'), '\s+'),
                                     lambda t: t <> '') AS tl
        FROM lyrics_corpus WHERE lyrics IS NOT NULL AND lyrics <> '')),
tagged AS (SELECT t.track_id, t.token, t.pos, coalesce(l.tag, 'NN') AS tag, coalesce(l.stop, false) AS stop
           FROM toks t LEFT JOIN lexicon l ON l.word = t.token),
parts AS (SELECT track_id, token, pos,
                 CASE WHEN tag IN ('NN', 'NNS') THEN 'noun' WHEN tag IN ('VB', 'VBD') THEN 'verb'
                      WHEN tag = 'JJ' THEN 'adjective' END AS part
          FROM tagged WHERE NOT stop),
counted AS (SELECT track_id, part, token, count(*) AS cnt, min(pos) AS first_pos
            FROM parts WHERE part IS NOT NULL GROUP BY track_id, part, token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY track_id, part ORDER BY cnt DESC, first_pos) AS rk FROM counted),
top AS (SELECT track_id, part, CAST(rk AS INTEGER) AS rank, token AS word, CAST(cnt AS INTEGER) AS count,
               token || ' (' || cnt || ')' AS theme, 20.0 AS weight
        FROM ranked WHERE rk <= 5)
SELECT * FROM top
UNION ALL
SELECT track_id, 'none', 1, NULL, NULL, 'Undefined Themes', 100.0
FROM lyrics_corpus WHERE track_id NOT IN (SELECT track_id FROM top)
"""
