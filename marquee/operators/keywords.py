"""Keyword scoring: per-document term counts, smoothed TF-IDF and top-k.

A document is usually one movie (all its reviews, or comments, or both);
it can be any key, such as ``(movieid, month)``.  With ``N`` documents in
the input and ``df`` of them containing the term::

    score = round(tf * (ln((N + 1) / (df + 1)) + 1), 6)

Each text is tokenized on its own and counts are summed, so a movie's texts
are never concatenated into one string and partial aggregation shrinks the
data before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import row_key_movieid
from marquee.operators.text import remove_stopwords, stop_list, tokenize
from marquee.session import stored

DEFAULT_K = 20
TITLE_WEIGHT = 5


def review_texts(review_store: DataFrame, reverse_key: bool = False) -> DataFrame:
    """``row_key, movieid, text`` of stored reviews with non-empty content."""
    return (review_store.where(F.col("content").isNotNull() & (F.length("content") > 0))
            .select("row_key", row_key_movieid("row_key", reverse_key).alias("movieid"),
                    F.col("content").alias("text")))


def comment_texts(short_comments: DataFrame) -> DataFrame:
    """``id, movieid, text`` of short comments with a movie and a comment."""
    return (short_comments.where(F.col("movieid").isNotNull() & F.col("comment").isNotNull())
            .select("id", "movieid", F.col("comment").alias("text")))


def document_terms(spark: SparkSession, texts: DataFrame, doc: list[str], user_terms: DataFrame,
                   stop_terms: DataFrame, extra_stops: tuple[str, ...] = ()) -> DataFrame:
    """Non-stop terms of every text, keyed by the document columns."""
    tokens = tokenize(spark, texts, user_terms, keep=tuple(doc))
    return remove_stopwords(tokens, stop_list(stop_terms, extra_stops))


def term_frequencies(terms: DataFrame, doc: list[str], weight: str | None = None) -> DataFrame:
    """``doc..., term, tf``: occurrences (or summed weights) of each term per document."""
    tf = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return terms.groupBy(*doc, "term").agg(tf.cast("long").alias("tf"))


def document_count(docs: DataFrame, doc: list[str]) -> int:
    """Number of distinct documents (one scalar to the driver)."""
    return docs.select(*doc).distinct().count()


def tfidf(tf: DataFrame, n_docs: int, doc: list[str], digits: int | None = 6) -> DataFrame:
    """Adds ``df`` (documents containing the term) and the smoothed TF-IDF ``score``, rounded to ``digits``.

    The term counts are stored first, so the texts are tokenized once.  ``df``
    is then an aggregate that is combined before its shuffle and joined back,
    so a term that every document has is not gathered in one task.
    """
    tf = stored(tf, "term_counts")
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)) + 1
    score = F.col("tf") * idf
    return (tf.join(df, "term")
            .select(*doc, "term", "tf", "df", (score if digits is None else F.round(score, digits)).alias("score")))


def top_k(scored: DataFrame, doc: list[str], k: int = DEFAULT_K) -> DataFrame:
    """Best ``k`` terms per document by score, ties by term; adds ``rank`` from 1.

    Spark plans this as a per-partition group limit before the shuffle, so
    a document with a huge vocabulary sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*doc).orderBy(F.desc("score"), F.asc("term"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def keywords(spark: SparkSession, texts: DataFrame, doc: list[str], user_terms: DataFrame,
             stop_terms: DataFrame, k: int = DEFAULT_K, n_docs: int | None = None) -> DataFrame:
    """Top-k keywords per document: ``doc..., rank, term, score``."""
    terms = document_terms(spark, texts, doc, user_terms, stop_terms)
    if n_docs is None:
        n_docs = document_count(texts, doc)
    ranked = top_k(tfidf(term_frequencies(terms, doc), n_docs, doc), doc, k)
    return ranked.select(*doc, F.col("rank").cast("int").alias("rank"), "term", "score")


def with_source(ranked: DataFrame, source: str) -> DataFrame:
    return ranked.select(F.lit(source).alias("source"), "movieid", "rank", "term", "score")


def movie_keywords_from_reviews(spark: SparkSession, review_store: DataFrame, user_terms: DataFrame,
                                stop_terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    texts = review_texts(review_store)
    return with_source(keywords(spark, texts, ["movieid"], user_terms, stop_terms, k), "review")


def movie_keywords_from_comments(spark: SparkSession, short_comments: DataFrame, user_terms: DataFrame,
                                 stop_terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    texts = comment_texts(short_comments)
    return with_source(keywords(spark, texts, ["movieid"], user_terms, stop_terms, k), "comment")


def movie_keywords_from_both(spark: SparkSession, review_store: DataFrame, short_comments: DataFrame,
                             user_terms: DataFrame, stop_terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Keywords over reviews and comments together, for movies that have both."""
    reviews = review_texts(review_store).select("movieid", "text")
    comments = comment_texts(short_comments).select("movieid", "text")
    both = reviews.select("movieid").distinct().join(comments.select("movieid").distinct(), "movieid")
    texts = reviews.unionByName(comments).join(both, "movieid", "left_semi")
    n_docs = both.count()
    return with_source(keywords(spark, texts, ["movieid"], user_terms, stop_terms, k, n_docs), "join")


def all_movie_keywords(spark: SparkSession, review_store: DataFrame, short_comments: DataFrame,
                       user_terms: DataFrame, stop_terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The three variants (review, comment, join) as one DataFrame, each scored within its own input.

    Reviews and comments are tokenized and counted once, and the counts are
    stored; the joined variant sums the two count tables for movies that have
    both.
    """
    reviews = review_texts(review_store)
    comments = comment_texts(short_comments)
    stops = stop_list(stop_terms)
    tf_r = term_frequencies(remove_stopwords(tokenize(spark, reviews, user_terms, keep=("movieid",)), stops),
                            ["movieid"])
    tf_c = term_frequencies(remove_stopwords(tokenize(spark, comments, user_terms, keep=("movieid",)), stops),
                            ["movieid"])
    tf_r, tf_c = stored(tf_r, "review_counts"), stored(tf_c, "comment_counts")
    both = reviews.select("movieid").distinct().join(comments.select("movieid").distinct(), "movieid")
    tf_j = (tf_r.unionByName(tf_c).join(both, "movieid", "left_semi")
            .groupBy("movieid", "term").agg(F.sum("tf").cast("long").alias("tf")))
    counts = [(tf_r, document_count(reviews, ["movieid"]), "review"),
              (tf_c, document_count(comments, ["movieid"]), "comment"),
              (tf_j, both.count(), "join")]
    out = None
    for tf, n, source in counts:
        ranked = top_k(tfidf(tf, n, ["movieid"]), ["movieid"], k)
        part = with_source(ranked.select("movieid", F.col("rank").cast("int").alias("rank"), "term", "score"),
                           source)
        out = part if out is None else out.unionByName(part)
    return out


def titled_scores(spark: SparkSession, review_store: DataFrame, user_terms: DataFrame,
                  stop_terms: DataFrame, title_weight: int = TITLE_WEIGHT) -> DataFrame:
    """TF-IDF where a review's first line (its title) counts ``title_weight`` times."""
    texts = review_texts(review_store)
    nl = F.instr("text", "\n")
    parts = texts.select(
        "movieid",
        F.when(nl > 0, F.expr("substring(text, 1, instr(text, '\n') - 1)")).otherwise(F.col("text")).alias("title"),
        F.when(nl > 0, F.expr("substring(text, instr(text, '\n') + 1)")).otherwise(F.lit("")).alias("body"))
    title = parts.select("movieid", F.col("title").alias("text"), F.lit(title_weight).alias("w"))
    body = parts.select("movieid", F.col("body").alias("text"), F.lit(1).alias("w"))
    weighted = title.unionByName(body)
    terms = remove_stopwords(tokenize(spark, weighted, user_terms, keep=("movieid", "w")),
                             stop_list(stop_terms))
    n_docs = document_count(texts, ["movieid"])
    return tfidf(term_frequencies(terms, ["movieid"], weight="w"), n_docs, ["movieid"])


def format_keyword_lists(ranked: DataFrame, key: list[str]) -> DataFrame:
    """Per key: ``[term/score, ...]`` in rank order with six-decimal scores, and ``n``.

    At most k entries per key are gathered, so the list is bounded.
    """
    entry = F.concat(F.col("term"), F.lit("/"), F.format_string("%.6f", F.col("score")))
    return (ranked.groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("xs"))
            .select(*key,
                    F.concat(F.lit("["), F.array_join(F.transform("xs", lambda x: x["e"]), ", "), F.lit("]"))
                    .alias("keywords"),
                    F.size("xs").cast("int").alias("n")))
