"""Keyword jobs over the stored review table and the replicated comment table.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import keywords as kw
from marquee.operators import reviews_text as rt
from marquee.operators.text import joined_terms, remove_stopwords, stop_list, tokenize
from marquee.operators.topics import group_films
from marquee.session import work_dir
from marquee.sources import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored review split into terms, Han text segmented with the user dictionary."""
    store, user_terms = _tables(spark, data_dir, "review_store", "user_terms")
    texts = kw.review_texts(store)
    return tokenize(spark, texts, user_terms, keep=("row_key", "movieid")) \
        .select("row_key", "movieid", F.col("pos").cast("int").alias("pos"), "term")


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's non-stop terms joined with '|' in position order, and their number."""
    stop_terms = read_table(spark, data_dir, "stop_terms")
    kept = remove_stopwords(tokenize_corpus(spark, data_dir), stop_list(stop_terms))
    return joined_terms(kept, ["row_key", "movieid"])


def keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every term of every movie's reviews (each movie one document)."""
    store, user_terms, stop_terms = _tables(spark, data_dir, "review_store", "user_terms", "stop_terms")
    texts = kw.review_texts(store)
    terms = kw.document_terms(spark, texts, ["movieid"], user_terms, stop_terms)
    return kw.tfidf(kw.term_frequencies(terms, ["movieid"]), kw.document_count(texts, ["movieid"]),
                    ["movieid"])


def keyword_scores_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF where each review's title line counts five times."""
    store, user_terms, stop_terms = _tables(spark, data_dir, "review_store", "user_terms", "stop_terms")
    return kw.titled_scores(spark, store, user_terms, stop_terms)


def movie_keywords_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keywords per movie from its stored reviews."""
    store, user_terms, stop_terms = _tables(spark, data_dir, "review_store", "user_terms", "stop_terms")
    return kw.movie_keywords_from_reviews(spark, store, user_terms, stop_terms)


def movie_keywords_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keywords per movie from its short comments."""
    comments, user_terms, stop_terms = _tables(spark, data_dir, "short_comments", "user_terms", "stop_terms")
    return kw.movie_keywords_from_comments(spark, comments, user_terms, stop_terms)


def movie_keywords_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 keywords per movie from reviews and comments together, for movies with both."""
    store, comments, user_terms, stop_terms = _tables(
        spark, data_dir, "review_store", "short_comments", "user_terms", "stop_terms")
    return kw.movie_keywords_from_both(spark, store, comments, user_terms, stop_terms)


def film_topics(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """All films in 20 groups by what their reviews and comments talk about, each group with its heaviest terms."""
    store, comments, user_terms, stop_terms = _tables(
        spark, data_dir, "review_store", "short_comments", "user_terms", "stop_terms")
    texts = kw.review_texts(store).select("movieid", "text").unionByName(kw.comment_texts(comments).select("movieid", "text"))
    counts = kw.term_frequencies(kw.document_terms(spark, texts, ["movieid"], user_terms, stop_terms), ["movieid"])
    scores = kw.tfidf(counts, kw.document_count(texts, ["movieid"]), ["movieid"], digits=None)
    return group_films(scores.select("movieid", "term", "score"), k)


def write_movie_keywords(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The whole keyword job: the three variants appended to one Parquet folder in one write."""
    store, comments, user_terms, stop_terms = _tables(
        spark, data_dir, "review_store", "short_comments", "user_terms", "stop_terms")
    kw.all_movie_keywords(spark, store, comments, user_terms, stop_terms).write.mode("append").parquet(out_dir)


def movie_keywords_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole keyword job into a new folder and reads the result back."""
    out = work_dir(spark, "movie_keywords") + "/keywords"
    write_movie_keywords(spark, data_dir, out)
    return spark.read.parquet(out).select("source", "movieid", "rank", "term", "score")


def format_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ranked keyword list of each variant as one display string."""
    ranked = movie_keywords_all(spark, data_dir)
    return kw.format_keyword_lists(ranked, ["source", "movieid"])


def kv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored review table with each key's movie id."""
    return rt.kv_table_scan(read_table(spark, data_dir, "review_store"))


def concat_reviews_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of a movie's stored reviews as one text, in key order."""
    return rt.concat_reviews_by_movie(read_table(spark, data_dir, "review_store"))


def concat_comments_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of a movie's short comments as one text, in id order."""
    return rt.concat_comments_by_movie(read_table(spark, data_dir, "short_comments"))


def join_reviews_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's joined reviews followed by its joined comments."""
    return rt.join_reviews_comments(concat_reviews_by_movie(spark, data_dir),
                                    concat_comments_by_movie(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each space-separated word across all stored reviews."""
    return rt.word_count(read_table(spark, data_dir, "review_store"))
