"""Comment sentiment from a lexicon learnt on the comments' own star ratings.

A rating ``starN0`` maps to ``(N - 3) / 2`` in ``[-1, 1]``.  A term's
polarity is the smoothed mean of that value over the rated comments that
use it; a comment's score is the mean polarity of its terms, and a movie's
sentiment the mean score of its comments.  Everything is grouped counting
and joins on the term, so it scales with the comment table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.catalogue import stars
from marquee.operators.keywords import comment_texts
from marquee.operators.text import remove_stopwords, stop_list, tokenize

PRIOR_WEIGHT = 5.0


def comment_terms(spark: SparkSession, comments: DataFrame, user_terms: DataFrame,
                  stop_terms: DataFrame) -> DataFrame:
    texts = comment_texts(comments).join(comments.select("id", "comment_rate"), "id")
    tokens = tokenize(spark, texts, user_terms, keep=("id", "movieid", "comment_rate"))
    return remove_stopwords(tokens, stop_list(stop_terms)).select("id", "movieid", "comment_rate", "term").distinct()


def term_polarity(terms: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """``term, polarity``: smoothed mean centred rating of the rated comments using the term."""
    rated = terms.withColumn("v", (stars("comment_rate") - 3) / 2.0).where(F.col("v").isNotNull())
    return (rated.groupBy("term").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
            .select("term", (F.col("s") / (F.col("n") + prior_weight)).alias("polarity")))


def comment_scores(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    return (terms.join(lexicon, "term").groupBy("id", "movieid")
            .agg(F.avg("polarity").alias("score")))


def movie_sentiment(spark: SparkSession, comments: DataFrame, user_terms: DataFrame,
                    stop_terms: DataFrame) -> DataFrame:
    """Per movie: scored comments, mean sentiment and the share of positive comments."""
    terms = comment_terms(spark, comments, user_terms, stop_terms)
    scores = comment_scores(terms, term_polarity(terms))
    return (scores.groupBy("movieid")
            .agg(F.count(F.lit(1)).alias("scored_comments"), F.round(F.avg("score"), 6).alias("sentiment"),
                 F.round(F.avg((F.col("score") > 0).cast("double")), 6).alias("positive_share")))
