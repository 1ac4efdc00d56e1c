"""Catalogue analytics, the list lookup table, comment sentiment and GC log jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalogue as cat
from marquee.operators import gclog
from marquee.operators import keywords as kw
from marquee.operators.as_of import in_force
from marquee.operators.baskets import watched_together
from marquee.operators.history import rating_history
from marquee.operators.links import film_links, link_scores
from marquee.operators.recommend import recommend
from marquee.operators.reviews_text import kv_table_scan
from marquee.plans import cdc_jobs
from marquee.plans.keyword_jobs import movie_keywords_reviews
from marquee.session import stored, work_dir
from marquee.sources import read_table

log = logging.getLogger(__name__)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.movie_rows(cdc_jobs.final_table(spark, data_dir, "movie_detail"))


def top_credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent directors, writers and actors across the catalogue."""
    return cat.credited_people(_movies(spark, data_dir))


def watched_film_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner's watched films, ranked by how often their credits recur in the other watched films."""
    t = cdc_jobs.final_tables(spark, data_dir, ["movie_base_info", "movie_detail"])
    return cat.watched_films(t["movie_base_info"], cat.movie_rows(t["movie_detail"]))


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a movie's rating and audience figures."""
    return rating_history(cdc_jobs.table_changes(spark, data_dir, "movie_detail"))


def best_worst_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best and five worst rated films of each release year."""
    return cat.best_and_worst_by_year(_movies(spark, data_dir))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie's numbered related titles as rows."""
    return cat.related_titles(cdc_jobs.final_table(spark, data_dir, "movie_detail"))


def doulist_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated list: memberships, movies, their mean rating, and the list's name and counter."""
    t = cdc_jobs.final_tables(spark, data_dir, ["doulist_movie_detail", "doulist", "movie_detail"])
    return cat.doulist_statistics(t["doulist_movie_detail"], t["doulist"], cat.movie_rows(t["movie_detail"]))


def paid_reviewer_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers whose ratings deviate consistently from each movie's mean."""
    return cat.paid_reviewers(cdc_jobs.final_table(spark, data_dir, "film_critics"))


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per movie across reviews, comments, lists, critics and ratings."""
    t = cdc_jobs.final_tables(spark, data_dir, ["doulist_movie_detail", "film_critics", "movie_detail"])
    return cat.movie_features(kv_table_scan(read_table(spark, data_dir, "review_store")),
                              read_table(spark, data_dir, "short_comments"),
                              t["doulist_movie_detail"], t["film_critics"], cat.movie_rows(t["movie_detail"]))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every rating user; the held-out error is logged and written next to that of the mean."""
    found, report = recommend(read_table(spark, data_dir, "short_comments"))
    for row in stored(report, "recommendation_report").collect():
        log.info("caution %s: error %.3f on %d held-out ratings; %.3f for the mean", row.caution, row.rmse, row.held_out,
                 row.mean_rmse)
    return found


def films_watched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of the kind: who comments on these films also comments on that one."""
    return watched_together(read_table(spark, data_dir, "short_comments"))


def related_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films scored by how strongly the catalogue's related titles lead to them."""
    movies = stored(cat.movie_rows(cdc_jobs.final_table(spark, data_dir, "movie_detail")), "movie_rows")
    return link_scores(movies, film_links(cat.related_titles(movies)))


def rating_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a critic's rating beside the film's site rating in force at that moment."""
    changes = cdc_jobs.changes_of(spark, data_dir, ["film_critics", "movie_detail"])
    record = ["topic", "partition", "offset", "timestamp"]
    critics = changes["film_critics"].select(*record, "id", "movieid", "user_name", "comment_rate")
    films = changes["movie_detail"].select(*record, "movieid", "site_rate")
    return (in_force(critics, films, "movieid", "timestamp", ["offset", "partition", "topic"])
            .select("topic", "partition", "offset", "id", "movieid", "user_name", "comment_rate",
                    F.col("timestamp").alias("written_at"), "version.site_rate", F.col("version.timestamp").alias("rated_at")))


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and approximate distinct commenters per movie."""
    return cat.approx_commenters(read_table(spark, data_dir, "short_comments"))


def comment_date_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile comment dates per movie."""
    return cat.comment_date_percentiles(read_table(spark, data_dir, "short_comments"))


def keyword_cloud_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top 10 comment keywords of each movie per calendar month of comment date."""
    comments = read_table(spark, data_dir, "short_comments")
    texts = (comments.where(F.col("movieid").isNotNull() & F.col("comment").isNotNull()
                            & F.col("comment_time").isNotNull())
             .select("movieid", F.trunc("comment_time", "month").alias("month"), F.col("comment").alias("text")))
    return kw.keywords(spark, texts, ["movieid", "month"], read_table(spark, data_dir, "user_terms"),
                       read_table(spark, data_dir, "stop_terms"), k)


def keywords_vs_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's catalogue tags against its top review keywords."""
    return cat.keywords_vs_tags(_movies(spark, data_dir), movie_keywords_reviews(spark, data_dir))


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of each movie's comments, from a term lexicon learnt from rated comments."""
    from marquee.operators.sentiment import movie_sentiment
    return movie_sentiment(spark, read_table(spark, data_dir, "short_comments"),
                           read_table(spark, data_dir, "user_terms"), read_table(spark, data_dir, "stop_terms"))


def write_list_lookup(members: DataFrame, path: str) -> None:
    """Write ``doulist_url, movieid, id`` clustered by URL, so a URL filter reads few files."""
    (members.where(F.col("doulist_url").isNotNull()).select("doulist_url", "movieid", "id")
     .repartitionByRange("doulist_url", "id").sortWithinPartitions("doulist_url", "id")
     .write.mode("overwrite").parquet(path))


def lookup_list(spark: SparkSession, path: str, url: str) -> DataFrame:
    """Movies of one list from the lookup table; the filter reaches the Parquet scan."""
    return spark.read.parquet(path).where(F.col("doulist_url") == url)


def covering_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the list lookup table clustered by URL and returns its rows."""
    path = work_dir(spark, "covering_lookup") + "/doulist_url_index"
    write_list_lookup(cdc_jobs.final_table(spark, data_dir, "doulist_movie_detail"), path)
    return spark.read.parquet(path)


def gc_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every GC pause sample in the logs, flagged when slower than half a second."""
    return gclog.gc_samples(read_table(spark, data_dir, "gc_log_lines"))


def gc_slow_pause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: samples, slow samples, worst pause, first slow line and slow share."""
    return gclog.slow_pause_summary(gc_log_scan(spark, data_dir))
