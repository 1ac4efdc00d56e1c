"""Rating history, watched films, quarantined and recovered reviews, and compaction at stored offsets."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from marquee.operators import reviews as rv
from marquee.operators.history import FIGURES, rating_history
from marquee.plans import catalogue_jobs, cdc_jobs, review_jobs
from marquee.sources import read_table
from marquee.streaming.reviews import ReviewIngest
from tests.test_reviews_and_functions import SEP, feed_df, piece

CHANGES = ("id int, movieid string, site_rate double, rate_num int, viewed_num int, want_to_view_num int, "
           "partition int, offset long, timestamp timestamp")


def versions(changes):
    """The history by one pass over sorted rows."""
    out, last = [], {}
    for c in sorted(changes, key=lambda c: (c[0], c[7], c[6])):
        row = last.get(c[0])
        if row is None or row["figures"] != c[2:6]:
            row = {"id": c[0], "version": row["version"] + 1 if row else 1, "movieid": c[1], "figures": c[2:6],
                   "offset": c[7], "at": c[8], "changes": 0}
            out.append(row)
            last[c[0]] = row
        row["changes"] += 1
    return sorted((r["id"], r["version"], r["movieid"], *r["figures"], r["offset"], r["at"], r["changes"],
                   r is last[r["id"]]) for r in out)


@pytest.mark.parametrize("block_offsets", [1, 4, 100_000])
def test_rating_history_equals_one_sorted_pass(spark, block_offsets):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    changes = [(rng.choice([7, 7, 7, 1, 2]), rng.choice(["a", None]), rng.choice([None, 7.5]), rng.choice([1, 1, 1, 2]), None, 3,
                partition, offset, start + dt.timedelta(seconds=rng.randrange(999)))
               for offset in range(60) for partition in (0, 1)]
    got = rating_history(spark.createDataFrame(changes, CHANGES), block_offsets).collect()
    key = lambda r: r[:2]
    assert sorted(map(tuple, got), key=key) == sorted(versions(changes), key=key)
    assert rating_history(spark.createDataFrame([], CHANGES)).count() == 0


def test_current_figures_are_those_of_the_table(spark, odd):
    history = catalogue_jobs.movie_rating_history(spark, odd)
    now = history.where("is_current").select("id", "movieid", *FIGURES).collect()
    table = cdc_jobs.final_table(spark, odd, "movie_detail").select("id", "movieid", *FIGURES).collect()
    assert Counter((r.id, *r[2:]) for r in now) == Counter((r.id, *r[2:]) for r in table)
    counted = cdc_jobs.upsert_by_key(spark, odd).where("table_name = 'movie_detail'").agg(F.sum("changes")).first()[0]
    assert history.agg(F.sum("changes")).first()[0] == counted


def test_lost_reviews_are_recovered_once(spark):
    url = "https://films.example.net/review/"
    text = "A made-up review that is long enough to be kept by the feed parser."
    job = ReviewIngest(spark, tempfile.mkdtemp(prefix="reviews-"))
    job.process_batch(feed_df(spark, [piece("1291559", "1", text) + SEP]), 0)
    files = spark.createDataFrame([
        ("/crawl/20240101/1291559.txt", f"{url}1/:::changed{SEP}{url}2/:::old{SEP}{url}2/::: new \n{SEP}\n"),
        ("/crawl/20240102/1291559.txt", f"{url}3/:::{SEP}{url}4/ no separator{SEP}https://other.example.org/5/:::x{SEP}"),
        ("/crawl/20240103/1234.txt", f"{url}6/:::four digits{SEP}"), ("/crawl/20240104/1291560.txt", "")],
        "path string, content string")
    added = job.add_missing(spark, rv.file_reviews(files)).collect()
    assert [(r.row_key, r.content, r.path) for r in added] == [("1291559-2", "new", "/crawl/20240101/1291559.txt")]
    assert job.add_missing(spark, rv.file_reviews(files)).count() == 0
    later = feed_df(spark, [None, piece("1291560", "9", text) + SEP])
    job.process_batch(later, job.next_batch_id(spark))
    assert {r.row_key: r.content for r in job.kv_table(spark).collect()} == {
        "1291559-1": text, "1291559-2": "new", "1291560-9": text}


def test_rejected_and_accepted_pieces_are_all_pieces(spark, odd):
    rejected = review_jobs.review_rejects(spark, odd).select("partition", "offset", "pos", "piece").collect()
    accepted = rv.accepted(rv.parse_feed(read_table(spark, odd, "review_messages")))
    pieces = review_jobs.split_review_records(spark, odd).select("partition", "offset", "pos", "piece").collect()
    assert rejected and Counter(rejected) + Counter(accepted.select("partition", "offset", "pos", "piece").collect()) == Counter(pieces)


def test_compaction_at_stored_offsets_keeps_every_row(spark, odd):
    rows = cdc_jobs.keyed_table_compaction(spark, odd)
    columns = ["table_name", "id", "partition", "offset"]
    assert Counter(rows.select(*columns).collect()) == Counter(cdc_jobs.upsert_by_key(spark, odd).select(*columns).collect())
    assert {r.from_snapshot for r in rows.collect()} == {True, False}


def test_resumed_replication_ends_with_the_tables_of_one_run(spark, odd):
    resumed = cdc_jobs.resume_replication(spark, odd).summary(spark).collect()
    assert Counter(resumed) == Counter(cdc_jobs.cdc_replication(spark, odd).collect())


def test_resumed_ingest_stores_what_one_run_stores(spark, odd):
    assert Counter(review_jobs.review_ingest_restart(spark, odd).collect()) == Counter(review_jobs.review_ingest(spark, odd).collect())
