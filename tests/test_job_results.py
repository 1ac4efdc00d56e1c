"""Rows returned by whole jobs, against results computed without Spark or written by hand."""

import datetime as dt
import tempfile
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from marquee.functions.columns import fill_null_defaults
from marquee.operators import reviews as rv
from marquee.plans import catalogue_jobs, cdc_jobs, keyword_jobs, review_jobs
from marquee.sources import read_table
from tests.test_cdc import flat, records_df
from tests.test_keywords import _brute_keywords, _lookups, brute_terms
from tests.test_reviews_and_functions import piece


def test_progress_and_summary_add_up_to_the_feed(spark, odd):
    job = review_jobs.run_ingest(spark, odd)
    feed = read_table(spark, odd, "review_messages")
    stored = rv.accepted(rv.parse_feed(feed)).count()
    progress = job.progress(spark).collect()
    assert sorted(r.batch_id for r in progress) == list(range(len(progress)))
    assert sum(r.input_rows for r in progress) == feed.select("partition", "offset").distinct().count()
    assert sum(r.stored_reviews for r in progress) == stored
    row = spark.read.parquet(f"{job.root}/statistics").collect()
    assert [(r.recordCount, r.recordType, r.batchRecordId, r.updatedTime) for r in row] == [(stored, "MED", "EssayMED", None)]
    assert row[0].id == row[0].endTime.strftime("%Y-%m-%d %H:%M:%S") and row[0].startTime <= row[0].endTime


def test_window_statistics_hold_every_window_once(spark, odd):
    pieces = rv.accepted(rv.parse_feed(read_table(spark, odd, "review_messages")))
    counts = Counter((r.movieid, r.s // 18 * 18) for r in
                     pieces.where("timestamp is not null").select("movieid", F.unix_seconds("timestamp").alias("s")).collect())
    epoch = dt.datetime(1970, 1, 1)
    want = {}
    for (movie, start), n in counts.items():
        begin, end = (epoch + dt.timedelta(seconds=s) for s in (start, start + 18))
        want[f"{movie}{end:%Y-%m-%d %H:%M:%S}"] = (begin, end, n, "MEDM", movie, None)
    rows = review_jobs.window_stats_upsert(spark, odd).collect()
    assert len(rows) == len(want)
    assert {r.id: (r.startTime, r.endTime, r.recordCount, r.recordType, r.batchRecordId, r.updatedTime) for r in rows} == want


def test_stream_statistics_table(spark):
    # made-up change records; the instants are 2026-03-01 00:00 and 00:01 UTC
    row = {"id": "a1", "startTime": 1772323200000, "endTime": 1772323260000, "recordCount": 5, "recordType": "MED",
           "batchRecordId": "EssayMED", "createdTime": 1, "updatedTime": 1}
    records = [("steaming_record", 0, flat("steaming_record", row | {"recordCount": 4})),
               ("steaming_record", 1, flat("steaming_record", row)),
               ("steaming_record", 2, flat("steaming_record", row | {"id": "x" * 33}))]
    folder = tempfile.mkdtemp(prefix="log-")
    records_df(spark, records).write.parquet(f"{folder}/change_records.parquet")
    got = cdc_jobs.upsert_stream_record(spark, folder).collect()
    assert [(r.id, r.startTime, r.endTime, r.recordCount, r.recordType, r.batchRecordId, r.updatedTime) for r in got] == [
        ("a1", dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 3, 1, 8, 1), 5, "MED", "EssayMED", None)]


def test_list_lookup_holds_every_member_with_a_url(spark, odd):
    members = cdc_jobs.final_table(spark, odd, "doulist_movie_detail").where("doulist_url is not null")
    want = Counter(tuple(r) for r in members.select("doulist_url", "movieid", "id").collect())
    assert want and Counter(tuple(r) for r in catalogue_jobs.covering_lookup(spark, odd).collect()) == want
    path = tempfile.mkdtemp(prefix="lookup-") + "/by_url"
    catalogue_jobs.write_list_lookup(members, path)
    url = next(iter(want))[0]
    assert Counter(tuple(r) for r in catalogue_jobs.lookup_list(spark, path, url).collect()) == {
        k: n for k, n in want.items() if k[0] == url}


def test_missing_counters_get_the_default(spark):
    df = spark.createDataFrame([(1, None, None), (2, 0, 7)], "id int, n int, other long")
    assert [tuple(r) for r in fill_null_defaults(df, ["n"]).orderBy("id").collect()] == [(1, -1, None), (2, 0, 7)]


def test_stop_words_leave_reviews_in_order(spark, tiny):
    words, stops = _lookups(tiny)
    store = pd.read_parquet(f"{tiny}/review_store.parquet")
    want = {}
    for key, text in zip(store.row_key, store.content):
        kept = [t for t in brute_terms(text or "", words) if t not in stops]
        if kept:
            want[key] = ("|".join(kept), len(kept))
    assert {r.row_key: (r.terms, r.kept) for r in keyword_jobs.remove_stopwords_job(spark, tiny).collect()} == want


def test_monthly_keywords_match_brute_force(spark, tiny):
    words, stops = _lookups(tiny)
    c = pd.read_parquet(f"{tiny}/short_comments.parquet").dropna(subset=["movieid", "comment", "comment_time"])
    months = [(m, str(t)[:7]) for m, t in zip(c.movieid, c.comment_time)]
    want = _brute_keywords(list(zip(months, c.comment)), words, stops, k=10)
    got = catalogue_jobs.keyword_cloud_by_month(spark, tiny).collect()
    assert {((r.movieid, str(r.month)[:7]), r["rank"]): (r.term, round(r.score, 6)) for r in got} == want
