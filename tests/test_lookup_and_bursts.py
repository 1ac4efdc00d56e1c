"""Single-review lookup and bursts of reviews."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.operators import reviews as rv
from marquee.operators.lookup import find_review, find_reviews, write_review_lookup
from marquee.plans import review_jobs
from marquee.session import work_dir
from marquee.sources import read_table
from marquee.streaming.bursts import find_bursts


def test_lookup_of_an_absent_key_reads_no_rows(spark):
    path = work_dir(spark, "lookup") + "/t"
    write_review_lookup(spark.range(20_000).selectExpr("concat(id * 2, '-', id) AS row_key", "repeat('text ', 20) AS content"), path)

    def rows_read(key):
        df = find_review(spark, path, key)
        found, plan = df.collect(), df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return len(found), plan.metrics().apply("numOutputRows").value()

    assert rows_read("4000-2000")[0] == 1 and rows_read("4000-2000")[1] > 0
    assert [rows_read(f"{n}-2000") for n in (4001, 4003, 5001)] == [(0, 0)] * 3  # between stored keys


def test_lookup_of_many_keys(spark, odd):
    rows = review_jobs.review_lookup(spark, odd).collect()
    stored = {r.row_key: r.content for r in review_jobs.kv_put(spark, odd).collect()}
    asked = {r.row_key for r in rv.file_reviews(read_table(spark, odd, "review_files")).collect()}
    assert Counter((r.row_key, r.found, r.content) for r in rows) == Counter((k, k in stored, stored.get(k)) for k in asked)
    path = work_dir(spark, "lookup") + "/t"
    write_review_lookup(spark.createDataFrame([("1-1", None), ("1-2", "b")], "row_key string, content string"), path)
    keys = spark.createDataFrame([("1-1",), ("1-1",), ("1-1 ",), (None,)], "row_key string")
    assert {tuple(r) for r in find_reviews(spark, path, keys).collect()} == {("1-1", True, None), ("1-1 ", False, None)}


def bursts(reviews, gap=dt.timedelta(minutes=10)):
    times, out = defaultdict(list), Counter()
    for movie, at in reviews:
        times[movie].append(at)
    for movie, found in times.items():
        found.sort()
        start = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > gap:
                out[movie, found[start], found[i - 1], i - start] += 1
                start = i
    return out


def test_bursts_equal_a_batch_pass(spark, sf001):
    pieces = rv.accepted(rv.parse_feed(read_table(spark, sf001, "review_messages"))).select("movieid", "timestamp").collect()
    assert Counter(map(tuple, review_jobs.review_bursts(spark, sf001).collect())) == bursts(pieces)


def test_open_bursts_survive_a_restart_and_late_reviews_join_them(spark):
    draw, begin = random.Random(4), dt.datetime(2026, 3, 1)
    columns = "partition int, offset long, pos int, movieid string, timestamp timestamp, reason string"
    late = lambda i: dt.timedelta(minutes=draw.choice((0, 0, 0, 300)))
    rows = [(0, i, 0, f"m{i % 3}", begin + dt.timedelta(minutes=5 * i) - late(i), None) for i in range(300)]
    rows += [(1, i, 0, "exact", begin + dt.timedelta(minutes=10 * i + (i > 3)), None) for i in range(8)]  # 10 minutes apart, once 11
    draw_order = sorted(rows, key=lambda r: r[1] if r[0] == 0 else 0)
    root = work_dir(spark, "bursts")
    for part in (draw_order[:150], draw_order[150:220] + draw_order[100:120], draw_order[220:]):
        spark.createDataFrame(part, columns).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        got = find_bursts(spark, spark.readStream.schema(columns).parquet(f"{root}/feed"), f"{root}/run")
    assert Counter(map(tuple, got.collect())) == bursts([(r[3], r[4]) for r in rows])


def test_no_feed_yet_means_no_bursts(spark):
    columns = "partition int, offset long, pos int, movieid string, timestamp timestamp, reason string"
    root = work_dir(spark, "bursts")
    spark.createDataFrame([], columns).write.parquet(f"{root}/feed")
    assert find_bursts(spark, spark.readStream.schema(columns).parquet(f"{root}/feed"), f"{root}/run").count() == 0
    empty = work_dir(spark, "no_feed")
    assert find_bursts(spark, spark.readStream.schema(columns).parquet(empty), f"{root}/other").count() == 0
