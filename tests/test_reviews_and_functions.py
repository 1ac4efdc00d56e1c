"""Review feed parsing, column functions, GC samples, log line numbers and approximate statistics."""

import datetime as dt
import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from marquee.functions import (epoch_day_to_date, millis_to_instant, row_key_build, row_key_movieid,
                               split_topic_partition, trim_control, wall_time)
from marquee.operators import gclog
from marquee.operators import reviews as rv
from marquee.plans import catalogue_jobs
from marquee.sources.files import LISTING_TASKS_PER_CORE, read_review_files, review_file_stream, write_review_files
from marquee.sources.logs import read_log_lines

SEP = "---==---"


def piece(movie, review, text, host="films.example.net"):
    # made-up shipper header and crawl path around a review, in the feed's layout
    return f"\x01\x04file\x1a/srv/crawl/reviews/{movie}.txt\x00\x02https://{host}/review/{review}/:::{text}"


def feed_df(spark, values):
    rows = [(None, v.encode() if v is not None else None, "feed", 0, i, dt.datetime(2026, 3, 1, 0, 0, i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset long, timestamp timestamp")


def test_two_reviews_in_one_message(spark):
    msg = piece("1291559", "16456", "\nFirst review text that is long enough to be kept.\n") + SEP + \
        piece("1291560", "1118154", "Second review: with ::: inside the text, kept whole.  ") + SEP
    parsed = rv.parse_feed(feed_df(spark, [msg])).orderBy("pos").collect()
    assert [(r.movieid, r.reviewid, r.row_key) for r in parsed] == \
        [("1291559", "16456", "1291559-16456"), ("1291560", "1118154", "1291560-1118154")]
    assert parsed[0].content == "First review text that is long enough to be kept."
    assert parsed[1].content == "Second review: with ::: inside the text, kept whole."


def test_junk_threshold_and_rejects(spark):
    base = piece("1234567", "1", "")
    exactly_90 = base + "x" * (90 - len(base))
    just_91 = base + "y" * (91 - len(base))
    four_digit = piece("5348", "2", "z" * 80)
    no_url = piece("1234567", "3", "w" * 80, host="elsewhere.example.org")
    values = [exactly_90 + SEP + just_91, four_digit, no_url, "", None]
    rows = rv.parse_feed(feed_df(spark, values)).collect()
    assert len([r for r in rows if r.offset == 0]) == 1
    kept = [r for r in rows if r.offset == 0][0]
    assert kept.reason is None and kept.content == "y" * (91 - len(base))
    assert {r.offset: r.reason for r in rows if r.offset > 0} == {1: "no_movieid", 2: "no_url"}


def test_later_version_wins(spark):
    first = piece("1234567", "9", "old text " * 12)
    second = piece("1234567", "9", "new text " * 12)
    latest = rv.latest_reviews(rv.accepted(rv.parse_feed(feed_df(spark, [first, second])))).collect()
    assert len(latest) == 1 and latest[0].content.startswith("new text")


def test_window_counts_align_to_epoch(spark):
    msgs = [piece("1234567", str(i), "text " * 20) for i in range(3)]
    counts = rv.window_counts(rv.accepted(rv.parse_feed(feed_df(spark, msgs)))).collect()
    assert [(r.window_start, r.reviews) for r in counts] == [(dt.datetime(2026, 3, 1, 0, 0, 0), 3)]


def test_column_functions(spark):
    row = spark.range(1).select(
        epoch_day_to_date(F.lit(13396)).alias("d"),
        wall_time(millis_to_instant(F.lit(1539469197000))).alias("sh"),
        wall_time(millis_to_instant(F.lit("1539469197000")), "UTC").alias("utc"),
        row_key_build(F.lit("21565"), F.lit("7"), reverse=True).alias("rev"),
        row_key_movieid(F.lit("10001418-5584520")).alias("m1"),
        row_key_movieid(F.lit("legacy50000065")).alias("m2"),
        trim_control(F.lit("\n\x01 text \r\n")).alias("t"),
        *[c.alias(n) for c, n in zip(split_topic_partition(F.lit("a-b.c-12")), ("topic", "part"))],
        *[c.alias(n) for c, n in zip(split_topic_partition(F.lit("a-b.c-x")), ("t2", "p2"))],
        epoch_day_to_date(F.lit("n/a")).alias("bad")).first()
    assert str(row.d) == "2006-09-05"
    assert row.sh == dt.datetime(2018, 10, 14, 6, 19, 57) and row.utc == dt.datetime(2018, 10, 13, 22, 19, 57)
    assert row.rev == "56512-7" and row.m1 == "10001418" and row.m2 == "legacy50000065"
    assert row.t == "text" and (row.topic, row.part) == ("a-b.c", 12) and row.t2 is None and row.p2 is None
    assert row.bad is None


def test_gc_samples(spark):
    # made-up GC log lines
    lines = spark.createDataFrame([
        ("g", 1, "[Times: user=0.50 sys=0.00, real=0.50 secs]"),
        ("g", 2, "[Times: user=0.10 sys=0.51, real=0.20 secs]"),
        ("g", 3, "user=0.01 sys=0.00, real=0.01 then user=1.000 sys=0.00, real=0.90"),
        ("g", 4, "[Times: user=0.10 sys=, real=0.20 secs]"),
        ("g", 5, "")], "path string, line long, text string")
    got = [(r.line, r.match_no, r.slow) for r in gclog.gc_samples(lines).orderBy("line", "match_no").collect()]
    assert got == [(1, 1, False), (2, 1, True), (3, 1, False), (3, 2, True)]
    summary = gclog.slow_pause_summary(gclog.gc_samples(lines)).first()
    assert (summary.samples, summary.slow_samples, summary.first_slow_line, summary.max_real) == (4, 2, 2, 0.9)


def test_log_files_read_with_line_numbers(spark, tiny):
    table = pd.read_parquet(f"{tiny}/gc_log_lines.parquet")
    folder = tempfile.mkdtemp(prefix="logs-")
    for i, (path, group) in enumerate(table.groupby("path")):
        with open(os.path.join(folder, f"gc{i}.log"), "w", newline="") as fh:
            fh.write("\n".join(group.sort_values("line").text) + "\n")
    got = read_log_lines(spark, folder).collect()
    expected = {(f"gc{i}.log", int(ln), t) for i, (path, g) in enumerate(table.groupby("path"))
                for ln, t in zip(g.line, g.text)}
    assert {(r.path.rsplit("/", 1)[-1], r.line, r.text) for r in got} == expected


def test_distinct_commenters_within_error(spark, odd):
    got = {r.movieid: r for r in catalogue_jobs.approx_distinct_commenters(spark, odd).collect()}
    c = pd.read_parquet(f"{odd}/short_comments.parquet")
    c = c[c.movieid.notna()]
    for movie, g in c.groupby("movieid"):
        exact = g.user_name.dropna().nunique()
        row = got[movie]
        assert row.comments == len(g) and row.commenters <= row.comments
        assert abs(row.commenters - exact) <= max(2, 0.05 * exact)


def test_comment_date_percentiles_within_error(spark, odd):
    got = {r.movieid: r for r in catalogue_jobs.comment_date_percentiles(spark, odd).collect()}
    c = pd.read_parquet(f"{odd}/short_comments.parquet")
    c = c[c.movieid.notna() & c.comment_time.notna()]
    for movie, g in c.groupby("movieid"):
        dates = sorted(g.comment_time)
        n = len(dates)
        row = got[movie]
        assert row.comments == n and row.p10 <= row.p50 <= row.p90
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target, slack = math.ceil(q * n), 0.01 * n + 1
            allowed = {dates[i - 1] for i in range(1, n + 1) if abs(i - target) <= slack}
            assert value in allowed


def test_value_limits_trim_and_movie_segment(spark):
    from marquee.functions.columns import epoch_day_to_date, millis_to_instant, trim_control
    from marquee.sources.files import MOVIE_SEGMENT

    row = spark.range(1).select(
        epoch_day_to_date(F.lit("2932896")).cast("string").alias("last"), epoch_day_to_date(F.lit("2932897")).alias("beyond"),
        millis_to_instant(F.lit("150000000000000")).isNotNull().alias("year_6723"),
        trim_control(F.lit(" a \u0085")).alias("text"),
        F.regexp_extract(F.lit("/20240101/reviews/movieid=1291559/part-0.txt"), MOVIE_SEGMENT, 1).alias("movie")).first()
    assert (row.last, row.beyond, row.year_6723, row.text, row.movie) == ("9999-12-31", None, True, "a \u0085", "1291559")


def test_a_movie_has_one_review_file(spark):
    folder = tempfile.mkdtemp(prefix="files-") + "/reviews"
    rows = [(f"{30000 + i % 40}", f"review {i}") for i in range(400)]
    write_review_files(spark.createDataFrame(rows, "movieid string, record string").repartition(8), folder)
    files = [d for d, _, names in os.walk(folder) for n in names if n.startswith("part-")]
    assert len(files) == 40
    got = read_review_files(spark, folder).select("movieid", "record").collect()
    assert sorted(map(tuple, got)) == sorted(rows)


def test_many_movie_folders_are_listed_by_a_few_tasks(spark, tmp_path):
    sc, folder = spark.sparkContext, str(tmp_path / "reviews")
    rows = [(str(1000000 + i), f"review {i}") for i in range(60)]
    write_review_files(spark.createDataFrame(rows, "movieid string, record string"), folder)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, group = spark.conf.get(setting), "list review folders"
    sc.setJobGroup(group, group)
    try:
        records = review_file_stream(spark, folder)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup(group)]
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert records.isStreaming and tasks and max(tasks) <= LISTING_TASKS_PER_CORE * sc.defaultParallelism < len(rows)
    assert spark.conf.get(setting) == before
