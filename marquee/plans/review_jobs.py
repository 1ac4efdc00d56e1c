"""Review feed jobs: parsing, the key-value review table, window and run statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reviews as rv
from marquee.operators.lookup import find_reviews, write_review_lookup
from marquee.session import work_dir
from marquee.sources import read_table, topic_file_stream, topic_source_view, topic_table_stream
from marquee.streaming.bursts import find_bursts
from marquee.streaming.reviews import ReviewIngest, windowed_counts_stream
from marquee.streaming.runners import start_stream
from marquee.streaming.store import latest_rows, read_store, write_batch

FEED = "review_messages"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.parse_feed(feed(spark, data_dir))


def text_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review topic with its value as text, each record once."""
    return topic_source_view(feed(spark, data_dir).dropDuplicates(["topic", "partition", "offset"]),
                             decode_key=False)


def split_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's pieces longer than 90 characters, numbered from 0."""
    pieces = rv.split_pieces(rv.feed_records(feed(spark, data_dir)))
    return pieces.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "piece",
                         F.col("length").cast("int").alias("length"))


def extract_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie id, review id and content of each kept piece, or the reason it was rejected."""
    return parsed_feed(spark, data_dir).select("partition", "offset", F.col("pos").cast("int").alias("pos"),
                                               "movieid", "reviewid", "content", "reason")


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that yield at least one review."""
    return rv.accepted(parsed_feed(spark, data_dir)).select("topic", "partition", "offset").distinct()


def kv_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the latest version of every review under ``movieid-reviewid`` and reads the table back."""
    latest = rv.latest_reviews(rv.accepted(parsed_feed(spark, data_dir)))
    out = work_dir(spark, "kv_put") + "/review"
    latest.select("row_key", "content").sortWithinPartitions("row_key").write.parquet(out)
    return spark.read.parquet(out)


def repeated_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews received more than once and how their text changed."""
    return rv.repeated_keys(rv.accepted(parsed_feed(spark, data_dir)))


def run_ingest(spark: SparkSession, data_dir: str) -> ReviewIngest:
    """Run the review ingest as a Structured Streaming query over the stored feed."""
    root = work_dir(spark, "review_ingest")
    job = ReviewIngest(spark, f"{root}/state")
    source = topic_table_stream(spark, data_dir, FEED)
    start_stream(source, job, f"{root}/checkpoint", available_now=True).awaitTermination()
    job.append_run_summary(spark)
    return job


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored key-value review table after ingesting the whole feed."""
    return run_ingest(spark, data_dir).kv_table(spark)


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the feed that the ingest quarantined, with the reason."""
    return run_ingest(spark, data_dir).rejected(spark)


def review_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that the feed lost, added to the ingested ones from the crawler's files."""
    found = rv.file_reviews(read_table(spark, data_dir, "review_files"))
    return run_ingest(spark, data_dir).add_missing(spark, found).select("row_key", "movieid", "reviewid", "content", "path")


def review_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every review of the crawler's files in the ingested reviews, by film and review id."""
    path = work_dir(spark, "review_lookup") + "/reviews"
    write_review_lookup(run_ingest(spark, data_dir).kv_table(spark), path)
    return find_reviews(spark, path, rv.file_reviews(read_table(spark, data_dir, "review_files")))


def review_bursts(spark: SparkSession, data_dir: str, gap: str = "10 minutes", delay: str = "6 hours") -> DataFrame:
    """Reviews of a film that follow each other within ten minutes, found while the feed is read as a stream."""
    return find_bursts(spark, _parsed_stream(spark, data_dir), work_dir(spark, "review_bursts"), gap, delay)


def batch_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, reviews stored and duration of every micro-batch of the ingest."""
    return run_ingest(spark, data_dir).progress(spark).select("batch_id", "input_rows", "stored_reviews",
                                                              "duration_ms")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary row the ingest appends at the end of its run."""
    job = run_ingest(spark, data_dir)
    return spark.read.parquet(f"{job.root}/statistics")


def review_ingest_restart(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Ingest the feed as it arrives, in several runs that each resume from the stream's checkpoint."""
    root = work_dir(spark, "review_ingest_restart")
    log = feed(spark, data_dir)
    low, high = log.agg(F.min("offset"), F.max("offset")).first()
    low, span = low or 0, (high or 0) - (low or 0) + 1
    for run in range(runs):
        start, end = (low + span * n // runs for n in (run, run + 1))
        log.where((F.col("offset") >= start) & (F.col("offset") < end)).write.mode("append").parquet(f"{root}/feed")
        job = ReviewIngest(spark, f"{root}/state")
        start_stream(topic_file_stream(spark, f"{root}/feed"), job, f"{root}/checkpoint", available_now=True).awaitTermination()
    return job.kv_table(spark)


def windowed_review_counts(spark: SparkSession, data_dir: str, watermark: str = "6 hours") -> DataFrame:
    """Reviews per movie in 18-second windows, from a stateful stream that emits updated windows."""
    return _upserted_windows(spark, data_dir, watermark, lambda windows: windows, ["movieid", "window_start"])


def window_stats_upsert(spark: SparkSession, data_dir: str, watermark: str = "6 hours") -> DataFrame:
    """The statistics table after every updated window was written to it as an MEDM row, one per id."""
    return _upserted_windows(spark, data_dir, watermark, rv.window_stat_rows, ["id"])


def _upserted_windows(spark: SparkSession, data_dir: str, watermark: str,
                      to_rows: Callable[[DataFrame], DataFrame], key: list[str]) -> DataFrame:
    """Run the window counts as a stream and upsert what each batch updates, as ``to_rows`` puts it, by ``key``."""
    root = work_dir(spark, "review_windows")
    counts = windowed_counts_stream(_parsed_stream(spark, data_dir), watermark)
    out = f"{root}/rows"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(to_rows(batch), out, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = read_store(spark, out)
    return latest_rows(rows, key, ["batch_id"], [c for c in rows.columns if c != "batch_id"])


def _parsed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a stream, parsed; copies are removed by the stateful step."""
    stream = topic_table_stream(spark, data_dir, FEED)
    records = (stream.select("topic", "partition", "offset", "timestamp",
                             F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"))
               .where(F.col("value_text").isNotNull() & (F.length("value_text") > 0)))
    return rv.extract_fields(rv.split_pieces(records))
