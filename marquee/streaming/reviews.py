"""The review ingest job.

Per micro-batch: drop records that were read before (re-deliveries), parse the
feed, write the batch's latest version of each review to the key-value
table, quarantine rejected pieces with their reason, add the batch's
per-movie window counts, record the batch's progress, and commit the
partition offsets last.  Every write goes to the batch's own folder, so a
replayed batch replaces itself and a restart neither loses nor repeats a
review.  At the end of a run one summary row is appended to the statistics
table.

The windowed statistics are kept as per-batch increments keyed by window,
so late records are counted into their own window whatever their delay;
:func:`windowed_counts_stream` is the stateful alternative, with a
watermark that bounds state and drops records later than its delay.

State under ``root``::

    kv/batch_id=N          row_key, movieid, reviewid, content, _partition, _offset, _pos
    rejected/batch_id=N    partition, offset, pos, reason, piece
    windows/batch_id=N     movieid, window_start, window_end, reviews
    seen/batch_id=N        topic, partition, offset of the records read
    progress/batch_id=N    batch_id, input_rows, stored_reviews, duration_ms
    ledger/batch_id=N      topic, partition, until_offset
    statistics/...         run summary rows (appended)
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reviews as rv
from marquee.session import stored
from marquee.streaming.offsets import SEEN, OffsetBook, batch_number, unread_records
from marquee.streaming.store import SEED_BATCH, ensure_store, is_unwritten, latest_rows, read_store, write_batch

WINDOW = "18 seconds"

_KV = ("row_key string, movieid string, reviewid string, content string, "
       "_partition int, _offset bigint, _pos int")
_REJECTED = "partition int, offset bigint, pos int, reason string, piece string"
_WINDOWS = "movieid string, window_start timestamp, window_end timestamp, reviews bigint"
_PROGRESS = ("batch_id bigint, input_rows bigint, stored_reviews bigint, duration_ms bigint, "
             "source string, source_batch bigint")
_LEDGER = "topic string, partition int, until_offset bigint"
STATISTICS = ("id string, startTime timestamp_ntz, endTime timestamp_ntz, recordCount bigint, "
              "recordType string, batchRecordId string, createdTime timestamp_ntz, updatedTime timestamp_ntz")


class ReviewIngest:
    """Stores parsed reviews by ``movieid-reviewid`` and keeps window and run counts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: rv.FeedFormat = rv.DEFAULT_FORMAT,
                 window: str = WINDOW):
        self.root, self.fmt, self.window = root, fmt, window
        for name, schema in (("kv", _KV), ("rejected", _REJECTED), ("windows", _WINDOWS),
                             ("progress", _PROGRESS), ("ledger", _LEDGER), ("seen", SEEN)):
            ensure_store(spark, f"{root}/{name}", schema)
        for name, schema in (("kv", _KV), ("windows", _WINDOWS)):
            ensure_store(spark, f"{root}/snapshots/{name}", schema, partition="upto")
        self._snapshot = {name: self._newest_snapshot(spark, name) for name in ("kv", "windows")}
        self.started = datetime.now(timezone.utc).replace(tzinfo=None)
        self.offsets = OffsetBook(OffsetBook.rows_of(
            read_store(spark, f"{root}/ledger").groupBy("topic", "partition")
            .agg(F.max("until_offset").alias("until_offset"))))

    def committed_offsets(self, spark: SparkSession) -> DataFrame:
        """Committed end offsets per partition, from the driver-side book."""
        return self.offsets.frame(spark)

    def next_batch_id(self, spark: SparkSession) -> int:
        last = read_store(spark, f"{self.root}/progress").agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def own_batch_id(self, spark: SparkSession, checkpoint: str, stream_batch_id: int) -> int:
        return batch_number(read_store(spark, f"{self.root}/progress"), checkpoint, stream_batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int, origin: tuple[str, int] = (None, None)) -> None:
        began = time.monotonic()
        spark = batch.sparkSession
        records = unread_records(batch, self.committed_offsets(spark), read_store(spark, f"{self.root}/seen"),
                                 batch_id).persist()
        try:
            input_rows = records.count()
            if input_rows == 0:
                self._commit(spark, batch_id, 0, 0, began, origin, None)
                return
            parsed = rv.parse_feed(records, self.fmt).persist()
            good = rv.accepted(parsed)
            win = F.max_by(F.struct("movieid", "reviewid", "content", "partition", "offset", "pos"),
                           F.struct("partition", "offset", "pos"))
            kv = good.groupBy("row_key").agg(win.alias("w")).select(
                "row_key", "w.movieid", "w.reviewid", "w.content", F.col("w.partition").alias("_partition"),
                F.col("w.offset").alias("_offset"), F.col("w.pos").alias("_pos"))
            accepted = good.count()
            if accepted:
                write_batch(kv, f"{self.root}/kv", batch_id)
                write_batch(rv.window_counts(good, self.window), f"{self.root}/windows", batch_id)
            rejected = parsed.where(F.col("reason").isNotNull())
            write_batch(rejected.select("partition", "offset", "pos", "reason", "piece"),
                        f"{self.root}/rejected", batch_id)
            ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))
            write_batch(records.select("topic", "partition", "offset"), f"{self.root}/seen", batch_id)
            self._commit(spark, batch_id, input_rows, accepted, began, origin, ends)
            parsed.unpersist()
        finally:
            records.unpersist()

    def _commit(self, spark: SparkSession, batch_id: int, input_rows: int, accepted: int, began: float,
                origin: tuple[str, int], ends: DataFrame | None) -> None:
        """Record a finished batch, also one without new records: its number must not be given again."""
        duration = int((time.monotonic() - began) * 1000)
        progress = spark.createDataFrame([(batch_id, input_rows, accepted, duration, *origin)], _PROGRESS)
        write_batch(progress, f"{self.root}/progress", batch_id)
        if ends is not None:
            ends = ends.select("topic", "partition", F.col("until_offset").cast("bigint"))
            write_batch(ends, f"{self.root}/ledger", batch_id)
            self.offsets.advance(OffsetBook.rows_of(ends))

    def add_missing(self, spark: SparkSession, reviews: DataFrame) -> DataFrame:
        """Store those ``reviews`` whose key the table lacks, as a batch of their own; returns them.

        They rank below every record of the feed, so a review that arrives
        there later replaces its copy from here.
        """
        batch_id = self.next_batch_id(spark)
        missing = stored(reviews.join(self.kv_table(spark).select("row_key"), "row_key", "left_anti"), "missing_reviews")
        below = [F.lit(-1).cast(kind).alias(name) for name, kind in (("_partition", "int"), ("_offset", "bigint"), ("_pos", "int"))]
        write_batch(missing.select("row_key", "movieid", "reviewid", "content", *below), f"{self.root}/kv", batch_id)
        progress = spark.createDataFrame([(batch_id, 0, missing.count(), 0, None, None)], _PROGRESS)
        write_batch(progress, f"{self.root}/progress", batch_id)
        return missing

    # -- reading the state ---------------------------------------------------------------------
    def _newest_snapshot(self, spark: SparkSession, name: str) -> int:
        try:
            snapshots = spark.read.parquet(f"{self.root}/snapshots/{name}")
        except AnalysisException as error:
            if not is_unwritten(error):
                raise
            return SEED_BATCH
        upto = snapshots.agg(F.max("upto")).first()[0]
        return SEED_BATCH if upto is None else int(upto)

    def _rows(self, spark: SparkSession, name: str, cols: list[str]) -> DataFrame:
        """The newest snapshot of a store and every batch written after it."""
        upto = self._snapshot[name]
        snapshot = read_store(spark, f"{self.root}/snapshots/{name}", partition="upto") \
            .where(F.col("upto") == upto)
        later = read_store(spark, f"{self.root}/{name}").where(F.col("batch_id") > upto)
        return snapshot.select(*cols).unionByName(later.select(*cols))

    def _kv_latest(self, spark: SparkSession) -> DataFrame:
        cols = ["row_key", "movieid", "reviewid", "content", "_partition", "_offset", "_pos"]
        return latest_rows(self._rows(spark, "kv", cols), ["row_key"], ["_partition", "_offset", "_pos"], cols)

    def kv_table(self, spark: SparkSession) -> DataFrame:
        return self._kv_latest(spark).select("row_key", "movieid", "reviewid", "content")

    def window_counts(self, spark: SparkSession) -> DataFrame:
        rows = self._rows(spark, "windows", ["movieid", "window_start", "window_end", "reviews"])
        return (rows.groupBy("movieid", "window_start", "window_end")
                .agg(F.sum("reviews").cast("bigint").alias("reviews")))

    def compact(self, spark: SparkSession) -> int:
        """Snapshot the review table and window counts as of the last batch; returns that batch id."""
        upto = self.next_batch_id(spark) - 1
        for name, state in (("kv", self._kv_latest), ("windows", self.window_counts)):
            if self._snapshot[name] >= upto:
                continue
            write_batch(state(spark), f"{self.root}/snapshots/{name}", upto, partition="upto")
            self._snapshot[name] = upto
        return upto

    def window_statistics(self, spark: SparkSession) -> DataFrame:
        return rv.window_stat_rows(self.window_counts(spark))

    def progress(self, spark: SparkSession) -> DataFrame:
        return read_store(spark, f"{self.root}/progress").where(F.col("batch_id") >= 0)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return read_store(spark, f"{self.root}/rejected").drop("batch_id")

    def append_run_summary(self, spark: SparkSession, jdbc_url: str | None = None,
                           jdbc_table: str = "steaming_record") -> DataFrame:
        """Append the run's summary row (type MED) after the stream has ended; returns the row."""
        ended = datetime.now(timezone.utc).replace(tzinfo=None)
        total = self.progress(spark).agg(F.sum("stored_reviews")).first()[0] or 0
        row = spark.createDataFrame(
            [(ended.strftime("%Y-%m-%d %H:%M:%S"), self.started, ended, int(total), "MED", "EssayMED",
              ended, None)], STATISTICS)
        if jdbc_url:
            from marquee.sources.jdbc import append_jdbc
            append_jdbc(row, jdbc_url, jdbc_table)
        else:
            row.write.mode("append").parquet(f"{self.root}/statistics")
        return row


def windowed_counts_stream(parsed_stream: DataFrame, watermark: str = "6 hours",
                           window: str = WINDOW) -> DataFrame:
    """Stateful per-movie window counts of a parsed review stream (emit in update mode).

    Copies of a record are dropped while within the watermark; records later
    than the watermark are dropped, so the delay must cover the feed's lag.
    """
    good = rv.accepted(parsed_stream).withWatermark("timestamp", watermark)
    deduped = good.dropDuplicates(["partition", "offset", "pos", "timestamp"])
    return (deduped.groupBy(F.window("timestamp", window).alias("w"), "movieid")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .select("movieid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reviews"))
