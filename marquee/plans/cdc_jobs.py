"""Change-data-capture queries over the stored change topics, as batches.

The replication stream (:mod:`marquee.streaming.cdc`) applies the same
operators per micro-batch; since the upsert keeps the latest record per key,
the batch results here equal the stream's final tables however the stream
is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import SPECS
from marquee.functions import fill_null_defaults, split_topic_partition
from marquee.operators import cdc
from marquee.session import stored, work_dir
from marquee.sources import read_table, topic_file_stream, topic_source_view, topic_table_stream

CHANGE_TOPICS = "change_records"
TPO = ["topic", "partition", "offset"]


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topics as delivered; a record that was sent again is there twice."""
    return read_table(spark, data_dir, CHANGE_TOPICS)


def once(rows: DataFrame) -> DataFrame:
    """One row per record; called after filters and projections, so that no payload is shuffled for it."""
    return rows.dropDuplicates(TPO)


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with a value, parsed and checked."""
    return cdc.classify_changes(cdc.drop_tombstones(deliveries(spark, data_dir)))


def cdc_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the change topics from the earliest offset; key and value are decoded as text, each record once."""
    root = work_dir(spark, "cdc_topic_source")
    (topic_source_view(topic_table_stream(spark, data_dir, CHANGE_TOPICS)).writeStream.format("parquet")
     .option("path", f"{root}/records").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return once(spark.read.parquet(f"{root}/records"))


def cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the replicated database, minus the excluded tables."""
    return once(cdc.table_filter(deliveries(spark, data_dir)).select(*TPO))


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a value; tombstones are dropped before parsing and delete nothing."""
    return once(cdc.drop_tombstones(deliveries(spark, data_dir)).select(*TPO))


def cdc_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change message's table name and payload text, and whether it is valid JSON."""
    return once(classified(spark, data_dir).select(*TPO, "table_name", "payload", "ok"))


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full change events flattened to operation, source table and new row image."""
    return once(classified(spark, data_dir).where("is_full")
                .select(*TPO, "op", "source_db", "source_table", "ts_ms", "after"))


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target table of each record, or the rejects for unknown tables and bad JSON."""
    return once(classified(spark, data_dir).select(*TPO, "table_name", "target"))


def cdc_typed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routed row image bound to its table's column names."""
    return once(classified(spark, data_dir)
                .where((F.col("target") != cdc.REJECTS) & ~F.col("deleted") & ~F.col("clash"))
                .select(*TPO, F.col("target").alias("table_name"),
                        F.coalesce("fields", F.create_map().cast("map<string,string>")).alias("fields")))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected, with the first failed check as the reason."""
    return once(classified(spark, data_dir).where(~F.col("deleted"))
                .select(*TPO, "table_name", "accepted", "reason"))


def rejects(records: DataFrame) -> DataFrame:
    """Quarantine rows: every filtered, non-deleting record that cannot be stored, with its raw text."""
    c = cdc.classify_changes(cdc.drop_tombstones(cdc.table_filter(records)))
    return once(c.where(~F.col("deleted") & F.col("reason").isNotNull())
                .select(*TPO, "table_name", "reason", F.col("value_text").alias("raw")))


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the change records that the replication cannot store, with the reason, and reads them back."""
    return stored(rejects(deliveries(spark, data_dir)), "rejects")


def winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of each key, and how many distinct records changed it."""
    return cdc.latest_by_key(once(cdc.candidates(classified(spark, data_dir)).select(*TPO, "target", "id_key", "fields")))


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which change record each stored row comes from, and how many changes its key had."""
    return winners(spark, data_dir).select("table_name", F.col("id_key").alias("id"), "partition",
                                           "offset", "changes")


def final_tables(spark: SparkSession, data_dir: str, tables: list[str]) -> dict[str, DataFrame]:
    """Final state of several replicated tables from one pass over the change log.

    The winners of every table are written once, partitioned by table, to a
    new folder under the shared root; each table is then read back with
    partition pruning, so the log is parsed once however many tables a job
    needs.
    """
    path = work_dir(spark, "final_tables") + "/winners"
    (winners(spark, data_dir).where(F.col("table_name").isin(tables))
     .write.partitionBy("table_name").parquet(path))
    stored = spark.read.parquet(path)
    return {t: cdc.typed_table(stored, SPECS[t]) for t in tables}


def final_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Final state of one replicated table, last write wins.

    A record that was sent again cannot change the winner, so copies need no
    removal.
    """
    rows = classified(spark, data_dir).where(F.col("target") == table)
    return cdc.typed_table(cdc.latest_by_key(cdc.candidates(rows)), SPECS[table])


def table_changes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Every change that one table accepted, typed, with ``partition``, ``offset`` and ``timestamp`` of its record."""
    rows = cdc.candidates(classified(spark, data_dir).where(F.col("target") == table))
    return (once(rows.select(*TPO, "timestamp", "fields"))
            .select("partition", "offset", "timestamp", *cdc.typed_columns(SPECS[table])))


def changes_of(spark: SparkSession, data_dir: str, tables: list[str]) -> dict[str, DataFrame]:
    """Every change that each table accepted, typed, with its record's place and ``timestamp``; the log is parsed once."""
    rows = cdc.candidates(classified(spark, data_dir).where(F.col("target").isin(tables)))
    kept = stored(once(rows.select(*TPO, "timestamp", "target", "fields")), "changes")
    return {t: kept.where(F.col("target") == t).select(*TPO, "timestamp", *cdc.typed_columns(SPECS[t])) for t in tables}


def upsert_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write one table's final rows and its rejected records; returns the written table."""
    root = work_dir(spark, f"upsert_{table}")
    rows = (classified(spark, data_dir).where((F.col("target") == table) & ~F.col("deleted"))
            .select(*TPO, "table_name", "target", "id_key", "fields", "accepted", "deleted", "reason", "value_text")).persist()
    cdc.typed_table(cdc.latest_by_key(cdc.candidates(rows)), SPECS[table]).write.parquet(f"{root}/{table}")
    (once(rows.where(F.col("reason").isNotNull()).select(*TPO, "table_name", "reason", F.col("value_text").alias("raw")))
     .write.parquet(f"{root}/rejects"))
    rows.unpersist()
    return spark.read.parquet(f"{root}/{table}")


def upsert_doulist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated movie lists."""
    return upsert_table(spark, data_dir, "doulist")


def upsert_doulist_movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-to-movie membership."""
    return upsert_table(spark, data_dir, "doulist_movie_detail")


def upsert_film_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-review metadata, ratings and votes."""
    return upsert_table(spark, data_dir, "film_critics")


def upsert_movie_base_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner's viewing log."""
    return upsert_table(spark, data_dir, "movie_base_info")


def upsert_movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie credits, ratings and related titles."""
    return upsert_table(spark, data_dir, "movie_detail")


def upsert_movie_essay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short comments."""
    return upsert_table(spark, data_dir, "movie_essay")


def upsert_tbl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title/author table; its key must not be negative."""
    return upsert_table(spark, data_dir, "tbl")


def upsert_stream_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest-statistics rows, keyed by text, bounds in catalogue wall time."""
    return upsert_table(spark, data_dir, "steaming_record")


def fill_null_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list table with missing integer counters replaced by -1 (an opt-in rule)."""
    lists = final_table(spark, data_dir, "doulist").select("id", "collect_num", "recommend_num", "movie_num")
    return fill_null_defaults(lists, ["collect_num", "recommend_num", "movie_num"], -1)


def cdc_group_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-tombstone records per target table name (NULL names form one group)."""
    return (once(classified(spark, data_dir).select(*TPO, "table_name")).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("records")))


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """Stored ledger rows split into topic, partition and offset."""
    topic, partition = split_topic_partition("topic_partition")
    return ledger.select("group_id", "topic_partition", topic.alias("topic"), partition.alias("partition"),
                         F.col("until_offset").try_cast("bigint").alias("until_offset"))


def topic_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset ledger's keys parsed at the last hyphen."""
    return parse_ledger(read_table(spark, data_dir, "offset_ledger"))


# -- the replication as a stream ----------------------------------------------------------------

def stored_ledger(spark: SparkSession, data_dir: str, group_id: str = "cdc-replicator") -> DataFrame:
    """Offsets stored by earlier runs of the replication, as ``topic, partition, until_offset``."""
    parsed = parse_ledger(read_table(spark, data_dir, "offset_ledger"))
    return (parsed.where((F.col("group_id") == group_id) & F.col("topic").isNotNull()
                         & F.col("until_offset").isNotNull())
            .groupBy("topic", "partition").agg(F.max("until_offset").alias("until_offset")))


def split_at_ledger(log: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records below their partition's stored offset, which an earlier run applied, and all others."""
    joined = log.join(ledger, ["topic", "partition"], "left")
    applied = F.coalesce(F.col("offset") < F.col("until_offset"), F.lit(False))
    return joined.where(applied).drop("until_offset"), joined.where(~applied).drop("until_offset")


def run_replication(spark: SparkSession, data_dir: str, seed_ledger: DataFrame | None = None, root: str | None = None):
    """Replicate the stored change topics with a Structured Streaming query; returns the job.

    With the ``root`` of an earlier run, the query goes on with its tables.
    """
    from marquee.streaming.cdc import CdcReplication
    from marquee.streaming.runners import start_stream

    root = root or work_dir(spark, "cdc_replication")
    job = CdcReplication(spark, f"{root}/state", seed_ledger=seed_ledger)
    source = topic_table_stream(spark, data_dir, CHANGE_TOPICS)
    query = start_stream(source, job, f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return job


def cdc_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole replication job; reports stored rows, accepted and rejected records per table."""
    return run_replication(spark, data_dir).summary(spark)


def offset_ledger_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger the replication leaves: exclusive end offset per topic-partition."""
    job = run_replication(spark, data_dir)
    return job.ledger(spark).select("group_id", "topic_partition", "until_offset")


def rate_limited_ingest(spark: SparkSession, data_dir: str, cap: int = 80 * 6,
                        interval_seconds: float = 6.0) -> DataFrame:
    """Consume the change topics in 6-second batches of at most ``cap`` offsets per partition."""
    from marquee.streaming.cdc import CdcReplication
    from marquee.streaming.runners import start_stream, stop_gracefully, write_offset_ranges

    root = work_dir(spark, "rate_limited_ingest")
    job = CdcReplication(spark, f"{root}/state")
    log = spark.read.parquet(f"{data_dir.rstrip('/')}/{CHANGE_TOPICS}.parquet")
    source = topic_file_stream(spark, write_offset_ranges(log, f"{root}/log", cap), max_files_per_trigger=1)
    query = start_stream(source, job, f"{root}/checkpoint", processing_time=f"{interval_seconds} seconds")
    query.processAllAvailable()
    stop_gracefully(query)
    return job.progress(spark).select("batch_id", "topic", "partition", "records", "first_offset",
                                      "last_offset")


def partitions_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return (deliveries(spark, data_dir).groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest")))


def offset_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting offset of every topic-partition: the stored one, or NULL for the earliest."""
    seed = stored_ledger(spark, data_dir)
    return (partitions_present(spark, data_dir).join(seed, ["topic", "partition"], "left")
            .select("topic", "partition", F.col("until_offset").alias("start_offset"),
                    F.col("until_offset").isNotNull().alias("from_ledger")))


def create_and_reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed tables, fill them, empty them and replay the whole log; reports the rows after each step."""
    from marquee.streaming.tables import CatalogueTables

    location = work_dir(spark, "catalogue")
    tables = CatalogueTables(spark, location.rsplit("/", 1)[1].replace("-", "_"), location)
    log = deliveries(spark, data_dir)
    tables.create()
    tables.apply(log)
    filled = tables.counts()
    tables.empty()
    reset = tables.counts()
    tables.create()
    tables.apply(log)
    replayed = tables.counts()
    rows = [(t, len(spark.table(tables.name(t)).columns), filled[t], reset[t], replayed[t]) for t in SPECS]
    return spark.createDataFrame(rows, "table_name string, column_count int, filled_rows long, reset_rows long, replayed_rows long")


def keyed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tables at the stored offsets, apply the later records, and report where each row comes from.

    The records below the stored offsets are replicated first.  A snapshot
    then keeps one version per key, and all other records go on top of it.
    """
    from marquee.streaming.cdc import CdcReplication

    job = CdcReplication(spark, work_dir(spark, "keyed_table_compaction"), databases=None)
    seed = stored_ledger(spark, data_dir)
    earlier, later = split_at_ledger(deliveries(spark, data_dir), seed)
    job.process_batch(earlier, job.next_batch_id(spark))
    job.compact(spark)
    snapshot = job.row_origins(spark).withColumn("from_snapshot", F.lit(True))
    job.process_batch(later, job.next_batch_id(spark))
    return (job.row_origins(spark).join(stored(snapshot, "snapshot_rows"), ["table_name", "id", "partition", "offset"], "left")
            .fillna(False, ["from_snapshot"]))


def resume_replication(spark: SparkSession, data_dir: str):
    """Bring the tables to the stored offsets, then resume there with a new stream; returns its job."""
    from marquee.streaming.cdc import CdcReplication

    root = work_dir(spark, "cdc_resume")
    seed = stored_ledger(spark, data_dir)
    stopped = CdcReplication(spark, f"{root}/state")
    stopped.process_batch(split_at_ledger(deliveries(spark, data_dir), seed)[0], stopped.next_batch_id(spark))
    return run_replication(spark, data_dir, seed_ledger=seed, root=root)


def cdc_resume_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the replication from the stored ledger and report what the resumed run read."""
    seed = stored_ledger(spark, data_dir)
    job = resume_replication(spark, data_dir)
    read = (job.progress(spark).where("source is not null").groupBy("topic", "partition")  # batches of the resumed stream
            .agg(F.sum("records").alias("records_read"), F.max("last_offset").alias("last_read")))
    report = partitions_present(spark, data_dir).join(seed, ["topic", "partition"], "left") \
        .join(read, ["topic", "partition"], "left")
    start = F.coalesce(F.col("until_offset"), F.col("earliest"))
    return report.select("topic", "partition", start.alias("start_offset"),
                         F.col("until_offset").isNotNull().alias("from_ledger"),
                         F.coalesce(F.col("records_read"), F.lit(0)).cast("bigint").alias("records_read"),
                         F.coalesce(F.col("last_read") + 1, start).alias("until_offset"))
