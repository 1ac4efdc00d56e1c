"""Topic sources with the broker's record layout.

A topic record is ``key binary, value binary, topic string, partition int,
offset long, timestamp timestamp`` - the columns Spark's Kafka source
produces.  The same layout is read three ways:

* :func:`read_topic_log` - a stored topic log (Parquet) as a batch;
* :func:`topic_file_stream` - a folder of stored topic files as a stream;
* :func:`kafka_stream` - the live broker as a stream.

A record is identified by ``(topic, partition, offset)``; a re-delivered
copy of a record carries the same triple and is read once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import utf8_text

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, "
                "offset long, timestamp timestamp")
RECORD_ID = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep one copy of each ``(topic, partition, offset)``.

    Copies are identical, so any one may stay.  The shuffle is keyed by the
    record id, which is unique and spreads evenly.
    """
    return records.dropDuplicates(RECORD_ID)


def read_topic_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored topic log as a batch, one row per distinct record."""
    return distinct_records(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, name)))


def topic_source_view(records: DataFrame, decode_key: bool = True) -> DataFrame:
    """Records with key and value decoded as UTF-8 text (NULL stays NULL)."""
    cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp")]
    if decode_key:
        cols.append(utf8_text("key").alias("key_text"))
    cols.append(utf8_text("value").alias("value_text"))
    return records.select(*cols)


def topic_file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic files of ``folder`` as a stream, oldest file first.

    Each new file that matches ``file_glob`` is read once; the stream's
    checkpoint records which files were consumed, so a restart resumes.
    """
    reader = (spark.readStream.schema(TOPIC_SCHEMA)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_table_stream(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic table as a stream, whether it is one file or a folder of part files.

    The path is given as a pattern that only the table matches, because the
    stream reader takes a plain path for a folder.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_starting_offsets(ledger_rows: list[tuple[str, int, int]], partitions: dict[str, int]) -> str:
    """``startingOffsets`` JSON for the Kafka source from stored ledger entries.

    ``partitions`` holds the number of partitions of every subscribed topic:
    the source requires all of them.  Those without an entry start at the
    earliest offset (``-2``).
    """
    spec = {t: {str(p): -2 for p in range(n)} for t, n in partitions.items()}
    for topic, partition, offset in ledger_rows:
        if str(partition) in spec.get(topic, {}):
            spec[topic][str(partition)] = int(offset)
    return json.dumps(spec)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, *, topics: list[str] | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """The broker's topics as a stream with the same record layout.

    Records that expired before they were read fail the stream, unless
    ``fail_on_data_loss`` is off.

    ``max_offsets_per_trigger`` caps a micro-batch; Spark splits the cap
    across partitions in proportion to their backlog.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def publish_to_topic(records: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
                     folder: str | None = None, checkpoint: str, available_now: bool = False):
    """Start a stream that forwards ``key, value`` records to a topic.

    With ``bootstrap_servers`` the records go to the broker; otherwise they
    are written as stored topic files into ``folder``.
    """
    out = records.withColumn("topic", F.lit(topic))
    if bootstrap_servers:
        writer = (out.select("key", "value", "topic").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
    else:
        writer = out.writeStream.format("parquet").option("path", folder)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
