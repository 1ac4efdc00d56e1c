"""Sources: stored tables, topic logs and streams, log files, review files, JDBC."""

from marquee.sources.topics import (
    RECORD_ID,
    TOPIC_SCHEMA,
    distinct_records,
    kafka_starting_offsets,
    kafka_stream,
    read_table,
    read_topic_log,
    table_path,
    topic_file_stream,
    topic_source_view,
    topic_table_stream,
)

__all__ = [
    "RECORD_ID", "TOPIC_SCHEMA", "distinct_records", "kafka_starting_offsets", "kafka_stream",
    "read_table", "read_topic_log", "table_path", "topic_file_stream", "topic_source_view",
    "topic_table_stream",
]
