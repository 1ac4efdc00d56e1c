"""Column functions: text decoding, dates and zones, keys, ledger keys, trimming."""

from marquee.functions.columns import (
    CATALOGUE_ZONE,
    audit_stamp,
    digit_run,
    epoch_day_to_date,
    fill_null_defaults,
    format_timestamp,
    millis_to_instant,
    row_key_build,
    row_key_movieid,
    split_topic_partition,
    topic_partition_key,
    trim_control,
    utf8_text,
    wall_time,
)

__all__ = [
    "CATALOGUE_ZONE", "audit_stamp", "digit_run", "epoch_day_to_date", "fill_null_defaults",
    "format_timestamp", "millis_to_instant", "row_key_build", "row_key_movieid",
    "split_topic_partition", "topic_partition_key", "trim_control", "utf8_text", "wall_time",
]
