"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zone the catalogue stores its write stamps and statistics bounds in.
CATALOGUE_ZONE = "Asia/Shanghai"

# Days and milliseconds since 1970 that dates and timestamps can hold, from year 1 to year 9999.
DAY_MIN, DAY_MAX = -719_162, 2_932_896
MILLIS_MIN, MILLIS_MAX = DAY_MIN * 86_400_000, (DAY_MAX + 1) * 86_400_000 - 1

# Signed 32-bit range of the catalogue's integer keys.
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Binary to text as UTF-8; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(col_of(binary).cast("string"))


def epoch_day_to_date(days: Column | str) -> Column:
    """Days since 1970-01-01 (number or numeric text) to a date; unparseable values give NULL."""
    n = col_of(days).try_cast("int")
    return F.when(n.between(DAY_MIN, DAY_MAX), F.date_from_unix_date(n))


def millis_to_instant(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant; unparseable values give NULL."""
    n = col_of(millis).try_cast("bigint")
    return F.when(n.between(MILLIS_MIN, MILLIS_MAX), F.timestamp_millis(n))


def wall_time(instant: Column | str, zone: str = CATALOGUE_ZONE) -> Column:
    """An instant as wall-clock time (timestamp_ntz) in ``zone``, whatever the session zone."""
    return F.convert_timezone(None, F.lit(zone), col_of(instant))


def audit_stamp(zone: str = CATALOGUE_ZONE, clock: Column | None = None) -> Column:
    """Write time as wall time in ``zone``; ``clock`` may inject a fixed instant."""
    return wall_time(clock if clock is not None else F.current_timestamp(), zone)


def format_timestamp(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a wall time (timestamp_ntz) with a datetime pattern."""
    return F.date_format(col_of(ts), pattern)


def row_key_build(movieid: Column | str, reviewid: Column | str, reverse: bool = False) -> Column:
    """Key of the review table: ``movieid-reviewid``; ``reverse`` spreads keys by reversing the movie id."""
    m = col_of(movieid)
    if reverse:
        m = F.reverse(m)
    return F.concat(m, F.lit("-"), col_of(reviewid))


def row_key_movieid(row_key: Column | str, reverse: bool = False) -> Column:
    """Movie id of a review key: the text before the first '-', or the whole key without one."""
    m = F.substring_index(col_of(row_key), "-", 1)
    return F.reverse(m) if reverse else m


def topic_partition_key(topic: Column | str, partition: Column | str) -> Column:
    """``topic-partition`` as stored in the offset ledger."""
    return F.concat_ws("-", col_of(topic), col_of(partition).cast("string"))


def split_topic_partition(key: Column | str) -> tuple[Column, Column]:
    """Topic and partition of a ledger key, split at the last '-' (topics contain hyphens).

    Both are NULL when the text after the last '-' is not all digits.
    """
    k = col_of(key)
    ok = k.rlike(r"^.*-[0-9]+$")
    topic = F.when(ok, F.regexp_extract(k, r"^(.*)-([0-9]+)$", 1))
    partition = F.when(ok, F.regexp_extract(k, r"^(.*)-([0-9]+)$", 2).try_cast("int"))
    return topic, partition


def trim_control(text: Column | str) -> Column:
    """Trim every character from U+0000 to U+0020 at both ends (Spark's trim keeps newlines)."""
    return F.regexp_replace(col_of(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def digit_run(text: Column | str, min_len: int = 5) -> Column:
    """First run of at least ``min_len`` ASCII digits, NULL when there is none."""
    return F.regexp_substr(col_of(text), F.lit(f"[0-9]{{{min_len},}}"))


def fill_null_defaults(df: DataFrame, columns: list[str], default: int = -1) -> DataFrame:
    """Opt-in replacement of NULL integer columns by a default value."""
    return df.select(*[F.coalesce(F.col(c), F.lit(default).cast(df.schema[c].dataType)).alias(c)
                       if c in columns else F.col(c) for c in df.columns])
