"""Parsing the review feed into reviews.

A feed message holds one or more pieces, each ended by the record
separator.  A piece is a shipper header, the source path
``<path marker><movieid>.txt``, two control bytes, the review URL
``<url prefix><reviewid>/``, the field separator ``:::`` and the text::

    <header>/srv/crawl/reviews/1291559.txt<2 bytes>https://<host>/review/16456/:::<text>

Pieces of at most 90 characters (header included) are junk and dropped.
A kept piece missing a part is rejected with a reason instead of failing
the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import digit_run, row_key_build, trim_control, utf8_text


@dataclass(frozen=True)
class FeedFormat:
    """Markers of the review feed; all are parameters of the parser."""
    separator: str = "---==---"
    path_marker: str = "/srv/crawl/reviews/"
    url_prefix: str = "https://films.example.net/review/"
    field_separator: str = ":::"
    min_piece_chars: int = 90
    min_movieid_digits: int = 5


DEFAULT_FORMAT = FeedFormat()
PIECE_REASONS = ("no_marker", "no_url", "no_separator", "no_movieid")


def feed_records(messages: DataFrame) -> DataFrame:
    """Distinct ``(partition, offset)`` records with the value as text; NULL and empty values dropped."""
    return (messages.dropDuplicates(["partition", "offset"])
            .select("topic", "partition", "offset", "timestamp", utf8_text("value").alias("value_text"))
            .where(F.col("value_text").isNotNull() & (F.length("value_text") > 0)))


def split_pieces(records: DataFrame, fmt: FeedFormat = DEFAULT_FORMAT) -> DataFrame:
    """Pieces longer than the junk threshold: ``partition, offset, timestamp, pos, piece, length``."""
    sep = "".join("\\" + ch if not ch.isalnum() else ch for ch in fmt.separator)
    pieces = records.select("topic", "partition", "offset", "timestamp",
                            F.posexplode(F.split("value_text", sep, -1)).alias("pos", "piece"))
    return (pieces.withColumn("length", F.length("piece"))
            .where(F.col("length") > fmt.min_piece_chars))


def file_reviews(files: DataFrame, fmt: FeedFormat = DEFAULT_FORMAT) -> DataFrame:
    """Reviews in the crawler's files (``path, content``): ``row_key, movieid, reviewid, content, path``.

    The file name holds the movie id.  Records without a review URL, field
    separator or text are skipped.  Of a repeated review the last record of
    the highest path is taken.
    """
    sep = "".join("\\" + ch if not ch.isalnum() else ch for ch in fmt.separator)
    name = F.substring_index("path", "/", -1)
    records = (files.select("path", digit_run(name, fmt.min_movieid_digits).alias("movieid"),
                            F.posexplode(F.split("content", sep, -1)).alias("pos", "record"))
               .where(F.col("movieid").isNotNull()))
    # A record has no shipper header; with one, it is a piece of the feed.
    piece = F.concat(F.lit(fmt.path_marker), "movieid", F.lit(" "), "record")
    found = (accepted(extract_fields(records.select("path", "pos", piece.alias("piece")), fmt))
             .where(F.length("content") > 0))
    last = F.max_by(F.struct("movieid", "reviewid", "content", "path"), F.struct("path", "pos"))
    return found.groupBy("row_key").agg(last.alias("r")).select("row_key", "r.*")


def extract_fields(pieces: DataFrame, fmt: FeedFormat = DEFAULT_FORMAT) -> DataFrame:
    """Adds ``movieid, reviewid, content, row_key, reason`` to each piece (fields NULL when rejected)."""
    p = F.col("piece")
    at_path = F.instr(p, fmt.path_marker)
    at_url = F.instr(p, fmt.url_prefix)
    after_path = at_path + len(fmt.path_marker)
    id_start = at_url + len(fmt.url_prefix)
    rel_sep = F.instr(F.substring(p, id_start, 2 ** 31 - 1), fmt.field_separator)
    at_sep = F.when((at_url > 0) & (rel_sep > 0), rel_sep + id_start - 1).otherwise(F.lit(0))
    between = F.when((at_path > 0) & (at_url > after_path), F.substring(p, after_path, at_url - after_path))
    movieid = F.regexp_substr(between, F.lit(f"[0-9]{{{fmt.min_movieid_digits},}}"))
    reviewid = F.substring(p, id_start, F.greatest(at_sep - id_start - 1, F.lit(0)))
    content = trim_control(F.substring(p, at_sep + len(fmt.field_separator), 2 ** 31 - 1))
    reason = (F.when(at_path == 0, F.lit("no_marker"))
              .when(at_url == 0, F.lit("no_url"))
              .when(at_sep == 0, F.lit("no_separator"))
              .when(movieid.isNull(), F.lit("no_movieid")))
    df = pieces.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    df = df.select("*", F.when(ok, movieid).alias("movieid"), F.when(ok, reviewid).alias("reviewid"),
                   F.when(ok, content).alias("content"))
    return df.withColumn("row_key", F.when(ok, row_key_build("movieid", "reviewid")))


def parse_feed(messages: DataFrame, fmt: FeedFormat = DEFAULT_FORMAT) -> DataFrame:
    """Every kept piece of every distinct record, with its fields or its reject reason."""
    return extract_fields(split_pieces(feed_records(messages), fmt), fmt)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def latest_reviews(pieces: DataFrame) -> DataFrame:
    """One row per ``row_key``: the version last in ``(partition, offset, pos)`` order."""
    win = F.max_by(F.struct("movieid", "reviewid", "content"), F.struct("partition", "offset", "pos"))
    return (pieces.groupBy("row_key").agg(win.alias("w"))
            .select("row_key", "w.movieid", "w.reviewid", "w.content"))


def window_counts(pieces: DataFrame, length: str = "18 seconds") -> DataFrame:
    """Accepted pieces per movie in tumbling windows of record time (aligned to the epoch)."""
    return (pieces.groupBy(F.window("timestamp", length).alias("w"), "movieid")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .select("movieid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reviews"))


def window_stat_rows(counts: DataFrame, clock=None) -> DataFrame:
    """Statistics rows (type MEDM) for window counts; the id is movie id + window end in UTC."""
    end_utc = F.convert_timezone(None, F.lit("UTC"), F.col("window_end"))
    start_utc = F.convert_timezone(None, F.lit("UTC"), F.col("window_start"))
    stamp = F.convert_timezone(None, F.lit("UTC"), clock if clock is not None else F.current_timestamp())
    return counts.select(
        F.concat("movieid", F.date_format(end_utc, "yyyy-MM-dd HH:mm:ss")).alias("id"),
        start_utc.alias("startTime"), end_utc.alias("endTime"),
        F.col("reviews").cast("bigint").alias("recordCount"), F.lit("MEDM").alias("recordType"),
        F.col("movieid").alias("batchRecordId"), stamp.alias("createdTime"),
        F.lit(None).cast("timestamp_ntz").alias("updatedTime"))


def repeated_keys(pieces: DataFrame) -> DataFrame:
    """Reviews received more than once: versions, distinct texts, first and last record time."""
    return (pieces.groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("content").alias("distinct_contents"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("versions") > 1))
