"""Finished review files followed as a stream.

The crawler writes one file per movie (``<folder>/<movieid>.txt``); each
file holds review records ended by the record separator.  A file is read
once it appears, so writers must move finished files into the folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SEPARATOR = "---==---"
# The last path segment naming a movie: "<digits>.txt" or "movieid=<digits>".
MOVIE_SEGMENT = r"^(?:.*/)?(?:movieid=)?([0-9]{5,})(?:\.txt)?(?:/|\z)"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside the block, folders are listed by a few tasks per core.

    By default Spark starts a task for every folder, up to 10,000.  With one
    small folder per movie, starting them takes most of the time.  A stream
    lists its folder whenever it looks for new files, so run it inside the block.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def review_file_stream(spark: SparkSession, folder: str, separator: str = RECORD_SEPARATOR,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, movieid, record`` for each record of each new file in ``folder``.

    The movie id is the path segment that names it: ``<movieid>.txt`` as
    the crawler writes, or a ``movieid=<movieid>`` folder.
    """
    reader = spark.readStream.option("lineSep", separator)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        return _records(reader.text(folder))


def read_review_files(spark: SparkSession, folder: str, separator: str = RECORD_SEPARATOR) -> DataFrame:
    """The same records as :func:`review_file_stream`, read once as a batch."""
    with few_listing_tasks(spark):
        return _records(spark.read.option("lineSep", separator).text(folder))


def write_review_files(records: DataFrame, folder: str, separator: str = RECORD_SEPARATOR) -> None:
    """Write ``movieid, record`` rows as text files, one folder per movie, records ended by ``separator``.

    A movie's records are brought together first, so that it has one file and
    not one from every task.  Spark splits a movie too large for one task, which
    is then still written in parallel.
    """
    (records.select("movieid", "record").hint("rebalance", "movieid")
     .write.mode("overwrite").partitionBy("movieid").option("lineSep", separator).text(folder))


def _records(lines: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return (lines.select(path.alias("path"),
                         F.nullif(F.regexp_extract(path, MOVIE_SEGMENT, 1), F.lit("")).alias("movieid"),
                         F.col("value").alias("record"))
            .where(F.length(F.regexp_replace("record", r"[\x00-\x20]", "")) > 0))
