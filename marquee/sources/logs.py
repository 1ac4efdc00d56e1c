"""Plain-text log files read with their paths and 1-based line numbers.

Large files are split across tasks, so a line's number is computed without
reading a file in one task: each split counts its lines, a per-file prefix
sum over split start positions gives each split's first line, and a line's
place within its split comes from ``monotonically_increasing_id``, which
increases with read order inside a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, line, text`` for every line of the given files or folders.

    Lines are split on ``\\n`` only, so a trailing carriage return stays in
    the text.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("seq"),
                   F.col("value").alias("text")))
    splits = (raw.groupBy("path", "block")
              .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")))
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    return (raw.join(splits, ["path", "block"])
            .select("path", (F.col("before") + F.col("seq") - F.col("first_seq") + 1).alias("line"),
                    "text"))
