"""Pause-time samples in JVM GC logs.

A sample is ``user=A sys=B, real=C`` with each value digits, a point and
digits.  Every non-overlapping match in a line counts, left to right; a
sample is slow when any of the three times is above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = r"user=([0-9]+\.[0-9]+) sys=([0-9]+\.[0-9]+), real=([0-9]+\.[0-9]+)"
SLOW_SECONDS = 0.5


def gc_samples(lines: DataFrame, threshold: float = SLOW_SECONDS) -> DataFrame:
    """``path, line, match_no, user, sys, real, slow`` for every sample of every line."""
    matches = lines.select("path", "line",
                           F.posexplode(F.regexp_extract_all("text", F.lit(SAMPLE), 0)).alias("i", "m"))
    times = [F.regexp_extract("m", SAMPLE, g).cast("double") for g in (1, 2, 3)]
    out = matches.select("path", "line", (F.col("i") + 1).cast("int").alias("match_no"),
                         times[0].alias("user"), times[1].alias("sys"), times[2].alias("real"))
    return out.withColumn("slow", F.greatest("user", "sys", "real") > F.lit(threshold))


def slow_pause_summary(samples: DataFrame) -> DataFrame:
    """Per file: samples, slow samples, worst real time, first slow line and slow share."""
    return (samples.groupBy("path")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count_if("slow").alias("slow_samples"),
                 F.max("real").alias("max_real"),
                 F.min(F.when(F.col("slow"), F.col("line"))).alias("first_slow_line"))
            .withColumn("slow_share", F.col("slow_samples") / F.col("samples")))
