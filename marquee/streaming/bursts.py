"""Bursts of reviews per film, found while the feed comes in.

A burst is a session window: it grows as long as the next review follows within
the gap.  Bursts that no late review can change any more are appended to the
output; open ones wait in the stream's state, from which they can be read too.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reviews as rv

BURSTS = "movieid string, first_at timestamp, last_at timestamp, reviews long"


def burst_stream(parsed_stream: DataFrame, gap: str = "10 minutes", delay: str = "6 hours") -> DataFrame:
    """Closed bursts of a parsed review stream (emit in append mode).

    A burst is closed once the feed is ``delay`` beyond its end.  Reviews that come
    later than that are dropped, and so are records that were sent again.
    """
    reviews = (rv.accepted(parsed_stream).select("partition", "offset", "pos", "movieid", "timestamp")
               .withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["partition", "offset", "pos"]))
    return (reviews.groupBy("movieid", F.session_window("timestamp", gap))
            .agg(F.count("*").alias("reviews"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
            .select("movieid", "first_at", "last_at", "reviews"))


def open_bursts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Bursts that the stream with this checkpoint has not closed yet; none before its first batch."""
    try:
        state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], BURSTS)
    return state.select("value.movieid", F.col("value.min").alias("first_at"), F.col("value.max").alias("last_at"),
                        F.col("value.count").alias("reviews"))


def find_bursts(spark: SparkSession, parsed_stream: DataFrame, root: str, gap: str = "10 minutes",
                delay: str = "6 hours") -> DataFrame:
    """Read what is new in the stream and return all bursts so far, closed and open.

    ``root`` keeps the closed bursts and the checkpoint; a later run with the same
    ``root`` goes on with the open ones.
    """
    query = (burst_stream(parsed_stream, gap, delay).writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/closed").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(BURSTS).parquet(f"{root}/closed").unionByName(open_bursts(spark, f"{root}/checkpoint"))
