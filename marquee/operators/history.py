"""Versions of a movie's figures over time, which the replicated table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURES = ("site_rate", "rate_num", "viewed_num", "want_to_view_num")


def rating_history(changes: DataFrame, block_offsets: int = 100_000) -> DataFrame:
    """One row per id and run of changes with equal figures.

    ``changes`` has one row per change: ``id, movieid``, the figures,
    ``partition``, ``offset`` and ``timestamp``.  Its order is that of
    ``(offset, partition)``.

    A movie may have any number of changes, so no window holds all of them.
    Each covers a block of ``block_offsets`` offsets, and one summary row per
    block carries the last figures and the version number to the next.
    """
    rows = changes.select("id", "movieid", F.struct(*FIGURES).alias("figures"), F.struct("offset", "partition").alias("at"),
                          "timestamp", F.floor(F.col("offset") / block_offsets).alias("block"))
    in_block = Window.partitionBy("id", "block").orderBy("at")
    blocks = Window.partitionBy("id").orderBy("block")

    ends = (rows.groupBy("id", "block").agg(F.max_by("figures", "at").alias("last"))
            .select("id", "block", F.lag("last").over(blocks).alias("carried")))
    before = F.coalesce(F.lag("figures").over(in_block), "carried")
    marked = (rows.join(ends, ["id", "block"]).withColumn("before", before)
              .withColumn("opens", (F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("figures"))).cast("int")))

    opened = marked.groupBy("id", "block").agg(F.sum("opens").alias("opened"))
    numbers = opened.select("id", "block", (F.sum("opened").over(blocks) - F.col("opened")).alias("earlier"),
                            F.sum("opened").over(Window.partitionBy("id")).alias("versions"))
    return (marked.join(numbers, ["id", "block"])
            .withColumn("version", F.col("earlier") + F.sum("opens").over(in_block))
            .groupBy("id", "version", "versions")
            .agg(F.min_by(F.struct("movieid", "figures", "at", "timestamp"), "at").alias("first"),
                 F.count(F.lit(1)).alias("changes"))
            .select("id", F.col("version").cast("int").alias("version"), "first.movieid", "first.figures.*",
                    F.col("first.at.offset").alias("from_offset"), F.col("first.timestamp").alias("changed_at"),
                    "changes", (F.col("version") == F.col("versions")).alias("is_current")))
