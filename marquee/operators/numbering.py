"""Consecutive numbers for the rows of a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import stored


def numbered(df: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """Add the position of each row in the given order, from 0.

    Rows are sorted within ranges of the order; a range's first number is the
    count of all rows before it.
    """
    in_range = (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_row")
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.spark_partition_id().alias("_range"), in_range), "numbered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = rows.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_start") + F.col("_row")).alias(name)))
