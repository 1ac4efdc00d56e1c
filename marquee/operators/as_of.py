"""The version of a record that was in force at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(moments: DataFrame, versions: DataFrame, key: str, at: str, order: list[str], span: str = "1 hour") -> DataFrame:
    """Add to each row of ``moments`` the struct ``version``: the latest of ``versions`` with the same key.

    A version counts from its time ``at`` on, also for a moment at that very time;
    ``order`` decides among versions of one time.  ``version`` holds all columns of
    ``versions`` and is null where there is none.  A null key matches nothing.

    Both sides are sorted together within spans of time instead of joined by range.
    Each span starts with the last version of those before it, so a key with very
    many rows is worked on by many tasks.
    """
    bucket = F.window(at, span)["start"].alias("_span")
    versions = versions.where(F.col(key).isNotNull())
    latest = F.struct(at, *order)
    kept = versions.select(F.col(key).alias("_key"), bucket, latest.alias("_order"), F.struct(*versions.columns).alias("version"))
    asked = moments.select(F.col(key).alias("_key"), bucket, F.col(at).alias("_at"), F.struct(*moments.columns).alias("_moment"))

    last = (kept.groupBy("_key", "_span").agg(F.max_by("version", "_order").alias("version"))
            .unionByName(asked.select("_key", "_span").distinct(), allowMissingColumns=True)
            .groupBy("_key", "_span").agg(F.first("version", ignorenulls=True).alias("version")))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)  # one row per span
    opening = (last.withColumn("version", F.last("version", ignorenulls=True).over(earlier)).where("version is not null")
               .select("_key", "_span", "version"))

    rows = (opening.withColumn("_kind", F.lit(0))
            .unionByName(kept.select("_key", "_span", "version", F.lit(1).alias("_kind"), F.col(f"_order.{at}").alias("_at"), "_order"),
                         allowMissingColumns=True)
            .unionByName(asked.withColumn("_kind", F.lit(2)), allowMissingColumns=True))
    so_far = (Window.partitionBy("_key", "_span").orderBy(F.asc_nulls_first("_at"), "_kind", "_order")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("_kind = 2")
            .select("_moment.*", "version"))
