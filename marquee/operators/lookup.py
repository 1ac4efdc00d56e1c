"""Stored reviews laid out for fetching single ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_review_lookup(reviews: DataFrame, path: str) -> None:
    """Write ``row_key, content`` in key order, with a Bloom filter of the keys of every row group.

    The filter tells that a key is not in a row group, so a page that asks for a
    missing review reads no review texts.
    """
    (reviews.select("row_key", "content").repartitionByRange("row_key").sortWithinPartitions("row_key")
     .write.option("parquet.bloom.filter.enabled#row_key", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .parquet(path))


def find_review(spark: SparkSession, path: str, row_key: str) -> DataFrame:
    """The stored review with exactly this key, or no row; the key is compared in the scan."""
    return spark.read.parquet(path).where(F.col("row_key") == row_key)


def find_reviews(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``row_key, found, content`` for each distinct ``row_key`` of ``keys``.

    The stored keys alone decide which reviews exist; texts are read for those only.
    """
    stored = spark.read.parquet(path)
    asked = keys.select("row_key").where("row_key is not null").distinct()
    known = asked.join(stored.select("row_key"), "row_key", "left_semi")
    found = stored.join(known, "row_key").select("row_key", F.lit(True).alias("found"), "content")
    missing = asked.join(stored.select("row_key"), "row_key", "left_anti")
    return found.unionByName(missing.select("row_key", F.lit(False).alias("found"), F.lit(None).cast("string").alias("content")))
