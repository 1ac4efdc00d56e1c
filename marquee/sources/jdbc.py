"""Relational tables read over JDBC in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None, view: str | None = None,
                    push_down_predicates: bool = True) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``.

    The bounds only decide the split points; rows outside them are still
    read by the first and last range.  With ``view`` the result is also
    registered for SQL.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("pushDownPredicate", "true" if push_down_predicates else "false"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    if view:
        df.createOrReplaceTempView(view)
    return df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a relational table with batched inserts."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size)).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
