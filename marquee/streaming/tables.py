"""The replicated tables as tables of the session catalog, which can be emptied for a replay.

A database holds the eight typed tables and ``stored_offsets``, which tells for
each topic-partition up to where its records have been applied.  Applying a log
reads on from there.  Emptying removes all rows but no definition, so the next
log is applied from its earliest offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import SPECS, column_ddl
from marquee.operators import cdc
from marquee.session import stored

OFFSETS = "stored_offsets"


class CatalogueTables:
    """The tables of one database; ``location`` is where a new database keeps them."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database, self.location = spark, database, location

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> None:
        """Create what is not there yet; existing tables keep their rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for spec in SPECS.values():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(spec.name)} ({column_ddl(spec)}) USING parquet")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(OFFSETS)} "
                       "(topic STRING, `partition` INT, until_offset BIGINT) USING parquet")

    def empty(self) -> None:
        """Remove all rows.

        The offsets go first: if this stops halfway, a replay still reads
        everything, and applying a record again changes nothing.
        """
        for table in (OFFSETS, *SPECS):
            self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def apply(self, records: DataFrame) -> None:
        """Apply the records of a change log that lie at or after the stored offsets, last write wins.

        Offsets are stored last, so records whose tables were not all written are read again.
        """
        offsets = self.spark.table(self.name(OFFSETS))
        new = (records.join(offsets, ["topic", "partition"], "left")
               .where(F.col("offset") >= F.coalesce("until_offset", F.col("offset"))).drop("until_offset"))
        latest = stored(cdc.latest_by_key(cdc.candidates(cdc.classify_changes(cdc.drop_tombstones(new)))), "latest_changes")
        ends = stored(new.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))
                      .unionByName(offsets).groupBy("topic", "partition").agg(F.max("until_offset").alias("until_offset")), "ends")
        from_start = offsets.isEmpty()  # then the log alone says what the tables hold
        for spec in SPECS.values():
            rows = cdc.typed_table(latest, spec)
            if not from_start:
                # A key stays in one partition, so its later records always replace the stored row.
                old = self.spark.table(self.name(spec.name)).join(rows.select(spec.key), spec.key, "left_anti")
                rows = stored(old.select(*spec.names).union(rows), spec.name)
            rows.write.insertInto(self.name(spec.name), overwrite=True)
        ends.write.insertInto(self.name(OFFSETS), overwrite=True)

    def counts(self) -> dict[str, int]:
        """Rows of each replicated table."""
        return {table: self.spark.table(self.name(table)).count() for table in SPECS}
