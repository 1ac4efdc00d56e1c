"""marquee: Spark jobs for a movie catalogue and review service.

The package replicates catalogue change streams into typed keyed tables,
ingests the crawled review feed into a key-value review table with windowed
and per-run statistics, ranks each movie's keywords by TF-IDF over reviews and
short comments, and scans JVM GC logs for slow pauses.

Every operator is a ``DataFrame -> DataFrame`` function so the same code serves
batch reads and Structured Streaming micro-batches.  Jobs that take
``(spark, data_dir)`` live in :mod:`marquee.plans`.
"""

__all__ = ["session"]
