"""How strongly the related-title links of a catalogue lead to each film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

FOLLOW = 0.85  # chance to follow a link instead of picking any film


def film_links(related: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` between different films."""
    return (related.select(F.col("movieid").alias("source"), F.col("related_movieid").alias("target"))
            .where("source != target").distinct())


def link_scores(movies: DataFrame, links: DataFrame, tolerance: float = 5e-5, steps_at_once: int = 5) -> DataFrame:
    """Score films by the links that lead to them, also through other films; the mean score is 1.

    ``movies`` has the catalogue's ``movieid``s, ``links`` the result of
    :func:`film_links`.  A score is what a film has of its own plus what linking
    films pass on: 85 % of their scores, shared among their links.  Films without
    links pass theirs on to all films alike, which raises every score by the same
    factor.  So they are left out of the sums, and the mean is set to 1 at the end.

    Each step passes on only what the step before brought.  It ends when that adds
    less than ``tolerance`` of every score; as each step brings at most 85 % of the
    last in total, what is still missing then is about six times as much.
    """
    outward = links.groupBy(F.col("source").alias("movieid")).agg(F.count("*").alias("links_out"))
    inward = links.groupBy(F.col("target").alias("movieid")).agg(F.count("*").alias("links_in"))
    films = stored(movies.select("movieid").where("movieid is not null").distinct().withColumn("in_catalogue", F.lit(True))
                   .join(outward, "movieid", "full").join(inward, "movieid", "full")
                   .fillna({"in_catalogue": False, "links_in": 0, "links_out": 0}), "linked_films")
    # A film also has a way to itself, on which its score so far is carried along.
    ways = stored(links.join(outward.withColumnRenamed("movieid", "source"), "source")
                  .select("source", "target", (FOLLOW / F.col("links_out")).alias("share"))
                  .union(films.select("movieid", "movieid", F.lit(None).cast("double"))), "link_ways")
    state = films.select(F.col("movieid").alias("source"), F.lit(1.0).alias("score"), F.lit(1.0).alias("new"))
    while True:
        for _ in range(steps_at_once):
            passed = F.coalesce(F.col("new") * F.col("share"), F.lit(0.0))
            state = (state.join(ways, "source").groupBy("target")
                     .agg(F.sum(F.when(F.col("share").isNull(), F.col("score")).otherwise(passed)).alias("score"),
                          F.sum(passed).alias("new")).withColumnRenamed("target", "source"))
        state = stored(state, "link_scores")
        mean, most = state.agg(F.avg("score"), F.max(F.col("new") / F.col("score"))).first()
        if most is None or most <= tolerance:
            break
    return (films.join(state.withColumnRenamed("source", "movieid"), "movieid")
            .select("movieid", "in_catalogue", "links_in", "links_out", (F.col("score") / F.lit(mean)).alias("score")))
