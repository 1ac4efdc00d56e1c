"""Films grouped by the terms of their texts, with k-means on weighted term vectors.

K-means gathers its centres on the driver in every step, so it runs on vectors
of bounded length in which terms share places.  Where that blurs distances, the
groups are then refined on all terms, with centres that stay in tables.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import numbered
from marquee.session import stored

# Terms beyond this many share places in the vectors, which bounds a centre to 64 KB.
PLACES = 1 << 13
# Refining ends when at most this share of the films changes topic, or after so many steps.
SETTLED = 0.01
MAX_STEPS = 15


def unit_vectors(scores: DataFrame) -> DataFrame:
    """``movieid, term, weight``: each film's scores, scaled so that their squares sum to 1."""
    lengths = scores.groupBy("movieid").agg(F.sqrt(F.sum(F.col("score") ** 2)).alias("length")).where("length > 0")
    return scores.join(lengths, "movieid").select("movieid", "term", (F.col("score") / F.col("length")).alias("weight"))


def _sparse(weights: DataFrame, terms: DataFrame, size: int) -> DataFrame:
    """One sparse vector of ``size`` places per film.

    Half of the terms count negatively, so that terms sharing a place cancel out
    on average instead of making all films alike.
    """
    sign = F.when(F.xxhash64("term") % 2 == 0, 1.0).otherwise(-1.0)
    vector = F.udf(lambda places: Vectors.sparse(size, [p["place"] for p in places], [p["weight"] for p in places]), VectorUDT())
    return (weights.join(terms.select("term", (F.col("place") % size).cast("int").alias("place"), sign.alias("sign")), "term")
            .groupBy("movieid", "place").agg(F.sum(F.col("weight") * F.col("sign")).alias("weight"))
            .groupBy("movieid").agg(F.sort_array(F.collect_list(F.struct("place", "weight"))).alias("places"))
            .select("movieid", F.xxhash64("places").alias("same"), vector("places").alias("features")))


def _refine(assigned: DataFrame, weights: DataFrame) -> DataFrame:
    """Move films to the topic with the nearest centre, over all terms, until few move."""
    for _ in range(MAX_STEPS):
        films = {r.topic: r["count"] for r in assigned.groupBy("topic").count().orderBy("topic").collect()}
        mean = [F.sum(F.when(F.col("topic") == t, F.col("weight")).otherwise(0.0)) / n for t, n in films.items()]
        centres = stored(weights.join(assigned, "movieid").groupBy("term").agg(*[m.alias(f"c{t}") for t, m in zip(films, mean)]),
                         "centres")
        lengths = centres.agg(*[F.sum(F.col(f"c{t}") ** 2) for t in films]).first()
        distances = F.array(*[F.lit(length) - 2 * F.sum(F.col("weight") * F.col(f"c{t}")) for t, length in zip(films, lengths)])
        nearest = (weights.join(centres, "term").groupBy("movieid").agg(distances.alias("distances"))
                   .select("movieid", F.element_at(F.array(*map(F.lit, films)), F.array_position(
                       "distances", F.array_min("distances")).cast("int")).alias("nearest")))
        moved = stored(assigned.join(nearest, "movieid"), "topics")
        share = moved.agg(F.avg((F.col("topic") != F.col("nearest")).cast("int"))).first()[0]
        assigned = moved.select("movieid", "same", F.col("nearest").alias("topic"))
        if share <= SETTLED:
            break
    return assigned


def _fill_empty(assigned: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """Give each empty topic the film that is farthest from its own centre, and all films equal to it."""
    distinct = assigned.select("same").distinct().count()
    used = {r.topic for r in assigned.select("topic").distinct().collect()}
    for topic in sorted(set(range(min(k, distinct))) - used):
        if len(used) >= min(k, distinct):
            break
        rows = weights.join(assigned, "movieid")
        films = assigned.groupBy("topic").agg(F.count("*").alias("films"))
        centres = (rows.groupBy("topic", "term").agg(F.sum("weight").alias("total")).join(films, "topic")
                   .select("topic", "term", (F.col("total") / F.col("films")).alias("centre")))
        length = centres.groupBy("topic").agg(F.sum(F.col("centre") ** 2).alias("length"))
        far = (rows.join(centres, ["topic", "term"]).groupBy("topic", "movieid", "same")
               .agg(F.sum(F.col("weight") * F.col("centre")).alias("dot")).join(length, "topic")
               .orderBy(F.desc(F.col("length") - 2 * F.col("dot")), "movieid").first())
        assigned = stored(assigned.withColumn("topic", F.when(F.col("same") == far.same, F.lit(topic)).otherwise(F.col("topic"))),
                          "topics")
        used.add(topic)
    return assigned


def group_films(scores: DataFrame, k: int = 20, n_terms: int = 10, seeds: tuple[int, ...] = (1, 2, 3),
                places: int = PLACES) -> DataFrame:
    """Divide films into ``k`` topics by their term ``score``s; returns ``movieid, topic, terms``.

    ``terms`` are the heaviest of the topic's centre, the mean of its films'
    vectors; equal ones are in term order.  K-means is started once per seed and
    the closest grouping is kept; with more than ``places`` terms, it is refined
    on all of them.  No topic is empty unless fewer than ``k``
    films differ.
    """
    weights = stored(unit_vectors(scores), "term_weights")
    terms = stored(numbered(weights.select("term").distinct(), "term", name="place"), "term_places")
    n_different = terms.count()
    vectors = stored(_sparse(weights, terms, min(places, max(1, n_different))), "film_vectors")
    if vectors.isEmpty():
        return scores.sparkSession.createDataFrame([], "movieid string, topic int, terms array<string>")
    different = vectors.select("same").distinct().count()
    if min(k, different) > 1:
        # Only the solver for single rows copes with a start that finds fewer centres than asked for.
        models = [KMeans(k=min(k, different), maxIter=50, tol=1e-6, seed=seed, solver="row").fit(vectors) for seed in seeds]
        best = min(models, key=lambda m: m.summary.trainingCost)
        assigned = best.transform(vectors).select("movieid", "same", F.col("prediction").alias("topic"))
        if n_different > places:
            assigned = _refine(stored(assigned, "topics"), weights)
    else:
        assigned = vectors.select("movieid", "same", F.lit(0).alias("topic"))
    assigned = _fill_empty(stored(assigned, "topics"), weights, k)
    heaviest = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    names = (weights.join(assigned, "movieid").groupBy("topic", "term").agg(F.sum("weight").alias("weight"))
             .withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= n_terms)
             .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t"))
             .select("topic", F.transform("t", lambda t: t["term"]).alias("terms")))
    return assigned.join(names, "topic").select("movieid", "topic", "terms")
