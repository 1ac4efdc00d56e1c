"""Film recommendations learned from star ratings.

A rating is explained by the mean of all, by how the film and the user differ
from it, and by hidden traits of both, which alternating least squares finds in
what is left.  Films and users with few ratings stay close to the mean.  How far
the traits may be trusted is decided on ratings that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.catalogue import stars
from marquee.operators.numbering import numbered
from marquee.session import stored

FILM_PRIOR, USER_PRIOR = 10, 5  # ratings at the mean that every film and user starts with
TOP = "user int, item int, predicted double"


def star_ratings(comments: DataFrame) -> DataFrame:
    """Mean stars, 1 to 5, of each user for each film with a valid rating: ``user_name, movieid, stars``."""
    return (comments.where("user_name is not null and movieid is not null")
            .select("user_name", "movieid", stars("comment_rate").alias("stars")).where("stars between 1 and 5")
            .groupBy("user_name", "movieid").agg(F.avg("stars").alias("stars")))


@dataclass
class RatingModel:
    """Predicts stars as ``mean + user base + film base + product of traits``."""

    mean: float
    users: DataFrame  # user, base, traits
    films: DataFrame  # item, base, traits

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted``; unknown users and films count as average ones."""
        u = self.users.select("user", F.col("base").alias("_ub"), F.col("traits").alias("_ut"))
        i = self.films.select("item", F.col("base").alias("_ib"), F.col("traits").alias("_it"))
        product = F.aggregate(F.zip_with("_ut", "_it", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
        return (pairs.join(u, "user", "left").join(i, "item", "left")
                .withColumn("predicted", F.lit(self.mean) + F.coalesce("_ub", F.lit(0.0)) + F.coalesce("_ib", F.lit(0.0))
                            + F.coalesce(product, F.lit(0.0))).drop("_ub", "_ib", "_ut", "_it"))


def fit_ratings(ratings: DataFrame, caution: float, traits: int = 8, steps: int = 8, seed: int = 1) -> RatingModel:
    """Learn from ``user, item, stars``, where users and items are integers; more ``caution`` means weaker traits."""
    mean = ratings.agg(F.avg("stars")).first()[0]
    films = ratings.groupBy("item").agg((F.sum(F.col("stars") - mean) / (F.count("*") + FILM_PRIOR)).alias("base"))
    left = ratings.join(films, "item").withColumn("left", F.col("stars") - mean - F.col("base")).drop("base")
    users = left.groupBy("user").agg((F.sum("left") / (F.count("*") + USER_PRIOR)).alias("base"))
    rest = left.join(users, "user").select("user", "item", (F.col("left") - F.col("base")).cast("float").alias("rest"))
    als = ALS(rank=traits, maxIter=steps, regParam=caution, userCol="user", itemCol="item", ratingCol="rest", seed=seed)
    model = als.fit(rest)
    return RatingModel(
        float(mean),
        stored(users.join(model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("traits")), "user"), "users"),
        stored(films.join(model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits")), "item"), "films"))


def held_out_errors(ratings: DataFrame, cautions: Iterable[float]) -> dict[float, tuple[int, float, float]]:
    """Learn without a tenth of the ratings; per caution, their number and the root mean squared errors on them.

    The first error is the model's, the second that of always predicting the mean of the others.
    """
    tenth = F.pmod(F.xxhash64("user", "item"), F.lit(10)) == 0
    known, unseen = ratings.where(~tenth), ratings.where(tenth)
    if known.isEmpty() or unseen.isEmpty():
        return {}
    errors = {}
    for caution in cautions:
        model = fit_ratings(known, caution)
        error = lambda by: F.sqrt(F.avg((F.col("stars") - by) ** 2))
        errors[caution] = tuple(model.predict(unseen).agg(F.count("*"), error(F.col("predicted")), error(F.lit(model.mean))).first())
    return errors


def best_films(model: RatingModel, seen: DataFrame, k: int, block_films: int = 100_000) -> DataFrame:
    """The ``k`` films with the highest predicted stars for every user, without those in ``seen`` (``user, items``).

    All users are compared with a block of films at a time; equal predictions go to the lower film number.
    """
    users = model.users.join(seen, "user", "left")

    def block(first: int) -> DataFrame:
        films = (model.films.where(F.col("item").between(first, first + block_films - 1)).orderBy("item")
                 .collect())  # block_films at most
        numbers = np.array([f["item"] for f in films], np.int64)
        base = np.array([f["base"] for f in films]) + model.mean
        traits = np.array([f["traits"] for f in films], float)

        def rank(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            size = max(1, (1 << 22) // len(numbers))
            for batch in batches:
                for at in range(0, len(batch), size):
                    part = batch.iloc[at:at + size]
                    scores = np.stack(part["traits"].to_numpy()) @ traits.T + base + part["base"].to_numpy()[:, None]
                    rows = []
                    for user, items, row in zip(part["user"], part["items"], scores):
                        if items is not None:
                            known = np.intersect1d(items, numbers)
                            row[np.searchsorted(numbers, known)] = -np.inf
                        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                        found = np.flatnonzero((row >= least) & (row > -np.inf))
                        found = found[np.argsort(-row[found], kind="stable")[:k]]
                        rows.append(pd.DataFrame({"user": user, "item": numbers[found], "predicted": row[found]}))
                    yield pd.concat(rows)

        return users.mapInPandas(rank, TOP)

    last = model.films.agg(F.max("item")).first()[0]
    best = Window.partitionBy("user").orderBy(F.desc("predicted"), "item")
    return (reduce(DataFrame.union, [block(first) for first in range(0, last + 1, block_films)])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def with_numbers(comments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings as ``user, item, stars``, and the numbers of all users and films that have one."""
    ratings = stored(star_ratings(comments), "ratings")
    users = stored(numbered(ratings.select("user_name").distinct(), "user_name", name="user")
                   .withColumn("user", F.col("user").cast("int")), "user_numbers")
    films = stored(numbered(ratings.select("movieid").distinct(), "movieid", name="item")
                   .withColumn("item", F.col("item").cast("int")), "film_numbers")
    return stored(ratings.join(users, "user_name").join(films, "movieid").select("user", "item", "stars"), "numbers"), users, films


def recommend(comments: DataFrame, k: int = 10, cautions: tuple[float, ...] = (0.1, 1.0)) -> tuple[DataFrame, DataFrame]:
    """Recommend ``k`` films to every user with a rating; returns ``user_name, rank, movieid, predicted`` and a report.

    A user gets rated films only, and none that they commented on, rated or not.
    The report has a row for each ``caution`` that was tried: ``held_out`` ratings,
    the model's error ``rmse`` on them, and ``mean_rmse``, that of the plain mean.
    The caution with the least error is used.
    """
    spark = comments.sparkSession
    ratings, users, films = with_numbers(comments)
    errors = held_out_errors(ratings, cautions)
    report = spark.createDataFrame([(c, *e) for c, e in errors.items()],
                                   "caution double, held_out long, rmse double, mean_rmse double")
    if ratings.isEmpty():
        return spark.createDataFrame([], "user_name string, rank int, movieid string, predicted double"), report
    model = fit_ratings(ratings, min(errors, key=lambda c: errors[c][1]) if errors else max(cautions))
    seen = (comments.select("user_name", "movieid").distinct().join(users, "user_name").join(films, "movieid")
            .groupBy("user").agg(F.collect_list("item").alias("items")))
    found = best_films(model, seen, k).join(users, "user").join(films, "item")
    return found.select("user_name", "rank", "movieid", "predicted"), report
