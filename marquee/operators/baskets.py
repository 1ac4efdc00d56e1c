"""Films that the same users comment on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


def watched_together(comments: DataFrame, share: float = 1 / 400, least_users: int = 2, largest: int = 3) -> DataFrame:
    """Rules ``antecedent, consequent, users, confidence, lift`` from frequent sets of 2 to ``largest`` films.

    A set is frequent if at least ``share`` of all users, and ``least_users``,
    have commented on every film in it.  Sets grow by one film at a time, and only
    frequent ones grow.  An account that comments on everything adds no more than
    its sets of frequent films, of which there are few: each needs its share of users.
    """
    films = stored(comments.where("user_name is not null and movieid is not null").select("user_name", "movieid").distinct(), "baskets")
    everyone = films.select("user_name").distinct().count()
    least = max(least_users, math.ceil(round(everyone * share, 9)))

    def frequent(sets: DataFrame) -> DataFrame:
        return stored(sets.groupBy("films").agg(F.count("*").alias("users")).where(F.col("users") >= least), "frequent_sets")

    held = films.select("user_name", F.array("movieid").alias("films"))
    levels = [frequent(held)]
    single = films.join(levels[0].select(F.col("films")[0].alias("movieid")), "movieid", "left_semi")
    single = stored(single, "frequent_films")
    for _ in range(largest - 1):
        known = levels[-1].select("films")
        last = F.element_at("films", -1)
        held = (held.join(known, "films", "left_semi").join(single, "user_name").where(F.col("movieid") > last)
                .withColumn("rest", F.array_append(F.slice("films", F.lit(2), F.size("films")), F.col("movieid")))
                .join(known.withColumnRenamed("films", "rest"), "rest", "left_semi")  # else the set cannot be frequent
                .select("user_name", F.array_append("films", F.col("movieid")).alias("films")))
        held = stored(held, "held_sets")
        levels.append(frequent(held))

    rules = None
    for sets, smaller in zip(levels[1:], levels):
        one = (sets.select("films", "users", F.explode("films").alias("consequent"))
               .withColumn("antecedent", F.array_remove("films", F.col("consequent")))
               .join(smaller.select(F.col("films").alias("antecedent"), F.col("users").alias("having")), "antecedent")
               .join(levels[0].select(F.col("films")[0].alias("consequent"), F.col("users").alias("knowing")), "consequent"))
        confidence = F.col("users") / F.col("having")
        one = one.select("antecedent", "consequent", "users", confidence.alias("confidence"),
                         (confidence / (F.col("knowing") / F.lit(everyone))).alias("lift"))
        rules = one if rules is None else rules.union(one)
    return rules
