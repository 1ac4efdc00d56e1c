"""Recommendations from made-up ratings."""

import random
from collections import defaultdict

import numpy as np

from marquee.operators import recommend as rec
from marquee.operators.numbering import numbered

SCHEMA = "user_name string, movieid string, comment_rate string"


def made_up_comments(users=120, films=40, seed=4):
    """Two kinds of users and films; users like films of their own kind."""
    draw = random.Random(seed)
    rows = []
    for u in range(users):
        for f in draw.sample(range(films), 18):
            n = (5 if u % 2 == f % 2 else 1) + draw.choice((0, 0, 1)) * (-1 if u % 2 == f % 2 else 1)
            rows.append((f"user{u}", f"{f:07d}", f"star{n}0"))
    return rows


def test_recommendations_follow_taste_and_skip_known_films(spark):
    rows = made_up_comments() + [("user0", "0000002", None), (None, "0000001", "star50"), ("user1", None, "star50"),
                                 ("silent", "0000001", None), ("user0", "9999999", "star60")]
    found, report = rec.recommend(spark.createDataFrame(rows, SCHEMA))
    known, got = defaultdict(set), defaultdict(dict)
    for user, film, _ in rows:
        known[user].add(film)
    for r in found.collect():
        got[r.user_name][r["rank"]] = (r.movieid, r.predicted)
    assert set(got) == {f"user{u}" for u in range(120)}
    own = 0
    for user, films in got.items():
        assert sorted(films) == list(range(1, 11)) and len({f for f, _ in films.values()}) == 10
        assert not known[user] & {f for f, _ in films.values()}
        stars = [films[r][1] for r in sorted(films)]
        assert stars == sorted(stars, reverse=True)
        own += int(films[1][0]) % 2 == int(user[4:]) % 2
    assert own >= 114
    best = min(report.collect(), key=lambda r: r.rmse)
    assert best.held_out > 100 and best.rmse < 0.6 * best.mean_rmse


def test_random_ratings_are_no_worse_than_the_mean(spark):
    draw = random.Random(8)
    rows = [(f"u{draw.randrange(1500)}", f"{draw.randrange(200)}", f"star{draw.randrange(1, 6)}0") for _ in range(6000)]
    ratings, _, _ = rec.with_numbers(spark.createDataFrame(rows, SCHEMA))
    errors = rec.held_out_errors(ratings, (0.1, 1.0))
    assert min(e[1] for e in errors.values()) <= 1.05 * errors[1.0][2]


def test_blocks_of_films_give_the_same_result(spark):
    ratings, _, _ = rec.with_numbers(spark.createDataFrame(made_up_comments(20, 30), SCHEMA))
    model = rec.fit_ratings(ratings, 0.5)
    seen = ratings.where("user < 10").groupBy("user").agg({"item": "collect_list"}).toDF("user", "items")
    rows = [sorted(map(tuple, rec.best_films(model, seen, 5, block_films=n).select("user", "rank", "item").collect()))
            for n in (1000, 7)]
    assert rows[0] == rows[1]
    known = {r.user: set(r["items"]) for r in seen.collect()}
    users = {r.user: r for r in model.users.collect()}
    films = {r["item"]: r for r in model.films.collect()}
    for user, u in users.items():
        scores = {i: u.base + f.base + float(np.dot(u.traits, f.traits)) for i, f in films.items() if i not in known.get(user, ())}
        assert [i for _, r, i in rows[0] if _ == user] == sorted(scores, key=lambda i: -scores[i])[:5]


def test_few_or_no_ratings(spark):
    assert rec.recommend(spark.createDataFrame([], SCHEMA))[0].count() == 0
    one = rec.recommend(spark.createDataFrame([("a", "1", "star50"), ("b", "2", "star10")], SCHEMA))[0]
    assert {(r.user_name, r["rank"], r.movieid) for r in one.collect()} == {("a", 1, "2"), ("b", 1, "1")}


def test_numbers_follow_the_order(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 AS v").repartition(13)
    assert all(r.v == r.number for r in numbered(rows, "v").collect())
