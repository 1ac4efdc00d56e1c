"""Link scores, films watched together and ratings in force, against brute-force versions."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee.operators.as_of import in_force
from marquee.operators.baskets import watched_together
from marquee.operators.links import film_links, link_scores


def test_link_scores_solve_the_equations(spark):
    draw = random.Random(3)
    pairs = [(f"f{draw.randrange(60)}", f"f{min(draw.randrange(90), draw.randrange(90))}") for _ in range(260)]
    related = pairs + pairs[:20] + [("f1", "f1"), (None, "f2"), ("f2", None)]
    movies = sorted({a for a, _ in pairs}) + ["alone"]
    got = link_scores(spark.createDataFrame([(m,) for m in movies + [None]], "movieid string"),
                      film_links(spark.createDataFrame(related, "movieid string, related_movieid string"))).collect()
    links = {(a, b) for a, b in pairs if a != b}
    films = sorted(set(movies) | {b for _, b in links})
    at, n = {f: i for i, f in enumerate(films)}, len(films)
    out = {f: sum(a == f for a, _ in links) for f in films}
    m = np.zeros((n, n))
    for a, b in links:
        m[at[b], at[a]] = 1 / out[a]
    for f in films:
        if not out[f]:
            m[:, at[f]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15))
    assert sorted(r.movieid for r in got) == films
    for r in got:
        assert r.score == pytest.approx(exact[at[r.movieid]], rel=1e-3)
        assert (r.in_catalogue, r.links_out, r.links_in) == (r.movieid in movies, out[r.movieid], sum(b == r.movieid for _, b in links))


def test_link_scores_without_links(spark):
    none = spark.createDataFrame([], "movieid string, related_movieid string")
    films = spark.createDataFrame([("a",), ("b",)], "movieid string")
    assert [r.score for r in link_scores(films, film_links(none)).collect()] == [1.0, 1.0]
    assert link_scores(films.limit(0), film_links(none)).count() == 0


def test_rules_equal_brute_force(spark):
    draw = random.Random(9)
    rows = [(f"u{u}", f"f{min(draw.randrange(25), draw.randrange(25))}") for u in range(150) for _ in range(draw.randrange(1, 7))]
    rows += [("bot", f"f{i}") for i in range(25)] + rows[:50] + [(None, "f1"), ("u1", None)]
    films = defaultdict(set)
    for user, film in rows:
        if user and film:
            films[user].add(film)
    count = lambda s: sum(set(s) <= f for f in films.values())
    want = {}
    for size in (2, 3):
        for s in combinations(sorted({f for _, f in rows if f}), size):
            if count(s) >= max(2, len(films) / 60):
                for f in s:
                    rest = tuple(x for x in s if x != f)
                    confidence = count(s) / count(rest)
                    want[rest, f] = (count(s), confidence, confidence / (count([f]) / len(films)))
    got = {(tuple(r.antecedent), r.consequent): (r.users, r.confidence, r.lift)
           for r in watched_together(spark.createDataFrame(rows, "user_name string, movieid string"), share=1 / 60).collect()}
    assert got.keys() == want.keys() and any(len(a) == 2 for a, _ in got)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_version_in_force_equals_brute_force(spark):
    draw = random.Random(12)
    when = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=20 * draw.randrange(400))
    film = lambda: draw.choice(("hot", "hot", "hot", "a", "b", None))
    versions = [(film(), when(), i, draw.choice((None, 1.0 * i))) for i in range(300)]
    moments = [(draw.choice((film(), "unrated")), when(), i) for i in range(400)]
    got = in_force(spark.createDataFrame(moments, "movieid string, timestamp timestamp, n int"),
                   spark.createDataFrame(versions, "movieid string, timestamp timestamp, offset long, rate double"),
                   "movieid", "timestamp", ["offset"]).collect()
    assert len(got) == len(moments)
    for r in got:
        fit = [v for v in versions if v[0] is not None and v[0] == r.movieid and v[1] <= r.timestamp]
        assert (tuple(r.version) if r.version else None) == max(fit, key=lambda v: v[1:3], default=None)
