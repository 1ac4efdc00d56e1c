"""Film topics on planted groups of terms."""

import random
from collections import Counter, defaultdict

import pytest

from marquee.operators.topics import PLACES, group_films

SCHEMA = "movieid string, term string, score double"


@pytest.mark.parametrize("places", [PLACES, 128])
def test_planted_topics_are_found(spark, places):
    draw = random.Random(6)
    rows = [(f"f{s}-{i}", f"s{s}t{t}", draw.uniform(0.5, 9)) for s in range(8) for i in range(50) for t in range(30) if draw.random() < .7]
    got = group_films(spark.createDataFrame(rows, SCHEMA), k=8, places=places).collect()
    topics, films = defaultdict(Counter), defaultdict(dict)
    for r in got:
        topics[r.topic][r.movieid.split("-")[0]] += 1
        assert len(r.terms) == 10
    assert len(got) == 400 and len(topics) == 8
    assert sum(c.most_common(1)[0][1] for c in topics.values()) >= 360

    for film, term, score in rows:
        films[film][term] = score
    unit = {f: {t: s / sum(x * x for x in v.values()) ** .5 for t, s in v.items()} for f, v in films.items()}
    centres = {}
    for topic in topics:
        own = [r.movieid for r in got if r.topic == topic]
        centres[topic] = Counter()
        for f in own:
            for t, w in unit[f].items():
                centres[topic][t] += w / len(own)
        heaviest = sorted(centres[topic], key=lambda t: (-round(centres[topic][t], 9), t))[:10]
        assert next(r.terms for r in got if r.topic == topic) == heaviest
    length = {t: sum(w * w for w in c.values()) for t, c in centres.items()}
    distance = lambda f, t: length[t] - 2 * sum(w * centres[t][term] for term, w in unit[f].items())
    near = sum(distance(r.movieid, r.topic) <= min(distance(r.movieid, t) for t in topics) + 1e-9 for r in got)
    assert near >= 380


def test_small_tables(spark):
    rows = [("a", "x", 1.0), ("b", "x", 2.0), ("c", "y", 1.0), ("d", "x", 1.0), ("d", "y", 1.0), ("e", "z", 0.0)]
    got = {r.movieid: r.topic for r in group_films(spark.createDataFrame(rows, SCHEMA), k=3).collect()}
    assert set(got) == {"a", "b", "c", "d"} and got["a"] == got["b"] and len(set(got.values())) == 3
    one = group_films(spark.createDataFrame(rows[:2], SCHEMA), k=3).collect()
    assert [r.terms for r in one] == [["x"], ["x"]]
    assert group_films(spark.createDataFrame([], SCHEMA), k=3).count() == 0


def test_fewer_films_than_topics(spark):
    draw = random.Random(2)
    rows = [(f"f{f}", f"t{t}", draw.uniform(1, 9)) for f in range(9) for t in range(40) if draw.random() < 0.8]
    for k in (20, 9, 8):
        got = group_films(spark.createDataFrame(rows, SCHEMA), k=k).collect()
        assert len(got) == 9 and len({r.topic for r in got}) == min(k, 9) and max(r.topic for r in got) < k
