import math
import random
import re
from collections import Counter

import numpy as np

from marquee.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score int", "item_id long, text string, rank int"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    """Score everything; items are (id, text) with distinct ids."""
    counted = [(i, Counter(terms(text))) for i, text, _ in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, r, s[3], -s[0]) for r, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(out)


def searched(spark, docs, items, **settings):
    found = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **settings)
    return sorted(tuple(r) for r in found.collect())


def test_equals_scoring_everything(spark):
    draw = random.Random(5)
    words = [w + s for w in ("ta", "ÉT", "Zo", "漢", "x9") for s in ("", "n", "r", "st", "ä", "Q")]
    text = lambda n: draw.choice((" ", "-", "\n", "_")).join(words[min(int(draw.expovariate(.15)), 29)] for _ in range(n))
    docs = [(i, text(draw.choice((0, 1, 5, 40, 300))), 1) for i in range(600)]
    items = [(i, text(12), 1) for i in range(30)]
    want = brute_force(docs, items, 7)
    assert searched(spark, docs, items, k=7) == want
    assert searched(spark, docs, items, k=7, block_items=8) == want


def test_odd_rows(spark):
    docs = [(1, "alpha beta", 0), (1, "alpha beta", 0), (None, "alpha beta", 0), (0, "alpha beta", 0), (4, None, 0), (5, "", 0),
            (6, "gamma " * 50_000, 0), (7, "...", 0), (8, "delta", 0), (9, "delta", 0), (10, "epsilon", 0)]
    items = [(1, "Alpha alpha gamma", 0), (2, "...", 0), (3, None, 0), (4, "unknown", 0)]
    assert searched(spark, docs, items + items[:1], k=4) == brute_force(docs, items[:1], 4)
    assert searched(spark, docs, [], k=4) == searched(spark, [], items, k=4) == []


def test_blocks_are_skipped():
    """Most documents of two unlike kinds cannot reach the best hits of the other kind, and are not scored."""
    draw = np.random.default_rng(3)
    impacts = np.zeros((40, 2000))
    impacts[:20, :1000] = draw.integers(0, 9, (20, 1000))
    impacts[20:, 1000:] = draw.integers(0, 9, (20, 1000))
    impacts[0, 1000:] = 1
    query = np.zeros((1, 40))
    query[0, :20] = 1
    hits = lexical_search.Hits(1, 5)
    scored = lexical_search.search_shard(np.arange(2000), impacts, query, hits)
    assert sorted(hits.scores[0].tolist(), reverse=True) == sorted((query @ impacts)[0].tolist(), reverse=True)[:5]
    assert scored <= 1000
