import random
import re

from marquee.llm import licenses, mixing


def test_license_overlaps_equal_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        words = licenses.word_text(" ".join(draw.choice("abcde") for _ in range(30)))
        rules = [licenses.Rule(f"r{i}", draw.randrange(3), re.compile(" ".join(draw.choice("abcde") for _ in range(draw.choice((1, 2, 3))))
                                                                   .encode()), False) for i in range(8)]
        left = sorted(((-r.priority, m.start() - m.end(), m.start(), r.label, m.end()) for r in rules
                       for m in r.pattern.finditer(words)))
        want = set()
        while left:
            best = left[0]
            want.add((best[2], best[4], -best[0], best[3], False))
            left = [d for d in left if d[4] <= best[2] or d[2] >= best[4]]
        assert set(licenses.detect(words, {b" ": rules})) == want


def test_documents_without_words_are_not_used_beyond_the_last_pass(spark):
    docs = spark.createDataFrame([(i, "one two three" if i % 3 else "", "ab"[i % 2]) for i in range(60)],
                                 "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, (3, 1), passes=2).collect()
    assert len(mix) == 60 and max(r["repeats"] for r in mix) <= 2
