import re
import time

from marquee.llm import pii

SCHEMA = "doc_id long, text string, n_entities string"


def replaced(spark, texts):
    rows = [(i, t, None) for i, t in texts]
    return sorted(map(tuple, pii.replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()), key=str)


def test_places_and_counters_stay(spark):
    kept = ["from Victoria Station to Charlotte Airport by Paul Street", "at 1712345678901 or 1712345678901234",
            "ISBN 9783161484101", "a::b and 12:30:45 and std::vector"]
    assert [r[1:] for r in replaced(spark, enumerate(kept))] == [(t, 0) for t in kept]


def test_further_formats(spark):
    # All numbers here are examples or made up for the test.
    found = ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a", "DE89 3704 0044 0532 0130 00",
             "GB29 NWBK 6016 1331 9268 19", "4556-7375-8689-9855", "4556737586899855"]
    for (_, text, n), old in zip(replaced(spark, enumerate(f"see {t} now" for t in found)), found):
        assert n == 1 and old not in text and text.startswith("see ") and text.endswith(" now")
        if ":" not in old:
            assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"see {old} now")


def test_rows_without_or_with_equal_ids_do_not_mix(spark):
    texts = [(None, "Mr. Stone left"), (None, "a Stone fell"), (7, "Mrs. Hill sang"), (7, "up the Hill"), (None, None)]
    got = {t for _, t, _ in replaced(spark, texts)}
    assert {"a Stone fell", "up the Hill", None} <= got and not {"Mr. Stone left", "Mrs. Hill sang"} & got


def test_long_runs_of_capitalised_words_take_seconds(spark):
    words = "Alpha Beta Gamma Delta Epsilon Zeta".split()
    text = " ".join(words[i % 6] for i in range(30_000)) + " Jane Doe " + "x" * 1_000_000
    began = time.monotonic()
    [(_, new, n)] = replaced(spark, [(1, text)])
    assert n == 2 and "Jane Doe" not in new and len(new) > 1_000_000
    assert time.monotonic() - began < 60
