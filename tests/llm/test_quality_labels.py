import pytest

from marquee.llm import quality

GOOD = "The museum opens at nine and closes when the last visitor has left the garden. Number {} is shown upstairs."
BAD = "BUY NOW >>> {} <<< click click click FREE $$$ {} FREE"


def scores(spark, n_good, n_bad):
    texts = [(i, GOOD.format(i)) for i in range(40)] + [(100 + i, BAD.format(i, i)) for i in range(40)] + [(500, None), (501, "")]
    labels = [(i, 1) for i in range(n_good)] + [(100 + i, 0) for i in range(n_bad)] + [(None, 1), (3, None), (7777, 0)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    return {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}


@pytest.mark.parametrize("n", [1, 2, 8, 20])
def test_few_labels_still_tell_the_classes_apart(spark, n):
    found = scores(spark, n, n)
    assert len(found) == 82 and all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in range(20, 40)) > max(found[100 + i] for i in range(20, 40))


def test_missing_class_gives_the_share_of_good_labels(spark):
    assert set(scores(spark, 0, 0).values()) == {0.5}
    assert set(scores(spark, 3, 0).values()) == {0.8}
    assert all(abs(s - 0.1) < 1e-12 for s in scores(spark, 0, 8).values())


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 0
