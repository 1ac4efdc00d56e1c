"""The corpus pipeline on small tables that the test builds."""

import random

import corpus_pipeline


def run(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string, repeats int"
                          ).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_copies_and_odd_rows(spark, tmp_path):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeioustrn") for _ in range(draw.randrange(2, 8)))
    text = [" ".join(word() for _ in range(60)) for _ in range(20)]
    docs = [(i, text[i % 20], "en", "ab"[i % 2], 1, "x", 9) for i in range(40)]
    docs += [(None, text[0], None, None, None, None, None), (3, text[3], "en", "b", 1, "x", 9), (90, None, "en", "a", 0, "x", 9)]
    pieces = run(spark, tmp_path, docs, [(1, 1, 0), (2, 1, 0), (3, 1, 0)]).collect()
    ids = {r["doc_id"] for r in pieces}
    assert len({i % 20 for i in ids if i is not None and i < 40}) == len([i for i in ids if i is None or i < 40])


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []).count() == 0
