"""Keyword jobs against a brute-force tokenizer and TF-IDF written independently in pandas."""

import math

import pandas as pd
import pyarrow as pa
import regex

from marquee.operators import keywords as kw
from marquee.operators.text import TEXTS_AT_ONCE, scan_in_slices, segment
from marquee.plans import keyword_jobs

HAN = regex.compile(r"\p{Han}")
LETTER = regex.compile(r"\p{L}")


def brute_terms(text, words):
    """Character-by-character tokenizer following the documented rules."""
    text = text.lower()
    out, i, n = [], 0, len(text)
    longest = max((len(w) for w in words), default=0)
    while i < n:
        c = text[i]
        if HAN.match(c):
            j = i
            while j < n and HAN.match(text[j]):
                j += 1
            run, k = text[i:j], 0
            while k < len(run):
                best = 0
                for size in range(1, min(longest, len(run) - k) + 1):
                    if run[k:k + size] in words:
                        best = size
                if best:
                    if best >= 2:
                        out.append(run[k:k + best])
                    k += best
                else:
                    if k + 1 < len(run):
                        out.append(run[k:k + 2])
                    k += 1
            i = j
        elif LETTER.match(c):
            j = i
            while j < n and LETTER.match(text[j]) and not HAN.match(text[j]):
                j += 1
            if j - i >= 2:
                out.append(text[i:j])
            i = j
        else:
            i += 1
    return out


def test_segment_examples():
    words = frozenset({"电影院", "电影", "好看"})
    # made-up sample sentence mixing Han and Latin text
    got = segment("我在电影院看Sci-Fi电影，很好看!", words, 3)
    assert got == brute_terms("我在电影院看Sci-Fi电影，很好看!", words)
    assert "电影院" in got and "sci" in got and "fi" in got and "好看" in got
    assert segment("a b 中", words, 3) == []


def test_segment_matches_brute_force_on_stored_reviews(tiny):
    store = pd.read_parquet(f"{tiny}/review_store.parquet")
    terms = pd.read_parquet(f"{tiny}/user_terms.parquet")
    words = frozenset(t for t in terms.term.str.strip().str.lower() if t)
    longest = max(len(w) for w in words)
    for text in store.content.dropna():
        assert segment(text, words, longest) == brute_terms(text, words)


def _brute_keywords(docs, words, stops, k=20):
    """docs: list of (movieid, text).  Returns {(movieid, rank): (term, score)}."""
    tf = {}
    movies = set()
    for movie, text in docs:
        movies.add(movie)
        for t in brute_terms(text, words):
            if t not in stops:
                tf[(movie, t)] = tf.get((movie, t), 0) + 1
    n = len(movies)
    df = {}
    for (_, t) in tf:
        df[t] = df.get(t, 0) + 1
    per_movie = {}
    for (m, t), c in tf.items():
        score = round(c * (math.log((n + 1) / (df[t] + 1)) + 1), 6)
        per_movie.setdefault(m, []).append((-score, t))
    out = {}
    for m, xs in per_movie.items():
        for rank, (neg, t) in enumerate(sorted(xs)[:k], start=1):
            out[(m, rank)] = (t, -neg)
    return out


def _lookups(data_dir):
    terms = pd.read_parquet(f"{data_dir}/user_terms.parquet")
    words = frozenset(t for t in terms.term.str.strip().str.lower() if t)
    stop = pd.read_parquet(f"{data_dir}/stop_terms.parquet")
    stops = {t for t in stop.term.str.strip().str.lower() if t}
    return words, stops


def _as_dict(rows):
    return {(r.movieid, r.rank): (r.term, round(r.score, 6)) for r in rows}


def test_review_keywords_match_brute_force(spark, tiny):
    words, stops = _lookups(tiny)
    store = pd.read_parquet(f"{tiny}/review_store.parquet")
    docs = [(rk.split("-")[0], c) for rk, c in zip(store.row_key, store.content) if isinstance(c, str) and c]
    expected = _brute_keywords(docs, words, stops)
    got = _as_dict(keyword_jobs.movie_keywords_reviews(spark, tiny).collect())
    assert got == expected


def test_comment_keywords_match_brute_force(spark, odd):
    words, stops = _lookups(odd)
    c = pd.read_parquet(f"{odd}/short_comments.parquet")
    c = c[c.movieid.notna() & c.comment.notna()]
    expected = _brute_keywords(list(zip(c.movieid, c.comment)), words, stops)
    got = _as_dict(keyword_jobs.movie_keywords_comments(spark, odd).collect())
    assert got == expected


def test_joined_keywords_only_cover_movies_with_both(spark, tiny):
    words, stops = _lookups(tiny)
    store = pd.read_parquet(f"{tiny}/review_store.parquet")
    c = pd.read_parquet(f"{tiny}/short_comments.parquet")
    c = c[c.movieid.notna() & c.comment.notna()]
    reviews = [(rk.split("-")[0], t) for rk, t in zip(store.row_key, store.content) if isinstance(t, str) and t]
    both = {m for m, _ in reviews} & set(c.movieid)
    docs = [(m, t) for m, t in reviews if m in both] + [(m, t) for m, t in zip(c.movieid, c.comment) if m in both]
    got = _as_dict(keyword_jobs.movie_keywords_joined(spark, tiny).collect())
    assert got == _brute_keywords(docs, words, stops)


def test_keyword_job_appends_three_sources(spark, tiny):
    rows = keyword_jobs.movie_keywords_all(spark, tiny).collect()
    assert {r.source for r in rows} == {"review", "comment", "join"}
    by = {}
    for r in rows:
        by.setdefault((r.source, r.movieid), []).append(r)
    for group in by.values():
        ranks = sorted(r.rank for r in group)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
        scores = [r.score for r in sorted(group, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def test_format_keywords_renders_six_decimals(spark):
    ranked = spark.createDataFrame(
        [("review", "1", 1, "剧情", 12.3456781), ("review", "1", 2, "plot", 3.1)],
        "source string, movieid string, rank int, term string, score double")
    row = kw.format_keyword_lists(ranked, ["source", "movieid"]).first()
    assert row.keywords == "[剧情/12.345678, plot/3.100000]" and row.n == 2


def test_stop_words_and_tied_scores(spark):
    # made-up texts: one movie whose only words are stop words, one with tied terms
    texts = spark.createDataFrame([("m1", "the and"), ("m2", "beta alpha"), ("m3", None)],
                                  "movieid string, text string")
    stops = spark.createDataFrame([(" The ",), ("AND",), (" ",)], "term string")
    users = spark.createDataFrame([], "term string")
    out = kw.keywords(spark, texts.where("text is not null"), ["movieid"], users, stops).collect()
    assert [(r.movieid, r.rank, r.term) for r in sorted(out, key=lambda r: (r.movieid, r.rank))] == \
        [("m2", 1, "alpha"), ("m2", 2, "beta")]


def test_titled_scores_weight_the_title(spark):
    store = spark.createDataFrame([("7-1", "Title words\nbody words"), ("8-2", "other")],
                                  "row_key string, content string")
    stops = spark.createDataFrame([], "term string")
    users = spark.createDataFrame([], "term string")
    rows = {(r.movieid, r.term): r for r in kw.titled_scores(spark, store, users, stops).collect()}
    assert rows[("7", "title")].tf == 5 and rows[("7", "words")].tf == 6 and rows[("7", "body")].tf == 1
    assert rows[("7", "words")].df == 1


def test_combined_job_equals_the_three_variants(spark, odd):
    combined = sorted(map(tuple, keyword_jobs.movie_keywords_all(spark, odd).collect()))
    separate = []
    for variant in (keyword_jobs.movie_keywords_reviews, keyword_jobs.movie_keywords_comments,
                    keyword_jobs.movie_keywords_joined):
        separate += [tuple(r) for r in variant(spark, odd).collect()]
    assert combined == sorted(separate)


def test_large_dictionary_path_matches_the_broadcast_path(spark, tiny):
    from marquee.operators.text import tokenize
    texts = kw.review_texts(spark.read.parquet(f"{tiny}/review_store.parquet"))
    terms = spark.read.parquet(f"{tiny}/user_terms.parquet")
    broadcast = tokenize(spark, texts, terms, keep=("row_key",)).collect()
    joined = tokenize(spark, texts, terms, keep=("row_key",), max_broadcast_terms=10).collect()
    assert sorted(map(tuple, joined)) == sorted(map(tuple, broadcast))


def test_a_batch_is_tokenized_a_few_texts_at_a_time():
    texts = [None if i % 7 == 0 else f"电影{i} film night" for i in range(1000)]
    scanned = []
    arrays = scan_in_slices((pa.array(texts),), lambda t: scanned.append(t) or segment(t, frozenset(), 0), pa.list_(pa.string()))
    first = next(arrays)
    assert len(first) == TEXTS_AT_ONCE and len(scanned) <= TEXTS_AT_ONCE
    got = first.to_pylist() + [terms for a in arrays for terms in a.to_pylist()]
    assert got == [[] if t is None else ["电影", "film", "night"] for t in texts]
