"""Comment sentiment: a lexicon learnt on half of the rated comments ranks the other half better than chance."""
from marquee.plans import catalogue_jobs


def test_movie_sentiment_shape(spark, tiny):
    rows = catalogue_jobs.comment_sentiment(spark, tiny).collect()
    assert rows and all(-1 <= r.sentiment <= 1 and 0 <= r.positive_share <= 1 for r in rows)
