from marquee.llm import url_filter

# Host names written before the model was fitted, none of them in its training table.
UNWANTED = ("casino-win cheap-pills royalcasinobonus hot-sex-cams best-poker-site viagra-discount lottery-winner "
            "replica-watches torrent-movies xxxvideos payday-cash bitcoin-doubler crackedkeygen escorts-tonight").split()
WANTED = ("city-library weather-today smith-bakery kids-science-lab riverside-school jazz-radio old-town-museum "
          "gardentips chess-berlin law-journal family-recipes mountain-hiking historyofart localnews").split()


def test_unseen_hosts_of_both_kinds(spark):
    model = url_filter.train_url_model(url_filter.seed_urls(spark))
    pages = spark.createDataFrame([(f"https://www.{n}.com/en/item/{i}", n) for i, n in enumerate(UNWANTED + WANTED)],
                                  "url string, name string")
    blocked = {r.name for r in url_filter.judge_urls(pages, model, []).collect() if r.verdict == "block"}
    right = len(blocked & set(UNWANTED)) + len(set(WANTED) - blocked)
    assert right >= 0.9 * len(UNWANTED + WANTED)


def test_empty_and_repeated_rows(spark):
    model = url_filter.train_url_model(url_filter.seed_urls(spark))
    rows = spark.createDataFrame([("https://a.org/b",)] * 2 + [(None,)], "url string")
    assert url_filter.judge_urls(rows, model, []).count() == 3
    assert url_filter.judge_urls(rows.limit(0), model, []).count() == 0
