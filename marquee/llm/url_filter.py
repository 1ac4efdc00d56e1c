"""URL filter: host and path rules, and a logistic regression for all other URLs.

The regression reads hashed character n-grams of host and path, and is trained
from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words by which site names are labelled: what unwanted sites sell or do, and what ordinary sites are about.
UNWANTED = ("gambling casino poker roulette blackjack slots jackpot lottery betting bookmaker porn xxx sex nude escort "
            "webcam hentai erotic viagra cialis pharmacy pills steroids slimming payday loans credit bitcoin forex profit "
            "replica rolex outlet warez crack keygen torrent serial spam phishing malware adserver popup clickbait "
            "doorway backlinks").split()
WANTED = ("news weather science history library university museum recipes garden travel music kitchen cinema health "
          "school physics data council books software sports archive notes times post journal magazine review forum "
          "wiki blog city county river mountain street house family church hospital doctor lawyer market bakery farm "
          "bank energy climate water forest animals birds football chess theatre art design photo film radio language "
          "dictionary translation grammar maths biology chemistry medicine engineering robot computer network security "
          "zeitung schule verein stadt reisen wissen natur gesundheit journal mairie ecole cuisine voyage sante culture "
          "noticias ciencia salud cocina escuela viajes historia deportes north south east west green blue stone "
          "bridge station").split()
# Parts that both kinds of sites add to their names, so they tell nothing.
NEUTRAL = "free best online my the top daily world club shop".split()


def seed_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table ``url, unwanted``: labelled words, alone and with neutral parts, in the usual URL shapes."""
    shapes = ("https://www.{}.com/en/{}", "http://{}.org/{}.html", "https://m.{}.net/de/{}/", "http://blog.{}.com/fr/{}?page=2")
    rows = []
    for label, words in ((1.0, UNWANTED), (0.0, WANTED)):
        for i, word in enumerate(words):
            part, number = NEUTRAL[i % len(NEUTRAL)], 7919 * (i + 1) % 9973
            names = (word, f"{part}-{word}", f"{word}-{part}", f"{part}{word}")
            rows += [(shape.format(name, number + k), label) for k, (shape, name) in enumerate(zip(shapes, names))]
    return spark.createDataFrame(rows, "url string, unwanted double")


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngrams(host: str, path: str, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of a host and of a path, each marked with where it comes from."""
    def grams(text: Column, kind: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(kind), F.substr(text, i, F.lit(n))))

    whole_host = F.concat(F.lit("."), F.col(host), F.lit("."))
    # Numbers in a path tell nothing but that there is one.
    whole_path = F.concat(F.regexp_replace(F.col(path), "[0-9]+", "0"), F.lit(" "))
    return F.concat(*(grams(whole_host, "host:", n) for n in sizes), *(grams(whole_path, "path:", n) for n in sizes))


def train_url_model(labelled: DataFrame, penalty: float = 0.001) -> PipelineModel:
    """Fit the regression on ``url`` and ``unwanted`` (1 or 0); other labels are ignored.

    Both classes weigh the same, however many URLs each has, so a score above 0.5
    means that a URL resembles the unwanted ones more than the others.
    """
    known = labelled.where(F.col("unwanted").isin(0, 1))
    share = known.agg(F.avg("unwanted")).first()[0]
    weight = F.when(F.col("unwanted") == 1, 0.5 / max(share, 1e-9)).otherwise(0.5 / max(1 - share, 1e-9))
    parts = (known.select(host_of("url").alias("host"), path_of("url").alias("path"), F.col("unwanted").cast("double"),
                          weight.alias("_weight"))
             .select("unwanted", "_weight", ngrams("host", "path").alias("_ngrams")).coalesce(1))  # one small table, many passes
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_ngrams", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="unwanted", weightCol="_weight", probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_prediction", regParam=penalty,
                                    standardization=False, maxIter=50)
    return Pipeline(stages=[hashed, regression]).fit(parts)


def first_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a URL, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``example.net/en/`` fits that host and its subdomains where
    the path starts with the rule's path.  Of rules of equal length the one with
    the longer host wins, then blocking.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"), r[1] == "block", r[0])):
        name, slash, start = rule.partition("/")
        here = ((F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name))) & F.startswith(F.col(path), F.lit(slash + start))
        fits = F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """Allow or block every URL of ``pages``.

    Adds ``host``, ``path``, ``rule`` (null if none fits), ``score`` (the
    model's probability that the URL is unwanted) and ``verdict``.  A rule
    decides where one fits, the model elsewhere.  A null URL, or one without
    ``://``, has an empty host and path.  Repeated rows are judged one by one; an
    empty table gives an empty result.  Columns with the added names are
    replaced; all others pass through.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    parts = pages.select(*kept, host_of("url").alias("host"), path_of("url").alias("path"))
    judged = (model.transform(parts.withColumn("_ngrams", ngrams("host", "path")))
              .withColumn("score", vector_to_array("_probability")[1])
              .withColumn("_rule", first_rule("host", "path", rules)))
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"), "score",
                         F.coalesce("_rule.verdict", by_model).alias("verdict"))
