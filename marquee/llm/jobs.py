"""Corpus jobs: each applies one operator to a stored table.

All take a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (lexical_search, licenses, mixing, near_dedup, neighbours, packing, pii, quality, secrets,
                         token_files, url_filter)
from marquee.session import work_dir

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7
END_OF_DOCUMENT = 2
END_OF_STORED_DOCUMENT = 1
# Change this key to get surrogates that nobody else can derive.
SURROGATE_KEY = "corpus"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    model = url_filter.train_url_model(url_filter.seed_urls(spark))
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, model, URL_RULES).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), packing.default_tokenizer(), END_OF_DOCUMENT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of a corpus, learned without the held-out quarter of its labels."""
    return quality.fit_quality(docs, labels.where(~quality.held_out("doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of all sources."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop("repeats")


def masked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets masked, and where they were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return secrets.scan_secrets(docs, secrets.train_filter(), path="source").drop("source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return pii.replace_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token sequences, and say what the files hold of each document."""
    docs = table(spark, data_dir, "documents")
    manifest = token_files.write_tokens(docs, work_dir(spark, "tokens"), packing.default_tokenizer(), END_OF_STORED_DOCUMENT)
    return token_files.read_documents(manifest)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest in words to each benchmark item, which may have leaked into them."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
