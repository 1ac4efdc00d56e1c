"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, decides on all of
them, and returns documents again.  The last returns the pieces of the training
sequences.  Stages are stored in between, so a failed run loses one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jobs, mixing, near_dedup, packing, quality, secrets
from marquee.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is probably bad; without labels of both kinds, keep all."""
    model = jobs.quality_model(docs, jobs.table(spark, data_dir, "labels"))
    if not model.tells_apart:
        return docs
    scored = quality.score_quality(docs, model)
    return scored.where(scored["score"] >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a fixed mark."""
    return secrets.scan_secrets(docs, secrets.train_filter(), path="source").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack tokenized documents into training sequences; workers keep few words, as they also serve the other stages."""
    return packing.pack_documents(docs, packing.default_tokenizer(), jobs.END_OF_DOCUMENT, known_words=200_000)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_copies),
    ("secret scan", mask_secrets),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
