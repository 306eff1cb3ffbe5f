"""The operators applied to whole tables of a folder; each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, jaccard, language_model, neighbours, packing, pii, quality, sharding, toxicity, url_filter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens; ``TOKENIZER_DIR`` names the default tokenizer folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packing_plan(_table(spark, folder, "documents"), path)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, at 80 % similarity of five-word shingles."""
    return contamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.embedding_neighbours(_table(spark, folder, "embeddings"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), width=4, percent=85)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards."""
    return sharding.document_shards(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log-probability of every document; a tenth, told by a checksum of the id, is held out of training."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.language_model_scores(_table(spark, folder, "documents"), held_out, path)


# Host, start of the path and verdict.
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is taken, by ``URL_RULES`` or else by a model of the urls that these decide."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)
