"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept and ``folder`` holds the
``labels`` and ``benchmark`` tables, and returns a DataFrame. ``run`` stores every stage's result before the next one
reads it. Rows that share an id are kept or dropped together; rows without an id are always kept by the stages that
drop documents by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, jaccard, packing, pii, toxicity
from marketlens.llm.graphs import stored

TOXIC_FROM = 0.7


def _short_batches(spark: SparkSession) -> None:
    """Let whole texts reach Python a thousand at a time: the default ten thousand fill an executor beside Spark's own heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``, by a model of the labelled ones among them."""
    _short_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    _short_batches(spark)
    groups = jaccard.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = contamination.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    _short_batches(spark)
    redacted = pii.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    _short_batches(spark)
    return packing.packing_plan(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact personal data", redact_personal_data),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
