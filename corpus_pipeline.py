"""Prepare a folder of documents for training a language model.

Bad texts go, one document of each group of near duplicates stays, passages of
benchmarks are cut out, secrets are masked, and the rest is encoded into tokens.
Each stage's result is written to the shared checkpoint folder and read again,
so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from crease.llm.queries import GOOD_FROM, MOST_BITS, SHINGLE_WORDS, quality_model
from crease.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that most similar labelled texts call bad."""
    score = quality.scorer(spark, quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(score("text") >= GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text", SHINGLE_WORDS, MOST_BITS)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items; drop documents that mostly consist of them."""
    benchmark = decontamination.Benchmark(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
    return _measured(decontamination.remove_leaks(docs, "text", benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask."""
    return _measured(secret_scan.redact(docs, "text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the byte at which each token starts."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", byte_bpe.encoder(spark, ranks)("text").alias("tokens")).select("doc_id", "tokens.*")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("decontamination", remove_benchmarks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
