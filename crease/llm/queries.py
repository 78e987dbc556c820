"""The operators of this package applied to a folder of tables.

Each function takes the session and the folder, works on the whole of its table
and returns one row per document, conversation or query vector. Tokenizer files
are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    byte_bpe, chat_format, decontamination, mixing, near_duplicates, quality, secret_scan, sharding, token_counts, toxicity, vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    ranks, special = token_counts.read_tokenizer(_tokenizer("byte_bpe_50k.json"))
    count = token_counts.token_counter(spark, ranks, special)
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encode = byte_bpe.round_trip(spark, ranks)
    encoded = _table(spark, folder, "documents").select("doc_id", encode("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, by their id; their labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> dict[str, float]:
    """The toxicity model of documents whose labels may be learned from."""
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    # Labelled documents are among them: the prior is the share of toxic ones in all, also where every document has a label.
    unlabelled = documents.where(~held_out("doc_id"))
    return toxicity.fit(documents, "doc_id", "text", known.where("toxic = 1"), unlabelled, prior)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; half or more counts as toxic."""
    documents = _table(spark, folder, "documents")
    score = toxicity.scorer(spark, toxicity_model(documents, _table(spark, folder, "labels")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


GOOD_FROM = 0.3


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality model of documents whose labels may be learned from."""
    known = labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(documents, "doc_id", "text", known)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; documents below 0.3 are bad."""
    documents = _table(spark, folder, "documents")
    score = quality.scorer(spark, quality_model(documents, _table(spark, folder, "labels")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items."""
    benchmark = decontamination.Benchmark(_table(spark, folder, "benchmark"), "item_id", "text")
    found = decontamination.find_leaks(_table(spark, folder, "documents"), "doc_id", "text", benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts are at most one apart."""
    documents = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


SHINGLE_WORDS, MOST_BITS = 3, 2


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    grouped = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", SHINGLE_WORDS, MOST_BITS)
    return grouped.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    named = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(named).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no other one continues, as one training text."""
    return chat_format.render(_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most similar to every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding", 10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 1, 2 and 3 takes."""
    mix = mixing.mix(_table(spark, folder, "documents"), "doc_id", "source", "text")
    return mix.taken().select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")
