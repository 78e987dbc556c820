"""Queries over stored topic messages: decoding, validation and chase backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import chase, validation
from crease.session import scratch_path
from crease.sources.tables import table_path
from crease.sources.topics import stored_messages, topic_columns


def _delivery_topic(spark: SparkSession, folder: str) -> DataFrame:
    return topic_columns(stored_messages(spark, table_path(folder, "delivery_messages")))


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return validation.checked_deliveries(_delivery_topic(spark, folder))


def kafka_source(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery topic from its earliest offset, as message text with order and time."""
    return _delivery_topic(spark, folder)


def delivery_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Typed deliveries of the messages that pass the delivery schema (seq = offset)."""
    return validation.valid_deliveries(_checked(spark, folder))


def delivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected delivery messages, kept in a quarantine table and read back from it."""
    quarantine = scratch_path(spark, "delivery-quarantine")
    validation.delivery_rejects(_checked(spark, folder)).write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per outcome: valid, parse or schema."""
    return validation.reject_summary(_checked(spark, folder))


def _checked_features(spark: SparkSession, folder: str) -> DataFrame:
    return validation.checked_features(stored_messages(spark, table_path(folder, "feature_messages")))


def model_input_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed model-input rows of the feature messages that pass their schema."""
    return validation.valid_features(_checked_features(spark, folder))


def feature_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feature messages, kept in a quarantine table and read back from it."""
    quarantine = scratch_path(spark, "feature-quarantine")
    validation.feature_rejects(_checked_features(spark, folder)).write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine)


def chase_state_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state over every valid message retained in the delivery topic, seq = offset."""
    valid = delivery_validate(spark, folder).drop("partition")
    return chase.chase_state(valid)
