"""Validated deliveries and model-input rows from raw messages, with quarantine.

Invalid messages never fail a job: they are reported with a reason ('parse'
or 'schema') and can be kept in a quarantine table, while valid messages go
on as typed rows. Every message is either valid or rejected, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.validate import validate_messages
from crease.schemas import DELIVERY, DELIVERY_COLUMNS, MODEL_INPUT, MODEL_INPUT_COLUMNS

VALID = "valid"


def checked_deliveries(topic_rows: DataFrame) -> DataFrame:
    """Topic rows (key, value, partition, seq, arrival_ts) with _reason and typed delivery fields."""
    return validate_messages(topic_rows, DELIVERY, ["key", "value", "partition", "seq", "arrival_ts"])


def valid_deliveries(checked: DataFrame) -> DataFrame:
    """Typed deliveries of valid messages: partition, seq = offset, arrival_ts, the 14 fields."""
    return checked.where(F.col("_reason").isNull()).select("partition", "seq", "arrival_ts", *DELIVERY_COLUMNS)


def delivery_rejects(checked: DataFrame) -> DataFrame:
    """Rejected messages unchanged, with partition, offset, key, value and reject_reason."""
    return checked.where(F.col("_reason").isNotNull()).select(
        "partition", F.col("seq").alias("offset"), "key", "value", F.col("_reason").alias("reject_reason")
    )


def reject_summary(checked: DataFrame) -> DataFrame:
    """Messages per outcome: 'valid', 'parse' or 'schema'."""
    return (
        checked.groupBy(F.coalesce(F.col("_reason"), F.lit(VALID)).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def checked_features(messages: DataFrame) -> DataFrame:
    """Feature-topic messages with _reason and the typed 13 model-input fields."""
    return validate_messages(
        messages.select(
            "partition", "offset", F.col("timestamp").alias("arrival_ts"), "value"
        ),
        MODEL_INPUT,
        ["partition", "offset", "arrival_ts", "value"],
    )


def valid_features(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_reason").isNull()).select("partition", "offset", "arrival_ts", *MODEL_INPUT_COLUMNS)


def feature_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", "value", F.col("_reason").alias("reject_reason")
    )
