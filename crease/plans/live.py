"""Live jobs around the delivery topic, run over stored topics until these are drained."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crease.plans.streams import landing, message_deliveries, publish_features, read_published
from crease.session import scratch_path
from crease.sources.tables import table_path
from crease.sources.topics import stored_message_stream, stored_messages, topic_columns
from crease.streaming import quality
from crease.streaming.match_info import NOTICE, InformedChase
from crease.streaming.takeover import take_over

SEASON_START = datetime(2026, 5, 1)


def live_takeover_job(spark: SparkSession, folder: str, start: datetime = SEASON_START) -> DataFrame:
    """Chase state of the messages sent from ``start`` on; earlier ones only give every match its state."""
    work = scratch_path(spark, "takeover")
    stored = topic_columns(stored_messages(spark, table_path(folder, "delivery_messages")))
    live = topic_columns(stored_message_stream(spark, landing(folder, "delivery_messages")))
    take_over(stored, live, start, f"{work}/checkpoint", publish_features(f"{work}/topic")).awaitTermination()
    return read_published(spark, f"{work}/topic")


def live_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the delivery topic by hour and outcome, while invalid ones are set aside and valid ones processed."""
    work = scratch_path(spark, "quality")
    messages = topic_columns(stored_message_stream(spark, landing(folder, "delivery_messages")))
    publish = publish_features(f"{work}/topic")
    quality.watch_quality(messages, f"{work}/quarantine", f"{work}/checkpoint", publish).awaitTermination()
    return quality.message_counts(spark, f"{work}/checkpoint")


def live_match_info_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state with the official targets and the context that match notices bring."""
    work = scratch_path(spark, "match-info")
    notices = spark.readStream.schema(NOTICE).parquet(landing(folder, "match_notices"))
    deliveries = message_deliveries(spark, landing(folder, "delivery_messages"))
    chase = InformedChase(deliveries, notices, f"{work}/checkpoint", publish_features(f"{work}/topic"))
    chase.start().awaitTermination()
    chase.finish()
    return read_published(spark, f"{work}/topic")
