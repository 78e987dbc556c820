"""Replay a stored match into the delivery topic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.deliveries import START_MARKER
from crease.functions.messages import delivery_message_value
from crease.plans.sinks import DELIVERY_TOPIC
from crease.schemas import DELIVERY_FIELDS, DELIVERY_INT_COLUMNS
from crease.session import scratch_path
from crease.sinks import topics
from crease.sinks.files import read_match, write_innings_partitions
from crease.sources.tables import read_deliveries

DEMO_MATCH = "58115"


def start_marker(spark: SparkSession, match_id: str, inning: int) -> DataFrame:
    """The message that opens an innings: zeros and empty texts."""
    known = {"inning": inning, "match_id": match_id, "extra_type": START_MARKER}
    fields = [F.lit(known.get(name, 0 if name in DELIVERY_INT_COLUMNS else "")).alias(name) for name, _ in DELIVERY_FIELDS]
    return spark.range(1).select(F.to_json(F.struct(*fields)).alias("value"))


def replay_match(spark: SparkSession, store: str, topic: str, match_id: str, innings: Sequence[int] = (1, 2)) -> None:
    """Publish a match's innings one after the other, each a start marker and then its deliveries by seq.

    ``store`` is what ``write_innings_partitions`` wrote; only the match's folders are opened. All messages have the
    match as key and so go to one partition of the topic.
    """
    parts = []
    for place, inning in enumerate(innings):
        rows = read_match(spark, store, match_id, inning).select("seq", delivery_message_value().alias("value"), F.lit(1).alias("step"))
        marker = start_marker(spark, match_id, inning).select(F.lit(0).cast("long").alias("seq"), "value", F.lit(0).alias("step"))
        parts.append(marker.union(rows.select("seq", "value", "step")).withColumn("place", F.lit(place)))
    messages = reduce(DataFrame.union, parts).withColumn("key", F.lit(match_id))
    topics.write_file_topic(messages, topic, DELIVERY_TOPIC, order=("place", "step", "seq"))


def match_replay_job(spark: SparkSession, folder: str, match_id: str = DEMO_MATCH) -> DataFrame:
    """The messages of a replayed match in the order they were published."""
    work = scratch_path(spark, "replay")
    write_innings_partitions(read_deliveries(spark, folder), f"{work}/store")
    replay_match(spark, f"{work}/store", f"{work}/topic", match_id)
    return topics.read_file_topic(spark, f"{work}/topic").select((F.col("offset") + 1).alias("position"), "key", "value")
