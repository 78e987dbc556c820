"""The live chase job wired to Kafka: delivery topic in, model-input topic out.

It needs the Spark Kafka connector on the classpath. The same pipeline runs
over topic files in ``crease.plans.streams.live_chase``, which the tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.messages import model_input_message
from crease.operators import validation
from crease.sinks.topics import seq_header, write_kafka
from crease.sources.topics import kafka_messages, topic_columns
from crease.streaming.chase import TARGET_SO_FAR, run_chase

DELIVERY_TOPIC = "ball-events"
FEATURE_TOPIC = "chase-features"


def live_chase_kafka(
    spark: SparkSession,
    servers: str,
    checkpoint: str,
    *,
    delivery_topic: str = DELIVERY_TOPIC,
    feature_topic: str = FEATURE_TOPIC,
    starting_offsets: str = "latest",
    trigger: str = "10 seconds",
    max_offsets_per_trigger: int | None = None,
    target_mode: str = TARGET_SO_FAR,
) -> StreamingQuery:
    """Start the live job: validate deliveries, keep chase state per match, publish JSON.

    Invalid messages are dropped without failing the job. Output messages
    have no key; the row's seq (its delivery offset) travels in a header so
    consumers can drop repeats after a restart (delivery is at least once).
    Progress and per-match state are checkpointed at ``checkpoint``. The target
    counts the first-innings rows seen so far, or with ``target_mode``
    "last_window" the latest closed 10-second window.
    """
    limits = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else {}
    raw = kafka_messages(
        spark, servers, delivery_topic, starting_offsets=starting_offsets, stream=True, options=limits
    )
    deliveries = validation.valid_deliveries(validation.checked_deliveries(topic_columns(raw))).drop("partition")

    def publish(chase: DataFrame, number: int) -> None:
        messages = model_input_message(chase)
        keyless = messages.select(F.lit(None).cast("string").alias("key"), "value", seq_header(F.col("seq")).alias("headers"))
        write_kafka(keyless, servers, feature_topic)

    return run_chase(deliveries, checkpoint, publish, target_mode=target_mode, available_now=False, processing_time=trigger)
