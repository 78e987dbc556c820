"""Topic readers: a Kafka topic, or a stored table of its messages.

Both give rows of message text with partition, order and arrival time:
key, value, partition, seq (the offset) and arrival_ts (the record time).
Nothing is parsed, dropped or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import MESSAGE


def topic_columns(messages: DataFrame) -> DataFrame:
    """Kafka-shaped rows as key, value, partition, seq, arrival_ts."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("seq"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
    )


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    starting_offsets: str = "latest",
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Raw messages of a Kafka topic (needs the Spark Kafka connector on the classpath).

    The live job starts at the latest offset; backfills pass "earliest".
    ``options`` adds source options such as maxOffsetsPerTrigger. Messages that
    expired before they were read fail the query, unless failOnDataLoss is "false".
    """
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )


def stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """A table of messages kept with the columns a Kafka source gives."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE.fields])


def stored_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of files landing in a folder."""
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
