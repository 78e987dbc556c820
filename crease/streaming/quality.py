"""Watch the quality of the live delivery topic while its valid messages are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease.operators import validation
from crease.streaming import jobs
from crease.streaming.chase import INPUT_COLUMNS, ChaseStream, Deliver
from crease.streaming.state_table import LATEST, StateTable

COUNTS = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("outcome", T.StringType()), T.StructField("messages", T.LongType())]
)
REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("reject_reason", T.StringType()),
])


def _counts(spark: SparkSession, checkpoint: str) -> StateTable:
    return StateTable(spark, f"{checkpoint}/counts", COUNTS, ["hour_start", "outcome"])


def watch_quality(messages: DataFrame, quarantine: str, checkpoint: str, deliver: Deliver, **options) -> StreamingQuery:
    """Set invalid messages aside in ``quarantine``, count all by hour and outcome, and deliver the chase state of the valid ones.

    ``messages`` is a stream with the columns of ``topic_columns``, read and checked once. A micro-batch
    that is repeated after a failure replaces what it wrote, so each message counts once.
    """
    spark = messages.sparkSession
    chase, counts, set_aside = ChaseStream(spark, checkpoint), _counts(spark, checkpoint), jobs.into_folder(quarantine)
    # Hours of UTC, whatever the session's time zone is.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 3600) * 3600)

    def process(batch: DataFrame, number: int) -> None:
        checked = batch.persist()
        set_aside(validation.delivery_rejects(checked), number)
        new = checked.groupBy(hour.alias("hour_start"), F.coalesce("_reason", F.lit(validation.VALID)).alias("outcome"))
        new = new.agg(F.count("*").alias("new"))
        known = counts.before(number)
        total = F.col("new") + F.coalesce("messages", F.lit(0))
        counts.write(new.join(known, ["hour_start", "outcome"], "left").select("hour_start", "outcome", total.alias("messages")), number)
        chase.advance(validation.valid_deliveries(checked).select(*INPUT_COLUMNS), number, deliver)
        checked.unpersist()

    return jobs.run(validation.checked_deliveries(messages), checkpoint, for_each_batch=process, **options)


def message_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``messages`` by ``hour_start`` and ``outcome`` so far."""
    return _counts(spark, checkpoint).before(LATEST)


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """The invalid messages set aside so far, each with its reason."""
    return jobs.read_folder(spark, quarantine, REJECTS)
