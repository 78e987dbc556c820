"""Start the live chase in the middle of matches, from what the topic has stored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease.operators import validation
from crease.streaming import jobs
from crease.streaming.chase import INPUT_COLUMNS, ChaseStream, Deliver
from crease.streaming.state_table import LATEST, StateTable

# The first live offset of each partition.
STARTS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("first", T.LongType())])


def live_from(messages: DataFrame, start: datetime) -> DataFrame:
    """For each partition the smallest offset sent at or after ``start``, else the one after its last."""
    first = F.coalesce(F.min(F.when(F.col("arrival_ts") >= F.lit(start), F.col("seq"))), F.max("seq") + 1)
    return messages.groupBy("partition").agg(first.alias("first"))


def take_over(stored: DataFrame, live: DataFrame, start: datetime, checkpoint: str, deliver: Deliver, **options) -> StreamingQuery:
    """Deliver the chase state of messages sent from ``start`` on, as if the job had always run.

    ``stored`` holds the topic's messages as a table and ``live`` the same topic as
    a stream, both with the columns of ``topic_columns``. History is read once: its
    state, and the offsets at which it ends, are kept below ``checkpoint``, and a
    restart goes on from there. ``start`` is in UTC if it names no time zone.
    """
    spark = stored.sparkSession
    chase = ChaseStream(spark, checkpoint)
    kept = StateTable(spark, f"{checkpoint}/starts", STARTS, ["partition"])
    if kept.before(LATEST).isEmpty():
        starts = live_from(stored, start).persist()
        history = stored.join(starts, "partition").where(F.col("seq") < F.col("first")).drop("first")
        chase.begin_with(validation.valid_deliveries(validation.checked_deliveries(history)))
        kept.write(starts, 0)  # last, so that a failure before it starts over
        starts.unpersist()
    # A partition that was empty then is live from its first message on.
    new = live.join(kept.before(LATEST), "partition", "left").where(F.col("seq") >= F.coalesce("first", F.lit(0)))
    rows = validation.valid_deliveries(validation.checked_deliveries(new.drop("first"))).select(*INPUT_COLUMNS)
    return jobs.run(rows, checkpoint, for_each_batch=lambda batch, number: chase.advance(batch, number, deliver), **options)
