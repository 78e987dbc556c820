"""Streaming queries: readers, the innings transition, and how queries are started.

Queries work on whole micro-batches with the batch operators and keep what they
know of each match in a ``StateTable`` below their checkpoint, so that a restart
resumes where the query stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crease.functions.deliveries import is_complete
from crease.operators.transition import PHASES, inning_transition, phases_after
from crease.schemas import STORED_DELIVERY
from crease.streaming.state_table import StateTable


def delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries from Parquet files landing under ``path``, with the fixed stored schema."""
    reader = spark.readStream.schema(STORED_DELIVERY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_transition(
    deliveries: DataFrame, checkpoint: str, deliver: Callable[[DataFrame, int], None], include_trigger_run: bool = True, **options
) -> StreamingQuery:
    """Start a query that hands target notices and passed rows of every micro-batch to ``deliver``.

    Whether a match's rows pass, and the runs absorbed so far, are kept below ``checkpoint``.
    """
    phases = StateTable(deliveries.sparkSession, f"{checkpoint}/phases", PHASES)

    def advance(batch: DataFrame, number: int) -> None:
        rows = batch.persist()
        earlier = phases.before(number)
        deliver(inning_transition(rows, include_trigger_run, earlier), number)
        phases.write(phases_after(rows, earlier), number)
        rows.unpersist()

    rows = deliveries.where(is_complete()).select("match_id", "seq", "inning", "total_run")
    return run(rows, checkpoint, for_each_batch=advance, **options)


def run(
    stream: DataFrame,
    checkpoint: str,
    *,
    sink: str | None = None,
    for_each_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream into Parquet files at ``sink`` or into ``for_each_batch``.

    With ``available_now`` it processes what has landed and stops; otherwise it
    runs on ``processing_time`` until stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if for_each_batch is not None:
        writer = writer.foreachBatch(for_each_batch)
    else:
        writer = writer.format("parquet").option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def into_folder(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that keeps each micro-batch in a folder of its own, so that a repeated one replaces it."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    return write


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``into_folder`` has written; no rows where no micro-batch ran yet."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch=-1")
    return spark.read.schema(schema).parquet(path).select(*schema.names)
