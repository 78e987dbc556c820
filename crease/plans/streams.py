"""Streaming jobs over landing files of the stored tables, run until drained.

Each job reads a table's files as a stream (``<folder>/<table>.parquet*``
picks up every file landing under that name), runs with a checkpoint below
the shared checkpoint folder, and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.messages import model_input_message
from crease.operators import targets, validation
from crease.plans.sinks import FEATURE_TOPIC, MATCH_STATE_TABLE
from crease.schemas import CHASE_STATE, CHASE_STATE_COLUMNS, MODEL_INPUT, MODEL_INPUT_COLUMNS, STORED_DELIVERY
from crease.session import scratch_path
from crease.sinks import jdbc, kv, topics
from crease.sources.topics import stored_message_stream, topic_columns
from crease.operators.transition import OUTPUT as TRANSITION
from crease.streaming import jobs
from crease.streaming.chase import OUTPUT, TARGET_LAST_WINDOW, run_chase
from crease.streaming.state_table import LATEST, StateTable
from crease.streaming.windows import current_targets, run_window_targets

LIVE_WINDOW_SECONDS = 10


def landing(folder: str, table: str) -> str:
    """Glob picking up every file that lands under a table's name in ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _drain(stream: DataFrame, work: str, **kw) -> None:
    query = jobs.run(stream, f"{work}/checkpoint", **kw)
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def delivery_source(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries read as a stream of landing files, with the bounded reader's fixed schema."""
    work = scratch_path(spark, "delivery-source")
    _drain(jobs.delivery_stream(spark, landing(folder, "deliveries")), work, sink=f"{work}/out")
    return _read(spark, f"{work}/out", STORED_DELIVERY)


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.delivery_stream(spark, landing(folder, "deliveries"))


def _chase(rows: DataFrame, name: str, **kw) -> DataFrame:
    """The chase state of a stream of deliveries, run until drained."""
    work = scratch_path(rows.sparkSession, name)
    run_chase(rows, f"{work}/checkpoint", jobs.into_folder(f"{work}/out"), **kw).awaitTermination()
    return jobs.read_folder(rows.sparkSession, f"{work}/out", OUTPUT).select(*CHASE_STATE_COLUMNS)


def chase_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state kept per match across micro-batches; targets count first-innings rows seen so far."""
    return _chase(_deliveries(spark, folder), "chase-stream")


def state_reset_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming chase state where a start marker reinitialises its innings' totals."""
    return _chase(_deliveries(spark, folder), "reset-stream", reset_on_marker=True)


def latest_per_match(chase_rows: DataFrame) -> DataFrame:
    """Per match, the chase row at the greatest position."""
    cols = [c for c in CHASE_STATE_COLUMNS if c != "match_id"]
    return (
        chase_rows.groupBy("match_id")
        .agg(F.max_by(F.struct(*cols), F.col("row_no")).alias("_v"))
        .select("match_id", *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def latest_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A live scoreboard table: each micro-batch upserts the latest row of its matches."""
    work = scratch_path(spark, "latest-state-stream")
    board = StateTable(spark, f"{work}/board", CHASE_STATE)
    upsert = lambda batch, number: board.write(latest_per_match(batch), number)
    run_chase(_deliveries(spark, folder), f"{work}/checkpoint", upsert).awaitTermination()
    return board.before(LATEST).select(*CHASE_STATE_COLUMNS)


def inning_transition_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Target notices and passed rows, with phase and running sum kept per match."""
    work = scratch_path(spark, "transition-stream")
    jobs.run_transition(_deliveries(spark, folder), f"{work}/checkpoint", jobs.into_folder(f"{work}/out")).awaitTermination()
    return jobs.read_folder(spark, f"{work}/out", TRANSITION)


def target_tumbling_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-window targets; the table holds what each window has so far."""
    checkpoint = scratch_path(spark, "window-target-stream")
    run_window_targets(_deliveries(spark, folder), checkpoint, LIVE_WINDOW_SECONDS).awaitTermination()
    return current_targets(spark, checkpoint)


def latest_target_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live table of each match's most recent 10-second first-innings target."""
    return targets.latest_target(target_tumbling_stream(spark, folder))


def message_deliveries(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid deliveries decoded from delivery-topic files landing at ``source`` (seq = offset)."""
    topic = topic_columns(stored_message_stream(spark, source, max_files_per_trigger))
    return validation.valid_deliveries(validation.checked_deliveries(topic)).drop("partition")


def publish_features(path: str):
    """foreachBatch writer appending chase rows as keyless JSON messages, seq in a header."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = model_input_message(batch).select(
            F.lit(None).cast("string").alias("key"), "value", "seq", topics.seq_header(F.col("seq")).alias("headers")
        )
        topics.write_file_topic(messages, path, FEATURE_TOPIC, write_no=batch_id)

    return publish


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Chase rows decoded from published feature messages, seq from the header."""
    back = topics.read_file_topic(spark, path)
    seq = F.filter("headers", lambda h: h["key"] == "seq")[0]["value"].cast("string").cast("long")
    parsed = back.select(seq.alias("seq"), F.from_json("value", MODEL_INPUT).alias("_m"))
    return parsed.select(F.col("_m.match_id").alias("match_id"), "seq", *[
        F.col(f"_m.{c}").alias(c) for c in MODEL_INPUT_COLUMNS[1:]
    ])


def live_chase(
    spark: SparkSession,
    source: str,
    work: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the live job: topic stream, validation, chase state, keyless JSON messages.

    Messages go to the feature topic kept at ``<work>/topic``; progress and
    per-match state are checkpointed at ``<work>/checkpoint``, so starting
    again with the same ``work`` resumes where the job stopped.
    """
    return run_chase(
        message_deliveries(spark, source, max_files_per_trigger),
        f"{work}/checkpoint",
        publish_features(f"{work}/topic"),
        available_now=available_now,
        processing_time=processing_time,
    )


def live_chase_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live job drained over the stored delivery topic; the published messages decoded."""
    work = scratch_path(spark, "live-chase")
    live_chase(spark, landing(folder, "delivery_messages"), work).awaitTermination()
    return read_published(spark, f"{work}/topic")


def chase_state_last_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live chase state whose target is the latest closed 10-second first-innings window."""
    rows = message_deliveries(spark, landing(folder, "delivery_messages"))
    return _chase(rows, "last-window-stream", target_mode=TARGET_LAST_WINDOW, window_seconds=LIVE_WINDOW_SECONDS)


def keep_scoreboard(deliveries: DataFrame, store: kv.Clients, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the JSON of each match's latest chase state in a key-value store."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_match(batch).withColumn("value", F.to_json(F.struct(*CHASE_STATE_COLUMNS)))
        kv.upsert(latest.select(F.col("match_id").alias("key"), "value", F.col("seq").alias("version")), store)

    return run_chase(deliveries, checkpoint, upsert, **kw)


def scoreboard_kv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live chase state into a key-value store: one entry per match, its latest row's JSON."""
    work = scratch_path(spark, "scoreboard")
    rows = message_deliveries(spark, landing(folder, "delivery_messages"))
    keep_scoreboard(rows, kv.folder_store(f"{work}/store"), f"{work}/checkpoint").awaitTermination()
    back = kv.read_folder_store(spark, f"{work}/store").select(F.from_json("value", CHASE_STATE).alias("row"))
    return back.select("row.*")


def feature_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Checked messages of the feature topic read as a stream."""
    return validation.checked_features(stored_message_stream(spark, landing(folder, "feature_messages")))


def keep_latest_features(checked: DataFrame, store: kv.Clients, checkpoint: str, **kw) -> StreamingQuery:
    """Keep each match's latest valid message of a stream of checked features in a key-value store.

    The latest is the one sent last, then that of the greatest partition and
    offset. These are the entry's version, so a message that comes late never
    replaces a newer one.
    """
    version = F.array(F.unix_micros("arrival_ts"), F.col("partition").cast("long"), "offset")
    latest = checked.where("_reason IS NULL").groupBy(F.col("match_id").alias("key")).agg(
        F.max(F.struct(version.alias("version"), "value")).alias("latest")
    ).select("key", "latest.*")
    return jobs.run(latest, checkpoint, for_each_batch=lambda batch, _: kv.upsert(batch, store), output_mode="update", **kw)


def feature_kv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per match, the latest valid model-input message read from the feature topic, in a store."""
    work = scratch_path(spark, "feature-snapshot")
    store = kv.folder_store(f"{work}/store")
    keep_latest_features(feature_stream(spark, folder), store, f"{work}/checkpoint").awaitTermination()
    return kv.read_folder_store(spark, f"{work}/store")


def append_features(checked: DataFrame, database: jdbc.Database, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append each valid message of a stream of checked features to a table once, also across restarts."""
    jdbc.create_table(checked.sparkSession, database, table, MODEL_INPUT)
    rows = validation.valid_features(checked).select(*MODEL_INPUT_COLUMNS)
    return jobs.run(rows, checkpoint, for_each_batch=lambda batch, n: jdbc.exactly_once_batch(batch, n, database, table), **kw)


def feature_table_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append every valid feature message once to match_state, also across restarts."""
    work = scratch_path(spark, "feature-table")
    database = jdbc.embedded_derby(spark, f"{work}/db")
    append_features(feature_stream(spark, folder), database, MATCH_STATE_TABLE, f"{work}/checkpoint").awaitTermination()
    return jdbc.read_table(spark, database, MATCH_STATE_TABLE, split_by="current_score")


INSERT_SELECT = """
SELECT match_id, target_runs, current_score, wickets_down, balls_remaining
FROM feature_rows
"""


def stream_insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Copy columns of the streaming feature table into a JDBC table with SQL, per micro-batch."""
    work = scratch_path(spark, "insert-select")
    database = jdbc.embedded_derby(spark, f"{work}/db")
    validation.valid_features(feature_stream(spark, folder)).createOrReplaceTempView("feature_rows")
    copy = spark.sql(INSERT_SELECT)
    jdbc.create_table(spark, database, "chase_summary", copy.schema)
    _drain(copy, work, for_each_batch=lambda batch, n: jdbc.exactly_once_batch(batch, n, database, "chase_summary"))
    return jdbc.read_table(spark, database, "chase_summary", split_by="current_score")


# A micro-batch starts every second; JDBC inserts go in batches of 200 rows.
FLUSH_INTERVAL = "1 second"


def start_batched_insert(checked: DataFrame, database: jdbc.Database, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Insert the typed rows of a stream of checked features into table feature_rows.

    Runs a micro-batch every second (or drains what has landed); each batch is
    inserted in JDBC batches of 200 rows and retried up to 5 times before the
    query fails. Rows carry partition and offset, so a retried batch's repeats
    can be dropped by readers.
    """
    rows = validation.valid_features(checked).drop("arrival_ts")
    # Databases reserve the words partition and offset.
    rows = rows.withColumnsRenamed({"partition": "partition_no", "offset": "offset_no"})
    jdbc.create_table(checked.sparkSession, database, "feature_rows", rows.schema)

    def insert(batch: DataFrame, batch_id: int) -> None:
        jdbc.append_with_retry(batch, database, "feature_rows", batch_rows=jdbc.BATCH_ROWS, retries=jdbc.RETRIES)

    return jobs.run(rows, checkpoint, for_each_batch=insert, available_now=available_now, processing_time=FLUSH_INTERVAL)


def jdbc_batched_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The batched insert drained over the stored feature topic; the table read back."""
    work = scratch_path(spark, "batched-insert")
    database = jdbc.embedded_derby(spark, f"{work}/db")
    start_batched_insert(feature_stream(spark, folder), database, f"{work}/checkpoint", available_now=True).awaitTermination()
    rows = jdbc.read_table(spark, database, "feature_rows", split_by="offset_no")
    return rows.withColumnsRenamed({"partition_no": "partition", "offset_no": "offset"})


def deliver_everywhere(
    deliveries: DataFrame, topic: str, database: jdbc.Database, table: str, store: kv.Clients, checkpoint: str, **kw
) -> StreamingQuery:
    """Send the chase state of a stream of deliveries to a topic, a table and a key-value store.

    The stream is read once. The topic gets a JSON message for each row, the table keeps each row once; the store has
    the JSON of each match's latest row. A failure in any of them fails the
    micro-batch, which a restart from the checkpoint repeats.
    """
    jdbc.create_table(deliveries.sparkSession, database, table, MODEL_INPUT)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish_features(topic)(batch, batch_id)
        jdbc.exactly_once_batch(batch.select(*MODEL_INPUT_COLUMNS), batch_id, database, table)
        latest = model_input_message(latest_per_match(batch))
        kv.upsert(latest.select(F.col("match_id").alias("key"), "value", F.col("seq").alias("version")), store)
        batch.unpersist()

    return run_chase(deliveries, checkpoint, deliver, **kw)


def live_sinks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chase state of the delivery topic in the feature topic, the match_state table and the dashboard's store, read back."""
    work = scratch_path(spark, "live-sinks")
    database = jdbc.embedded_derby(spark, f"{work}/db")
    rows = message_deliveries(spark, landing(folder, "delivery_messages"))
    deliver_everywhere(
        rows, f"{work}/topic", database, MATCH_STATE_TABLE, kv.folder_store(f"{work}/store"), f"{work}/checkpoint"
    ).awaitTermination()
    stored = kv.read_folder_store(spark, f"{work}/store").select(F.from_json("value", MODEL_INPUT).alias("row")).select("row.*")
    held = {"topic": read_published(spark, f"{work}/topic"), "table": jdbc.read_table(spark, database, MATCH_STATE_TABLE, split_by="current_score"), "store": stored}
    topic, table, store = (rows.select(F.lit(sink).alias("sink"), *MODEL_INPUT_COLUMNS) for sink, rows in held.items())
    return topic.unionByName(table).unionByName(store)
