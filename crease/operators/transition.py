"""The innings transition: absorb the first innings, announce the target, pass the chase.

Per match in seq order: while the match is in its first innings, rows are
absorbed and their runs summed. At the first second-innings row one notice
carries the target (sum + 1) and that row and every later row pass through.
A match whose first row is not of the first innings passes everything and
announces nothing; a match that never reaches the second innings gives
nothing.

Every step is a per-match aggregate or a filter: the trigger is the match's
smallest second-innings seq, the absorbed runs a conditional sum. Aggregates
combine on each task before the shuffle, and rows meet their match's trigger by
chunks of seq, so a busy match does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.running import DEFAULT_CHUNK_WIDTH, attach_per_key

# Micro-batches are small, and so are the chunks that spread a busy match's rows.
BATCH_CHUNK_WIDTH = 1 << 12

OUTPUT = T.StructType([
    T.StructField("record_type", T.StringType()), T.StructField("match_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("inning", T.IntegerType()), T.StructField("total_run", T.IntegerType()), T.StructField("target_score", T.IntegerType()),
    T.StructField("first_innings_done", T.BooleanType()),
])
OUTPUT_COLUMNS = OUTPUT.names


# What is known of matches whose earlier rows were handled before: whether rows pass, and the runs absorbed so far.
PHASES = T.StructType(
    [T.StructField("match_id", T.StringType()), T.StructField("passing", T.BooleanType()), T.StructField("runs", T.LongType())]
)


def _phases(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Per match whether it begins in its first innings, the runs absorbed before, and the seq that ends the first innings."""
    phases = rows.groupBy("match_id").agg(
        F.min_by("inning", "seq").alias("_first_inning"),
        F.min(F.when(F.col("inning") == 2, F.col("seq"))).alias("_trigger"),
    )
    if earlier is None:
        return phases.select("match_id", "_trigger", (F.col("_first_inning") == 1).alias("_opens"), F.lit(0).alias("_runs"))
    return phases.join(earlier, "match_id", "left").select(
        "match_id", "_trigger", F.coalesce(~F.col("passing"), F.col("_first_inning") == 1).alias("_opens"),
        F.coalesce("runs", F.lit(0)).alias("_runs"),
    )


def phases_after(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rows of ``PHASES`` for the matches in ``rows`` after them."""
    runs = rows.groupBy("match_id").agg(F.sum("total_run").alias("_new"))
    return _phases(rows, earlier).join(runs, "match_id").select(
        "match_id", (~F.col("_opens") | F.col("_trigger").isNotNull()).alias("passing"), (F.col("_runs") + F.col("_new")).alias("runs")
    )


def inning_transition(valid: DataFrame, include_trigger_run: bool = True, earlier: DataFrame | None = None) -> DataFrame:
    """Target notices and passed rows in one output with a record_type column.

    With ``include_trigger_run`` (the feed's behaviour) the triggering row's
    runs are added to the target; without it the target is the cricket one.
    Matches in ``earlier`` (see ``PHASES``) go on from there.
    """
    rows = valid.select("match_id", "seq", "inning", "total_run")
    marked = attach_per_key(rows, _phases(rows, earlier), ["match_id"], "seq", DEFAULT_CHUNK_WIDTH if earlier is None else BATCH_CHUNK_WIDTH)
    opens_first = F.col("_opens")
    absorbed = opens_first & (F.col("seq") < F.col("_trigger"))
    passed = ~opens_first | (F.col("seq") >= F.col("_trigger"))

    notices = (
        marked.where(opens_first & F.col("_trigger").isNotNull() & (F.col("seq") <= F.col("_trigger")))
        .groupBy("match_id")
        .agg(
            F.max("_trigger").alias("seq"),
            F.max("_runs").alias("_before"),
            F.coalesce(F.sum(F.when(absorbed, F.col("total_run"))), F.lit(0)).alias("_absorbed"),
            F.max(F.when(F.col("seq") == F.col("_trigger"), F.col("total_run"))).alias("_trigger_run"),
        )
        .select(
            F.lit("target").alias("record_type"),
            "match_id",
            "seq",
            F.lit(None).cast("int").alias("inning"),
            F.lit(None).cast("int").alias("total_run"),
            (
                F.col("_before") + F.col("_absorbed") + (F.col("_trigger_run") if include_trigger_run else F.lit(0)) + 1
            ).cast("int").alias("target_score"),
            F.lit(True).alias("first_innings_done"),
        )
    )
    deliveries = marked.where(passed).select(
        F.lit("delivery").alias("record_type"),
        "match_id",
        "seq",
        "inning",
        "total_run",
        F.lit(None).cast("int").alias("target_score"),
        F.lit(None).cast("boolean").alias("first_innings_done"),
    )
    return notices.unionByName(deliveries).select(*OUTPUT_COLUMNS)
