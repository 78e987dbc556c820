"""First-innings targets: per match, per time window, and as of a chase delivery.

The target a chasing side must reach is the first side's runs plus one. The
live feed publishes it per processing-time window, so besides the whole
innings total the module offers windowed targets, the latest one per match,
and an as-of lookup of the target known when a chase delivery arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import is_wicket

# Target used when a match has no first-innings row.
DEFAULT_TARGET = 200


def innings_target(valid: DataFrame) -> DataFrame:
    """match_id, target_runs: 1 + first-innings runs, per match with a first innings."""
    return (
        valid.where(F.col("inning") == 1)
        .groupBy("match_id")
        .agg((F.sum("total_run") + 1).cast("int").alias("target_runs"))
    )


def innings_totals(valid: DataFrame) -> DataFrame:
    """First-innings runs, wickets and deliveries per match (wides and markers count)."""
    return (
        valid.where(F.col("inning") == 1)
        .groupBy("match_id")
        .agg(
            F.sum("total_run").cast("long").alias("runs"),
            F.sum(is_wicket()).cast("long").alias("wickets"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def window_targets(valid: DataFrame, window_seconds: int) -> DataFrame:
    """Per match and tumbling window of arrival_ts: 1 + runs of its first-innings rows.

    Windows align to whole UTC seconds divisible by the width. Returns
    match_id, window_start, window_end, target_runs; only windows with rows.
    """
    width = f"{int(window_seconds)} seconds"
    return (
        valid.where(F.col("inning") == 1)
        .groupBy("match_id", F.window("arrival_ts", width).alias("w"))
        .agg((F.sum("total_run") + 1).cast("int").alias("target_runs"))
        .select(
            "match_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "target_runs",
        )
    )


def latest_target(window_target: DataFrame) -> DataFrame:
    """Per match, the target of its window with the greatest end."""
    return window_target.groupBy("match_id").agg(
        F.max("window_end").alias("window_end"),
        F.max_by("target_runs", "window_end").alias("target_runs"),
    )


def target_asof(
    rows: DataFrame,
    window_target: DataFrame,
    window_seconds: int,
    default_target: int = DEFAULT_TARGET,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Attach to each row the target of its match's latest window ending by its arrival.

    ``rows`` has match_id and arrival_ts; ``window_target`` comes from
    ``window_targets`` with the same width. A window ending exactly at the
    arrival counts. Rows of matches with no earlier window get the default.

    Window ends are multiples of the width, so the latest window ending by time
    t is the latest ending by the slot ``floor(t / width) * width``. The lookup
    therefore runs over the distinct (match, slot) pairs of the rows: each
    slot is filled forward from the windows before it, per match in slot
    order, and rows join their slot on (match, slot). The fill-forward window
    holds one entry per slot, bounded by the time span rather than the row
    count, and the row join spreads a busy match over all its slots. Where
    ``rows`` are costly to compute, ``arrivals`` can name a cheaper table with
    the same match_id and arrival_ts values to take the slots from.
    """
    width = int(window_seconds)

    def slot_of(ts):
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)

    slots = (rows if arrivals is None else arrivals).select("match_id", slot_of(F.col("arrival_ts")).alias("_slot")).distinct()
    ends = window_target.select(
        "match_id", F.col("window_end").alias("_slot"), F.col("target_runs").alias("_t")
    )
    timeline = slots.withColumn("_t", F.lit(None).cast("int")).unionByName(ends)
    # A window end and a row slot may coincide; the window sorts first so it counts.
    fill = (
        Window.partitionBy("match_id")
        .orderBy("_slot", F.col("_t").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = (
        timeline.withColumn("_known", F.last("_t", ignorenulls=True).over(fill))
        .where(F.col("_t").isNull())
        .select("match_id", "_slot", "_known")
    )
    return (
        rows.withColumn("_slot", slot_of(F.col("arrival_ts")))
        .join(filled, on=["match_id", "_slot"], how="left")
        .withColumn("target_runs", F.coalesce(F.col("_known"), F.lit(default_target)).cast("int"))
        .drop("_slot", "_known")
    )
