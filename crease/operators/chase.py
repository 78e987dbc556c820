"""Chase state: the model-input features after every second-innings delivery.

For each delivery of the chasing side the model needs the target, the score,
wickets fallen, legal balls left of the innings, and the runs and wickets of
the last 12 rows (wides and no-balls take a slot). All of them are running or
trailing sums per match in delivery order, computed by
``crease.operators.running.running_totals`` so that a replayed demo match with
a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import is_complete, is_legal, is_marker, is_wicket
from crease.operators.running import DEFAULT_CHUNK_WIDTH, attach_per_key, running_totals
from crease.operators.targets import DEFAULT_TARGET, innings_target, target_asof
from crease.schemas import CONTEXT_COLUMNS

# Balls in a T20 innings, and the rows in the recent-form frame.
TOTAL_BALLS = 120
RECENT_ROWS = 12


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Rows whose 14 delivery fields are all present; others are ignored."""
    return deliveries.where(is_complete())


def innings_route(valid: DataFrame, inning: int) -> DataFrame:
    """The rows of one innings; values other than 1 and 2 belong to no route."""
    return valid.where(F.col("inning") == F.lit(inning))


def delivery_flags(valid: DataFrame) -> DataFrame:
    """is_wicket and is_legal per delivery, beside match_id, seq and the two inputs."""
    return valid.select(
        "match_id",
        "seq",
        "extra_type",
        "dismissal_kind",
        is_wicket().alias("is_wicket"),
        is_legal().alias("is_legal"),
    )


def chase_scan(
    chase: DataFrame,
    *,
    keys: tuple[str, ...] = ("match_id",),
    targets: DataFrame | None = None,
    recent_rows: int = RECENT_ROWS,
    carry: tuple[str, ...] = (),
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    weight: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Running and trailing runs, wickets and legal balls over chase rows.

    ``chase`` holds the keys, seq, total_run, extra_type and dismissal_kind of
    the chase rows. Returns keys, seq, carry columns, the target columns of
    ``targets`` (one row per key) and run_runs, run_wkt, run_legal,
    last_runs, last_wkt, one row per input row, copies included (a row with
    ``weight`` n stands for n copies).
    """
    base = chase.select(
        *keys,
        "seq",
        *carry,
        F.col("total_run").alias("runs"),
        is_wicket().alias("wkt"),
        is_legal().alias("legal"),
        *([weight] if weight else []),
    )
    return running_totals(
        base,
        list(keys),
        "seq",
        ["runs", "wkt", "legal"],
        trailing=recent_rows,
        carry=list(carry),
        key_table=targets,
        chunk_width=chunk_width,
        weight=weight,
        unique=unique,
    )


def model_input_columns(
    scan: DataFrame,
    target: F.Column,
    total_balls: int = TOTAL_BALLS,
    with_position: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Shape a chase scan into the chase-state columns (model input plus seq).

    With ``with_position`` the row's 1-based position in its match's chase,
    row_no, is kept as a last column. Columns in ``carry`` follow unchanged.
    """
    return scan.select(
        "match_id",
        "seq",
        F.lit(2).alias("inning"),
        *[F.lit("").alias(c) for c in CONTEXT_COLUMNS],
        target.cast("int").alias("target_runs"),
        F.col("run_runs").cast("int").alias("current_score"),
        F.col("run_wkt").cast("int").alias("wickets_down"),
        (F.lit(total_balls) - F.col("run_legal")).cast("int").alias("balls_remaining"),
        F.col("last_runs").cast("int").alias("runs_last_12_balls"),
        F.col("last_wkt").cast("int").alias("wickets_last_12_balls"),
        *([F.col("row_no")] if with_position else []),
        *carry,
    )


def chase_state(
    deliveries: DataFrame,
    *,
    default_target: int = DEFAULT_TARGET,
    total_balls: int = TOTAL_BALLS,
    recent_rows: int = RECENT_ROWS,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    with_position: bool = False,
    unique: bool = False,
) -> DataFrame:
    """One model-input row per valid second-innings delivery, with its seq.

    The target is 1 + the match's whole first-innings runs (200 without a
    first innings). Nothing is clamped: balls_remaining may go below zero and
    start markers count as legal balls. ``unique`` says that no row is stored twice, which saves a shuffle.
    """
    valid = valid_deliveries(deliveries)
    targets = innings_target(valid)
    scan = chase_scan(
        innings_route(valid, 2), targets=targets, recent_rows=recent_rows, chunk_width=chunk_width, unique=unique
    )
    target = F.coalesce(F.col("target_runs"), F.lit(default_target))
    return model_input_columns(scan, target, total_balls, with_position)


def chase_state_asof(
    deliveries: DataFrame,
    window_target: DataFrame,
    window_seconds: int,
    *,
    default_target: int = DEFAULT_TARGET,
    total_balls: int = TOTAL_BALLS,
    recent_rows: int = RECENT_ROWS,
) -> DataFrame:
    """Chase state whose target is the latest windowed target known at each arrival."""
    valid = valid_deliveries(deliveries)
    chase = innings_route(valid, 2)
    scan = chase_scan(chase, recent_rows=recent_rows, carry=("arrival_ts",))
    with_target = target_asof(scan, window_target, window_seconds, default_target, arrivals=chase)
    return model_input_columns(with_target, F.col("target_runs"), total_balls)


def state_reset(
    deliveries: DataFrame,
    *,
    default_target: int = DEFAULT_TARGET,
    total_balls: int = TOTAL_BALLS,
    recent_rows: int = RECENT_ROWS,
) -> DataFrame:
    """Chase state where a start marker restarts the totals of its own innings.

    Markers cut the chase of a match into segments: a row's segment is the
    number of chase markers at or before it, itself a running total. Features
    are computed per (match, segment), markers are not emitted, and the target
    counts only first-innings rows after the match's last first-innings marker.
    """
    valid = valid_deliveries(deliveries)
    first = innings_route(valid, 1)
    last_marker = first.where(is_marker()).groupBy("match_id").agg(F.max("seq").alias("_m"))
    targets = (
        attach_per_key(first, last_marker, ["match_id"], "seq")
        .where(F.col("_m").isNull() | (F.col("seq") > F.col("_m")))
        .where(~is_marker())
        .groupBy("match_id")
        .agg((F.sum("total_run") + 1).cast("int").alias("target_runs"))
    )
    chase = innings_route(valid, 2)
    # Copies stay collapsed between the two scans: a non-marker row's segment
    # is the number of markers before it, the same for all of its copies.
    marks = running_totals(
        chase.select("match_id", "seq", is_marker().cast("int").alias("mark"), *_chase_inputs()),
        ["match_id"],
        "seq",
        ["mark"],
        carry=_chase_inputs(),
        expand=False,
    )
    segmented = marks.where(F.col("mark") == 0).select(
        "match_id", F.col("before_mark").alias("segment"), "seq", *_chase_inputs(), "copies"
    )
    scan = chase_scan(
        segmented, keys=("match_id", "segment"), targets=targets, recent_rows=recent_rows, weight="copies"
    )
    return model_input_columns(scan, F.coalesce(F.col("target_runs"), F.lit(default_target)), total_balls)


def _chase_inputs() -> list[str]:
    return ["total_run", "extra_type", "dismissal_kind"]


def latest_state(
    deliveries: DataFrame,
    *,
    default_target: int = DEFAULT_TARGET,
    total_balls: int = TOTAL_BALLS,
    recent_rows: int = RECENT_ROWS,
) -> DataFrame:
    """Current scoreboard: the chase state after the last chase row of every match.

    It needs whole totals and the last rows of a match only. Both are reduced on
    every task before the shuffle, so a busy match sends a few rows a task.
    """
    valid = valid_deliveries(deliveries)
    chase = innings_route(valid, 2).select(
        "match_id", "seq", "total_run", is_wicket().alias("wicket"), is_legal().alias("legal")
    )
    totals = chase.groupBy("match_id").agg(
        F.max("seq").alias("seq"),
        F.sum("total_run").alias("run_runs"),
        F.sum("wicket").alias("run_wkt"),
        F.sum("legal").alias("run_legal"),
    )
    from_last = F.row_number().over(Window.partitionBy("match_id").orderBy(F.desc("seq")))
    recent = chase.withColumn("back", from_last).where(F.col("back") <= recent_rows)
    recent = recent.groupBy("match_id").agg(F.sum("total_run").alias("last_runs"), F.sum("wicket").alias("last_wkt"))
    ends = totals.join(recent, "match_id").join(innings_target(valid), "match_id", "left")
    return model_input_columns(ends, F.coalesce(F.col("target_runs"), F.lit(default_target)), total_balls)
