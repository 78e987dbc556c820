"""What a chase still needs, and how it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def required_run_rate(state: DataFrame) -> DataFrame:
    """Runs needed per six legal balls left, for every row of chase state.

    The rate is 0 once the target is reached, and null when runs are needed but
    no balls are left.
    """
    needed = F.greatest(F.col("target_runs") - F.col("current_score"), F.lit(0))
    return state.select(
        "match_id", "seq", "target_runs", "current_score", "balls_remaining", needed.alias("runs_needed")
    ).withColumn(
        "required_run_rate",
        F.when(F.col("runs_needed") == 0, 0.0).when(
            F.col("balls_remaining") > 0, F.lit(6.0) * F.col("runs_needed") / F.col("balls_remaining")
        ),
    )


def chase_result(positioned: DataFrame, first_innings: DataFrame) -> DataFrame:
    """How each chase ended: won by wickets in hand, tied, or lost by runs.

    ``positioned`` is chase state with row_no, ``first_innings`` has the match
    ids with a first innings; other matches are left out. Partial aggregates
    reduce a busy match on every task before the shuffle.
    """
    reached = F.col("current_score") >= F.col("target_runs")
    ends = positioned.groupBy("match_id").agg(
        F.first("target_runs").alias("target_runs"),
        F.max_by("current_score", "row_no").alias("final_score"),
        F.min_by(F.struct("seq", "balls_remaining", "wickets_down"), F.when(reached, F.col("row_no"))).alias("win"),
    )
    short = F.col("target_runs") - 1 - F.col("final_score")
    return ends.join(first_innings.select("match_id"), "match_id", "left_semi").select(
        "match_id",
        "target_runs",
        "final_score",
        F.when(F.col("win").isNotNull(), "won").when(short == 0, "tied").otherwise("lost").alias("result"),
        F.when(F.col("win").isNotNull(), 10 - F.col("win.wickets_down")).otherwise(short).alias("margin"),
        F.col("win.seq").alias("winning_seq"),
        F.col("win.balls_remaining").alias("balls_left"),
    )
