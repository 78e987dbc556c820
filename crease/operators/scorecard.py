"""Player scorecards, and the progress of a chase beside the first innings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import is_legal, is_marker, is_wicket

# Extras that are not charged to the bowler, and dismissals that don't count as the bowler's.
NOT_CONCEDED = ["byes", "legbyes", "penalty"]
NOT_BOWLED = ["", "run out", "retired hurt"]


def player_scorecards(valid: DataFrame) -> DataFrame:
    """Balls, runs and wickets of everyone who batted or bowled, per match and innings.

    For batters, wickets counts their own dismissals, and a wide is no ball
    faced. '' names nobody, and start markers aren't deliveries. Every delivery
    adds a line for each player in it; the lines are summed on each task before
    the shuffle.
    """

    def line(role: str, player: str, balls=F.lit(0), runs=F.lit(0), wickets=F.lit(0), taking_part=F.lit(True)):
        part = F.when(taking_part, F.col(player)).otherwise("")
        return F.struct(
            F.lit(role).alias("role"), part.alias("player"), balls.cast("long").alias("balls"),
            runs.cast("long").alias("runs"), wickets.cast("long").alias("wickets"),
        )

    conceded = F.col("total_run").cast("long") - F.when(F.col("extra_type").isin(NOT_CONCEDED), F.col("extra_run")).otherwise(0)
    lines = F.array(
        line("batting", "batsman_name", F.col("extra_type") != "wides", F.col("batsman_run")),
        line("batting", "non_striker"),
        line("batting", "dismissed_player", wickets=F.lit(1), taking_part=is_wicket() == 1),
        line("bowling", "bowler", is_legal(), conceded, ~F.col("dismissal_kind").isin(NOT_BOWLED)),
    )
    return (
        valid.where(~is_marker())
        .select("match_id", "inning", F.inline(lines))
        .where("player <> ''")
        .groupBy("match_id", "inning", "role", "player")
        .agg(*[F.sum(c).alias(c) for c in ("balls", "runs", "wickets")])
    )


def over_comparison(valid: DataFrame) -> DataFrame:
    """Each over of a chase: its runs and wickets, and both sides' scores by its end.

    The first side's score is 0 before its first over and null if it never
    batted. Rows are summed per over first, so the window sees a few rows of a match.
    """
    first, second = (F.col("inning") == n for n in (1, 2))
    overs = (
        valid.where(F.col("inning").isin(1, 2))
        .groupBy("match_id", "over_num")
        .agg(
            F.sum(F.when(second, F.col("total_run"))).alias("runs"),
            F.sum(F.when(second, is_wicket())).alias("wickets"),
            F.sum(F.when(first, F.col("total_run"))).alias("first_runs"),
        )
    )
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("over_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    batted = F.count("first_runs").over(match) > 0
    return (
        overs.select(
            "match_id", "over_num", "runs", "wickets", F.sum("runs").over(so_far).alias("chase_score"),
            F.when(batted, F.coalesce(F.sum("first_runs").over(so_far), F.lit(0))).alias("first_score"),
        )
        .where(F.col("runs").isNotNull())
        .withColumn("lead", F.col("chase_score") - F.col("first_score"))
    )
