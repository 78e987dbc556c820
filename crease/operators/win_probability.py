"""The chasing side's chance of winning, learned from how other chases ended.

A logistic model sees the runs still needed, the legal balls left, the wickets
in hand and the required rate. Matches are dealt into folds by their id, and a
match is judged by the model of its fold, which has seen the other folds only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.running import attach_per_key

FOLDS = 5
PENALTY = 0.001


def _situation() -> list[Column]:
    """Runs needed, balls left and wickets in hand, within the range that makes a difference."""
    bounded = lambda c, most: F.greatest(F.least(c, F.lit(most)), F.lit(0))
    return [
        bounded(F.col("target_runs") - F.col("current_score"), 300).alias("needed"),
        bounded(F.col("balls_remaining"), 120).alias("balls"),
        bounded(10 - F.col("wickets_down"), 10).alias("wickets"),
    ]


def _features() -> list[Column]:
    rate = F.least(6.0 * F.col("needed") / F.greatest("balls", F.lit(1)), F.lit(36.0))
    return [F.col("needed") / 100.0, F.col("balls") / 120.0, F.col("wickets") / 10.0, rate / 12.0]


def _fold() -> Column:
    return F.pmod(F.xxhash64("match_id"), F.lit(FOLDS))


def chase_outcomes(state: DataFrame, first_innings: DataFrame) -> DataFrame:
    """Per match its number of chase rows, and whether it was won; null for matches without a first innings."""
    ends = state.groupBy("match_id").agg(
        F.count("*").alias("n_rows"), F.bool_or(F.col("current_score") >= F.col("target_runs")).alias("reached")
    )
    known = first_innings.select("match_id", F.lit(True).alias("known"))
    return ends.join(known, "match_id", "left").select("match_id", "n_rows", F.when(F.col("known"), F.col("reached")).alias("won"))


def situations(state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How often chases stood in each situation and went on to be won or lost, by fold; every match weighs the same.

    There are only so many situations, so the table stays small however many deliveries there are.
    """
    stood = state.where("current_score < target_runs").select("match_id", *_situation())
    stood = stood.groupBy("match_id", "needed", "balls", "wickets").count()
    return (
        stood.join(outcomes.where("won IS NOT NULL"), "match_id")
        .groupBy(_fold().alias("fold"), "needed", "balls", "wickets", F.col("won").cast("double").alias("won"))
        .agg(F.sum(F.col("count") / F.col("n_rows")).alias("weight"))
    )


def learn(table: DataFrame) -> list[list[float]]:
    """For each fold the intercept and weights of a model of ``situations`` in the other folds.

    An evenly balanced situation, won once and lost once, is added to each, so
    that a model exists however few matches there are.
    """
    even = table.sparkSession.range(2).select(
        F.lit(-1).cast("long").alias("fold"), F.lit(70).alias("needed"), F.lit(60).alias("balls"), F.lit(6).alias("wickets"),
        F.col("id").cast("double").alias("won"), F.lit(1.0).alias("weight"),
    )
    names = ["needed_part", "balls_part", "wickets_part", "rate"]
    rows = table.unionByName(even).select("fold", "won", "weight", *[f.alias(n) for f, n in zip(_features(), names)])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    regression = LogisticRegression(labelCol="won", weightCol="weight", regParam=PENALTY)
    models = [regression.fit(rows.where(F.col("fold") != fold)) for fold in range(FOLDS)]
    return [[float(model.intercept), *map(float, model.coefficients)] for model in models]


def win_probability(state: DataFrame, outcomes: DataFrame, models: list[list[float]]) -> DataFrame:
    """``match_id``, ``seq``, ``win_probability`` and ``won`` for every row of chase state; 1 once the target is reached."""
    model = F.array(*[F.array(*map(F.lit, weights)) for weights in models])[_fold().cast("int")]
    judged = state.select("match_id", "seq", (F.col("current_score") >= F.col("target_runs")).alias("reached"), *_situation())
    margin = sum((model[i] * f for i, f in enumerate(_features(), 1)), model[0])
    chances = judged.select(
        "match_id", "seq", F.when(F.col("reached"), 1.0).otherwise(1 / (1 + F.exp(-margin))).alias("win_probability")
    )
    return attach_per_key(chances, outcomes.select("match_id", "won"), ["match_id"], "seq")
