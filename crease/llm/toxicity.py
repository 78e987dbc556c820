"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled texts stand in for clean
ones, and the risk they add is corrected by the share of toxic texts among
them (the class prior). A linear model over the words of a text and their beginnings,
which inflected forms share, is fitted with numpy; texts are scored where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import batch_function
from crease.llm.samples import sampled_texts

MOST_TEXTS = 4000
STEMS = range(4, 9)
WORDS = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct words of a text, and their beginnings of 4 to 8 letters written with a hyphen."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {word[:i] + "-" for word in words for i in STEMS if i < len(word)}


def _feature_lists(column: pa.Array) -> pa.Array:
    return pa.array([sorted(features(text.as_py())) for text in column], pa.list_(pa.string()))


def _occurrences(documents: DataFrame, text: str, wanted: Iterable[str]) -> tuple[int, dict[str, int]]:
    """The number of documents, and in how many of them each wanted feature is."""
    shared = documents.sparkSession.sparkContext.broadcast(frozenset(wanted))

    def make() -> Callable[[pa.Array], pa.Array]:
        # Every document also has the feature '', which counts them.
        return lambda column: pa.array([["", *(shared.value & features(text.as_py()))] for text in column], pa.list_(pa.string()))

    found = documents.select(F.explode(batch_function(make, "array<string>")(text)).alias("feature"))
    counts = dict(found.groupBy("feature").count().collect())
    return counts.pop("", 0), counts


def fit(
    documents: DataFrame, key: str, text: str, positive: DataFrame, unlabelled: DataFrame, prior: float,
    most_texts: int = MOST_TEXTS, telling: float = 6,
) -> dict[str, float]:
    """Weights of features (and under '' the bias) of a toxicity model.

    ``positive`` holds keys of documents, ``unlabelled`` documents. At most
    ``most_texts`` of each are fitted, but features are counted in all unlabelled
    ones. ``prior`` is the share of toxic texts among those. Features count that are ``telling`` times as frequent in positive
    texts as in clean ones, of which the prior gives an estimate. Without positive or unlabelled texts every score is the prior.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    found = batch_function(lambda: _feature_lists, "array<string>")
    positives, others = (
        sampled_texts(documents, key, text, chosen.select(key), most_texts).select(
            F.lit(is_positive).alias("positive"), F.col(key).alias("key"), found("text").alias("found")
        )
        for chosen, is_positive in ((positive, True), (unlabelled, False))
    )
    texts = positives.union(others)
    sizes = dict(texts.groupBy("positive").count().collect())
    if len(sizes) < 2:
        return {"": float(np.log(prior / (1 - prior)))}
    n_positive, n_others = sizes[True], sizes[False]
    held = texts.select("positive", "key", F.explode("found").alias("feature"))
    # Features of a few texts say more about those texts than about toxicity.
    often = held.where("positive").groupBy("feature").agg(F.count("*").alias("n")).where(F.col("n") >= max(4, 0.002 * n_positive))
    often = {row.feature: row.n for row in often.collect()}  # bounded by the features of the sample
    n_unlabelled, in_unlabelled = _occurrences(unlabelled, text, often)

    def is_telling(feature: str) -> bool:
        share = often[feature] / n_positive
        in_clean = max((in_unlabelled.get(feature, 0) / n_unlabelled - prior * share) / (1 - prior), 0) + 1 / n_unlabelled
        return share >= telling * in_clean

    told = documents.sparkSession.createDataFrame([(feature,) for feature in often if is_telling(feature)], "feature string")
    pairs = held.join(told, "feature").select("positive", "key", "feature").collect()
    # Positive texts are numbered first. Texts without telling features only add to the numbers of texts.
    owners = [sorted({row.key for row in pairs if row.positive == side}) for side in (True, False)]
    place = {(True, key): i for i, key in enumerate(owners[0])} | {(False, key): n_positive + i for i, key in enumerate(owners[1])}
    numbers = {feature: i for i, feature in enumerate(sorted({row.feature for row in pairs}))}
    links = sorted((place[row.positive, row.key], numbers[row.feature]) for row in pairs)
    owner, number = np.array(links, np.int64).reshape(-1, 2).T
    weights = _minimise_risk(owner, number, n_positive, n_positive + n_others, len(numbers), prior)
    return {"": float(weights[-1])} | dict(zip(numbers, weights[:-1].tolist()))


def _minimise_risk(
    owner: np.ndarray, number: np.ndarray, n_positive: int, n: int, n_features: int, prior: float, rounds: int = 300
) -> np.ndarray:
    """Descend the non-negative PU risk of the logistic loss by gradient steps with momentum.

    The risk is prior * E+[loss(+1)] + max(0, Eu[loss(-1)] - prior * E+[loss(-1)]).
    Where the second part falls below zero, the model has begun to learn the
    sample by heart; the step then goes up that part instead.
    """
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    speed = np.zeros_like(weights)
    is_positive = np.arange(n) < n_positive
    share = np.where(is_positive, 1 / n_positive, 1 / (n - n_positive))
    for _ in range(rounds):
        margin = np.bincount(owner, weights[number], n) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin) * share
        rest = as_negative[~is_positive].sum() - prior * as_negative[is_positive].sum()
        slope_rest = np.where(is_positive, -prior, 1) * toxic * share
        if rest >= 0:
            slope = slope_rest + np.where(is_positive, prior * (toxic - 1) * share, 0)
        else:
            slope = -slope_rest
        decay = 1e-4 * np.append(weights[:-1], 0)
        speed = 0.9 * speed + np.append(np.bincount(number, slope[owner], n_features), slope.sum()) + decay
        weights -= 2 * speed
    return weights


def scorer(spark: SparkSession, model: dict[str, float]) -> Callable[[Column | str], Column]:
    """A column function from texts to the probability that they are toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the features of the sample

    def make() -> Callable[[pa.Array], pa.Array]:
        weights = shared.value
        known = weights.keys() - {""}

        def score(text: str | None) -> float:
            found = known.intersection(features(text))
            return float(1 / (1 + np.exp(-np.clip(weights[""] + sum(weights[f] for f in sorted(found)), -30, 30))))

        return lambda column: pa.array([score(text.as_py()) for text in column], pa.float64())

    return batch_function(make, "double")
