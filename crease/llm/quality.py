"""Text quality by the votes of the most similar labelled texts.

A text is described by how often each triple of neighbouring character kinds
occurs in it (letters by case, digits, white space, kinds of punctuation), by
how often each word does, and by how often words are repeated in a row.
Latent semantic analysis of labelled texts turns these counts into short
vectors. Every text is compared with all labelled vectors, in blocks, and its
nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import batch_function
from crease.llm.samples import sampled_texts

MOST_LABELLED = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512
# Similarities of equal vectors may differ by roundings.
TIE = 1e-6
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:", b"!?",
    b"'\"`", b"()[]{}", b"-_", b"|/\\", b"#$%&*+<=>@^~", bytes(range(0x80, 0x100)),
]
KIND_OF_BYTE = bytes(next((k for k, members in enumerate(KINDS) if b in members), len(KINDS)) for b in range(256))
N_TRIPLES = 16**3
# Words share these counts by their hashes.
N_WORDS = 2048
# A word's second, third ... place in a run of equal words; all further places count as the last.
N_PLACES = 16
N_TERMS = N_TRIPLES + N_WORDS + N_PLACES
LOWER = bytes(range(256)).lower()
ODD = 0x9E3779B97F4A7C15
POWERS = np.array([pow(ODD, i, 2**64) for i in range(64)], np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space; A-Z count as a-z."""
    letters = np.frombuffer(text.translate(LOWER), np.uint8)
    inside = letters > ord(" ")
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.empty(0, np.uint64)
    letters, inside, starts = letters[starts[0] :], inside[starts[0] :], starts - starts[0]
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    return np.add.reduceat(letters * inside * POWERS[place % len(POWERS)], starts) * np.uint64(ODD)


def terms(texts: list[bytes]) -> np.ndarray:
    """Damped counts of kind triples, words and places in runs of equal words, one row per text."""
    counts = np.zeros((len(texts), N_TERMS), np.float32)
    for row, text in zip(counts, texts):
        kinds = np.frombuffer((b"\n" + text + b"\n").translate(KIND_OF_BYTE), np.uint8).astype(np.uint16)
        if len(kinds) > 2:
            row[:N_TRIPLES] = np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=N_TRIPLES)
        words = word_hashes(text)
        if len(words):
            row[N_TRIPLES:-N_PLACES] = np.bincount((words >> np.uint64(40)).astype(np.int64) % N_WORDS, minlength=N_WORDS)
            runs = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            place = np.arange(len(words)) - np.repeat(runs, np.diff(runs, append=len(words)))
            row[-N_PLACES:] = np.bincount(np.minimum(place, N_PLACES), minlength=N_PLACES + 1)[1:]
    return np.log1p(counts, out=counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Model:
    """Projection of counts to latent vectors; the labelled vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit(documents: DataFrame, key: str, text: str, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Model:
    """Latent vectors of at most ``most_labelled`` labelled texts.

    ``labels`` has ``key`` and ``label``, 1 for good and 0 for bad texts; null
    labels are left out. Without labelled texts every score is 1.
    """
    count = batch_function(
        lambda: lambda column: pa.array([row.tobytes() for row in terms([t.as_py() for t in column]).astype(np.float16)], pa.binary()),
        "binary",
    )
    known = labels.select(key, F.col("label").cast("double").alias("label")).where("label IS NOT NULL")
    rows = sampled_texts(documents, key, text, known, most_labelled)
    drawn = rows.select(count(F.coalesce("text", F.lit("")).cast("binary")).alias("counts"), "label", key).collect()
    drawn.sort(key=lambda row: (row[key], row.label))  # the order of arrival would change roundings
    if not drawn:
        return Model(np.zeros((N_TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1))
    counts = np.frombuffer(b"".join(row.counts for row in drawn), np.float16).reshape(len(drawn), -1).astype(np.float32)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
    weighted = _unit(counts * rarity)
    # The leading right singular vectors, by subspace iteration from a fixed start.
    basis = np.random.default_rng(0).standard_normal((N_TERMS, DIMENSIONS + 8)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = rarity[:, None] * (basis @ turn[:DIMENSIONS].T)
    return Model(projection, _unit(counts @ projection), np.array([row.label for row in drawn]))


def scorer(spark: SparkSession, model: Model, neighbours: int = NEIGHBOURS) -> Callable[[Column | str], Column]:
    """A column function from texts to a score from 0 (bad) to 1 (good); null counts as empty.

    The score is the mean label of the nearest labelled texts, weighted by
    similarity. All equally similar ones at the border vote, so a text that is like
    none, such as an empty one, gets the mean of all labels.
    """
    shared = spark.sparkContext.broadcast((model.projection, model.vectors, model.labels))  # of bounded size

    def make() -> Callable[[pa.Array], pa.Array]:
        projection, vectors, labels = shared.value
        k = min(neighbours, len(labels))

        def block(texts: list[bytes]) -> np.ndarray:
            similarity = _unit(terms(texts) @ projection) @ vectors.T
            border = np.partition(similarity, -k, axis=1)[:, -k, None] - TIE
            votes = np.where(similarity >= border, np.maximum(similarity, TIE), 0)
            return votes @ labels / votes.sum(axis=1)

        def work(column: pa.Array) -> pa.Array:
            blocks = [column[i : i + BLOCK] for i in range(0, len(column), BLOCK)]
            scores = [block([(t.as_py() or "").encode() for t in texts]) for texts in blocks]
            return pa.array(np.clip(np.concatenate([np.empty(0), *scores]), 0, 1))

        return work

    return batch_function(make, "double")
