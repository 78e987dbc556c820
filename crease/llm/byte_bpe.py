"""Byte-level BPE: encode texts into token ids with offsets, and decode them.

Texts are cut into pieces (see ``pretokens``); each distinct piece is merged
once per task and then taken from a cache.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from crease.llm.batches import batch_function, text_groups
from crease.llm.pretokens import codepoint_classes, pieces

CACHED_PIECES = 3 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int], without: bytes = b"") -> list[bytes]:
    """The tokens of one piece: the adjacent pair of lowest rank is joined until none is left.

    The token ``without`` is not made.
    Pairs wait in a heap, so a piece of n bytes takes n log n steps.
    """
    import heapq

    n = len(piece)
    ends = list(range(1, n + 1))  # of the part that starts here; 0: no part starts here
    before = list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < n and (rank := ranks.get(pair := piece[start : ends[middle]])) is not None and pair != without:
            heapq.heappush(heap, (rank, start, ends[middle]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= n or middle >= end or ends[middle] != end:
            continue  # one of its parts has been joined meanwhile
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            offer(start)
        if start:
            offer(before[start])
    parts, at = [], 0
    while at < n:
        parts.append(piece[at : ends[at]])
        at = ends[at]
    return parts


class PieceCache:
    """A value for each piece, computed when first asked for.

    ``kept`` holds the values; it starts afresh when full, which costs time and
    changes no result.
    """

    def __init__(self, compute: Callable[[str], object], kept: dict, most: int = CACHED_PIECES):
        self.compute, self.kept, self.most = compute, kept, most

    def values(self, pieces: list[str]) -> list:
        found = list(map(self.kept.get, pieces))
        for i, value in enumerate(found):
            if value is None:
                found[i] = self._add(pieces[i])
        return found

    def _add(self, piece: str) -> object:
        if (value := self.kept.get(piece)) is None:
            value = self.compute(piece)
            if len(self.kept) >= self.most:
                self.kept.clear()
            if len(piece) <= 64:
                self.kept[piece] = value
        return value


def _shared(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """What encoding needs. The vocabulary bounds its size; each Python worker fills its own copy of the last
    dictionary with merged pieces and keeps it between tasks."""
    return spark.sparkContext.broadcast((ranks, codepoint_classes(), {}))


def _encoding(shared: Broadcast) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from texts to all their token ids, the byte of its text at which each starts, and tokens per text."""
    ranks, classes, kept = shared.value
    cache = PieceCache(lambda piece: np.array([ranks[t] for t in merge(piece.encode(), ranks)], np.int32).tobytes(), kept)
    sizes = token_sizes(ranks)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts, n_parts = pieces(texts, classes)
        tokens = cache.values(parts)
        ids = np.frombuffer(b"".join(tokens), np.int32)
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))]) // 4
        n_tokens = np.diff(upto[np.concatenate([[0], np.cumsum(n_parts)])])
        starts = np.cumsum(sizes[ids]) - sizes[ids]
        some = n_tokens > 0
        first = (np.cumsum(n_tokens) - n_tokens)[some]
        return ids, (starts - np.repeat(starts[first], n_tokens[some])).astype(np.int32), n_tokens

    return encode


def _decoding(ranks: dict[bytes, int]) -> Callable[[np.ndarray, np.ndarray], bytes]:
    """A function from token ids and their offsets to bytes."""
    sizes = token_sizes(ranks)
    begins = np.zeros(len(sizes), np.int64)
    ordered = sorted(ranks, key=ranks.__getitem__)
    begins[[ranks[token] for token in ordered]] = np.cumsum([0, *map(len, ordered)])[:-1]
    table = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(ids: np.ndarray, offsets: np.ndarray) -> bytes:
        n = sizes[ids]
        return table[np.repeat(begins[ids] - offsets, n) + np.arange(n.sum())].tobytes()

    return decode


def _lists(counts: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *values]))


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from texts to tokens: ``ids`` and ``offsets``, the byte at which each token starts.

    Null and empty texts have no tokens. Strings that look like special tokens
    are ordinary text.
    """
    shared = _shared(spark, ranks)

    def make() -> Callable[[pa.Array], pa.Array]:
        encode = _encoding(shared)

        def work(column: pa.Array) -> pa.Array:
            ids, offsets, counts = zip(*map(encode, text_groups(column))) if len(column) else ([], [], [])
            return pa.StructArray.from_arrays([_lists(counts, ids), _lists(counts, offsets)], names=["ids", "offsets"])

        return work

    return batch_function(make, "ids array<int>, offsets array<int>")


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from such tokens to the bytes they stand for, each token's put at its offset.

    Null tokens give null.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def make() -> Callable[[pa.Array], pa.Array]:
        decode = _decoding(shared.value)

        def work(tokens: pa.Array) -> pa.Array:
            rows = zip(tokens.field("ids"), tokens.field("offsets"))
            return pa.array(
                [decode(i.values.to_numpy(), o.values.to_numpy()) if i.is_valid and o.is_valid else None for i, o in rows],
                pa.binary(),
            )

        return work

    return batch_function(make, "binary")


def round_trip(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from texts to ``ids`` and ``decoded``, the bytes decoded from them.

    It gives what ``encoder`` and then ``decoder`` give, without sending the
    tokens to Spark and back in between.
    """
    shared = _shared(spark, ranks)

    def make() -> Callable[[pa.Array], pa.Array]:
        encode, decode = _encoding(shared), _decoding(shared.value[0])

        def work(column: pa.Array) -> pa.Array:
            ids, counts, decoded = [], [], []
            for texts in text_groups(column):
                found, offsets, n_tokens = encode(texts)
                ids.append(found)
                counts.append(n_tokens)
                cuts = np.cumsum(n_tokens)[:-1]
                decoded += map(decode, np.split(found, cuts), np.split(offsets, cuts))
            return pa.StructArray.from_arrays([_lists(counts, ids), pa.array(decoded, pa.binary())], names=["ids", "decoded"])

        return work

    return batch_function(make, "ids array<int>, decoded binary")


def token_sizes(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of each token, by its id."""
    sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return sizes
