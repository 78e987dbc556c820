"""Count the tokens that a byte-level BPE tokenizer gives a text, without encoding it.

The vocabulary is compiled into a deterministic transducer over bytes whose
transitions carry the change in the number of tokens. BPE splits a text such
that every prefix of the split is the split of that prefix; hence a byte either
ends the one token that fits the split before it or extends a token under way.
The transducer follows all tokens that may be under way at once. Its states are
made when first reached.

A text is first cut into pieces by a smaller automaton, whose state maps are
composed by a prefix scan over blocks of the text (see ``pretokens``). The
transducer restarts with each piece, so a text's count is the sum over its pieces.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from crease.llm.batches import batch_function, text_groups
from crease.llm.byte_bpe import PieceCache, merge
from crease.llm.pretokens import codepoint_classes, pieces

MOST_TRANSITIONS = 1 << 17
NEVER = 1 << 62


def read_tokenizer(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Ranks of the tokens, and the special strings, of a tokenizer's JSON file.

    The file writes bytes as characters: visible Latin-1 ones stand for
    themselves, the others for 256 and up in order.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes([b]): -1 for b in range(256)}
    for rank, pair in enumerate(tokenizer["model"]["merges"]):
        joined = "".join(pair) if isinstance(pair, list) else pair.replace(" ", "")
        ranks.setdefault(bytes(byte_of[c] for c in joined), rank)
    return ranks, [token["content"] for token in tokenizer["added_tokens"]]


class CountingTransducer:
    """Bytes in, number of tokens out.

    A state lists the tokens that may be under way, each as (bytes so far,
    the token before it, tokens up to there less tokens of the whole prefix).
    When the transitions exceed ``most`` they are dropped and made again as
    needed, which bounds memory and changes no count.
    """

    START = ((b"", b"", 0),)

    def __init__(self, ranks: dict[bytes, int], most: int = MOST_TRANSITIONS):
        self.ranks, self.most = ranks, most
        self.beginnings = frozenset(token[:i] for token in ranks for i in range(1, len(token)))
        self.edges: dict[tuple[bytes, int], tuple[bytes, ...]] = {}
        self._restart()

    def _restart(self) -> None:
        self.numbers, self.states = {self.START: 0}, [self.START]
        self.transitions: dict[int, tuple[int, int]] = {}

    def _edge(self, token: bytes, side: int) -> tuple[bytes, ...]:
        """The parts that stand at one end of a token while it is merged, from a single byte to all of it."""
        if (known := self.edges.get((token, side))) is None:
            halves = merge(token, self.ranks, without=token)
            known = (*self._edge(halves[side], side), token) if len(token) > 1 else (token,)
            self.edges[token, side] = known
        return known

    def _follows(self, token: bytes, before: bytes) -> bool:
        """Whether BPE leaves these two tokens side by side.

        It doesn't if, at some time, the parts that meet between them make a
        pair of lower rank than those that join either part to its own token.
        """
        if not before:
            return True
        left, right = self._edge(before, -1), self._edge(token, 0)
        i = j = 0
        while True:
            next_left = self.ranks[left[i + 1]] if i + 1 < len(left) else NEVER
            next_right = self.ranks[right[j + 1]] if j + 1 < len(right) else NEVER
            across = self.ranks.get(left[i] + right[j], NEVER)
            if across < next_left and across <= next_right:
                return across == NEVER
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _add(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(part + bytes([byte]), before, n) for part, before, n in self.states[state]]
        last, change = next(
            (part, n + 1) for part, before, n in grown if part in self.ranks and self._follows(part, before)
        )
        target = (*((part, before, n - change) for part, before, n in grown if part in self.beginnings), (b"", last, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        self.transitions[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        if len(self.transitions) > self.most:
            self._restart()
        state = total = 0
        find = self.transitions.get
        for byte in piece:
            state, change = find(state << 8 | byte) or self._add(state, byte)
            total += change
        return total


def token_counter(spark: SparkSession, ranks: dict[bytes, int], special: list[str]) -> Callable[[Column | str], Column]:
    """A column function from texts to their number of tokens; null and empty texts have none.

    Each special string found in a text counts as one token.
    """
    # The vocabulary bounds its size. Each Python worker keeps its own copy, with what it has compiled, between tasks.
    shared = spark.sparkContext.broadcast((ranks, codepoint_classes(), {}))

    def make() -> Callable[[pa.Array], pa.Array]:
        ranks, classes, kept = shared.value
        if not kept:
            kept |= {"transducer": CountingTransducer(ranks), "counts": {}}
        transducer = kept["transducer"]
        cache = PieceCache(lambda piece: transducer.count(piece.encode()), kept["counts"])

        def work(column: pa.Array) -> pa.Array:
            n_tokens = [np.empty(0, np.int64)]
            for texts in text_groups(column):
                between = [split_special(text, special) for text in texts]
                n_parts = np.array([len(parts) for parts in between])
                found, n_found = pieces([part for parts in between for part in parts], classes)
                text_of = np.repeat(np.repeat(np.arange(len(texts)), n_parts), n_found)
                counts = np.array(cache.values(found), np.int64)
                n_tokens.append(n_parts - 1 + np.bincount(text_of, counts, len(texts)).astype(np.int64))
            return pa.array(np.concatenate(n_tokens))

        return work

    return batch_function(make, "long")


def split_special(text: str, special: list[str]) -> list[str]:
    """The texts between special strings; the leftmost special string counts, then the longest."""
    parts, start = [], 0
    while found := [(at, -len(s)) for s in special if s and (at := text.find(s, start)) >= 0]:
        at, size = min(found)
        parts.append(text[start:at])
        start = at - size
    return [*parts, text[start:]]
