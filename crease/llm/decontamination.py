"""Find and remove passages of benchmark items in training texts.

Items are dealt into parts of bounded size. One task builds the suffix automaton of
a part's items and streams texts through it: after each word the automaton knows
the longest run of words, ending there, that some item holds. A small filter of
hashed word runs tells beforehand which texts can hold a passage at all, and of
which parts, so that other texts are neither moved nor looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import batch_function, send_by_value, text_groups
from crease.llm.components import kept_on_disk

WINDOW = 10
PART_BYTES = 1 << 20
BLOCK_BYTES = 1 << 25
PIECE_WORDS = 1 << 14
BITMAP = 1 << 15  # bits of one of Spark's bitmaps
MOST_FILTER_BITS = 29  # 64 MB; with more windows the filter lets more through, which the automata then sort out
SALTS = 16
PROBES = 8  # bits for each window; a long text has many windows, and hardly any may pass by chance
STEP, MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
# Words are runs of lower-case letters, digits and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split(b" ")


def window_hashes(words: list[bytes], sizes: Iterable[int]) -> Iterator[np.ndarray]:
    """For each size the hashes of all runs of so many words, by first word."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = np.zeros_like(codes)
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        hashes = hashes[: len(words) - size + 1] * STEP + codes[size - 1 :]
        if size in sizes:
            yield hashes * MIX


def filter_place(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """Where a filter of 2^``bits`` bits has one of the bits of each hash."""
    return hashes * np.uint64(pow(int(MIX), probe, 2**64)) >> np.uint64(64 - bits)


class SuffixAutomaton:
    """All runs of words of some items, as the states of one automaton.

    A state stands for runs that end at the same places of the items; ``longest``
    is the length of its longest one, ``link`` the state of the longest run that
    ends at more places. Items shorter than ``window`` only count as a whole.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.names: dict[int, set[str]] = {}  # the items that hold a window, by its state
        self.whole: dict[int, list[tuple[int, str]]] = {}  # lengths and names of short items, by state
        # Later items may part states, so these are only looked up when all are there.
        ends, shorts = [], []
        for name, words in items:
            last, states = 0, []
            for word in words:
                last = self._extend(last, word)
                states.append(last)
            if len(words) >= window:
                ends += [(state, name) for state in states[window - 1 :]]
            else:
                shorts.append((name, words))
        for state, name in ends:
            self.names.setdefault(self.shortened(state, window), set()).add(name)
        for name, words in shorts:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole.setdefault(state, []).append((len(words), name))

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run that ``last`` stands for with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, self.longest[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            target = self.next[at][word]
            self.link[new] = target if self.longest[target] == self.longest[at] + 1 else self._split(at, target, word)
        return new

    def _state(self, edges: dict[bytes, int], longest: int, link: int = 0) -> int:
        self.next.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, target: int, word: bytes) -> int:
        """Part the shorter runs of ``target`` from it, as they now end at more places."""
        shorter = self._state(dict(self.next[target]), self.longest[at] + 1, self.link[target])
        self.link[target] = shorter
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = shorter
            at = self.link[at]
        return shorter

    def shortened(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a state's runs."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of words inside windows, as (first, after last), and the items that hold them."""
        stretches: list[tuple[int, int]] = []
        names: set[str] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            reach = 0
            if length >= self.window:
                reach = self.window
                names |= self.names[self.shortened(state, self.window)]
            if self.whole:
                up = state
                while up:
                    for size, name in self.whole.get(up, ()):
                        if size <= length:
                            reach = max(reach, size)
                            names.add(name)
                    up = self.link[up]
            if reach:
                first = at - reach
                while stretches and stretches[-1][1] >= first:
                    first = min(first, stretches.pop()[0])
                stretches.append((first, at))
        return stretches, names


class Benchmark:
    """A table of items, prepared for looking them up.

    ``pieces`` has ``part``, ``name`` and ``words`` (long items come in pieces that
    overlap), ``windows`` the ``hash`` of each window and its ``part``; ``sizes`` are the
    windows' lengths and ``filter`` has some bits for each hash.
    """

    def __init__(self, items: DataFrame, key: str, text: str, window: int = WINDOW, part_bytes: int = PART_BYTES):
        """Items with a null key have the key ""; items without words match nothing."""
        send_by_value()
        self.window, self.spark = window, items.sparkSession
        rows = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(text).cast("binary").alias("text"))
        pieces = kept_on_disk(rows.mapInArrow(_pieces(window), "name string, size int, words binary"))
        n_bytes, sizes = pieces.agg(F.sum(F.octet_length("words")), F.collect_set("size")).first()
        self.sizes, n_parts = set(sizes), 1 + (n_bytes or 0) // part_bytes
        self.bits = min(max(15, (8 * (n_bytes or 0)).bit_length()), MOST_FILTER_BITS)
        self.pieces = pieces.withColumn("part", F.pmod(F.xxhash64("name", "words"), F.lit(n_parts)).cast("int"))
        self.windows = kept_on_disk(self.pieces.mapInArrow(_piece_hashes, "hash long, part int").distinct())
        place = F.col("place") + 1  # bits are numbered from 1 in Spark's bitmaps
        maps = self.windows.select("hash").mapInArrow(_filter_places(self.bits), "place long").groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self.filter = np.zeros(1 << self.bits - 3, np.uint8)
        for number, bits in maps.collect():  # of bounded size
            self.filter[(number - 1) * BITMAP // 8 : number * BITMAP // 8] = np.frombuffer(bits, np.uint8)

    def suspicion(self) -> Callable[[Column | str], Column]:
        """A column function from texts to ``n_words`` and ``likely``, the hashes of windows that may be the items'."""
        sizes, bits, shared = self.sizes, self.bits, self.spark.sparkContext.broadcast(self.filter)
        kind = pa.struct([("n_words", pa.int64()), ("likely", pa.list_(pa.int64()))])

        def one(text: bytes) -> dict:
            words = [word for word in words_of(text) if word]
            likely = []
            for hashes in window_hashes(words, sizes):
                for probe in range(PROBES):
                    places = filter_place(hashes, probe, bits)
                    passing = shared.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
                    hashes = hashes[passing.astype(bool)]
                likely.append(hashes)
            found = np.unique(np.concatenate(likely)).view(np.int64) if likely else []
            return {"n_words": len(words), "likely": found}

        judge = batch_function(
            lambda: lambda column: pa.array([one(text) for texts in text_groups(column) for text in texts], kind),
            "n_words long, likely array<long>",
        )
        return lambda text: judge((F.col(text) if isinstance(text, str) else text).cast("binary"))

    def hits(self, suspects: DataFrame) -> DataFrame:
        """``id``, ``stretches`` (hit words as ``first`` and ``stop``) and ``items`` of the ``suspects`` that hold windows.

        These have a unique ``id``, ``text`` and ``likely``.
        """
        window = self.window
        salt = F.pmod("id", F.lit(SALTS)).cast("int").alias("salt")
        # A passage may be in many texts, so its hash meets them in several tasks.
        windows = self.windows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        wanted = suspects.select("id", salt, F.explode("likely").alias("hash")).join(windows, ["hash", "salt"]).select("id", "part").distinct()
        n_blocks = 1 + (suspects.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
        texts = wanted.join(suspects.select("id", "text"), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
        pieces = self.pieces.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("int"))))

        def search(pieces: pa.Table, texts: pa.Table) -> pa.Table:
            rows = []
            if len(texts):
                items = zip(pieces.column("name").to_pylist(), pieces.column("words").to_pylist())
                automaton = SuffixAutomaton(((name, words.split(b" ")) for name, words in items), window)
                for number, text in zip(texts.column("id"), texts.column("text")):
                    stretches, names = automaton.matches([word for word in words_of(text.as_py().encode()) if word])
                    if stretches:
                        spans = [{"first": first, "stop": stop} for first, stop in stretches]
                        rows.append({"id": number.as_py(), "stretches": spans, "items": sorted(names)})
            span = pa.struct([("first", pa.int32()), ("stop", pa.int32())])
            return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("stretches", pa.list_(span)), ("items", pa.list_(pa.string()))]))

        found = pieces.select("part", "block", "name", "words").groupBy("part", "block").cogroup(texts.groupBy("part", "block")).applyInArrow(
            search, "id long, stretches array<struct<first int, stop int>>, items array<string>"
        )
        return found.groupBy("id").agg(
            F.flatten(F.collect_list("stretches")).alias("stretches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )


def _pieces(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(*batch.columns):
                words = [word for word in words_of(text.as_py() or b"") if word]
                size = min(window, len(words))
                # Each window lies whole in one piece.
                pieces = [b" ".join(words[at : at + PIECE_WORDS + size - 1]) for at in range(0, len(words) - size + 1, PIECE_WORDS)] if size else []
                columns = [pa.array([name.as_py()] * len(pieces), pa.string()), pa.array([size] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["name", "size", "words"])

    return cut


def _piece_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, words, part in zip(*(batch.column(name) for name in ("size", "words", "part"))):
            for hashes in window_hashes(words.as_py().split(b" "), {size.as_py()}):
                columns = [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), part.as_py(), np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "part"])


def _filter_places(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            for probe in range(PROBES):
                yield pa.RecordBatch.from_arrays([pa.array(filter_place(hashes, probe, bits).astype(np.int64))], names=["place"])

    return places


def merged(stretches: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches as one, in order."""
    whole: list[tuple[int, int]] = []
    for first, stop in sorted((s["first"], s["stop"]) for s in stretches):
        if whole and first <= whole[-1][1]:
            whole[-1] = whole[-1][0], max(stop, whole[-1][1])
        else:
            whole.append((first, stop))
    return whole


def _places(text: bytes, stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches of words by bytes."""
    split = words_of(text)
    ends = accumulate(len(word) + 1 for word in split)
    places = [(end - 1 - len(word), end - 1) for word, end in zip(split, ends) if word]
    return [(places[first][0], places[stop - 1][1]) for first, stop in stretches]


def _per_hit(one: Callable[[str, list[tuple[int, int]]], object], kind: pa.DataType, returns: str) -> Column:
    """``one`` of each row's ``text`` and merged ``stretches``."""

    def work(rows: pa.Array) -> pa.Array:
        return pa.array([one(row["text"].as_py(), merged(row["stretches"].as_py())) for row in rows], kind)

    return batch_function(lambda: work, returns)(F.struct("text", "stretches"))


def find_leaks(docs: DataFrame, key: str, text: str, benchmark: Benchmark) -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` (words inside windows), ``items`` and ``spans`` for every document.

    A window is a run of so many words of an item, or a whole shorter item. ``items``
    are keys as strings, sorted; ``spans`` are the hit stretches, merged, by code
    points, end exclusive. Null has no words. Rows that repeat a key are told apart.
    """
    judged = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), benchmark.suspicion()(text).alias("found"))
    suspect = F.size("found.likely") > 0
    rows = judged.select("key", "found.n_words", "found.likely", F.when(suspect, F.col("text")).alias("text"))
    rows = kept_on_disk(rows).withColumn("id", F.monotonically_increasing_id())  # only texts that may hold a passage are written
    hits = benchmark.hits(rows.where("text IS NOT NULL"))

    def spans(text: str, stretches: list[tuple[int, int]]) -> list[dict[str, int]]:
        raw = text.encode()
        return [{"start": len(raw[:a].decode()), "stop": len(raw[:b].decode())} for a, b in _places(raw, stretches)]

    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    held = rows.select("id", "text").join(hits, "id")
    count = _per_hit(lambda _, stretches: sum(stop - first for first, stop in stretches), pa.int64(), "long")
    held = held.select("id", "items", count.alias("n_hit"), _per_hit(spans, kind, "array<struct<start int, stop int>>").alias("spans"))
    return rows.select("id", "key", "n_words").join(held, "id", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
    )


def remove_leaks(docs: DataFrame, text: str, benchmark: Benchmark, most_covered: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    Where windows cover more than the share ``most_covered`` of a text's words,
    the document goes; else the passages are cut out. Cutting can bring words
    together that make a new window, so texts are cut until none is left.
    Other columns and clean documents, null texts included, stay as they are.
    """
    judge, row = benchmark.suspicion(), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    clean = docs.where(F.size(judge(text)["likely"]) == 0)
    waiting = docs.select(row, F.col(f"`{text}`").alias("text"), judge(text).alias("found")).where(F.size("found.likely") > 0)
    waiting = kept_on_disk(waiting.select("row", "text", "found.n_words", "found.likely"))
    done, limit = [], most_covered

    def cut(text: str, stretches: list[tuple[int, int]]) -> dict:
        raw = text.encode()
        edges = [0, *(place for span in _places(raw, stretches) for place in span), len(raw)]
        left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        return {"n_hit": sum(stop - first for first, stop in stretches), "text": left}

    while not waiting.isEmpty():
        rows = waiting.withColumn("id", F.monotonically_increasing_id())
        hits = kept_on_disk(benchmark.hits(rows))
        done.append(rows.join(hits, "id", "left_anti").select("row", "text"))
        left = _per_hit(cut, pa.struct([("n_hit", pa.int64()), ("text", pa.string())]), "n_hit long, text string")
        changed = rows.join(hits, "id").select("row", "n_words", left.alias("cut")).where(F.col("cut.n_hit") <= limit * F.col("n_words"))
        again = kept_on_disk(changed.select("row", F.col("cut.text").alias("text"), judge("cut.text").alias("found")))
        again = again.select("row", "text", "found.n_words", "found.likely")
        done.append(again.where(F.size("likely") == 0).select("row", "text"))
        waiting, limit = again.where(F.size("likely") > 0), 1.0  # a document is judged by what it was
    fields = [F.col("text").alias(name) if name == text else F.col(f"row.`{name}`").alias(name) for name in docs.columns]
    return reduce(DataFrame.union, [clean, *(part.select(*fields) for part in done)])
