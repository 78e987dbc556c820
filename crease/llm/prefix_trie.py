"""The trie of logged conversations: which beginnings they share, and what storing each only once would save.

A conversation's path is the sequence of its turns' digests. Paths are split into
shards by ranges, so all conversations with the same beginning lie side by side.
The beginnings of the paths that separate the shards are the trie's skeleton: only
they can have members in several shards. One pass over each sorted shard finishes
all other nodes; what it finds of the skeleton's nodes is added up afterwards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import batch_function, send_by_value
from crease.llm.components import kept_on_disk

# A turn in a path: 16 bytes of its digest, 8 of its text's length.
DIGEST, TURN = 16, 24
SHARD_TURNS = 1 << 18
# Bounds of what is broadcast. With more shards than this each one grows, which takes time, not memory.
MOST_SHARDS, SPLITTER_TURNS = 1 << 14, 64
SAMPLE_PER_SHARD = 8
ROWS_OUT = 1 << 14
NODE = pa.schema([
    ("path", pa.binary()), ("parent", pa.binary()), ("conversation", pa.int64()), ("depth", pa.int64()), ("parent_conversation", pa.int64()),
    ("n_conversations", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()),
    ("text_bytes", pa.int64()), ("ends", pa.string()),
])
NODE_COLUMNS = (
    "path binary, parent binary, conversation long, depth long, parent_conversation long, n_conversations long, "
    "n_children long, n_leaves long, saved_bytes long, text_bytes long, ends string"
)


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value.cast("binary"), 256)), 1, DIGEST)


def conversation_paths(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation`` and ``path`` of each conversation."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    one = F.concat(F.hex(_digest(said)), F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * (TURN - DIGEST), "0"))
    placed = turns.select(F.col(conversation).cast("long").alias("conversation"), F.struct(F.col(turn).alias("turn"), one.alias("one")).alias("turn"))
    gathered = placed.where("conversation IS NOT NULL").groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return gathered.select("conversation", F.unhex(F.array_join("turns.one", "")).alias("path"))


def _ends(paths: DataFrame) -> DataFrame:
    """``name`` of each path and ``ends``, the SHA-256 of its conversations' numbers in ascending order, joined by commas.

    Any number of conversations may be equal, so their numbers stream through the hash function.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            names, ends = [], []
            for name, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == current:
                    state.update(b",%d" % number)
                    continue
                if current is not None:
                    names.append(current)
                    ends.append(state.hexdigest())
                current, state = name, sha256(b"%d" % number)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(ends, pa.string())], names=["name", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["name", "ends"])

    named = paths.select(_digest(F.col("path")).alias("name"), "conversation")
    return named.repartition("name").sortWithinPartitions("name", "conversation").mapInArrow(hashed, "name binary, ends string")


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    n = min(len(a), len(b)) // TURN
    if a[: n * TURN] == b[: n * TURN]:
        return n
    low, high = 0, n  # the first `low` turns are equal, the first `high` aren't
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """A beginning of the paths seen last; ``finished`` holds its children that wait for the smallest conversation here."""

    __slots__ = ("conversation", "n", "children", "leaves", "saved", "ends", "finished")

    def __init__(self) -> None:
        self.conversation, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.finished = None, []


def shard_nodes(splitters: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from sorted rows (shard, path, conversation, n, ends) to rows of ``NODE``.

    Nodes of the skeleton have a ``path``, other nodes whose parent is in the skeleton have that in ``parent``.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, path, bones = None, b"", 0
        trail: list[Node] = []  # the open nodes by depth; the first `bones` + 1 are in the skeleton
        out: list[tuple] = []

        def close(depth: int) -> None:
            """Finish the open nodes deeper than this."""
            while len(trail) > depth + 1:
                node, at = trail.pop(), len(trail)
                size = int.from_bytes(path[at * TURN - TURN + DIGEST : at * TURN]) if at else 0
                above = trail[-1] if at else Node()
                above.n += node.n
                if above.conversation is None or node.conversation < above.conversation:
                    above.conversation = node.conversation
                if at <= bones:
                    out.append((path[: at * TURN], None, node.conversation, at, None, node.n, node.children, node.leaves, node.saved, size, node.ends))
                    continue
                leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * size
                above.children += 1
                above.leaves += leaves
                above.saved += saved
                row = (node.conversation, at, node.n, node.children, leaves, saved, size, node.ends)
                out.extend((None, None, c, d, node.conversation, *rest) for c, d, *rest in node.finished)
                if at - 1 <= bones:
                    out.append((None, path[: at * TURN - TURN], *row[:2], None, *row[2:]))
                else:
                    above.finished.append(row)

        def flush() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*out), NODE)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=NODE)

        for batch in batches:
            for number, new, conversation, n, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if number != shard:
                    close(-1)
                    shard, path = number, b""
                    trail.append(Node())
                close(shared_turns(path, new))
                path = new
                trail.extend(Node() for _ in range(len(new) // TURN + 1 - len(trail)))
                # Only the splitters on both sides of the shard can begin like one of its paths.
                bones = max((shared_turns(s, new) for s in splitters[max(shard - 1, 0) : shard + 1]), default=0)
                end = trail[-1]
                end.n, end.ends = end.n + n, ends
                end.conversation = conversation if end.conversation is None else min(end.conversation, conversation)
                if len(out) >= ROWS_OUT:
                    yield flush()
        close(-1)
        if out:
            yield flush()

    return nodes


def _splitters(paths: DataFrame, shard_turns: int) -> list[bytes]:
    """Paths, or their first turns, that cut all paths into shards of about equal numbers of turns."""
    turns = paths.agg(F.sum(F.octet_length("path") / TURN)).first()[0] or 0
    n_shards = min(MOST_SHARDS, 1 + int(turns // shard_turns))
    if n_shards == 1:
        return []
    drawn = paths.orderBy(F.xxhash64("path")).limit(SAMPLE_PER_SHARD * n_shards)
    sample = sorted(bytes(row[0]) for row in drawn.select(F.substring("path", 1, SPLITTER_TURNS * TURN)).collect())
    return sorted({sample[i * len(sample) // n_shards] for i in range(1, n_shards)} - {b""})


def _whole_skeleton(partial: DataFrame) -> DataFrame:
    """The skeleton's nodes with what all shards, and the skeleton's nodes below them, add to them."""
    parent = F.when(F.col("depth") > 0, F.substring("path", 1, F.octet_length("path") - TURN))
    bones = partial.groupBy("path", "depth", "text_bytes").agg(
        F.min("conversation").alias("conversation"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_conversations", "n_children", "n_leaves", "saved_bytes")],
    ).withColumn("parent", parent)
    bones = kept_on_disk(bones)
    below = bones.where("depth > 0").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("bones"))
    bones = bones.join(below, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("bones", F.lit(0)))
    own = bones.select(
        "path", "depth", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
        (F.col("saved_bytes") + (F.col("n_conversations") - 1) * F.col("text_bytes")).alias("saved_bytes"),
    )
    # Each node counts for itself and for all nodes above it; the splitters' length bounds their number.
    upwards = own.withColumn("up", F.explode(F.sequence(F.lit(0).cast("long"), "depth")))
    whole = upwards.groupBy(F.substring("path", F.lit(1), (F.col("up") * TURN).cast("int")).alias("path")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
    )
    above = bones.select(F.col("path").alias("parent"), F.col("conversation").alias("parent_conversation"))
    return bones.drop("n_leaves", "saved_bytes", "bones").join(whole, "path").join(above, "parent", "left")


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``paths`` (see ``conversation_paths``), the empty one included.

    ``conversation`` is the smallest of its ``n_conversations``, ``depth`` its
    number of turns, ``parent_conversation`` the smallest of the beginning that is
    one turn shorter. ``n_children`` continue it by one turn; ``n_leaves`` of those
    in its subtree, itself included, aren't continued. ``saved_bytes`` is what the
    subtree's last turns would save if conversations shared them. ``ends`` is the
    SHA-256 of the conversations that end here (see ``_ends``). Conversations
    without turns have an empty path. A conversation's path has to fit into a row,
    24 bytes for each turn. Without conversations there are no rows.
    """
    send_by_value()
    paths = kept_on_disk(paths.select("conversation", "path"))
    distinct = paths.groupBy("path").agg(F.min("conversation").alias("conversation"), F.count("*").alias("n"))
    distinct = kept_on_disk(distinct.withColumn("name", _digest(F.col("path"))).join(_ends(paths), "name").drop("name"))
    splitters = _splitters(distinct, shard_turns)
    shared = distinct.sparkSession.sparkContext.broadcast(splitters)  # of bounded size

    def shard_of(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value, path.as_py()) for path in column], pa.int32())

    dealt = distinct.select(batch_function(lambda: shard_of, "int")("path").alias("shard"), "path", "conversation", "n", "ends")
    dealt = dealt.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path")
    found = kept_on_disk(dealt.mapInArrow(lambda batches: shard_nodes(shared.value)(batches), NODE_COLUMNS))
    bones = kept_on_disk(_whole_skeleton(found.where("path IS NOT NULL")))
    names = bones.select(F.col("path").alias("parent"), F.col("conversation").alias("bone"))
    others = found.where("path IS NULL")
    # Any number of nodes may hang on one of the skeleton, whose size is bounded.
    hanging = others.where("parent IS NOT NULL").join(F.broadcast(names), "parent").withColumn("parent_conversation", F.col("bone"))
    columns = ["conversation", "depth", "parent_conversation", "n_conversations", "n_children", "n_leaves", "saved_bytes", "ends"]
    nodes = others.where("parent IS NULL").select(columns).union(hanging.select(columns)).union(bones.select(columns))
    return nodes.withColumn("ends", F.coalesce("ends", F.lit(sha256().hexdigest())))
